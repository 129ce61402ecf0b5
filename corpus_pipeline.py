"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the full output of the previous one. All but the last return the columns of ``documents`` and drop
any others, regardless of name. Empty input produces empty output, and texts are never truncated for processing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tablegate.llm.decontamination import drop_contaminated
from tablegate.llm.host_rules import filter_by_quality_rules
from tablegate.llm.jaccard_join import drop_near_duplicates
from tablegate.llm.passage_dedup import remove_repeated_passages
from tablegate.llm.queries import VOCABULARY_FILE
from tablegate.llm.tokenization import encode_documents, read_vocabulary
from tablegate.sources.datasets import read_table
from tablegate.sources.workspace import resolve_output_folder, short_lived_scratch

OUTPUT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule (including null and empty texts) or come from a rejected source.

    Documents with a null source are checked against the rules only. Duplicate rows are all kept or all dropped.
    """
    return filter_by_quality_rules(docs.select(*OUTPUT_COLUMNS))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id (nulls last) in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. Texts with no words
    match no other text and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(
        docs.select(*OUTPUT_COLUMNS), shingle_words=5, threshold=0.8
    )


def cut_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id, and recompute ``n_chars``.

    Documents that become empty are dropped; texts that were already null or empty pass through unchanged.
    Null ids sort last, and duplicate rows are not deduplicated against each other.
    """
    return remove_repeated_passages(docs.select(*OUTPUT_COLUMNS)).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text overlaps the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*OUTPUT_COLUMNS), read_table(spark, data_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and ``n_tokens`` for each row. Null and empty texts have no tokens."""
    encoded = encode_documents(docs, read_vocabulary(VOCABULARY_FILE))
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", drop_copies),
    ("substring_dedup", cut_passages),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Convert ``documents`` to training tokens, saving each stage as Parquet in a new directory under ``output``."""
    output_dir = resolve_output_folder(spark, "corpus", output)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with short_lived_scratch():
            docs = (output_dir / name).save(stage(spark, docs, data_dir))
    return docs
