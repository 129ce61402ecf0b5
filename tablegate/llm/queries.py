"""Corpus jobs that read the ``documents``, ``pages``, ``labels`` and ``benchmark`` tables from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_overlap,
    col,
    crc32,
    greatest,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tablegate.llm.decontamination import find_contamination
from tablegate.llm.host_rules import BASE_RULES, evaluate_documents
from tablegate.llm.jaccard_join import cluster_near_duplicates
from tablegate.llm.length_histogram import token_length_histogram
from tablegate.llm.license_scan import scan_licenses
from tablegate.llm.license_templates import MENTIONS
from tablegate.llm.page_differencing import extract_main_text
from tablegate.llm.passage_dedup import find_repeated_passages
from tablegate.llm.quality_classifier import fit_quality_model, score_quality
from tablegate.llm.suffix_dedup import remove_repeated_substrings
from tablegate.llm.tokenization import (
    decode_token_ids,
    encode_documents,
    pack_token_ids,
    read_vocabulary,
)
from tablegate.sources.datasets import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics, marking as ``kept`` those that pass the quality rules and whose host is not rejected."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASE_RULES))).alias("base_failed"),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_rate",
        "host_rejected",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Train a quality model with a quarter of the labels held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= threshold).cast("int").alias("predicted"),
        size("attention").alias("n_passages"),
        (array_position("attention", array_max("attention")) - 1).alias(
            "deciding_passage"
        ),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or contains. The score is the fraction of words matched."""
    families = [label for label, _ in MENTIONS]
    mentions = F.filter("matches", lambda match: match["label"].isin(families))

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(mentions).cast("long").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        format_labels(mentions).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        (col("n_matched_words") / greatest("n_words", lit(1))).alias("score"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 400-byte substring that occurs more than once in the corpus, and summarize each document's result."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that are exact or near duplicates of text in an earlier document."""
    deduplicated = find_repeated_passages(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed_words",
        size("passages").cast("long").alias("n_passages"),
        sort_array(array_distinct(array_compact("passages.source_id"))).alias(
            "source_doc_ids"
        ),
        "text",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads and other boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "n_template_lines",
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build a histogram of document lengths in tokens, with the totals retained at each context limit."""
    return token_length_histogram(
        read_table(spark, data_dir, "documents"),
        read_vocabulary(VOCABULARY_FILE, tokenizer_dir),
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document shares a 13-gram with a benchmark item, allowing up to two word substitutions."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 over four-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning SHA-256 digests of the token ids and the decoded bytes."""
    vocabulary = read_vocabulary(VOCABULARY_FILE, tokenizer_dir)
    ids = col("token_ids")
    return encode_documents(
        read_table(spark, data_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha2(pack_token_ids(ids), 256).alias("ids_sha256"),
        sha2(decode_token_ids(spark, ids, vocabulary), 256).alias("decoded_sha256"),
    )
