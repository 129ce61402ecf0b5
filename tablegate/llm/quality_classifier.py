"""Score document quality with an attention-based multiple-instance learning model.

Labels apply to whole documents, but low quality is often caused by a single passage. Each document is therefore
modelled as a bag of passages and scored with attention pooling. The model is trained on a bounded sample of the
labelled documents. Scoring takes one pass over all documents and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, size, xxhash64

from tablegate.llm.corpus import doc_id, text_bytes
from tablegate.llm.kernels import attention
from tablegate.llm.kernels.arrays import (
    list_array,
    unpack_list_array,
    slice_batches,
    with_columns,
)
from tablegate.llm.kernels.passages import N_FEATURES, extract_passage_features
from tablegate.sources.workspace import materialize, short_lived_scratch

# Limits the broadcast of sampled ids to 16 MB.
MAX_SAMPLE_DOCUMENTS = 1_000_000


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 10_000,
    max_passages: int = 120_000,
    steps: int = 800,
    seed: int = 0,
) -> attention.Weights:
    """Train weights for :func:`score_quality` on the documents whose ``label`` is 0 or 1.

    Labelled documents are sampled in id-hash order, up to ``max_documents`` documents and ``max_passages``
    passages in total, at 264 bytes per passage. The sample does not depend on how the tables are partitioned.
    Labels with a null id or any other value are ignored, and multiple labels for one id are averaged.
    Duplicate documents count once. With no labels, the model scores every document as 0.5.
    """
    if max_documents > MAX_SAMPLE_DOCUMENTS:
        raise ValueError(f"max_documents may be {MAX_SAMPLE_DOCUMENTS} at most")
    sample_key = xxhash64("doc_id", lit(seed))
    non_null_labels = labels.select(
        doc_id(), col(label).cast("double").alias("target")
    ).dropna()
    targets = (
        non_null_labels.where(col("target").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("target").alias("target"))
    )
    labelled_docs = docs.select(
        doc_id(), xxhash64("text").alias("version"), text_bytes()
    ).join(broadcast(targets.orderBy(sample_key).limit(max_documents)), "doc_id")
    with short_lived_scratch():
        schema = "doc_id bigint, version bigint, target double, features array<float>"
        bags = materialize(
            labelled_docs.mapInArrow(_extract_features, schema).dropDuplicates(
                ["doc_id", "version"]
            )
        )
        sizes = bags.select(
            "doc_id", "version", (size("features") / N_FEATURES).alias("passages")
        )
        candidates = (
            sizes.where(col("passages") <= max_passages)
            .orderBy(sample_key, "version")
            .limit(max_documents)
        )
        running_total = F.sum("passages").over(Window.orderBy(sample_key, "version"))
        within_budget = candidates.withColumn("passages", running_total).where(
            col("passages") <= max_passages
        )
        sample = (
            bags.join(broadcast(within_budget), ["doc_id", "version"])
            .toArrow()
            .sort_by("passages")
        )
    offsets, flat_features = unpack_list_array(sample["features"].combine_chunks())
    features = flat_features.reshape(-1, N_FEATURES)
    return attention.fit(
        features, offsets // N_FEATURES, sample["target"].to_numpy(), steps, seed
    )


def score_quality(docs: DataFrame, model: attention.Weights) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and per-passage ``attention`` weights for each document.

    The score depends only on the text, so identical texts score the same. A null or empty text counts as one
    empty passage, and long texts are not truncated. Ids are passed through, so null ids and duplicate rows
    are allowed. Other columns are ignored, and empty input produces empty output.
    """
    schema = "doc_id bigint, score double, attention array<float>"
    return docs.select(doc_id(), text_bytes()).mapInArrow(
        partial(_score_batches, model=model), schema
    )


def _extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, offsets = extract_passage_features(batch["text"].to_pylist())
        yield with_columns(
            batch.drop_columns("text"),
            features=list_array(offsets * N_FEATURES, features.ravel()),
        )


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: attention.Weights
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        features, offsets = extract_passage_features(batch["text"].to_pylist())
        output = attention.forward(model, features, offsets)
        weights = list_array(offsets, output.attention.astype(np.float32))
        # Round because the low-order bits of a matrix product depend on the other rows in the batch.
        yield with_columns(
            batch.select(["doc_id"]), score=output.score.round(9), attention=weights
        )
