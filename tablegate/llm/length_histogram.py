"""Compute a corpus's token counts under any context limit in a single pass.

The pass produces a histogram with one row per distinct length, at most sqrt(2 T) + 1 rows for a corpus of T
tokens. Reverse cumulative sums over it give exact totals, quantiles and truncation statistics.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    min_by,
    when,
)

from tablegate.llm.tokenization import count_tokens
from tablegate.sources.workspace import materialize

# Cumulative sums are partitioned into buckets of this width, so the single-task window sees only one row per bucket.
LENGTH_BUCKET_WIDTH = 1024


def token_length_histogram(docs: DataFrame, vocabulary: Sequence[bytes]) -> DataFrame:
    """Compute the :func:`length_histogram` of full document texts encoded with a byte-level BPE vocabulary.

    Null or empty text has length 0. Every row is counted, including duplicates and regardless of its ID. Other
    columns are ignored, and empty input produces empty output.
    """
    return length_histogram(count_tokens(docs, vocabulary), col("n_tokens"))


def length_histogram(df: DataFrame, length: Column) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, with statistics for a context limit of that length.

    Null lengths count as 0. ``n_docs`` is the number of documents of exactly that length. ``docs_at_least`` and
    ``tokens_at_least`` cover documents of that length or longer, and ``quantile`` is the fraction of that length
    or shorter. ``truncated_tokens`` is the number of tokens retained if every document is truncated to it.
    """
    length = coalesce(length, lit(0)).cast("long")
    counts_df = materialize(
        df.groupBy(length.alias("n_tokens")).agg(count("*").alias("n_docs"))
    )
    bucketed_df = counts_df.withColumn(
        "band", floor(col("n_tokens") / LENGTH_BUCKET_WIDTH)
    )
    weights = {"docs": col("n_docs"), "tokens": col("n_docs") * col("n_tokens")}

    descending_window = Window.orderBy(desc("band"))
    higher_buckets_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    all_buckets_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_totals_df = bucketed_df.groupBy("band").agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    bucket_offsets_df = bucket_totals_df.select(
        "band",
        *(
            coalesce(F.sum(name).over(higher_buckets_window), lit(0)).alias(
                f"{name}_above"
            )
            for name in weights
        ),
        *(
            F.sum(name).over(all_buckets_window).alias(f"total_{name}")
            for name in weights
        ),
    )
    within_bucket_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    cumulative_sums = {
        f"{name}_at_least": col(f"{name}_above")
        + F.sum(weights[name]).over(within_bucket_window)
        for name in weights
    }
    n_longer_docs = col("docs_at_least") - col("n_docs")
    return (
        bucketed_df.join(bucket_offsets_df, "band")
        .withColumns(cumulative_sums)
        .select(
            "n_tokens",
            "n_docs",
            *cumulative_sums,
            ((col("total_docs") - n_longer_docs) / col("total_docs")).alias("quantile"),
            _tokens_after_truncation(col("n_tokens")).alias("truncated_tokens"),
            "total_docs",
            "total_tokens",
        )
    )


def truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``truncated_tokens`` (tokens retained), ``lost_tokens`` and ``truncated_docs`` per ``context_limit``."""
    if min(limits) < 0:
        raise ValueError("a context limit cannot be negative")
    limit = col("context_limit")

    def value_at_next_length(value: Column) -> Column:
        return min_by(value, when(col("n_tokens") > limit, col("n_tokens")))

    retained_tokens = coalesce(
        value_at_next_length(_tokens_after_truncation(limit)), F.max("total_tokens")
    )
    return (
        histogram.withColumn(
            "context_limit", explode(lit(sorted(set(limits))).cast("array<bigint>"))
        )
        .groupBy(limit)
        .agg(
            retained_tokens.alias("truncated_tokens"),
            (F.max("total_tokens") - retained_tokens).alias("lost_tokens"),
            coalesce(value_at_next_length(col("docs_at_least")), lit(0)).alias(
                "truncated_docs"
            ),
        )
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` whose cumulative frequency reaches it."""
    if not 0 <= min(probabilities) <= max(probabilities) <= 1:
        raise ValueError("a share lies between 0 and 1")
    docs_at_most = col("total_docs") - col("docs_at_least") + col("n_docs")
    exact_fractions = {
        float(probability): Fraction(probability).limit_denominator(1_000_000)
        for probability in probabilities
    }
    reached_probabilities = (
        when(
            docs_at_most * fraction.denominator
            >= col("total_docs") * fraction.numerator,
            probability,
        )
        for probability, fraction in exact_fractions.items()
    )
    candidates_df = histogram.select(
        explode(array_compact(array(*reached_probabilities))).alias("share"), "n_tokens"
    )
    return candidates_df.groupBy("share").agg(F.min("n_tokens").alias("n_tokens"))


def _tokens_after_truncation(limit: Column) -> Column:
    """Count the tokens retained under ``limit``. Evaluate on the row with the smallest length at or above it."""
    return col("total_tokens") - col("tokens_at_least") + limit * col("docs_at_least")
