"""Document-level and host-level quality rules, implemented with built-in Spark functions only.

Document rules catch only the worst pages of a spam host. Failures are therefore aggregated by host, and all
documents from a host with a high failure rate are dropped. Rates are noisy for hosts with few pages, so each
rate is first shrunk towards a beta prior fitted to the rates of all hosts.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    var_pop,
    when,
    xxhash64,
)

from tablegate.llm.corpus import doc_id, extract_host, doc_key_columns, exclude_by_key
from tablegate.operators.joins import spread_join
from tablegate.sources.workspace import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

# Each rule is a SQL predicate over the metric columns that is true when the document fails.
BASE_RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
RULES = {
    **BASE_RULES,
    "symbols": "100 * n_symbols > 25 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 70 * n_lines",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 25 * n_words",
}
METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]

# Minimum and maximum prior weight, in documents. The cap ensures that enough data can always outweigh the prior.
PRIOR_WEIGHTS = (2.0, 1000.0)
# A host is rejected only if its failure rate exceeds the threshold by this many posterior standard deviations.
CONFIDENCE_Z_SCORE = 2.0


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its mean and weight (alpha + beta)."""

    mean: float
    weight: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to the host rates by the method of moments, excluding sampling variance from small hosts."""
        min_weight, max_weight = PRIOR_WEIGHTS
        excess_variance = variance - mean * (1 - mean) * mean_inverse_size
        if excess_variance <= 0 or mean_inverse_size >= 1:
            return cls(mean, max_weight)
        weight = mean * (1 - mean) * (1 - mean_inverse_size) / excess_variance - 1
        return cls(mean, min(max(weight, min_weight), max_weight))

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        return (n_failures + self.mean * self.weight) / (n_docs + self.weight)


def evaluate_documents(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, the metrics, ``failed_rules``, the host verdict and the ``kept`` flag for each document.

    A document is kept if it passes every rule and its host is not rejected. ``host_col`` names a column of URLs
    or hostnames. Null or empty text has no words and fails as too short. A document without a host is evaluated
    on the rules alone. IDs are passed through and may be null. Duplicate rows are each counted and returned.
    Long texts are not truncated. Other columns are ignored, and empty input returns no rows.
    """
    return _compute_verdicts(docs, [doc_id()], host_col, rules, max_failure_rate)


def filter_by_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return the rows that :func:`evaluate_documents` keeps, preserving all columns regardless of their names."""
    content_cols = ["text", host_col]
    verdicts = _compute_verdicts(
        docs, doc_key_columns(content=content_cols), host_col, rules, max_failure_rate
    )
    return exclude_by_key(docs, verdicts.where(~col("kept")), content_cols)


def evaluate_hosts(
    docs: DataFrame,
    host_col: str = "source",
    rules: Mapping[str, str] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Return ``n_docs``, ``n_failed``, ``host_rate``, ``rule_rates`` and ``host_rejected`` for each ``host``.

    Rates are shrunk towards their priors. A host is rejected if the share of its documents that fail any rule
    is significantly above both ``max_failure_rate`` and the mean rate across hosts.
    """
    return _aggregate_host_stats(
        _apply_rules(docs, lit(0), host_col, rules), rules, max_failure_rate
    )


def _compute_verdicts(
    docs: DataFrame,
    id_cols: list[Column],
    host_col: str,
    rules: Mapping[str, str],
    max_failure_rate: float,
) -> DataFrame:
    rule_results = _apply_rules(docs, struct(*id_cols), host_col, rules)
    hosts = materialize(
        _aggregate_host_stats(rule_results, rules, max_failure_rate).select(
            "host", "host_rate", "host_rejected"
        )
    )
    is_rejected = coalesce("host_rejected", lit(False))
    return spread_join(rule_results, hosts, ["host"], "left").select(
        "row.*",
        *METRIC_COLUMNS,
        "failed_rules",
        "host",
        "host_rate",
        is_rejected.alias("host_rejected"),
        ((size("failed_rules") == 0) & ~is_rejected).alias("kept"),
    )


def _aggregate_host_stats(
    rule_results: DataFrame, rules: Mapping[str, str], max_failure_rate: float
) -> DataFrame:
    failure_flags = [
        size("failed_rules") > 0,
        *(array_contains("failed_rules", name) for name in rules),
    ]
    counts = materialize(
        rule_results.where(col("host").isNotNull())
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            array(*map(count_if, failure_flags)).alias("failures"),
        )
    )
    n_docs = col("n_docs")
    failures = [col("failures")[i] for i in range(len(failure_flags))]
    moments = [
        array(avg(n / n_docs), var_pop(n / n_docs), avg(1 / n_docs)) for n in failures
    ]
    priors = [
        BetaPrior.from_moments(*(value or 0.0 for value in stats))
        for stats in counts.agg(*moments).first()
    ]
    rate, *rule_rates = (prior.shrink(n, n_docs) for prior, n in zip(priors, failures))
    stddev = sqrt(rate * (1 - rate) / (n_docs + priors[0].weight + 1))
    return counts.select(
        "host",
        "n_docs",
        failures[0].alias("n_failed"),
        rate.alias("host_rate"),
        map_from_arrays(lit(list(rules)), array(*rule_rates)).alias("rule_rates"),
        (
            rate - CONFIDENCE_Z_SCORE * stddev > max(max_failure_rate, priors[0].mean)
        ).alias("host_rejected"),
    )


def _apply_rules(
    docs: DataFrame, row_key: Column, host_col: str, rules: Mapping[str, str]
) -> DataFrame:
    """Compute metrics and apply the rules once. Materializing also blocks filter pushdown into the array functions."""
    text = col("text")
    passthrough_cols = ["row", "host"]
    tokenized = docs.select(
        row_key.alias("row"),
        extract_host(col(host_col)).alias("host"),
        coalesce(text, lit("")).alias("text"),
    ).select(
        *passthrough_cols,
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        (length(text) - _count_chars(text, WHITESPACE)).alias("word_chars"),
        _count_chars(text, SYMBOLS).alias("n_symbols"),
    )
    with_metrics = _with_repeat_word_count(tokenized).withColumns(
        {
            "n_words": size("words"),
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
        }
    )
    metrics = with_metrics.select(
        *passthrough_cols, *(col(name).cast("long") for name in METRIC_COLUMNS)
    )
    failed_rules = array_compact(
        array(*(when(expr(rule), name) for name, rule in rules.items()))
    )
    return materialize(metrics.withColumn("failed_rules", failed_rules))


def _count_chars(text: Column, chars: str) -> Column:
    """Count the characters in ``text`` that appear in ``chars``, which must be ASCII."""
    negated_pattern = "[^" + "".join(f"\\x{ord(char):02x}" for char in chars) + "]+"
    return octet_length(regexp_replace(text, negated_pattern, ""))


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, the number of ``words`` covered by an n-gram that occurs more than once in the text.

    Sorting within each row makes equal n-grams adjacent without a shuffle. Integers sort much faster than
    strings, so the first pass sorts hashes with the n-gram's position packed into the low 32 bits. Only the
    n-grams that share a hash are then sorted by their text.
    """
    words = col("words")
    hashes = col("hashed")
    candidates = col("suspects")

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def keep_duplicates(sorted_array: Column, key) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            return (key(item) == key(get(sorted_array, i - 1))) | (
                key(item) == key(get(sorted_array, i + 1))
            )

        return F.filter(sorted_array, is_duplicate)

    def pack_hash_and_position(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    starts = F.slice(
        sequence(lit(0), size(words)),
        1,
        greatest(size(words) - WINDOW_WORDS + 1, lit(0)),
    )
    hash_matches = keep_duplicates(hashes, lambda packed: shiftright(packed, 32))
    repeat_starts = keep_duplicates(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    covered = flatten(
        transform(
            repeat_starts, lambda start: sequence(start, start + WINDOW_WORDS - 1)
        )
    )
    return (
        df.withColumn("hashed", sort_array(transform(starts, pack_hash_and_position)))
        .withColumn("suspects", sort_array(transform(hash_matches, unpack_ngram)))
        .withColumn("n_repeat_words", size(array_distinct(covered)))
    )
