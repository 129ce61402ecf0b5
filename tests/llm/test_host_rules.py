import random
import re
from collections import Counter

import pytest

from tablegate.llm.host_rules import (
    BetaPrior,
    evaluate_documents,
    evaluate_hosts,
    filter_by_quality_rules,
)
from tablegate.llm.queries import quality_verdicts
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.texts import documents, read_sql_file, text, with_conflicting_columns

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def compute_expected_metrics(body: str | None) -> tuple[int, ...]:
    words = re.findall(r"[^ \t-\r]+", body or "")
    lines = [line for line in (body or "").split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", body or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab𝄞#< \n\r\t\xa0  ", k=rng.randint(0, 70)))
        for _ in range(300)
    ]
    texts += [
        None,
        "",
        " \n \n",
        "a a a a",
        "a b c",
        "A b c a b c",
        text(1, 40_000) * 3,
        "x " * 100_000,
    ]
    actual = collect_sorted_rows(
        evaluate_documents(documents(spark, texts)), "doc_id", *METRIC_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_expected_metrics(body)) for doc_id, body in enumerate(texts)
    ]


def test_sample_corpus_metrics_match_reference_sql(spark, regular_data):
    result_df = quality_verdicts(spark, regular_data)
    assert_matches_sql(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        read_sql_file("text_measures"),
        regular_data,
    )
    assert result_df.where("base_failed AND kept").isEmpty()


def make_host_documents(spark):
    """Build documents for eight high-quality hosts, one large and one tiny low-quality host, and a null host."""
    counts_by_source = {f"sound{n}.org": (2 + n, 30) for n in range(8)}
    counts_by_source |= {
        "https://WWW.Spam.biz:80/x": (54, 6),
        "tiny": (2, 1),
        None: (9, 1),
    }
    rows = [
        (source, body)
        for source, (n_bad, n_good) in counts_by_source.items()
        for body in ["buy"] * n_bad + [text(1, 60)] * n_good
    ]
    return documents(
        spark, [body for _, body in rows], sources=[source for source, _ in rows]
    )


def test_drops_passing_documents_from_large_failing_host_but_not_tiny_host(any_size):
    passing_df = evaluate_documents(make_host_documents(any_size)).where(
        "size(failed_rules) = 0"
    )
    assert (
        collect_sorted_rows(passing_df.where("NOT kept"), "host") == [("spam.biz",)] * 6
    )
    assert filter_by_quality_rules(make_host_documents(any_size)).count() == 8 * 30 + 2


def test_smaller_hosts_shrink_more_toward_prior(spark):
    hosts = {
        row.host: row for row in evaluate_hosts(make_host_documents(spark)).collect()
    }
    assert 0.85 < hosts["spam.biz"].host_rate < 0.9
    assert hosts["tiny"].host_rate < 0.55
    assert hosts["tiny"].rule_rates["too_short"] == hosts["tiny"].host_rate
    assert hosts["tiny"].rule_rates["symbols"] == 0


def test_prior_from_moments_recovers_beta_parameters():
    rng = random.Random(2)
    hosts = [(rng.betavariate(2, 8), rng.choice([3, 10, 200])) for _ in range(20_000)]
    rates = [
        sum(rng.random() < rate for _ in range(size)) / size for rate, size in hosts
    ]
    mean = sum(rates) / len(rates)
    variance = sum((rate - mean) ** 2 for rate in rates) / len(rates)
    prior = BetaPrior.from_moments(
        mean, variance, sum(1 / size for _, size in hosts) / len(hosts)
    )
    assert prior == pytest.approx((0.2, 10), rel=0.1)


def test_handles_null_ids_duplicate_rows_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [text(1, 60)] * 3 + [None], ids=[None, 7, 7, 8])
    )
    assert collect_sorted_rows(evaluate_documents(docs_df), "doc_id", "kept") == [
        (None, True),
        (7, True),
        (7, True),
        (8, False),
    ]
    filtered_df = filter_by_quality_rules(docs_df)
    assert (filtered_df.columns, collect_sorted_rows(filtered_df)) == (
        docs_df.columns,
        collect_sorted_rows(docs_df)[:3],
    )
    assert evaluate_documents(docs_df.limit(0)).isEmpty()
