from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import DoubleType, StringType

from tablegate.functions import rules
from tablegate.functions.values import as_cell
from tablegate.operators import checks
from tablegate.operators.metrics import daily_metrics, compute_approx_profile
from tablegate.operators.verdicts import VerdictError, raise_for_status
from tablegate.plans.catalog import get_jobs_by_name
from tablegate.plans.checks import queries
from tests.helpers import make_df, query_duckdb, collect_sorted_rows

NAN = float("nan")


def day(day_of_month):
    return date(2025, 3, day_of_month)


def collect_mismatches(cases_df, predicate):
    return collect_sorted_rows(cases_df.where(~predicate.eqNullSafe(col("passes"))))


def test_numeric_tolerance_bounds_are_inclusive(spark):
    cases_df = make_df(
        spark,
        "cell double, expected string, tolerance double, passes boolean",
        (2.0, "2", None, True),
        (2.0, "21", None, False),
        (2.0, "2.1", None, False),
        (0.0, "2", 1.0, True),
        (4.0, "2", 1.0, True),
        (5.0, "2", 1.0, False),
        (1.0, " 2e0 ", 0.5, True),
        (0.9, "2.0", 0.5, False),
        (3.1, "2.0", 0.5, False),
        (-11.0, "-10", 0.2, True),
        (NAN, "2", 1e300, False),
        (None, "2", 1.0, False),
    )
    passes = rules.meets_expectation(
        as_cell(col("cell"), DoubleType()), col("expected"), col("tolerance")
    )
    assert collect_mismatches(cases_df, passes) == []


def test_expected_value_determines_numeric_or_string_comparison(spark):
    cases_df = make_df(
        spark,
        "cell string, expected string, passes boolean",
        ("str", "str", True),
        ("str", "str1", False),
        ("str", "2", False),
        (" 2.0", "2", True),
        ("2d", "2", False),
        (None, "None", True),
        (None, None, False),
    )
    passes = rules.meets_expectation(
        as_cell(col("cell"), StringType()), col("expected"), lit(0.0)
    )
    assert collect_mismatches(cases_df, passes) == []


def test_ratio_must_be_strictly_below_threshold(spark):
    cases_df = make_df(
        spark,
        "now int, before int, threshold double, ignore_zero boolean, passes boolean",
        (None, 0, 1.5, True, False),
        (5, None, 1.5, True, False),
        (1, 1, 0.0, True, False),
        (1, 1, NAN, True, False),
        (0, 0, 1.5, True, True),
        (0, 5, 1.5, False, False),
        (3, 2, 1.5, True, False),
        (2, 3, 1.51, True, True),
        (-1, 100, 1.5, True, True),
    )
    current, baseline = col("now"), col("before")
    passes = rules.is_ratio_below_threshold(
        current,
        baseline,
        rules.max_over_min(current, baseline),
        col("threshold"),
        col("ignore_zero"),
    )
    assert collect_mismatches(cases_df, passes) == []


def test_truthiness_follows_python_semantics(spark):
    falsy = ["0", "0.0", "''", "false", "NULL", "array()"]
    truthy = [
        "'0'",
        "'false'",
        "' '",
        "-1",
        "double('NaN')",
        "array(0)",
        "current_date()",
        "count(*)",
    ]
    result_df = checks.check_truthy(spark.range(2), falsy + truthy)
    assert collect_sorted_rows(result_df, "failed_metrics", "status") == [
        (sorted(falsy), "error")
    ]


def test_empty_table_still_produces_check_result(spark):
    assert collect_sorted_rows(
        checks.check_truthy(spark.range(0), ["count(*)"]), "status"
    ) == [("error",)]


def test_value_and_tolerance_checks_evaluate_each_group(spark):
    df = make_df(spark, "g string, v int", ("a", 42), ("a", 42), ("b", 42), ("b", 46))
    metrics = {"least": "min(v)", "most": "max(v)"}
    assert collect_sorted_rows(
        checks.check_value(df, metrics, 42, ["g"]), "g", "failed_metrics"
    ) == [("a", []), ("b", ["most"])]
    assert (
        collect_sorted_rows(
            checks.check_tolerance(df, metrics, 42, 0.1, ["g"]), "status"
        )
        == [("success",)] * 2
    )
    assert collect_sorted_rows(
        checks.check_value(df, ["bool_and(v > 0)"], True), "status"
    ) == [("success",)]


def test_daily_metrics_fill_missing_days_with_empty_aggregates(spark):
    df = make_df(
        spark,
        "g string, ds date, v int",
        ("a", day(1), 4),
        (None, day(2), 5),
        ("dayless", None, 6),
    )
    metrics_df = daily_metrics(
        df, {"rows": "count(*)", "total": "sum(v)"}, "ds", ["g"]
    ).where(col("ds") == day(2))
    assert collect_sorted_rows(metrics_df, "g", "metric", "metric_value") == [
        (None, "rows", 1),
        (None, "total", 5),
        ("a", "rows", 0),
        ("a", "total", None),
        ("dayless", "rows", 0),
        ("dayless", "total", None),
    ]


def test_baseline_uses_calendar_days_and_relative_diff_is_asymmetric(spark):
    df = make_df(
        spark, "ds date, v int", (day(1), 2), (day(2), 1), (day(3), 2), (day(5), 2)
    )
    result_df = checks.check_interval(
        df, ["sum(v)"], {"sum(v)": 0.75}, days_back=-1, formula=rules.relative_diff
    )
    assert collect_sorted_rows(result_df, "ds", "ratio", "status") == [
        (day(1), None, "error"),
        (day(2), 0.5, "success"),
        (day(3), 1.0, "error"),
        (day(5), None, "error"),
    ]
    assert collect_sorted_rows(checks.summarize_check_results(result_df)) == [
        (3, 4, "sum(v)", "error")
    ]


def test_single_day_check_evaluates_empty_day_and_prunes_unrelated_partitions(
    spark, root, tmp_path
):
    make_df(spark, "ds date, v int", (day(1), 2), (day(2), 1)).write.partitionBy(
        "ds"
    ).parquet((root / "t").uri)
    for file in (tmp_path / "t" / f"ds={day(2)}").glob("*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    df = (root / "t").load("ds date, v int")
    result_df = checks.check_interval(
        df, ["count(v)"], 1.5, ignore_zero=False, on=day(8)
    )
    assert collect_sorted_rows(result_df) == [(day(8), "count(v)", 0, 1, None, "error")]


def test_saving_metrics_overwrites_existing_table(spark, awkward_data, database):
    queries.daily_table_metrics(spark, awkward_data, database=database)
    queries.daily_table_metrics(spark, awkward_data, ["MAX(value)"], database)
    assert set(
        collect_sorted_rows(spark.table(f"{database}.daily_metrics"), "metric")
    ) == {("MAX(value)",)}


@pytest.mark.parametrize(
    "job, exact_sql, ranks",
    [
        (
            queries.approx_bucket_profile,
            "SELECT bucket, count(*), count(DISTINCT object_key), list(size) FROM store_objects GROUP BY 1",
            [0.05, 0.5, 0.95],
        ),
        (
            queries.approx_daily_profile,
            """SELECT dataset, try_cast(ds AS DATE), count(*), count(DISTINCT name), list(value) FROM measurements
               WHERE try_cast(ds AS DATE)::TEXT = ds GROUP BY 1, 2""",
            [0.5, 0.95],
        ),
    ],
    ids=["buckets", "days"],
)
def test_approx_profiles_stay_within_error_bounds(
    spark, any_data, job, exact_sql, ranks
):
    exact_rows = sorted(query_duckdb(exact_sql, any_data)[1])
    for profile, (*group_keys, row_count, distinct_count, values) in zip(
        collect_sorted_rows(job(spark, any_data)), exact_rows, strict=True
    ):
        assert profile[: len(group_keys) + 1] == (*group_keys, row_count)
        assert abs(profile[len(group_keys) + 1] - distinct_count) <= max(
            2, 0.05 * distinct_count
        )
        sorted_values = sorted(value for value in values if value is not None)
        for rank, estimate in zip(ranks, profile[len(group_keys) + 2 :], strict=True):
            n = len(sorted_values)
            acceptable_values = [
                value
                for pos, value in enumerate(sorted_values, 1)
                if abs(pos - rank * n) <= n / 100 + 1
            ]
            assert estimate in (acceptable_values or [None])


def test_approx_quantiles_of_large_group_are_actual_input_values(spark):
    df = spark.range(200_000).select((col("id") * 2 + 2**60 + 1).alias("v"))
    [(row_count, distinct_count, median)] = collect_sorted_rows(
        compute_approx_profile(df, [], {"distinct": "v"}, "v", {"median": 0.5})
    )
    assert (row_count, median % 2) == (200_000, 1)
    assert distinct_count == pytest.approx(200_000, rel=0.05)
    assert (median - 2**60) // 2 == pytest.approx(100_000, abs=2000)


def test_raise_for_status_reports_failure_count_and_limits_examples(spark):
    result_df = spark.range(100).withColumn(
        "status", expr("if(id < 40, 'error', 'pending')")
    )
    with pytest.raises(VerdictError) as exc_info:
        raise_for_status(result_df)
    assert (exc_info.value.count, len(exc_info.value.examples)) == (40, 5)
    assert raise_for_status(result_df.where("id >= 40")).count() == 60
    with pytest.raises(VerdictError):
        raise_for_status(result_df.where("id >= 40"), refuse=["error", "pending"])


@pytest.mark.parametrize(
    "name",
    [
        "bucket_delivery_gate",
        "upload_complete_gate",
        "upstream_dependency_gate",
        "warehouse_load_and_check",
    ],
)
def test_strict_mode_raises_on_failed_check(spark, awkward_data, name):
    with pytest.raises(VerdictError):
        get_jobs_by_name()[name](spark, awkward_data, strict=True)
