"""Data quality audit that each daily partition of a dataset must pass before it is published."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_date, when

from tablegate.functions.rules import max_over_min
from tablegate.functions.settings import DEFAULT_DAYS_BACK
from tablegate.functions.status import success_or_error
from tablegate.sources.workspace import materialize

DATASET_DAY_KEYS = ["dataset", "ds"]


def audit_daily_data(
    df: DataFrame, threshold: float, days_back: int = DEFAULT_DAYS_BACK
) -> DataFrame:
    """Return an audit result per ``dataset`` and date ``ds``, with the first failure ``reason`` that applies.

    ``bad_day``: the rows have no valid date. ``null_value``: a value is null. ``zero_total``: the
    values sum to 0. ``volume``: the row count differs from that of ``days_back`` days earlier by a factor of
    ``threshold`` or more. The results are materialized so that all downstream consumers see the same ones.
    """
    daily_stats = df.groupBy(*DATASET_DAY_KEYS).agg(
        count("*").alias("row_count"),
        count("value").alias("value_count"),
        F.sum(col("value").cast("decimal(20, 0)")).alias("total"),
    )
    # The window runs over one aggregated row per calendar day, regardless of the dataset's size.
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy(unix_date("ds"))
        .rangeBetween(-abs(days_back), -abs(days_back))
    )
    with_baseline = daily_stats.withColumn(
        "baseline", F.max("row_count").over(baseline_window)
    )
    reason = (
        when(col("ds").isNull(), "bad_day")
        .when(col("value_count") < col("row_count"), "null_value")
        .when(col("total") == 0, "zero_total")
        .when(max_over_min(col("row_count"), col("baseline")) >= threshold, "volume")
    )
    results = with_baseline.select(
        *DATASET_DAY_KEYS,
        "row_count",
        success_or_error(reason.isNull()).alias("status"),
        reason.alias("reason")
    )
    return materialize(results)
