"""Data quality checks that measure how duplicates, missing fields and late events affect the reports."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, percentile_approx

from daybrief.days import REPORT_PERIODS, to_utc
from daybrief.defaults import RUN_TIME
from daybrief.functions.events import PAGE_VIEW, SESSION_START
from daybrief.functions.times import delay_micros, is_late
from daybrief.operators.metrics import (
    event_metric_counts,
    filter_days,
    flatten_events,
    aggregate_metrics,
)
from daybrief.operators.skew import find_duplicate_rows
from daybrief.sources.inputs import InputTables

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A quantile's rank error is at most the site's event count divided by this value.
QUANTILE_ACCURACY = 2000


def event_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicates, events missing a field needed by a metric, and late events per site and day."""
    events = InputTables(spark, data_dir).read("web_events")
    is_view = col("event_name") == PAGE_VIEW
    is_session = col("event_name") == SESSION_START
    group_keys = ["site_id", "event_date"]
    counts = (
        flatten_events(events)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_events"),
            lit(0).alias("n_repeats"),
            count_if(is_view & isnull("page_title")).alias("n_untitled"),
            count_if(is_session & isnull("user_pseudo_id")).alias("n_no_user"),
            count_if(is_session & isnull("country")).alias("n_no_country"),
            count_if(is_session & (isnull("source") | isnull("medium"))).alias(
                "n_no_source"
            ),
            count_if(is_late(col("event_ts"), col("received_at"))).alias("n_late"),
        )
    )
    duplicate_counts = find_duplicate_rows(events).select(
        *group_keys, (col("copies") - 1).alias("n_repeats")
    )
    totals = [
        F.sum(name).alias(name) for name in counts.columns if name not in group_keys
    ]
    return (
        counts.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(*totals)
    )


def late_event_restatement(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Return recent-period metrics that were underreported because events had occurred but not yet arrived."""
    run_time = to_utc(run_time)
    events = filter_days(
        InputTables(spark, data_dir).read("web_events"),
        REPORT_PERIODS.recent_days(run_time.date()),
    )
    had_arrived = col("received_at") <= run_time
    counts = event_metric_counts(
        events.filter(had_arrived | (col("event_ts") <= run_time))
    )
    metrics = aggregate_metrics(
        counts, ["site_id"], {"value_sent": had_arrived, "value_final": lit(True)}
    )
    return metrics.fillna(0, "value_sent").filter(
        col("value_sent") != col("value_final")
    )


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of event arrival delay per site, in microseconds.

    Use these to decide when the data is complete enough to report on, and to size a streaming watermark.
    """
    delay = delay_micros(col("event_ts"), col("received_at"))
    quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    events = InputTables(spark, data_dir).read("web_events")
    return events.groupBy("site_id").agg(
        count("*").alias("n_events"),
        *(quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)),
        F.max(delay).alias("max_delay"),
    )
