"""Events and metrics for the two reporting periods of a run."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daybrief.days import REPORT_PERIODS, Periods
from daybrief.defaults import RUN_DATE
from daybrief.functions.events import SESSION_START
from daybrief.operators.comparison import TOP_LABELS, top_chart_bars
from daybrief.operators.metrics import (
    SOURCE_MEDIUM_COLUMNS,
    event_metric_counts,
    filter_days,
    filter_event_name,
    flatten_events,
    aggregate_metrics,
    metrics_long,
    order_metrics,
    tag_periods,
)
from daybrief.sources.inputs import InputTables


def period_events(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    periods: Periods = REPORT_PERIODS
) -> DataFrame:
    """Return the flattened events of both periods, with one row per event and matching period."""
    events = flatten_events(InputTables(spark, data_dir).read("web_events"))
    return tag_periods(events, run_date, periods).select(
        "site_id",
        "period",
        "event_date",
        "event_ts",
        "user_pseudo_id",
        "event_name",
        "country",
        "source",
        "medium",
        "page_title",
    )


def period_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    periods: Periods = REPORT_PERIODS
) -> DataFrame:
    """Return views per page, visitors per country and sessions per source in long format.

    `position` orders the rows of each site and period by metric, then by descending value. Distinct
    source/medium pairs that produce the same label remain separate rows.
    """
    metrics = metrics_long(
        InputTables(spark, data_dir).read("web_events"), run_date, periods
    )
    ordered_metrics = order_metrics(metrics, ["site_id", "period"])
    return ordered_metrics.select(
        "site_id", "period", "position", "metric", "label", "value"
    )


def chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    k: int = TOP_LABELS
) -> DataFrame:
    """Return the data for each site's two bar charts: top `k` sources and countries in the recent period."""
    sessions = filter_event_name(
        InputTables(spark, data_dir).read("web_events"), SESSION_START
    )
    counts = event_metric_counts(
        filter_days(sessions, REPORT_PERIODS.recent_days(run_date))
    )
    return top_chart_bars(
        aggregate_metrics(counts, ["site_id", *SOURCE_MEDIUM_COLUMNS]), ["site_id"], k
    )
