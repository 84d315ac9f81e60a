"""Sketch-based approximate metrics for sites where exact distinct counts are too expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    sequence,
)

from daybrief.days import DayRange
from daybrief.defaults import HISTORY_RANGE, RUN_DATE
from daybrief.functions.events import PAGE_VIEW, SESSION_START
from daybrief.functions.sketches import estimate_distinct_visitors, visitor_sketch
from daybrief.operators.metrics import (
    filter_days,
    filter_event_name,
    flatten_events,
    tag_periods,
)
from daybrief.sources.inputs import InputTables
from daybrief.storage.daily import overwrite_days
from daybrief.storage.scratch import output_folder

VISITOR_SPANS = (4, 7, 14)

# With this many counters per site, a title's views are overestimated by less than 0.2% of the site's total.
TRACKED_TITLES = 1000
DOMINANT_SHARE = 0.015


def approx_users_by_country(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate distinct visitors per site, period and country, with all-site totals under a null site_id."""
    sessions = filter_event_name(
        flatten_events(InputTables(spark, data_dir).read("web_events")), SESSION_START
    )
    site_keys = ["site_id", "period", "country"]
    overall_keys = ["period", "country"]
    sketch = visitor_sketch(col("user_pseudo_id"))
    sketches = (
        tag_periods(sessions, run_date).groupBy(*site_keys).agg(sketch.alias("sketch"))
    )
    return sketches.groupingSets([site_keys, overall_keys], *site_keys).agg(
        estimate_distinct_visitors(col("sketch")).alias("users")
    )


def approx_rolling_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = HISTORY_RANGE,
    out_dir: str | None = None
) -> DataFrame:
    """Return sessions and estimated visitors per site for 4-, 7- and 14-day windows ending on each of `days`.

    One sketch per site and day is written to `visitor_summaries`, and all windows are computed from that table.
    """
    summary_days = days.with_lead_in(max(VISITOR_SPANS) - 1)
    events = filter_days(InputTables(spark, data_dir).read("web_events"), summary_days)
    sessions = filter_event_name(events, SESSION_START)
    summaries = sessions.groupBy("site_id", "event_date").agg(
        count("*").alias("sessions"),
        visitor_sketch(col("user_pseudo_id")).alias("sketch"),
    )
    stored_summaries = overwrite_days(
        summaries,
        output_folder(spark, out_dir) / "visitor_summaries",
        "event_date",
        summary_days,
    )
    return estimate_visitors_over_spans(stored_summaries, days, VISITOR_SPANS)


def estimate_visitors_over_spans(
    summaries: DataFrame, end_dates: DayRange, spans: Sequence[int]
) -> DataFrame:
    """Merge stored daily summaries into rolling windows of the given lengths, without rescanning events."""
    return (
        summaries.repartition("site_id")
        .withColumn("span_days", explode(lit(list(spans))))
        .withColumn(
            "end_date",
            explode(
                sequence("event_date", date_add("event_date", col("span_days") - 1))
            ),
        )
        .filter(end_dates.holds(col("end_date")))
        .groupBy("site_id", "end_date", "span_days")
        .agg(
            F.sum("sessions").alias("sessions"),
            estimate_distinct_visitors(col("sketch")).alias("users"),
        )
    )


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages with more than about 1.5% of their site's views, using fixed memory per site."""
    views = filter_event_name(
        flatten_events(InputTables(spark, data_dir).read("web_events")), PAGE_VIEW
    )
    max_candidates = int(2 / DOMINANT_SHARE)
    top_titles = call_function(
        "approx_top_k", "page_title", lit(max_candidates), lit(TRACKED_TITLES)
    )
    return (
        views.groupBy("site_id")
        .agg(top_titles.alias("leaders"), count("*").alias("total_views"))
        .select(
            "site_id", inline("leaders").alias("page_title", "views"), "total_views"
        )
        .filter(col("views") > col("total_views") * DOMINANT_SHARE)
    )
