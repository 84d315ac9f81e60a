"""All-time page view, visitor and session totals for each site."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from daybrief.functions.events import PAGE_VIEW, SESSION_START, source_label
from daybrief.operators.metrics import (
    SOURCE_MEDIUM_COLUMNS,
    filter_event_name,
    flatten_events,
)
from daybrief.operators.skew import MergeableAggregate, with_group_aggregates
from daybrief.sources.inputs import InputTables


def pageviews_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per site and page title, with the first and last date the title was viewed."""
    views = filter_event_name(
        flatten_events(InputTables(spark, data_dir).read("web_events")), PAGE_VIEW
    )
    return views.groupBy("site_id", "page_title").agg(
        count("*").alias("views"),
        F.min("event_date").alias("first_date"),
        F.max("event_date").alias("last_date"),
    )


def users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact distinct visitors per site and country, plus session starts, since the two are easily confused."""
    sessions = filter_event_name(
        flatten_events(InputTables(spark, data_dir).read("web_events")), SESSION_START
    )
    return sessions.groupBy("site_id", "country").agg(
        count_distinct("user_pseudo_id").alias("users"),
        count("*").alias("session_starts"),
        count_if(isnull("user_pseudo_id")).alias("anonymous_starts"),
    )


def sessions_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session starts per site, source and medium, with their share of the site's total."""
    sessions = filter_event_name(
        flatten_events(InputTables(spark, data_dir).read("web_events")), SESSION_START
    )
    counts = sessions.groupBy("site_id", *SOURCE_MEDIUM_COLUMNS).agg(
        count("*").alias("sessions")
    )
    return with_group_aggregates(
        counts,
        ["site_id"],
        SOURCE_MEDIUM_COLUMNS,
        total=MergeableAggregate(F.sum, col("sessions")),
    ).select(
        "site_id",
        *SOURCE_MEDIUM_COLUMNS,
        source_label(col("source"), col("medium")).alias("label"),
        "sessions",
        (col("sessions") / col("total")).alias("share"),
    )
