"""Sessionization of web events into visits."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
)

from daybrief.functions.events import PAGE_VIEW, SESSION_START, source_label
from daybrief.functions.times import delay_micros, to_micros
from daybrief.operators.metrics import flatten_events
from daybrief.operators.skew import MergeableAggregate
from daybrief.sources.inputs import InputTables

_VISITOR_KEYS = ["site_id", "user_pseudo_id"]
_FIRST_VALUE_COLUMNS = ("landing_title", "exit_title", "source_label")


def site_visits(
    spark: SparkSession, data_dir: str, *, gap_minutes: int = 30
) -> DataFrame:
    """Return one row per visit by an identified visitor, with its times, counts, landing and exit pages, and source.

    A visit ends after more than `gap_minutes` of inactivity. Events are pre-aggregated into time buckets of that
    length, which cannot contain a visit boundary. This limits skew: even a crawler has at most one row per bucket.
    """
    gap_micros = to_micros(timedelta(minutes=gap_minutes))
    event_micros = unix_micros("event_ts")
    is_view = col("event_name") == PAGE_VIEW
    is_start = col("event_name") == SESSION_START
    aggregates = {
        "started_at": MergeableAggregate(F.min, col("event_ts")),
        "ended_at": MergeableAggregate(F.max, col("event_ts")),
        "n_events": MergeableAggregate(F.sum, lit(1)),
        "n_page_views": MergeableAggregate(F.sum, is_view.cast("int")),
        "n_session_starts": MergeableAggregate(F.sum, is_start.cast("int")),
        "landing_title": _first_value_aggregate(
            col("page_title"), is_view, event_micros
        ),
        "exit_title": _first_value_aggregate(col("page_title"), is_view, -event_micros),
        "source_label": _first_value_aggregate(
            source_label(col("source"), col("medium")), is_start, event_micros
        ),
    }
    events = flatten_events(InputTables(spark, data_dir).read("web_events")).dropna(
        subset="user_pseudo_id"
    )
    buckets = events.groupBy(
        *_VISITOR_KEYS,
        (event_micros - pmod(event_micros, lit(gap_micros))).alias("slot")
    ).agg(
        *(
            aggregate.function(aggregate.value).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    visitor_window = Window.partitionBy(*_VISITOR_KEYS).orderBy("slot")
    return (
        buckets.withColumn(
            "pause",
            delay_micros(lag("ended_at").over(visitor_window), col("started_at")),
        )
        .withColumn("visit", count_if(col("pause") > gap_micros).over(visitor_window))
        .groupBy(*_VISITOR_KEYS, "visit")
        .agg(
            *(
                aggregate.function(col(name)).alias(name)
                for name, aggregate in aggregates.items()
            )
        )
        .withColumns({name: col(name)["value"] for name in _FIRST_VALUE_COLUMNS})
        .drop("visit")
    )


def _first_value_aggregate(
    value: Column, condition: Column, sort_key: Column
) -> MergeableAggregate:
    """Select `value` from the first event by `sort_key` matching `condition`. Ties use the smallest value, nulls last."""
    return MergeableAggregate(
        F.min, when(condition, struct(sort_key, value.isNull(), value.alias("value")))
    )
