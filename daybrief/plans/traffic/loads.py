"""Load events into daily shards and incrementally update the daily metrics table."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from daybrief.days import REPORT_PERIODS, to_utc
from daybrief.defaults import RUN_DATE, RUN_TIME
from daybrief.functions.events import PAGE_VIEW, SESSION_START
from daybrief.functions.numbers import zero_fill
from daybrief.functions.times import to_micros, shard_suffix
from daybrief.operators.metrics import (
    DAILY_COUNTS_SCHEMA,
    daily_metric_counts,
    aggregate_metrics,
)
from daybrief.sources.inputs import InputTables
from daybrief.sources.shards import scan_event_range, write_event_shards
from daybrief.storage.daily import DailyTable
from daybrief.storage.files import Location
from daybrief.storage.loads import DailyLoadTable
from daybrief.storage.scratch import output_folder

DAILY_METRICS_SCHEMA = (
    "site_id bigint, event_date date, metric string, label string, value bigint"
)

_EPOCH = datetime.fromtimestamp(0, timezone.utc)
# Sentinel lower and upper bounds for arrival times, in microseconds.
_EVER, _NEVER = -(2**62), 2**62


def event_shard_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Write events to `event_shards` and return counts per site and shard for the run's date range."""
    shards_dir = output_folder(spark, out_dir) / "event_shards"
    write_event_shards(InputTables(spark, data_dir).read("web_events"), shards_dir)
    event_name = col("event_name")
    counts = (
        scan_event_range(shards_dir, REPORT_PERIODS.span(run_date))
        .groupBy("site_id", col("event_date").alias("shard"))
        .agg(
            count("*").alias("n_events"),
            count_if(event_name == PAGE_VIEW).alias("n_page_views"),
            count_if(event_name == SESSION_START).alias("n_session_starts"),
            count_distinct("user_pseudo_id").alias("n_users"),
            F.sum(zero_fill(array_size("event_params.key"))).alias("n_params"),
        )
    )
    return counts.withColumn("shard", shard_suffix(col("shard")))


def daily_metrics_merge(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge three incremental loads into `daily_metrics` and return the three metrics per site and day.

    Each load is an arrival-time interval: before the previous day's run, between that run and this
    one, and from this run onward. Cutoffs from earlier runs are retained, so intervals never overlap,
    and an interval is reprocessed only if it has been split or has new events.
    A service that receives loads one at a time should call `merge_load` for each instead.
    """
    events = InputTables(spark, data_dir).read("web_events")
    output_dir = output_folder(spark, out_dir)
    cutoffs_dir = output_dir / "daily_tallies" / "_cuts"
    markers_dir = output_dir / "daily_tallies" / "_merged"
    # Record the cutoffs first, so that a run after a failure knows every interval that may have stored counts.
    for cutoff in (to_utc(run_time) - timedelta(days=1), to_utc(run_time)):
        (cutoffs_dir / str(to_micros(cutoff - _EPOCH))).touch()
    interval_starts = [_EVER, *sorted(map(int, cutoffs_dir.names()))]

    received_at = col("received_at")
    existing_markers = set(markers_dir.names())
    event_counts = dict(
        events.groupBy(_find_interval_start(unix_micros(received_at), interval_starts))
        .count()
        .collect()
    )
    for start, end in pairwise([*interval_starts, _NEVER]):
        marker = f"{start}_{end}_{event_counts.get(start, 0)}"
        if marker not in existing_markers:
            load_events = (
                events.filter(received_at >= timestamp_micros(lit(start)))
                if start > _EVER
                else events
            )
            merge_load(
                (
                    load_events.filter(received_at < timestamp_micros(lit(end)))
                    if end < _NEVER
                    else load_events
                ),
                start,
                output_dir,
            )
            (markers_dir / marker).touch()
    return daily_metrics_table(output_dir).read()


def merge_load(events: DataFrame, load_id: int, output_dir: Location) -> None:
    """Merge one load of events into the daily metrics, rewriting only the affected days.

    Late events update the day they occurred on. Reusing a `load_id` fully replaces the earlier load.
    """
    counts_table = DailyLoadTable(output_dir / "daily_tallies", DAILY_COUNTS_SCHEMA)
    affected_days = counts_table.replace(
        daily_metric_counts(events, col("event_date")), load_id
    )
    metrics = aggregate_metrics(counts_table.read(affected_days), ["site_id", "day"])
    daily_metrics_table(output_dir).write(
        metrics.withColumnRenamed("day", "event_date")
    )


def daily_metrics_table(output_dir: Location) -> DailyTable:
    """Return the table maintained by `merge_load`."""
    return DailyTable(output_dir / "daily_metrics", DAILY_METRICS_SCHEMA, "event_date")


def _find_interval_start(ts_micros: Column, starts: Sequence[int]) -> Column:
    """Binary-search the ascending `starts` for the last value at or before `ts_micros`."""
    if len(starts) == 1:
        return lit(starts[0]).cast("long")
    mid = len(starts) // 2
    left = _find_interval_start(ts_micros, starts[:mid])
    right = _find_interval_start(ts_micros, starts[mid:])
    return when(ts_micros < starts[mid], left).otherwise(right)
