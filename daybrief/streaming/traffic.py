"""Structured Streaming jobs over web events."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    date_add,
    datediff,
    greatest,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    struct,
    when,
)

from daybrief.days import REPORT_PERIODS, shift_days
from daybrief.defaults import RUN_DATE
from daybrief.functions.events import PAGE_VIEW, SESSION_START
from daybrief.functions.sketches import visitor_sketch
from daybrief.functions.times import is_late, utc_date, make_utc_timestamp
from daybrief.operators.comparison import (
    COMPARISON_FIELDS,
    COMPARISON_TYPE,
    join_periods,
    sum_by_label,
    nest_comparison,
    top_compared,
)
from daybrief.operators.metrics import (
    SOURCE_MEDIUM_COLUMNS,
    daily_metric_counts,
    filter_event_name,
    flatten_events,
)
from daybrief.operators.skew import prepare_skew_join_lookup
from daybrief.session import run_concurrently
from daybrief.sources.inputs import InputTables
from daybrief.storage.batches import BatchLog, KeyedTable, last_write_wins
from daybrief.storage.files import Location
from daybrief.storage.scratch import cached, output_folder
from daybrief.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_streams
from daybrief.streaming.windows import WINDOW_DAYS, WindowMetrics, explode_windows

VISITOR_ESTIMATES_SCHEMA = "site_id bigint, window_start timestamp, country string, users bigint, sketch binary"
LIVE_COMPARISON_SCHEMA = (
    f"site_id bigint, report_date date, comparison {COMPARISON_TYPE}"
)


def stream_event_shards(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the event stream to `landed_events` exactly once, partitioned by event date, including late events.

    Returns summary statistics of the written events per site and day.
    """
    output_root = output_folder(spark, out_dir)
    events = InputTables(spark, data_dir).stream("web_events", pace.max_files)
    shards_path = (output_root / "landed_events").path
    # Rebalance to avoid small files: otherwise every task writes one for each date it has a few late events for.
    rebalanced = events.hint("rebalance", "event_date")
    writer = (
        rebalanced.writeStream.partitionBy("event_date")
        .format("parquet")
        .option("path", shards_path)
    )
    run_streams(output_root, pace, landed_events=writer)
    landed_events = spark.read.schema(events.schema).parquet(shards_path)
    return landed_events.groupBy("site_id", "event_date").agg(
        count("*").alias("n_events"),
        count_distinct("user_pseudo_id").alias("n_users"),
        F.max("received_at").alias("last_received"),
    )


def stream_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the three traffic metrics in `window_metrics`, over four-day windows that slide daily.

    Events that arrive more than a day after their event time go to `late_events` instead. Exact distinct
    counts require tracking every visitor, so that state is stored in the `window_visits` table rather than
    in executor memory. Each micro-batch writes only the deltas for its own sites, labels and windows.
    """
    windows = _update_windows(
        InputTables(spark, data_dir), output_folder(spark, out_dir), pace
    ).read()
    start = make_utc_timestamp(col("day"))
    end = make_utc_timestamp(date_add("day", WINDOW_DAYS))
    return windows.select(
        "site_id",
        start.alias("window_start"),
        end.alias("window_end"),
        "metric",
        "label",
        "value",
    )


def stream_window_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Update the `stream_metrics` windows, then compare and rank the two that match the run's report periods.

    This is the traffic comparison by UTC event time, excluding late events. If the table is updated
    regularly, the job reads only the new events and two daily partitions of metrics.
    """
    windows = _update_windows(
        InputTables(spark, data_dir), output_folder(spark, out_dir), AVAILABLE_NOW
    )
    recent = windows.read([REPORT_PERIODS.recent_days(run_date).first])
    previous = windows.read([REPORT_PERIODS.span(run_date).first])
    return top_compared(
        join_periods(recent, previous, ["site_id"]), ["site_id"]
    ).select("site_id", *COMPARISON_FIELDS)


def _update_windows(
    inputs: InputTables, output_root: Location, pace: TriggerConfig
) -> WindowMetrics:
    events = inputs.stream("web_events", pace.max_files)
    late_events = BatchLog(output_root / "late_events", events.schema)
    windows = WindowMetrics(
        output_root / "window_metrics", output_root / "window_visits"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(_project_late_and_metric_events(batch)) as projected:
            # Materialize the cache first, or both writers would scan the source files.
            projected.count()
            late_rows = projected.filter("is_late").select("late_event.*")
            daily_counts = daily_metric_counts(
                projected.filter("not is_late"), col("day")
            )
            run_concurrently(
                inputs.spark,
                lambda: late_events.append(late_rows, batch_id),
                lambda: windows.add(daily_counts, batch_id),
            )

    run_streams(
        output_root, pace, window_metrics=events.writeStream.foreachBatch(process_batch)
    )
    return windows


def _project_late_and_metric_events(events: DataFrame) -> DataFrame:
    """Keep late events in full as a `late_event` struct, and reduce on-time events to the flat metric columns."""
    late_flag = _is_late_event()
    event_name = col("event_name")
    filtered = events.filter(late_flag | event_name.isin(PAGE_VIEW, SESSION_START))
    session_columns = ("user_pseudo_id", "country", *SOURCE_MEDIUM_COLUMNS)
    return flatten_events(
        filtered.withColumn("late_event", when(late_flag, struct(*events.columns)))
    ).select(
        late_flag.alias("is_late"),
        "late_event",
        "site_id",
        "event_name",
        utc_date(col("event_ts")).alias("day"),
        when(event_name == PAGE_VIEW, col("page_title")).alias("page_title"),
        *(
            when(event_name == SESSION_START, col(column)).alias(column)
            for column in session_columns
        ),
    )


def stream_approx_visitors(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain approximate visitor counts per country in `visitor_estimates`, over the `stream_metrics` windows.

    Each micro-batch is aggregated into HLL sketches, which are merged with the stored sketches of its windows.
    The table holds all the state, so nothing expires and the result does not depend on event order.
    """
    output_root = output_folder(spark, out_dir)
    events = InputTables(spark, data_dir).stream("web_events", pace.max_files)
    sessions = filter_event_name(
        events.filter(~_is_late_event()), SESSION_START
    ).select(
        "site_id",
        "geo.country",
        "user_pseudo_id",
        utc_date(col("event_ts")).alias("day"),
    )

    def merge_sketches(sketches: DataFrame) -> DataFrame:
        merged = sketches.groupBy("site_id", "window_start", "country").agg(
            hll_union_agg("sketch").alias("sketch")
        )
        return merged.withColumn("users", hll_sketch_estimate("sketch"))

    table = KeyedTable(
        output_root / "visitor_estimates", VISITOR_ESTIMATES_SCHEMA, merge_sketches
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        daily = batch.groupBy("site_id", "day", "country").agg(
            visitor_sketch(col("user_pseudo_id")).alias("sketch")
        )
        table.upsert(
            merge_sketches(
                explode_windows(daily).withColumn(
                    "window_start", make_utc_timestamp(col("day"))
                )
            ),
            batch_id,
        )

    run_streams(
        output_root,
        pace,
        visitor_estimates=sessions.writeStream.foreachBatch(process_batch),
    )
    return table.read().drop("sketch")


def stream_traffic_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain each site's traffic comparison in `live_comparisons`, as of that site's latest event date.

    Each micro-batch updates four-day windows by event_date and re-ranks only the sites in the batch,
    using the two windows that match each site's report periods. Each site is stored as a single row,
    so an upsert also removes entries for earlier report dates and ranks that are no longer filled.
    """
    output_root = output_folder(spark, out_dir)
    events = InputTables(spark, data_dir).stream("web_events", pace.max_files)
    windows = WindowMetrics(
        output_root / "comparison_windows", output_root / "comparison_visits"
    )
    table = KeyedTable(
        output_root / "live_comparisons",
        LIVE_COMPARISON_SCHEMA,
        last_write_wins("site_id"),
    )
    age_days = datediff("report_date", "day")
    start_offsets = {
        "recent": REPORT_PERIODS.recent[0],
        "previous": REPORT_PERIODS.previous[0],
    }

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        latest_dates = (
            batch.groupBy("site_id")
            .agg(F.max("event_date").alias("newest"))
            .join(table.read(), "site_id", "left")
            .select("site_id", greatest("newest", "report_date").alias("report_date"))
        )
        with cached(prepare_skew_join_lookup(latest_dates)) as sites:
            # A site's report date never decreases, so counts older than its report periods need not be stored.
            daily_counts = daily_metric_counts(batch, col("event_date")).join(
                sites, "site_id"
            )
            windows.add(
                daily_counts.filter(age_days <= REPORT_PERIODS.oldest), batch_id
            )
            report_dates = sites.agg(collect_set("report_date")).first()[0]
            stored_windows = windows.of_sites(
                shift_days(
                    report_dates, [-offset for offset in start_offsets.values()]
                ),
                sites,
            )
            values = stored_windows.join(sites, "site_id").filter(
                age_days.isin(*start_offsets.values())
            )
            values = values.withColumns(
                {
                    period: when(age_days == offset, col("value"))
                    for period, offset in start_offsets.items()
                }
            )
            comparisons = nest_comparison(
                top_compared(sum_by_label(values, ["site_id"]), ["site_id"]),
                ["site_id"],
            )
            table.upsert(sites.join(comparisons, "site_id", "left"), batch_id)

    run_streams(
        output_root,
        pace,
        live_comparisons=events.drop(
            "event_ts", "received_at"
        ).writeStream.foreachBatch(process_batch),
    )
    return table.read().select("site_id", "report_date", inline("comparison"))


def _is_late_event() -> Column:
    return is_late(col("event_ts"), col("received_at"))
