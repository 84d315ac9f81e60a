"""Aggregate web events into the three traffic metrics.

    pageviews   page views per title
    countries   distinct session-starting visitors per country
    sources     session starts per source and medium

All three are computed in one scan. Events are first converted to partial counts (metric, label, visitor, n),
where `visitor` is only set for countries. Partial counts from any two sets of events can be merged
without double-counting visitors, so they are also what the incremental jobs store.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    inline,
    isnull,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from daybrief.days import REPORT_PERIODS, DayRange, Periods
from daybrief.functions.events import (
    PAGE_VIEW,
    SESSION_START,
    get_event_param,
    source_label,
)
from daybrief.operators.skew import SLICE_COLUMN, MergeableAggregate, OrderedGroups

DAILY_COUNTS_SCHEMA = (
    "site_id bigint, day date, metric string, label string, visitor string, n bigint"
)

# Add these to the grouping keys to distinguish source and medium pairs that share a label.
SOURCE_MEDIUM_COLUMNS = ("source", "medium")

_DAYS_PER_WEEK = 7


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten the nested columns into country, source, medium and page_title. No-op if already flattened."""
    if "event_params" not in events.columns:
        return events
    return events.withColumns(
        {
            "country": col("geo.country"),
            "source": col("traffic_source.source"),
            "medium": col("traffic_source.medium"),
            "page_title": get_event_param(col("event_params")),
        }
    ).drop("geo", "traffic_source", "event_params")


def filter_event_name(events: DataFrame, *names: str) -> DataFrame:
    """Keep events whose name exactly matches one of `names`."""
    return events.filter(col("event_name").isin(*names))


def filter_days(events: DataFrame, days: DayRange) -> DataFrame:
    """Keep events whose event_date falls within `days`."""
    return events.filter(days.holds(col("event_date")))


def tag_periods(
    events: DataFrame, run_date: date, periods: Periods = REPORT_PERIODS
) -> DataFrame:
    """Return one row per event and matching `period`. An event yields two rows where the periods overlap."""
    membership = periods.membership(col("event_date"), run_date)
    period_names = array(
        *(when(is_member, name) for name, is_member in membership.items())
    )
    return (
        filter_days(events, periods.span(run_date))
        .withColumn("period", explode(period_names))
        .dropna(subset="period")
    )


def event_metric_counts(events: DataFrame) -> DataFrame:
    """Return one partial count per raw event and applicable metric, along with the flattened event columns.

    A session with a null visitor has n = 0 for its country, so the country appears without gaining a visitor.
    """
    metric = col("metric")
    user_id = col("user_pseudo_id")
    is_countries = metric == "countries"
    is_sources = metric == "sources"
    metrics = when(col("event_name") == PAGE_VIEW, lit(["pageviews"])).otherwise(
        lit(["countries", "sources"])
    )
    label = (
        when(is_countries, col("country"))
        .when(is_sources, source_label(col("source"), col("medium")))
        .otherwise(col("page_title"))
    )
    return (
        flatten_events(filter_event_name(events, PAGE_VIEW, SESSION_START))
        .withColumn("metric", explode(metrics))
        .withColumns(
            {
                "label": label,
                "visitor": when(is_countries, user_id),
                "n": when(is_countries & user_id.isNull(), 0).otherwise(1),
                **{
                    column: when(is_sources, col(column))
                    for column in SOURCE_MEDIUM_COLUMNS
                },
            }
        )
    )


def daily_metric_counts(
    events: DataFrame, day: Column, keys: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Sum the partial counts of `events` by `keys`, `day`, metric, label and visitor."""
    counts = event_metric_counts(events).withColumn("day", day)
    return counts.groupBy(*keys, "day", "metric", "label", "visitor").agg(
        F.sum("n").alias("n")
    )


def aggregate_metrics(
    counts: DataFrame,
    keys: Sequence[str],
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate partial counts into a `value` per `keys`, metric and label.

    With `conditions`, return one column per entry instead, aggregated over the matching rows and null
    where a label has none. The first shuffle key includes the visitor and both aggregations use a
    map-side combine, which avoids skew from large sites and high-volume crawlers.
    """
    conditions = conditions or {"value": lit(True)}
    per_visitor = counts.groupBy(*keys, "metric", "label", "visitor").agg(
        *(
            F.sum(when(condition, col("n"))).alias(name)
            for name, condition in conditions.items()
        )
    )

    def contribution(n: Column) -> Column:
        return when(isnull("visitor"), n).when(n.isNotNull(), 1)

    return per_visitor.groupBy(*keys, "metric", "label").agg(
        *(F.sum(contribution(col(name))).alias(name) for name in conditions)
    )


def aggregate_period_metrics(
    events: DataFrame,
    run_date: date,
    periods: Periods = REPORT_PERIODS,
    keys: Sequence[str] = ("site_id",),
) -> DataFrame:
    """Compute each label's `recent` and `previous` value for one run date; null if it is absent from that period."""
    counts = event_metric_counts(filter_days(events, periods.span(run_date)))
    return aggregate_metrics(
        counts, keys, periods.membership(col("event_date"), run_date)
    )


def rolling_period_metrics(
    events: DataFrame,
    run_dates: DayRange,
    periods: Periods = REPORT_PERIODS,
    keys: Sequence[str] = ("site_id",),
    small_tasks: bool = False,
) -> DataFrame:
    """Compute period metrics for every `report_date` in a range in one scan. See `aggregate_rolling_metrics`."""
    if len(run_dates) == 1:
        return aggregate_period_metrics(
            events, run_dates.last, periods, keys
        ).withColumn("report_date", lit(run_dates.last))
    events = filter_days(events, periods.span(run_dates.first, run_dates.last))
    daily_counts = daily_metric_counts(events, col("event_date"), keys)
    return aggregate_rolling_metrics(
        daily_counts, keys, asdict(periods), run_dates, small_tasks
    )


def aggregate_rolling_metrics(
    daily_counts: DataFrame,
    keys: Sequence[str],
    periods: Mapping[str, tuple[int, int]],
    run_dates: DayRange,
    small_tasks: bool = False,
) -> DataFrame:
    """Like `aggregate_metrics`, for each `report_date` in `run_dates`, with `periods` as (oldest, newest) days back.

    Visitors are counted only on their first day within a period, which makes the daily counts additive.
    Counts are aggregated into one row per label and week, with columns for each report date. A task therefore
    holds each label once per week rather than once per date, and dates are exploded into rows only at the end.

    Spark sizes tasks by input size. `small_tasks` sizes them by memory footprint instead, including a sort of
    the result. This suits callers that rank the result immediately, but costs a pass to sample the weekly rows.
    """
    ages = {
        age for oldest, newest in periods.values() for age in range(newest, oldest + 1)
    }
    spans = dict(periods)
    if len(ages) <= max(ages) - min(ages):
        # Keep labels that occur only in the gap between two periods, with null for both.
        spans["_whole"] = (max(ages), min(ages))

    def week_index(age: int) -> Column:
        return floor(
            (datediff("day", lit(run_dates.first)) + age) / _DAYS_PER_WEEK
        ).cast("int")

    def report_date(day_offset: int) -> Column:
        return date_add(lit(run_dates.first), col("week") * _DAYS_PER_WEEK + day_offset)

    def period_sum(day_offset: int, oldest: int, newest: int) -> Column:
        age = col("first_age") + day_offset
        already_counted = age + col("gap") <= oldest
        contribution = (
            when(isnull("visitor"), col("n")).when(already_counted, 0).otherwise(1)
        )
        return F.sum(when(age.between(newest, oldest), contribution))

    visitor_keys = [*keys, "metric", "label", "visitor"]
    shuffle_partitions = int(
        daily_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    if small_tasks:
        # These tasks buffer their rows twice: for the sort by day and for the weekly aggregation.
        daily_counts = daily_counts.repartition(2 * shuffle_partitions, *visitor_keys)
    visitor_window = Window.partitionBy(*visitor_keys).orderBy("day")
    day_offsets = range(_DAYS_PER_WEEK)
    weekly = (
        daily_counts.withColumn("gap", datediff("day", lag("day").over(visitor_window)))
        .withColumn(
            "week", explode(sequence(week_index(min(ages)), week_index(max(ages))))
        )
        .filter(run_dates.holds(report_date(0)))
        .withColumn("first_age", datediff(report_date(0), "day"))
        .groupBy(*keys, "week", "metric", "label")
        .agg(
            *(
                period_sum(day, *span).alias(f"{name}_{day}")
                for name, span in spans.items()
                for day in day_offsets
            )
        )
    )
    # Co-locate labels that are ranked together so that a downstream top-k can prune them before its shuffle.
    ranking_keys = [
        *(key for key in keys if key not in SOURCE_MEDIUM_COLUMNS),
        "week",
        "metric",
    ]
    if small_tasks:
        # Each row is about to be exploded by date. Unlike hashing, range partitioning also splits high-cardinality sites.
        weekly = weekly.repartitionByRange(
            _DAYS_PER_WEEK * shuffle_partitions, *ranking_keys, "label"
        )
    else:
        weekly = weekly.hint("rebalance", *ranking_keys)
    date_structs = (
        struct(
            report_date(day).alias("report_date"),
            *(col(f"{name}_{day}").alias(name) for name in spans),
        )
        for day in day_offsets
    )
    return (
        weekly.select(*keys, "metric", "label", inline(array(*date_structs)))
        .filter(run_dates.holds(col("report_date")) & coalesce(*spans).isNotNull())
        .select(*keys, "report_date", "metric", "label", *periods)
    )


def metrics_long(
    events: DataFrame, run_date: date, periods: Periods = REPORT_PERIODS
) -> DataFrame:
    """Return (site_id, period, metric, label, value) in long format, with a row per source and medium pair."""
    values = aggregate_period_metrics(
        events, run_date, periods, ["site_id", *SOURCE_MEDIUM_COLUMNS]
    )
    unpivoted = values.unpivot(
        ["site_id", "metric", "label"], ["recent", "previous"], "period", "value"
    )
    return unpivoted.dropna(subset="value")


def filter_metrics(metrics: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep rows whose metric is in `names`."""
    return metrics.filter(col("metric").isin(*names))


def order_metrics(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a row number `position` per group, ordered by metric, value descending, then label with nulls last."""
    groups = OrderedGroups(
        keys, [asc("metric"), desc("value"), asc_nulls_last("label")]
    )
    numbered = groups.with_running(
        groups.slice(metrics), "position", MergeableAggregate(F.sum, lit(1))
    )
    return numbered.withColumn("position", col("position").cast("int")).drop(
        SLICE_COLUMN
    )


def daily_event_counts(
    events: DataFrame, event_name: str, keys: Sequence[str] = ("site_id",)
) -> DataFrame:
    """Count `event_name` events as `n` per `keys` and event_date. Days without events have no row."""
    return (
        filter_event_name(events, event_name)
        .groupBy(*keys, "event_date")
        .agg(count("*").alias("n"))
    )
