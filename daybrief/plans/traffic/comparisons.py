"""Period-over-period comparisons of top pages, countries and traffic sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from daybrief.days import REPORT_PERIODS, DayRange, Periods
from daybrief.defaults import HISTORY_RANGE, RUN_DATE
from daybrief.functions.cadence import cadence_days
from daybrief.functions.numbers import zero_fill
from daybrief.operators.comparison import (
    COMPARISON_FIELDS,
    TOP_LABELS,
    top_compared,
    with_change,
)
from daybrief.operators.metrics import (
    event_metric_counts,
    filter_days,
    aggregate_metrics,
    aggregate_period_metrics,
    rolling_period_metrics,
)
from daybrief.operators.schedule import due_reports
from daybrief.operators.skew import prefilter_by_keys, top_k
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings
from daybrief.storage.daily import overwrite_days
from daybrief.storage.scratch import output_folder


def traffic_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    periods: Periods = REPORT_PERIODS,
    k: int = TOP_LABELS,
) -> DataFrame:
    """Return each site's top pages, countries and sources, with the period-over-period change."""
    metrics = aggregate_period_metrics(
        InputTables(spark, data_dir).read("web_events"), run_date, periods
    )
    return top_compared(metrics, ["site_id"], k).select("site_id", *COMPARISON_FIELDS)


def traffic_comparison_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = HISTORY_RANGE,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the traffic comparison over a date range in a single scan of the events.

    Writes to `traffic_comparisons`, partitioned by report_date; a rerun overwrites only its own partitions.
    """
    keys = ["site_id", "report_date"]
    metrics = rolling_period_metrics(
        InputTables(spark, data_dir).read("web_events"), days, small_tasks=True
    )
    comparisons = top_compared(metrics, keys).select(*keys, *COMPARISON_FIELDS)
    return overwrite_days(
        comparisons,
        output_folder(spark, out_dir) / "traffic_comparisons",
        "report_date",
        days,
    )


def three_day_comparison(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare each label's last three full days with the previous three, flagging labels that are new or gone."""
    metrics = aggregate_period_metrics(
        InputTables(spark, data_dir).read("web_events"),
        run_date,
        Periods.back_to_back(3),
    )
    presence = (
        when(isnull("previous"), "new").when(isnull("recent"), "gone").otherwise("both")
    )
    return with_change(metrics).select(
        "site_id",
        "metric",
        "label",
        "value_now",
        "value_prev",
        "change",
        presence.alias("presence"),
    )


def traffic_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    k: int = TOP_LABELS,
) -> DataFrame:
    """Return each site's largest increases and decreases per metric, which ranking by current value can hide."""
    metrics = with_change(
        aggregate_period_metrics(
            InputTables(spark, data_dir).read("web_events"), run_date
        )
    )
    delta = col("value_now") - col("value_prev")
    direction = when(delta > 0, "up").otherwise("down")
    changed_metrics = metrics.filter(delta != 0).withColumns(
        {"delta": delta, "direction": direction}
    )
    keys = ["site_id", "metric", "direction"]
    ranked = top_k(
        changed_metrics, keys, [F.abs("delta").desc(), asc_nulls_last("label")], k
    )
    return ranked.select(
        *keys, "rank", "label", "value_now", "value_prev", "delta", "change"
    )


def all_sites_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    k: int = TOP_LABELS,
) -> DataFrame:
    """Compare traffic aggregated across all sites, with each label's distinct site count in the recent period."""
    events = filter_days(
        InputTables(spark, data_dir).read("web_events"), REPORT_PERIODS.span(run_date)
    )
    # Duplicate each row with site_id as the visitor, so the same scan also counts distinct sites.
    is_site_count = col("counts_sites")
    event_counts = (
        event_metric_counts(events)
        .withColumn("counts_sites", explode(lit([False, True])))
        .withColumn(
            "visitor",
            when(is_site_count, col("site_id").cast("string")).otherwise(
                col("visitor")
            ),
        )
    )
    metrics = (
        aggregate_metrics(
            event_counts,
            ["counts_sites"],
            REPORT_PERIODS.membership(col("event_date"), run_date),
        )
        .groupBy("metric", "label")
        .agg(
            F.sum(when(~is_site_count, col("recent"))).alias("recent"),
            F.sum(when(~is_site_count, col("previous"))).alias("previous"),
            zero_fill(F.sum(when(is_site_count, col("recent")))).alias("n_sites"),
        )
    )
    return top_compared(metrics, [], k).select(*COMPARISON_FIELDS, "n_sites")


def cadence_traffic_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: date = RUN_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Compare each due report's traffic period over period, using its cadence (day, week or fortnight) as the period.

    Each site is aggregated once per period length that its reports need, and the scan is limited to
    the date range required by the longest period.
    """
    inputs = InputTables(spark, data_dir)
    keys = ["site_id", "period_days"]
    reports = due_reports(
        inputs.read("subscriptions"), current_settings(inputs, out_dir), run_date
    ).select("report_id", "site_id", cadence_days(col("cadence")).alias("period_days"))
    period_lengths = reports.agg(collect_set("period_days")).first()[0] or [1]

    events = filter_days(
        inputs.read("web_events"),
        Periods.back_to_back(max(period_lengths)).span(run_date),
    )
    age_days = datediff(lit(run_date), "event_date")
    period_days = col("period_days")
    event_counts = (
        event_metric_counts(events)
        .withColumn("period_days", explode(lit(period_lengths)))
        .filter(age_days <= 2 * period_days)
    )
    metrics = aggregate_metrics(
        prefilter_by_keys(event_counts, reports, keys),
        keys,
        {"recent": age_days <= period_days, "previous": age_days > period_days},
    )
    return reports.join(top_compared(metrics, keys), keys).select(
        "report_id", "period_days", *COMPARISON_FIELDS
    )
