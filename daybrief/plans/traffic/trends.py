"""Time series analysis of daily page views: anomaly detection, trend lines and forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    when,
)

from daybrief.days import REPORT_PERIODS, DayRange
from daybrief.defaults import LAST_TWO_WEEKS, LAST_FOUR_WEEKS, RUN_DATE
from daybrief.functions.events import PAGE_VIEW
from daybrief.functions.numbers import co_moment, to_exact_decimal
from daybrief.operators.forecast import forecast_counts
from daybrief.operators.metrics import daily_event_counts, filter_days, flatten_events
from daybrief.sources.inputs import InputTables

ANOMALY_DAYS = LAST_TWO_WEEKS.with_lead_in(1)


def traffic_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = ANOMALY_DAYS,
    baseline_days: int = 14,
    spreads: int = 2
) -> DataFrame:
    """Detect days on which a site's page views spiked or dropped relative to a trailing baseline.

    `baseline` and `spread` are the mean and sample standard deviation of the preceding
    `baseline_days`, including days with no views. A day is an anomaly if it is more than `spreads` standard
    deviations from the baseline. The check uses integer arithmetic, so rounding cannot affect borderline cases.
    """
    events = filter_days(
        InputTables(spark, data_dir).read("web_events"),
        days.with_lead_in(baseline_days),
    )
    # Explode each daily count to its own date and to every later date whose baseline window includes it.
    target_dates = explode(
        sequence("event_date", date_add("event_date", baseline_days))
    )
    is_target_date = col("judged") == col("event_date")
    baseline_views = when(is_target_date, 0).otherwise(col("n"))
    sums = (
        daily_event_counts(events, PAGE_VIEW)
        .withColumn("judged", target_dates)
        .filter(days.holds(col("judged")))
        .groupBy("site_id", "judged")
        .agg(
            F.sum(col("n") - baseline_views).alias("views"),
            F.sum(baseline_views).alias("total"),
            F.sum(to_exact_decimal(baseline_views) * baseline_views).alias("squares"),
        )
    )
    total = col("total")
    scaled_deviation = to_exact_decimal(col("views") * baseline_days - total)
    scaled_variance = co_moment(baseline_days, col("squares"), total, total)
    return sums.filter(
        scaled_deviation * scaled_deviation * (baseline_days - 1)
        > scaled_variance * (baseline_days * spreads**2)
    ).select(
        "site_id",
        col("judged").alias("event_date"),
        "views",
        (total / baseline_days).alias("baseline"),
        sqrt(
            scaled_variance.cast("double") / (baseline_days * (baseline_days - 1))
        ).alias("spread"),
        when(scaled_deviation > 0, "spike").otherwise("drop").alias("kind"),
    )


def page_trend_slopes(
    spark: SparkSession, data_dir: str, *, days: DayRange = LAST_FOUR_WEEKS
) -> DataFrame:
    """Fit a least-squares line to each page's daily views to distinguish steady trends from noise.

    Days are indexed from 0, and days with no views count as 0. `r_squared` is null for a constant series.
    """
    if len(days) < 2:
        raise ValueError("a trend line needs at least two days")
    events = flatten_events(
        filter_days(InputTables(spark, data_dir).read("web_events"), days)
    )
    x = datediff("event_date", lit(days.first))
    y = col("n")
    sums = (
        daily_event_counts(events, PAGE_VIEW, ["site_id", "page_title"])
        .groupBy("site_id", "page_title")
        .agg(
            F.sum(y).alias("views"),
            F.sum(x * y).alias("sum_xy"),
            F.sum(to_exact_decimal(y) * y).alias("sum_yy"),
        )
    )
    n = len(days)
    sum_y = col("views")
    sum_xy = col("sum_xy")
    sum_x = sum(range(n))
    sum_xx = sum(day * day for day in range(n))
    moment_xx = n * sum_xx - sum_x**2
    moment_xy = co_moment(n, sum_xy, lit(sum_x), sum_y).cast("double")
    moment_yy = co_moment(n, col("sum_yy"), sum_y, sum_y).cast("double")
    return sums.select(
        "site_id",
        "page_title",
        "views",
        (moment_xy / moment_xx).alias("slope"),
        (
            (to_exact_decimal(sum_y) * sum_xx - to_exact_decimal(sum_xy) * sum_x).cast(
                "double"
            )
            / moment_xx
        ).alias("intercept"),
        try_divide(moment_xy * moment_xy, moment_yy * moment_xx).alias("r_squared"),
    )


def traffic_forecast(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each site's actual page views in the recent period alongside a forecast from earlier days."""
    horizon = REPORT_PERIODS.recent_days(run_date)
    events = (
        InputTables(spark, data_dir)
        .read("web_events")
        .filter(col("event_date") <= horizon.last)
    )
    return forecast_counts(
        daily_event_counts(events, PAGE_VIEW), horizon
    ).withColumnRenamed("n", "views")
