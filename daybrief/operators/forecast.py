"""Forecast daily counts per site as an exponentially weighted level times a weekly seasonal factor."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    datediff,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
)

from daybrief.days import DayRange
from daybrief.functions.numbers import zero_fill

# Per-day exponential decay for the level. The seasonality estimate weights all days equally.
DAILY_DECAY = 0.8

# Prior strength: the views a site needs before its observed seasonality outweighs the no-seasonality prior.
WEEKEND_PRIOR_VIEWS = 30
WEEKDAY_PRIOR_VIEWS = 1000


def forecast_counts(daily_counts: DataFrame, horizon: DayRange) -> DataFrame:
    """Return (site_id, event_date, n, forecast) over `horizon` for each site with earlier history.

    `daily_counts` holds (site_id, event_date, n) for days with a count. All rows before `horizon` are used
    for training. Sites are fitted independently on one row per day, so the number of days bounds every window.
    """
    day, n, median, age, lag = map(col, ("event_date", "n", "usual", "age", "lag"))
    site_window = Window.partitionBy("site_id")
    # One-day spikes have little predictive value, so cap counts at what growth and noise can explain.
    capped_count = least(n, ceil(2 * median + 3 * sqrt(median)))
    weekday_totals = (
        daily_counts.filter(day < horizon.first)
        .withColumns(
            {
                "usual": F.median(n).over(site_window),
                "age": datediff(lit(horizon.first), day),
            }
        )
        .groupBy("site_id", _weekday_lag(age).alias("lag"))
        .agg(
            F.max(age).alias("age"),
            F.sum(capped_count).alias("calm"),
            F.sum(_to_fixed_point(capped_count * F.pow(DAILY_DECAY, age))).alias(
                "decayed"
            ),
        )
    )

    # Zero-count days have no row, so derive the number of days per weekday from the site's earliest date.
    weekdays = (
        weekday_totals.groupBy("site_id")
        .agg(F.max(age).alias("oldest"))
        .withColumn("lag", explode(sequence(lit(1), lit(7))))
        .join(weekday_totals, ["site_id", "lag"], "left")
        .withColumn("days", floor((col("oldest") - lag) / 7) + 1)
    )
    weight = (
        F.pow(DAILY_DECAY, lag)
        * (1 - F.pow(DAILY_DECAY**7, "days"))
        / (1 - DAILY_DECAY**7)
    )
    day_type_window = Window.partitionBy(
        "site_id", pmod(horizon.first.weekday() - lag, lit(7)) >= 5
    )
    total_seasonal_weight = F.sum(_to_fixed_point(weight * col("rhythm"))).over(
        site_window
    )
    return (
        weekdays.withColumn("mean", F.sum("calm").over(site_window) / col("oldest"))
        .withColumn(
            "rhythm",
            _shrunk_weekday_ratio(day_type_window, lit(1.0), WEEKEND_PRIOR_VIEWS),
        )
        .withColumn(
            "rhythm",
            _shrunk_weekday_ratio(
                Window.partitionBy("site_id", lag), col("rhythm"), WEEKDAY_PRIOR_VIEWS
            ),
        )
        .withColumn(
            "level",
            F.sum("decayed").over(site_window).cast("double")
            / total_seasonal_weight.cast("double"),
        )
        .withColumn("event_date", horizon.explode())
        .filter(_weekday_lag(datediff(lit(horizon.first), day)) == lag)
        .join(
            daily_counts.filter(horizon.holds(day)), ["site_id", "event_date"], "left"
        )
        .select(
            "site_id",
            day,
            zero_fill(n).alias("n"),
            (col("level") * col("rhythm")).alias("forecast"),
        )
    )


def _weekday_lag(age: Column) -> Column:
    """Map `age` in days before the horizon to the lag (1 to 7) of the most recent day with the same weekday."""
    return pmod(age - 1, lit(7)) + 1


def _shrunk_weekday_ratio(
    window: WindowSpec, prior: Column, prior_views: int
) -> Column:
    """Return the ratio of the window's daily mean to the site's mean, shrunk towards `prior` when views are few."""
    return (zero_fill(F.sum("calm").over(window)) + prior * prior_views) / (
        F.sum("days").over(window) * col("mean") + prior_views
    )


def _to_fixed_point(value: Column) -> Column:
    """Cast to decimal so that sums are deterministic. Sums of doubles depend on row order."""
    return value.cast("decimal(28,12)")
