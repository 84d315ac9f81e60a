"""Report scheduling: resolve each report's cadence and due dates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from daybrief.days import DayRange
from daybrief.functions.cadence import DEFAULT_CADENCE, is_due, normalize_cadence


def resolve_cadence(subscriptions: DataFrame, settings: DataFrame) -> DataFrame:
    """Join each report to its `settings`. The default `cadence` replaces missing values, but not invalid ones."""
    joined_df = subscriptions.join(settings, "report_id", "left")
    return joined_df.withColumn(
        "cadence", coalesce(normalize_cadence(col("cadence")), lit(DEFAULT_CADENCE))
    )


def report_calendar(
    subscriptions: DataFrame, settings: DataFrame, days: DayRange
) -> DataFrame:
    """Return one row per report and `report_date` in `days`, with its `cadence` and a `due` flag."""
    calendar_df = resolve_cadence(subscriptions, settings).withColumn(
        "report_date", days.explode()
    )
    return calendar_df.withColumn("due", is_due(col("cadence"), col("report_date")))


def due_reports(
    subscriptions: DataFrame, settings: DataFrame, run_date: date
) -> DataFrame:
    """Return the reports due on `run_date`, with their `cadence` and that date as `report_date`."""
    reports = resolve_cadence(subscriptions, settings).withColumn(
        "report_date", lit(run_date)
    )
    return reports.filter(is_due(col("cadence"), col("report_date")))
