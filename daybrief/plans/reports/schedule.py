"""Report calendar and the request parameters for each due date."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, collect_list, date_sub, sort_array

from daybrief.days import REPORT_PERIODS, DayRange
from daybrief.defaults import LAST_TWO_WEEKS, REPORT_HOUR
from daybrief.functions.cadence import next_due
from daybrief.functions.text import or_empty
from daybrief.functions.times import format_iso_timestamp, shard_suffix
from daybrief.operators.schedule import report_calendar
from daybrief.operators.search import LOOKBACK
from daybrief.operators.watch import normalize_list_entries
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings


def due_calendar(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = LAST_TWO_WEEKS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the cadence, due flag and next due date for each report and day.

    Weekly reports are due on Mondays and fortnightly reports on every other Monday. A report without a
    cadence setting defaults to daily; one with an unrecognized cadence is never due.
    """
    inputs = InputTables(spark, data_dir)
    calendar = report_calendar(
        inputs.read("subscriptions"), current_settings(inputs, out_dir), days
    )
    next_due_date = next_due(col("cadence"), col("report_date"))
    return calendar.select(
        "report_id", "report_date", "cadence", "due", next_due_date.alias("next_due")
    )


def search_requests(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = LAST_TWO_WEEKS,
    run_hour: time = REPORT_HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the news search parameters and the event shard range to fetch for each due report and day."""
    inputs = InputTables(spark, data_dir)
    report_date = col("report_date")
    reports = (
        inputs.read("subscriptions")
        .join(
            _concat_list_entries(inputs.read("watch_keywords"), "keyword", " OR "),
            "report_id",
            "left",
        )
        .join(
            _concat_list_entries(inputs.read("watch_domains"), "domain", ","),
            "report_id",
            "left",
        )
    )
    calendar = report_calendar(reports, current_settings(inputs, out_dir), days)
    return calendar.filter("due").select(
        "report_id",
        report_date,
        or_empty(col("keyword")).alias("search_query"),
        or_empty(col("domain")).alias("domains"),
        format_iso_timestamp(date_sub(report_date, LOOKBACK.days), run_hour).alias(
            "published_from"
        ),
        shard_suffix(date_sub(report_date, REPORT_PERIODS.oldest)).alias("first_shard"),
        shard_suffix(date_sub(report_date, REPORT_PERIODS.newest)).alias("last_shard"),
    )


def _concat_list_entries(entries: DataFrame, column: str, separator: str) -> DataFrame:
    """Concatenate each report's normalized entries in code point order, collecting only what the output string needs."""
    concatenated = array_join(sort_array(collect_list(column)), separator)
    return (
        normalize_list_entries(entries, column)
        .groupBy("report_id")
        .agg(concatenated.alias(column))
    )
