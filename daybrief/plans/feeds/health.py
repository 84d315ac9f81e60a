"""Health monitoring for the news search service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count_if, max_by, when

from daybrief.functions.numbers import zero_fill
from daybrief.functions.times import utc_date
from daybrief.sources.feeds import GOOD, SERVICE_ERROR, UNREADABLE, parse_responses
from daybrief.sources.inputs import InputTables


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count search outcomes per report and UTC day: successful, empty, truncated by the page size, or failed."""
    outcome = col("outcome")
    is_success = outcome == GOOD
    is_error = outcome == SERVICE_ERROR
    n_entries = zero_fill(array_size("entries"))
    return (
        parse_responses(InputTables(spark, data_dir).read("feed_responses"))
        .groupBy("report_id", utc_date(col("fetched_at")).alias("fetch_date"))
        .agg(
            count_if(is_success).alias("n_good"),
            count_if(is_error).alias("n_errors"),
            count_if(outcome == UNREADABLE).alias("n_unreadable"),
            count_if(is_success & (n_entries == 0)).alias("n_empty"),
            count_if(is_success & (col("total_results") > n_entries)).alias(
                "n_partial"
            ),
            max_by("code", when(is_error, col("response_id"))).alias("last_error"),
        )
    )
