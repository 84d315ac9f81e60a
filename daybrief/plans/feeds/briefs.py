"""Build news digests directly from stored search responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, col, collect_set

from daybrief.functions.text import article_text
from daybrief.functions.times import utc_date
from daybrief.operators.answers import AnswerCache
from daybrief.operators.digests import (
    build_news_digest,
    summarize_with_cache,
    with_themes,
)
from daybrief.operators.models import ModelConfig
from daybrief.operators.search import deduplicate_by_url
from daybrief.plans.feeds.ingest import scan_with_quarantine
from daybrief.sources.feeds import (
    accepted_entries,
    valid_responses,
    latest_valid_responses,
)
from daybrief.sources.inputs import InputTables
from daybrief.storage.files import Location
from daybrief.storage.scratch import materialize, output_folder


def feed_news_brief(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelConfig | None = None,
    out_dir: str | None = None
) -> DataFrame:
    """Build one HTML digest per valid response, deduplicated by URL and in the service's result order.

    Relevance is decided by `model`, or by the offline rule by default. Error and unparseable responses go to
    `feed_quarantine`, so a failed search is not reported as a day without news. For the same reason, a failed
    model call adds a notice to the digest. Model answers are cached in `feed_summaries`.
    """
    inputs = InputTables(spark, data_dir)
    output_location = output_folder(spark, out_dir)
    feed = scan_with_quarantine(inputs.read("feed_responses"), output_location)
    feed = feed.withColumn("report_date", utc_date(col("fetched_at")))
    answer_cache = (
        None
        if model is None
        else AnswerCache(
            model, output_location, feed.agg(collect_set("report_date")).first()[0]
        )
    )
    summaries = _summarize_entries(inputs, feed, answer_cache)
    digests = build_news_digest(
        summaries, valid_responses(feed).select("response_id", "report_id")
    )
    return digests.select("response_id", "report_id", "n_articles", "n_items", "digest")


def summarize_fetched_news(
    inputs: InputTables,
    responses: DataFrame,
    reports: DataFrame,
    answer_cache: AnswerCache | None,
    output_location: Location,
) -> tuple[DataFrame, DataFrame]:
    """Summarize the latest valid response for each of a single day's `reports`.

    Returns the summaries and the (report_id, report_date, response_id) of the reports with a valid response.
    """
    feed = scan_with_quarantine(responses, output_location).join(
        reports.select("report_id", "report_date"), "report_id"
    )
    latest_responses = materialize(latest_valid_responses(feed))
    return (
        _summarize_entries(
            inputs,
            feed.join(latest_responses, "response_id", "left_semi"),
            answer_cache,
        ),
        latest_responses,
    )


def _summarize_entries(
    inputs: InputTables, feed: DataFrame, answer_cache: AnswerCache | None
) -> DataFrame:
    entries = accepted_entries(feed).withColumn(
        "text", article_text(col("description"), col("content"))
    )
    deduplicated_entries = deduplicate_by_url(
        entries, ["response_id"], [asc("position")]
    )
    entries_with_themes = with_themes(
        deduplicated_entries, inputs.read("subscriptions")
    )
    return summarize_with_cache(
        entries_with_themes, answer_cache, ["response_id", "position"], "feed_summaries"
    )
