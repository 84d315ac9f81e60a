"""Reconcile article index search results with the news service's responses."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    when,
)

from daybrief.days import DayRange
from daybrief.defaults import REPORT_HOUR, RUN_DATE
from daybrief.functions.times import utc_date
from daybrief.functions.urls import url_key
from daybrief.operators.search import (
    eligible_hits,
    hits_per_run,
    eligible_run_dates,
    select_articles,
)
from daybrief.operators.skew import prepare_skew_join_lookup, prefilter_by_keys
from daybrief.plans.news.selection import build_watch_index
from daybrief.sources.feeds import (
    accepted_entries,
    latest_valid_responses,
    scan_article_feed,
)
from daybrief.sources.inputs import InputTables
from daybrief.storage.scratch import materialize

_REPORT_DAY_KEYS = ["report_id", "report_date"]


def search_reconciliation(
    spark: SparkSession, data_dir: str, *, run_hour: time = REPORT_HOUR
) -> DataFrame:
    """Compare the URLs in each report's latest valid response per day with that day's index search results.

    `outcome` is 'both', 'search_only', or the reason the search missed the URL: 'not_indexed',
    'ineligible' for the report, 'out_of_range' of the time window, or otherwise 'over_limit'.
    """
    inputs = InputTables(spark, data_dir)
    url_key_col = url_key(col("url")).alias("url_key")
    articles = inputs.read("articles")
    watch_index = build_watch_index(inputs)
    parsed_feed = scan_article_feed(inputs.read("feed_responses")).withColumn(
        "report_date", utc_date(col("fetched_at"))
    )
    feed = materialize(
        parsed_feed.select(
            *_REPORT_DAY_KEYS, "response_id", "fetched_at", "position", "url", "reason"
        )
    )
    latest_responses = materialize(
        latest_valid_responses(feed).join(
            inputs.read("subscriptions"), "report_id", "left_semi"
        )
    )
    days = DayRange(
        *(
            day or RUN_DATE
            for day in latest_responses.agg(
                F.min("report_date"), F.max("report_date")
            ).first()
        )
    )

    feed_results = accepted_entries(feed).join(
        latest_responses, "response_id", "left_semi"
    )
    search_results = select_articles(
        hits_per_run(articles, watch_index, days, run_hour), _REPORT_DAY_KEYS
    ).join(latest_responses, _REPORT_DAY_KEYS)
    combined = feed_results.select(
        *_REPORT_DAY_KEYS, url_key_col, col("position").alias("feed_position")
    ).unionByName(
        search_results.select(
            *_REPORT_DAY_KEYS, url_key_col, col("position").alias("search_position")
        ),
        allowMissingColumns=True,
    )
    position_cols = ["feed_position", "search_position"]
    comparison = combined.groupBy(*_REPORT_DAY_KEYS, "url_key").agg(
        *(F.min(name).alias(name) for name in position_cols)
    )

    candidate_articles = prefilter_by_keys(
        articles.select("*", url_key_col), feed.select(url_key_col), ["url_key"]
    )
    indexed_urls = candidate_articles.select(
        "url_key", lit(True).alias("is_indexed")
    ).distinct()
    eligible_runs = (
        eligible_hits(candidate_articles, watch_index)
        .withColumn("run", explode_outer(eligible_run_dates(run_hour)))
        .groupBy("report_id", "url_key")
        .agg(collect_set("run").alias("runs"))
    )
    outcome = (
        when(isnull("feed_position"), "search_only")
        .when(isnotnull("search_position"), "both")
        .when(isnull("is_indexed"), "not_indexed")
        .when(isnull("runs"), "ineligible")
        .when(array_contains("runs", col("report_date")), "over_limit")
        .otherwise("out_of_range")
    )
    enriched = comparison.join(
        prepare_skew_join_lookup(indexed_urls), "url_key", "left"
    ).join(eligible_runs, ["report_id", "url_key"], "left")
    return enriched.select(
        *_REPORT_DAY_KEYS, "url_key", *position_cols, outcome.alias("outcome")
    )
