"""Per-report article selection for a single run or a date range."""

from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, lit

from daybrief.days import DayRange, to_utc
from daybrief.defaults import HISTORY_RANGE, REPORT_HOUR, RUN_TIME
from daybrief.functions.cadence import cadence_days
from daybrief.functions.times import DAY_MICROS, delay_micros
from daybrief.operators.digests import (
    classify_relevance_offline,
    with_article_text,
    with_themes,
)
from daybrief.operators.schedule import due_reports
from daybrief.operators.search import (
    LOOKBACK,
    PAGE_SIZE,
    filter_language,
    filter_recent,
    filter_run_windows,
    hits_per_run,
    page_candidate_hits,
    select_articles,
)
from daybrief.operators.watch import (
    WatchIndex,
    join_allowed_domains,
    count_articles_per_host,
)
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings
from daybrief.storage.daily import DailyTable
from daybrief.storage.scratch import materialize, output_folder

SELECTIONS_SCHEMA = """
    report_id bigint, report_date date, position int, article_id bigint, url_key string,
    first_date date, repeated boolean
"""


def build_watch_index(
    inputs: InputTables, reports: DataFrame | None = None
) -> WatchIndex:
    """Build the watch list index for `reports`, defaulting to all subscriptions."""
    reports = inputs.read("subscriptions") if reports is None else reports
    return WatchIndex(
        inputs.read("watch_keywords"), inputs.read("watch_domains"), reports
    )


def selected_articles(
    inputs: InputTables, run_time: datetime, reports: DataFrame | None = None
) -> DataFrame:
    """Return each report's page of articles for a single run, including title and text."""
    recent_articles = filter_recent(inputs.read("articles"), run_time)
    return with_article_text(
        select_articles(
            page_candidate_hits(recent_articles, build_watch_index(inputs, reports))
        ),
        recent_articles,
    )


def selected_articles_with_themes(
    inputs: InputTables, run_time: datetime, reports: DataFrame | None = None
) -> DataFrame:
    """Return `selected_articles` joined with each report's themes."""
    return with_themes(
        selected_articles(inputs, run_time, reports), inputs.read("subscriptions")
    )


def historical_pages(
    inputs: InputTables, reports: DataFrame, days: DayRange, run_hour: time
) -> DataFrame:
    """Return the page of articles, without text, per (report_id, report_date) in `reports`, all dated within `days`."""
    report_day_keys = ["report_id", "report_date"]
    hits = hits_per_run(
        inputs.read("articles"),
        build_watch_index(inputs, reports),
        days,
        run_hour,
        reports,
    )
    return select_articles(hits, report_day_keys).join(
        reports, report_day_keys, "left_semi"
    )


def historical_articles_with_themes(
    inputs: InputTables, reports: DataFrame, days: DayRange, run_hour: time
) -> DataFrame:
    """Return `selected_articles_with_themes` per (report_id, report_date) in `reports`, all dated within `days`."""
    pages_with_themes = with_themes(
        historical_pages(inputs, reports, days, run_hour), inputs.read("subscriptions")
    )
    return with_article_text(
        pages_with_themes, filter_run_windows(inputs.read("articles"), days, run_hour)
    )


def article_search(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Select each report's English articles from the last 24 hours that match a keyword and a domain.

    Takes the latest 40, then deduplicates by URL, keeping the first. Dropped duplicates are not replaced.
    """
    selected = selected_articles(InputTables(spark, data_dir), run_time)
    return selected.select(
        "report_id", "position", "article_id", "url", "title", "published_at"
    )


def article_search_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = HISTORY_RANGE,
    run_hour: time = REPORT_HOUR,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill the article search over a date range, flagging URLs already selected on an earlier day.

    Writes to `article_selections`, partitioned by report_date; a rerun overwrites only its own partitions.
    Existing partitions before the range also count as earlier days.
    """
    inputs = InputTables(spark, data_dir)
    hits = hits_per_run(
        inputs.read("articles"), build_watch_index(inputs), days, run_hour
    )
    table = DailyTable(
        output_folder(spark, out_dir) / "article_selections",
        SELECTIONS_SCHEMA,
        "report_date",
    )
    prior_selections = table.read(
        day for day in table.days() if day < days.first
    ).select("report_id", "url_key", "report_date")
    # A URL has at most one row per report and day, so the number of days bounds each window partition.
    first_date = F.min("report_date").over(Window.partitionBy("report_id", "url_key"))
    selections = (
        select_articles(hits, ["report_id", "report_date"])
        .unionByName(prior_selections, allowMissingColumns=True)
        .withColumn("first_date", first_date)
        .withColumn("repeated", col("first_date") < col("report_date"))
    )
    table.write(selections.filter(days.holds(col("report_date"))), days)
    return table.read(days)


def cadence_catch_up_news(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Search articles for each due report with its cadence as the lookback, so weekly reports cover the full week."""
    inputs = InputTables(spark, data_dir)
    run_time = to_utc(run_time)
    reports = due_reports(
        inputs.read("subscriptions"), current_settings(inputs, out_dir), run_time.date()
    ).select("report_id", cadence_days(col("cadence")).alias("lookback_days"))
    max_lookback_days = reports.agg(F.max("lookback_days")).first()[0] or 1
    articles = filter_recent(
        inputs.read("articles"), run_time, timedelta(days=max_lookback_days)
    )
    age_micros = delay_micros(col("published_at"), lit(run_time))
    # Pages are sorted newest first, so the page for a shorter lookback is a prefix of the page for the longest.
    pages = select_articles(
        page_candidate_hits(articles, build_watch_index(inputs, reports))
    ).join(reports, "report_id")
    return pages.filter(age_micros <= col("lookback_days") * DAY_MICROS).select(
        "report_id",
        "position",
        "lookback_days",
        "article_id",
        "published_at",
        (col("published_at") < run_time - LOOKBACK).alias("beyond_one_day"),
    )


def news_selection_counts(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Count each report's articles remaining after each selection stage, to help diagnose short digests."""
    inputs = InputTables(spark, data_dir)
    subscriptions = inputs.read("subscriptions")
    index = build_watch_index(inputs)
    recent_articles = filter_language(filter_recent(inputs.read("articles"), run_time))

    # Pre-aggregate by host to avoid joining every article to every report that lists its domain.
    allowed_hosts = (
        join_allowed_domains(count_articles_per_host(recent_articles), index.domains)
        .drop("domain")
        .distinct()
    )
    eligible = materialize(
        index.hits(recent_articles)
        .select("report_id", "article_id", "url", "published_at")
        .distinct()
    )
    classified = classify_relevance_offline(
        with_article_text(
            with_themes(select_articles(eligible), subscriptions), recent_articles
        )
    )

    counts = subscriptions.select("report_id")
    for stage_counts in (
        allowed_hosts.groupBy("report_id").agg(F.sum("n_articles").alias("n_domain")),
        eligible.groupBy("report_id").agg(count("*").alias("n_keyword")),
        classified.groupBy("report_id").agg(
            count("*").alias("n_unique"), count_if("relevant").alias("n_relevant")
        ),
    ):
        counts = counts.join(stage_counts, "report_id", "left")
    return counts.fillna(0).select(
        "report_id",
        recent_articles.agg(count("*")).scalar().alias("n_recent"),
        "n_domain",
        "n_keyword",
        least("n_keyword", lit(PAGE_SIZE)).alias("n_limited"),
        "n_unique",
        "n_relevant",
    )
