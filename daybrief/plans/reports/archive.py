"""Archive of historical reports generated by a language model."""

from dataclasses import replace
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, inline, isnull, struct

from daybrief.days import DayRange
from daybrief.defaults import LAST_TWO_WEEKS, REPORT_HOUR
from daybrief.functions.times import utc_date
from daybrief.operators.answers import AnswerCache, get_answer_cache
from daybrief.operators.comparison import nest_comparison, top_compared
from daybrief.operators.digests import (
    REPORT_ARTICLE_KEY,
    get_latest_answers,
    build_news_digest,
    summarize_with_cache,
    with_article_text,
    with_themes,
)
from daybrief.operators.metrics import rolling_period_metrics
from daybrief.operators.models import ModelConfig
from daybrief.operators.schedule import report_calendar
from daybrief.operators.search import filter_run_windows
from daybrief.operators.sections import with_trend_narrative
from daybrief.operators.skew import prepare_skew_join_lookup, prefilter_by_keys
from daybrief.plans.news.selection import historical_pages
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import current_settings
from daybrief.storage.daily import DailyTable
from daybrief.storage.scratch import materialize, output_folder

ARCHIVE_SCHEMA = """
    report_id bigint, report_date date, n_articles bigint, n_logged bigint, n_items bigint,
    news_html string, narrative string
"""

_REPORT_DAY_KEYS = ["report_id", "report_date"]
_SITE_DAY_KEYS = ["site_id", "report_date"]


def model_report_archive(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = LAST_TWO_WEEKS,
    run_hour: time = REPORT_HOUR,
    model: ModelConfig | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Add the reports due on `days` to `report_archive`. Archived reports are immutable.

    Summaries are read from `model_replies` where available. `model` generates the remaining summaries and
    the narratives, unless the archive's cache already has an answer from any model. A report with a failed
    call is skipped until a rerun completes it. Without a model, the offline rules are the fallback and the
    result is written to `report_archive_preview` instead, so rule-based text never enters the archive.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    archive = DailyTable(out / "report_archive", ARCHIVE_SCHEMA, "report_date")
    answer_cache = get_answer_cache(
        model and replace(model, name="archive"), out, days.with_lead_in(1)
    )
    calendar = report_calendar(
        inputs.read("subscriptions"), current_settings(inputs, out_dir), days
    )
    missing_reports = materialize(
        calendar.filter("due").join(archive.read(days), _REPORT_DAY_KEYS, "left_anti")
    )

    digests = _build_digests(inputs, missing_reports, days, run_hour, answer_cache)
    # Digests make up most of the data, so join them last and write without rebalancing to avoid shuffling them.
    completed_reports = (
        missing_reports.join(
            prepare_skew_join_lookup(
                _build_narratives(inputs, missing_reports, days, answer_cache)
            ),
            _SITE_DAY_KEYS,
            "left",
        )
        .join(digests, _REPORT_DAY_KEYS)
        .filter((col("n_unanswered") == 0) & isnull("error"))
        .select(*archive.schema.names)
    )
    target = (
        archive
        if model
        else DailyTable(out / "report_archive_preview", ARCHIVE_SCHEMA, "report_date")
    )
    target.write(
        materialize(archive.read(days)).union(completed_reports), days, rebalance=False
    )
    return target.read(days)


def _build_digests(
    inputs: InputTables,
    reports: DataFrame,
    days: DayRange,
    run_hour: time,
    answer_cache: AnswerCache | None,
) -> DataFrame:
    """Build each report's digest. Many reports share an article, so only its ID is shuffled until the text is needed."""
    articles = filter_run_windows(inputs.read("articles"), days, run_hour)
    # An article can appear in two runs. Caching it under its publication date avoids a duplicate model call.
    occurrences = collect_list(struct("report_date", "position")).alias("places")
    selected = materialize(
        historical_pages(inputs, reports, days, run_hour)
        .groupBy(*REPORT_ARTICLE_KEY)
        .agg(occurrences)
    )
    logged_summaries = get_latest_answers(
        prefilter_by_keys(inputs.read("model_replies"), selected, REPORT_ARTICLE_KEY)
    ).select(*REPORT_ARTICLE_KEY, "summary")
    joined = materialize(selected.join(logged_summaries, REPORT_ARTICLE_KEY, "left"))
    answered = joined.dropna(subset="summary")
    unanswered = joined.filter(isnull("summary")).drop("summary")

    unanswered_with_themes = with_themes(unanswered, inputs.read("subscriptions"))
    model_inputs = with_article_text(
        unanswered_with_themes,
        articles,
        "url",
        utc_date(col("published_at")).alias("report_date"),
    )
    item_columns = ["report_id", inline("places"), "title", "summary", "url"]
    generated_summaries = summarize_with_cache(model_inputs, answer_cache).select(
        *item_columns
    )
    summaries = (
        with_article_text(answered, articles, "url")
        .select(*item_columns)
        .union(generated_summaries)
    )
    digests = build_news_digest(
        summaries, reports.select(*_REPORT_DAY_KEYS)
    ).withColumnRenamed("digest", "news_html")
    logged_counts = (
        answered.select("report_id", inline("places"))
        .groupBy(*_REPORT_DAY_KEYS)
        .agg(count("*").alias("n_logged"))
    )
    return digests.join(logged_counts, _REPORT_DAY_KEYS, "left").fillna(0, "n_logged")


def _build_narratives(
    inputs: InputTables,
    reports: DataFrame,
    days: DayRange,
    answer_cache: AnswerCache | None,
) -> DataFrame:
    metrics = rolling_period_metrics(
        prefilter_by_keys(inputs.read("web_events"), reports, ["site_id"]), days
    )
    ranked = top_compared(
        prefilter_by_keys(metrics, reports, _SITE_DAY_KEYS), _SITE_DAY_KEYS
    ).join(reports, _SITE_DAY_KEYS, "left_semi")
    return with_trend_narrative(
        nest_comparison(ranked, _SITE_DAY_KEYS), answer_cache
    ).drop("comparison")
