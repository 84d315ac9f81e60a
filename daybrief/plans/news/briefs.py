"""Build prompts, summaries and news digests from selected articles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from daybrief.days import to_utc
from daybrief.defaults import RUN_TIME
from daybrief.functions.prompts import (
    SUMMARY_MAX_TOKENS,
    format_article,
    build_article_prompt,
    is_relevant,
)
from daybrief.operators.answers import get_answer_cache
from daybrief.operators.digests import (
    REPORT_ARTICLE_KEY,
    classify_relevance_offline,
    get_latest_answers,
    build_news_digest,
    summarize_with_cache,
)
from daybrief.operators.models import ModelConfig
from daybrief.operators.search import filter_recent
from daybrief.operators.skew import prefilter_by_keys
from daybrief.plans.news.selection import (
    selected_articles_with_themes,
    selected_articles,
)
from daybrief.sources.inputs import InputTables
from daybrief.storage.daily import DailyTable
from daybrief.storage.files import Location
from daybrief.storage.scratch import output_folder

OFFLINE_SUMMARIES_SCHEMA = """
    report_id bigint, article_id bigint, position int, url string, title string, summary string, report_date date
"""


def article_prompts(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a prompt for each selected article, for use in batch inference."""
    title, text = col("title"), col("text")
    return selected_articles_with_themes(InputTables(spark, data_dir), run_time).select(
        *REPORT_ARTICLE_KEY,
        format_article(title, text).alias("article_part"),
        build_article_prompt(col("themes"), title, text).alias("prompt"),
        lit(SUMMARY_MAX_TOKENS).alias("max_tokens"),
    )


def article_summaries(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Classify each selected article against its report's themes and truncate it to two sentences, without a model."""
    return classify_relevance_offline(
        selected_articles_with_themes(InputTables(spark, data_dir), run_time)
    ).select(*REPORT_ARTICLE_KEY, "relevant", "summary")


def model_article_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelConfig,
    run_time: datetime = RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Classify and summarise each selected article with a language model.

    Responses and errors are cached in `summaries`, so a rerun retries only the failed calls.
    """
    articles = selected_articles_with_themes(
        InputTables(spark, data_dir), run_time
    ).select(*REPORT_ARTICLE_KEY, "position", "themes", "title", "text")
    summaries = get_or_create_summaries(
        articles, run_time, model, output_folder(spark, out_dir)
    )
    return summaries.select(
        *REPORT_ARTICLE_KEY,
        "position",
        is_relevant(col("summary")).alias("relevant"),
        "summary",
        "error",
    )


def news_brief(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    model: ModelConfig | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Build each report's HTML news digest from the summaries of its relevant selected articles.

    Relevance is classified by `model`, or by the offline rule by default. Results are stored in
    `summaries`. If any calls fail, the digest ends with a notice, and a rerun retries those calls.
    """
    inputs = InputTables(spark, data_dir)
    summaries = get_or_create_summaries(
        selected_articles_with_themes(inputs, run_time),
        run_time,
        model,
        output_folder(spark, out_dir),
    )
    digests = build_news_digest(
        summaries, inputs.read("subscriptions").select("report_id")
    )
    return digests.select("report_id", "n_articles", "n_items", "digest")


def news_brief_replay(
    spark: SparkSession, data_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Rebuild each report's digest from the model reply log, without calling the model."""
    inputs = InputTables(spark, data_dir)
    recent_articles = filter_recent(inputs.read("articles"), run_time)
    answers = get_latest_answers(
        prefilter_by_keys(inputs.read("model_replies"), recent_articles, ["article_id"])
    )
    summaries = selected_articles(inputs, run_time).join(
        answers, REPORT_ARTICLE_KEY, "left"
    )
    return build_news_digest(
        summaries, inputs.read("subscriptions").select("report_id"), admit_gaps=False
    )


def get_or_create_summaries(
    articles: DataFrame,
    run_time: datetime,
    model: ModelConfig | None,
    output_root: Location,
) -> DataFrame:
    """Return a run's selected articles with their persisted `summary`, calling the model only on cache misses."""
    report_date = to_utc(run_time).date()
    summaries = summarize_with_cache(
        articles.withColumn("report_date", lit(report_date)),
        get_answer_cache(model, output_root, [report_date]),
    )
    if model is not None:
        return summaries
    table = DailyTable(
        output_root / "summaries" / "offline", OFFLINE_SUMMARIES_SCHEMA, "report_date"
    )
    table.write(summaries, [report_date], rebalance=False)
    return table.read([report_date])
