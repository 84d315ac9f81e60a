"""Classify and summarize selected articles, and aggregate the summaries into digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from daybrief.functions.markup import (
    NO_NEWS_MESSAGE,
    INCOMPLETE_NEWS_TEMPLATE,
    render_news_item,
)
from daybrief.functions.phrases import contains_any_phrase, normalize_phrases
from daybrief.functions.prompts import (
    NOT_RELEVANT,
    SUMMARY_SENTENCES,
    SUMMARY_MAX_TOKENS,
    build_article_prompt,
    is_relevant,
)
from daybrief.functions.text import article_text, first_sentences, trimmed
from daybrief.operators.answers import AnswerCache
from daybrief.operators.models import ModelConfig, run_inference

REPORT_ARTICLE_KEY = ["report_id", "article_id"]


def with_article_text(
    selected: DataFrame, articles: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Add each selected article's `title`, the `text` used to classify it, and any `extra_cols`."""
    text = article_text(col("description"), col("content"))
    return selected.join(
        articles.select("article_id", "title", text.alias("text"), *extra_cols),
        "article_id",
    )


def with_themes(df: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Add the report's raw `themes` and normalized `theme_phrases`. Both are null without a subscription."""
    themes = subscriptions.select(
        "report_id", "themes", normalize_phrases(col("themes")).alias("theme_phrases")
    )
    return df.join(themes, "report_id", "left")


def classify_relevance_offline(df: DataFrame) -> DataFrame:
    """Add `relevant` and `summary` using rules instead of a model.

    An article is relevant if its title or text mentions a theme, and its first sentences become its
    summary. Other articles get the `NOT_RELEVANT` marker, as they would from a model.
    """
    classified = df.withColumn(
        "relevant", contains_any_phrase(col("theme_phrases"), "title", "text")
    )
    lead_sentences = first_sentences(col("text"), SUMMARY_SENTENCES)
    return classified.withColumn(
        "summary", when(col("relevant"), lead_sentences).otherwise(NOT_RELEVANT)
    )


def summarize_articles(df: DataFrame, model: ModelConfig | None = None) -> DataFrame:
    """Add a `summary` from each row's themes, title and text, or an `error` if the model call fails."""
    if model is None:
        return (
            classify_relevance_offline(df)
            .drop("relevant")
            .withColumn("error", lit(None).cast("string"))
        )
    prompt = build_article_prompt(col("themes"), col("title"), col("text"))
    return run_inference(df, prompt, model, SUMMARY_MAX_TOKENS).withColumnRenamed(
        "answer", "summary"
    )


def summarize_with_cache(
    df: DataFrame,
    cache: AnswerCache | None,
    keys: Sequence[str] = REPORT_ARTICLE_KEY,
    table: str = "summaries",
) -> DataFrame:
    """Like `summarize_articles`, but call the model only on cache misses. Rows must have a report_date."""
    if cache is None:
        return summarize_articles(df)
    prompt = build_article_prompt(col("themes"), col("title"), col("text"))
    return cache.ask(table, df, keys, prompt, SUMMARY_MAX_TOKENS).withColumnRenamed(
        "answer", "summary"
    )


def filter_relevant(summaries: DataFrame, strict: bool = False) -> DataFrame:
    """Keep rows that have a `summary` other than the `NOT_RELEVANT` marker."""
    return summaries.filter(is_relevant(col("summary"), strict))


def get_latest_answers(replies: DataFrame) -> DataFrame:
    """Return the latest logged answer per report and article as `summary`, ignoring failed calls."""
    return (
        replies.dropna(subset="reply")
        .groupBy(*REPORT_ARTICLE_KEY)
        .agg(
            F.max(struct("reply_id", "replied_at", "reply")).alias("last"),
            count("*").alias("n_answers"),
        )
        .select(
            *REPORT_ARTICLE_KEY,
            "last.reply_id",
            "last.replied_at",
            trimmed(col("last.reply")).alias("summary"),
            "n_answers"
        )
    )


def get_latest_verdicts(replies: DataFrame) -> DataFrame:
    """Return the `relevant` flag and timestamp of the latest answer per report and article.

    Unlike `get_latest_answers`, this avoids shuffling the reply text.
    """
    relevant = is_relevant(trimmed(col("reply")))
    return (
        replies.dropna(subset="reply")
        .groupBy(*REPORT_ARTICLE_KEY)
        .agg(
            max_by(relevant, "reply_id").alias("relevant"),
            max_by("replied_at", "reply_id").alias("replied_at"),
        )
    )


def build_news_digest(
    summaries: DataFrame, digest_keys: DataFrame, admit_gaps: bool = True
) -> DataFrame:
    """Build one HTML `digest` per row of `digest_keys`, whose columns are the grouping keys for `summaries`.

    Items are ordered by `position`. Of the n_articles, n_unanswered have no summary, n_rejected are not
    relevant and n_items are shown. A digest holds at most one page of articles, which bounds the collected array.
    With `admit_gaps`, a digest with unanswered articles gets an incomplete-news notice, never the no-news message.
    """
    is_shown = is_relevant(col("summary"))
    item = render_news_item(col("title"), col("summary"), col("url"))
    items = collect_list(when(is_shown, struct("position", item.alias("html"))))
    # Union in the key rows to preserve empty digests. They have no position and do not affect the counts.
    digests = (
        summaries.select(*digest_keys.columns, "position", "title", "summary", "url")
        .unionByName(digest_keys, allowMissingColumns=True)
        .groupBy(*digest_keys.columns)
        .agg(
            count("position").alias("n_articles"),
            (count("position") - count("summary")).alias("n_unanswered"),
            count_if(~is_shown).alias("n_rejected"),
            count_if(is_shown).alias("n_items"),
            array_join(sort_array(items)["html"], "").alias("digest"),
        )
    )
    if admit_gaps:
        notice = when(
            col("n_unanswered") > 0,
            format_string(INCOMPLETE_NEWS_TEMPLATE, "n_unanswered", "n_articles"),
        )
        digests = digests.withColumn("digest", concat_ws("", "digest", notice))
    return digests.replace("", NO_NEWS_MESSAGE, "digest")
