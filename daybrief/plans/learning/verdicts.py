"""Relevance classification and keyword suggestions based on the language model's past verdicts."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, asc, col, count_if, explode

from daybrief.days import to_utc
from daybrief.defaults import RUN_DATE
from daybrief.functions.numbers import to_exact_decimal
from daybrief.functions.text import extract_letter_tokens
from daybrief.operators.digests import (
    REPORT_ARTICLE_KEY,
    get_latest_verdicts,
    with_themes,
)
from daybrief.operators.relevance import (
    WEIGHTS_SCHEMA,
    score_relevance,
    train_relevance,
    with_theme_place,
)
from daybrief.operators.skew import top_k
from daybrief.operators.watch import normalize_list_entries
from daybrief.sources.inputs import InputTables
from daybrief.storage.batches import BatchLog
from daybrief.storage.scratch import materialize, output_folder

TRAINING_CUTOFF = datetime.combine(RUN_DATE, time.min)


def relevance_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    out_dir: str | None = None,
) -> DataFrame:
    """Train a relevance classifier on verdicts before `cutoff`, and return scores and true labels for the rest.

    The model is persisted in `relevance_models`, keyed by cutoff. Training is skipped if a model
    already exists for that cutoff.
    """
    inputs = InputTables(spark, data_dir)
    cutoff = to_utc(cutoff)
    articles = inputs.read("articles")
    verdicts = with_themes(
        get_latest_verdicts(inputs.read("model_replies")), inputs.read("subscriptions")
    )
    examples = materialize(with_theme_place(verdicts, articles))
    is_training = col("replied_at") < cutoff

    model_log = BatchLog(
        output_folder(spark, out_dir) / "relevance_models" / f"{cutoff:%Y%m%dT%H%M%S}",
        WEIGHTS_SCHEMA,
    )
    if not model_log.batch_ids():
        model_log.append(train_relevance(examples.filter(is_training), articles))
    scored = score_relevance(
        examples.filter(~is_training), articles, model_log.read_last()
    )
    return scored.select(
        *REPORT_ARTICLE_KEY,
        "relevant",
        "score",
        (col("score") >= 0.5).alias("predicted"),
    )


def keyword_suggestions(spark: SparkSession, data_dir: str, *, k: int = 5) -> DataFrame:
    """Return each report's top `k` title words that best predict relevance, excluding its existing keywords.

    `score` is the word's likelihood ratio between relevant and irrelevant titles, with add-one
    smoothing. A word must score above 1 and appear in at least two relevant articles.
    """
    inputs = InputTables(spark, data_dir)
    titles = inputs.read("articles").select("article_id", "title")
    labelled_titles = materialize(
        get_latest_verdicts(inputs.read("model_replies")).join(titles, "article_id")
    )
    relevant_count = count_if("relevant")
    other_count = count_if(~col("relevant"))
    existing_keywords = normalize_list_entries(
        inputs.read("watch_keywords"), "keyword"
    ).withColumnRenamed("keyword", "word")
    candidates = (
        labelled_titles.withColumn(
            "word", explode(array_distinct(extract_letter_tokens(col("title"))))
        )
        .groupBy("report_id", "word")
        .agg(relevant_count.alias("n_relevant"), other_count.alias("n_other"))
        .filter(col("n_relevant") >= 2)
        .join(existing_keywords, ["report_id", "word"], "left_anti")
    )

    # Within a report, this ratio sorts in the same order as the score. Its 25 decimal places avoid false ties.
    smoothed_relevant = col("n_relevant") + 1
    smoothed_other = col("n_other") + 1
    ratio = smoothed_relevant.cast("decimal(24,12)") / smoothed_other.cast(
        "decimal(12,0)"
    )
    totals = labelled_titles.groupBy("report_id").agg(
        relevant_count.alias("all_relevant"), other_count.alias("all_other")
    )
    top_words = top_k(candidates, ["report_id"], [ratio.desc(), asc("word")], k).join(
        totals, "report_id"
    )

    numerator = to_exact_decimal(smoothed_relevant) * (col("all_other") + 2)
    denominator = to_exact_decimal(smoothed_other) * (col("all_relevant") + 2)
    score = numerator.cast("double") / denominator.cast("double")
    return top_words.filter(numerator > denominator).select(
        "report_id", "rank", "word", "n_relevant", "n_other", score.alias("score")
    )
