"""Jobs over the model call log: extract verdicts, audit usage and backfill missing answers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    when,
)

from daybrief.days import to_utc
from daybrief.defaults import RUN_TIME
from daybrief.functions.prompts import is_relevant
from daybrief.functions.times import utc_date
from daybrief.operators.digests import (
    REPORT_ARTICLE_KEY,
    get_latest_answers,
    summarize_articles,
)
from daybrief.operators.models import ModelConfig, iter_slices
from daybrief.operators.search import filter_recent
from daybrief.operators.skew import (
    MergeableAggregate,
    prefilter_by_keys,
    with_group_aggregates,
)
from daybrief.plans.news.selection import selected_articles_with_themes
from daybrief.sources.inputs import InputTables
from daybrief.sources.schemas import input_schema
from daybrief.storage.batches import BatchLog
from daybrief.storage.scratch import materialize, output_folder

# Generated reply IDs start here, high enough to avoid collisions with IDs added to the input later.
FIRST_GENERATED_REPLY_ID = 2**62


def relevance_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's latest answer per report and article, with its relevance verdict.

    `relevant_strict` recognises the refusal only without its trailing full stop. Where the two flags
    differ, an exact string match would let the refusal text through into the digest.
    """
    summary = col("summary")
    return get_latest_answers(
        InputTables(spark, data_dir).read("model_replies")
    ).select(
        *REPORT_ARTICLE_KEY,
        "reply_id",
        "replied_at",
        summary,
        is_relevant(summary).alias("relevant"),
        is_relevant(summary, strict=True).alias("relevant_strict"),
        "n_answers",
    )


def model_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model calls per report and UTC day, including failures and repeat calls for already answered articles."""
    calls = (
        InputTables(spark, data_dir)
        .read("model_replies")
        .select(
            *REPORT_ARTICLE_KEY,
            "reply_id",
            utc_date(col("replied_at")).alias("call_date"),
            isnull("reply").alias("failed"),
        )
    )
    first_answer_id = MergeableAggregate(F.min, when(~col("failed"), col("reply_id")))
    daily_counts = (
        with_group_aggregates(
            calls, REPORT_ARTICLE_KEY, ["reply_id"], first_answer=first_answer_id
        )
        .groupBy("report_id", "call_date")
        .agg(
            count("*").alias("n_calls"),
            count_distinct("article_id").alias("n_articles"),
            count_if("failed").alias("n_failed"),
            count_if(col("reply_id") > col("first_answer")).alias("n_repeats"),
        )
    )
    cumulative_window = Window.partitionBy("report_id").orderBy("call_date")
    return daily_counts.withColumn(
        "calls_to_date", F.sum("n_calls").over(cumulative_window)
    )


def model_call_resume(
    spark: SparkSession,
    data_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    model: ModelConfig | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Resume an interrupted summarisation step by processing the selected articles that have no answer yet.

    The `model_replies` log is first synced with the input. New calls are then appended one batch at a
    time, including failed calls with their error. Returns the processed articles with their number of
    previous `attempts` and the new `summary`.
    """
    inputs = InputTables(spark, data_dir)
    reply_log = BatchLog(
        output_folder(spark, out_dir) / "model_replies", input_schema("model_replies")
    )
    reply_log.append_new(inputs.read("model_replies"), ["reply_id"])
    existing_batch_ids = reply_log.batch_ids()
    replies = reply_log.read(existing_batch_ids)

    call_stats = (
        prefilter_by_keys(
            replies, filter_recent(inputs.read("articles"), run_time), ["article_id"]
        )
        .groupBy(*REPORT_ARTICLE_KEY)
        .agg(
            count("*").alias("attempts"),
            count("reply").alias("answers"),
            max_by("error", "reply_id").alias("last_error"),
        )
    )
    articles_with_stats = (
        selected_articles_with_themes(inputs, run_time)
        .join(call_stats, REPORT_ARTICLE_KEY, "left")
        .fillna(0, ["attempts", "answers"])
    )
    unanswered = materialize(articles_with_stats.filter(col("answers") == 0))

    max_reply_id = replies.agg(F.max("reply_id")).first()[0] or 0
    for batch in (
        [unanswered]
        if model is None
        else iter_slices(unanswered, REPORT_ARTICLE_KEY, model)
    ):
        reply_cols = {
            "reply_id": max(max_reply_id + 1, FIRST_GENERATED_REPLY_ID)
            + monotonically_increasing_id(),
            "replied_at": lit(to_utc(run_time)),
            "reply": col("summary"),
        }
        reply_log.append(summarize_articles(batch, model).withColumns(reply_cols))
        max_reply_id = (
            reply_log.read_last().agg(F.max("reply_id")).first()[0] or max_reply_id
        )

    new_replies = reply_log.read(reply_log.batch_ids()[len(existing_batch_ids) :])
    return unanswered.join(new_replies, REPORT_ARTICLE_KEY).select(
        *REPORT_ARTICLE_KEY, "attempts", "last_error", col("reply").alias("summary")
    )
