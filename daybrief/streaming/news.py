"""Streaming jobs that process articles and the model's replies about them."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, coalesce, col, isnotnull, isnull, lit, when

from daybrief.days import shift_days
from daybrief.defaults import REPORT_HOUR
from daybrief.functions.markup import render_news_item
from daybrief.functions.text import trimmed
from daybrief.functions.times import (
    LATENESS_THRESHOLD,
    delay_micros,
    is_late,
    to_micros,
    utc_date,
    make_utc_timestamp,
)
from daybrief.operators.digests import REPORT_ARTICLE_KEY, filter_relevant
from daybrief.operators.search import (
    filter_language,
    deduplicate_by_url,
    aggregate_latest_article,
    latest_article_per_url,
)
from daybrief.operators.skew import prefilter_by_keys
from daybrief.plans.news.selection import build_watch_index
from daybrief.session import setting
from daybrief.sources.inputs import InputTables
from daybrief.storage.batches import BatchLog
from daybrief.storage.loads import DailyLoadTable
from daybrief.storage.scratch import cached, output_folder
from daybrief.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_streams

DAILY_ARTICLES_SCHEMA = """
    day date, url_key string, article_id bigint, url string, published_at timestamp, n_copies bigint
"""
ALERT_SCHEMA = "report_id bigint, url_key string, article_id bigint, url string"
DIGEST_ITEMS_SCHEMA = (
    "reply_id bigint, report_id bigint, article_id bigint, summary string, item string"
)

_PENDING_ARTICLES_SCHEMA = (
    "day date, article_id bigint, title string, url string, indexed_at timestamp"
)
_PENDING_ANSWERS_SCHEMA = """
    day date, article_id bigint, reply_id bigint, report_id bigint, summary string,
    replied_at timestamp, batch_id bigint
"""
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_article_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Deduplicate articles into `daily_articles`, keeping the latest per URL and reporting day with its copy count.

    A reporting day runs from one report hour to the next. Articles with no URL or publish time, or indexed
    more than a day after publication, are quarantined in `set_aside_articles` with the reason.
    Each micro-batch writes only its own URLs, no state needs to expire, and arrival order does not matter.
    """
    out = output_folder(spark, out_dir)
    published_at = col("published_at")
    rejection_reason = (
        when(isnull("url"), "no_url")
        .when(published_at.isNull(), "no_publish_time")
        .when(is_late(published_at, col("indexed_at")), "late")
    )
    articles = (
        InputTables(spark, data_dir)
        .stream("articles", pace.max_files)
        .withColumn("reason", rejection_reason)
    )
    article_columns = ["article_id", "url", "published_at"]
    quarantine = BatchLog(out / "set_aside_articles", articles.schema)
    table = DailyLoadTable(
        out / "daily_articles",
        DAILY_ARTICLES_SCHEMA,
        lambda df: aggregate_latest_article(df, ["day", "url_key"], article_columns),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine.append(batch_df.dropna(subset="reason"), batch_id)
        valid_articles = batch_df.filter(isnull("reason")).withColumn(
            "day", utc_date(published_at, REPORT_HOUR)
        )
        table.add(
            latest_article_per_url(valid_articles, article_columns, ["day"]), batch_id
        )

    run_streams(
        out, pace, daily_articles=articles.writeStream.foreachBatch(process_batch)
    )
    window_start = make_utc_timestamp(col("day"), REPORT_HOUR)
    return table.read().select(
        window_start.alias("window_start"), "url_key", *article_columns, "n_copies"
    )


def stream_news_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Append one alert per report and URL to `news_alerts` as soon as an eligible article arrives.

    One stream matches articles against the watch lists loaded at startup. A second deduplicates the
    matches statefully, without rereading past alerts. A URL must never alert twice for a report, so
    the state never expires and is stored in RocksDB rather than on the executor heap.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    watch_index = build_watch_index(inputs)
    match_log = BatchLog(out / "alert_matches", ALERT_SCHEMA)
    alerts_path = (out / "news_alerts").path

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        arrival_order = [asc("indexed_at"), asc("article_id")]
        # Cache intermediate results, since scratch tables would accumulate with every micro-batch.
        with ExitStack() as stack:
            matches = watch_index.hits(
                filter_language(batch_df),
                keep=lambda df: stack.enter_context(cached(df)),
            )
            match_log.append(
                deduplicate_by_url(matches, ["report_id"], arrival_order), batch_id
            )

    new_matches = match_log.stream().dropDuplicates(["report_id", "url_key"])
    with setting(spark, _STATE_STORE_SETTING, _ROCKSDB_PROVIDER):
        run_streams(
            out,
            pace,
            alert_matches=inputs.stream(
                "articles", pace.max_files
            ).writeStream.foreachBatch(match_batch),
            news_alerts=new_matches.writeStream.format("parquet").option(
                "path", alerts_path
            ),
        )
    return spark.read.schema(ALERT_SCHEMA).parquet(alerts_path)


def stream_digest_items(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Append a rendered item to `digest_items` for each relevant reply made within a day of its article's indexing.

    Either side of the join may arrive first, by any margin. Both sides are buffered in date-partitioned
    tables, and each micro-batch looks up only its own article IDs in the other side's neighbouring days.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    article_buffer = DailyLoadTable(
        out / "waiting_articles", _PENDING_ARTICLES_SCHEMA, lookup_by=["article_id"]
    )
    reply_buffer = DailyLoadTable(
        out / "waiting_answers", _PENDING_ANSWERS_SCHEMA, lookup_by=["article_id"]
    )
    item_log = BatchLog(out / "digest_items", DIGEST_ITEMS_SCHEMA)
    max_lag_days = LATENESS_THRESHOLD.days

    def build_items(replies: DataFrame, articles: DataFrame) -> DataFrame:
        is_within_window = delay_micros(col("indexed_at"), col("replied_at")).between(
            0, to_micros(LATENESS_THRESHOLD)
        )
        item = render_news_item(col("title"), col("summary"), col("url"))
        joined = replies.join(articles, "article_id").filter(is_within_window)
        return joined.select(
            "reply_id", *REPORT_ARTICLE_KEY, "summary", item.alias("item")
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = batch_df.withColumn("batch_id", lit(batch_id).cast("long"))
        new_articles = batch_df.filter(isnull("reply_id")).select(
            *article_buffer.schema.names
        )
        new_replies = batch_df.filter(isnotnull("reply_id")).select(
            *reply_buffer.schema.names
        )
        reply_days = shift_days(
            article_buffer.add(new_articles, batch_id), range(max_lag_days + 1)
        )
        article_days = shift_days(
            reply_buffer.add(new_replies, batch_id), range(-max_lag_days, 1)
        )
        # Each joined row is emitted once, by the micro-batch in which its later side arrives.
        stored_articles = prefilter_by_keys(
            article_buffer.look_up(article_days, new_replies),
            new_replies,
            ["article_id"],
        )
        stored_replies = prefilter_by_keys(
            reply_buffer.look_up(reply_days, new_articles, batch_id),
            new_articles,
            ["article_id"],
        )
        earlier_replies = stored_replies.filter(col("batch_id") < batch_id)
        item_log.append(
            build_items(new_replies, stored_articles).union(
                build_items(earlier_replies, new_articles)
            ),
            batch_id,
        )

    article_stream = inputs.stream("articles", pace.max_files).select(
        "article_id", "title", "url", "indexed_at"
    )
    reply_stream = inputs.stream("model_replies", pace.max_files).select(
        "reply_id",
        *REPORT_ARTICLE_KEY,
        trimmed(col("reply")).alias("summary"),
        "replied_at"
    )
    combined_stream = article_stream.dropna(subset="url").unionByName(
        filter_relevant(reply_stream), allowMissingColumns=True
    )
    dated_stream = combined_stream.withColumn(
        "day", utc_date(coalesce("indexed_at", "replied_at"))
    )
    run_streams(
        out, pace, digest_items=dated_stream.writeStream.foreachBatch(process_batch)
    )
    return item_log.read()
