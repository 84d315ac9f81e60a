"""Streaming ingestion of stored search responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from daybrief.functions.urls import url_key
from daybrief.sources.feeds import (
    FEED_QUARANTINE_SCHEMA,
    accepted_entries,
    rejected_entries,
    scan_article_feed,
)
from daybrief.sources.inputs import InputTables
from daybrief.storage.batches import BatchLog, KeyedTable
from daybrief.storage.scratch import cached, output_folder
from daybrief.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_streams

TRACKING_SCHEMA = """
    report_id bigint, url_key string, first_fetched timestamp, last_fetched timestamp,
    n_responses bigint, best_position int
"""


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None
) -> DataFrame:
    """Track the first and last fetch time and the best feed position per report and URL in `feed_addresses`.

    Invalid responses and rejected entries are written to `streamed_feed_quarantine` and never fail the stream.
    """
    out = output_folder(spark, out_dir)
    quarantine = BatchLog(out / "streamed_feed_quarantine", FEED_QUARANTINE_SCHEMA)
    tracking_table = KeyedTable(
        out / "feed_addresses", TRACKING_SCHEMA, _merge_url_tracking
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            scan_article_feed(batch_df).select(
                *quarantine.schema.names, "url", "fetched_at"
            )
        ) as feed:
            quarantine.append(rejected_entries(feed), batch_id)
            tracking_table.upsert(
                _aggregate_url_tracking(accepted_entries(feed)), batch_id
            )

    responses = InputTables(spark, data_dir).stream("feed_responses", pace.max_files)
    run_streams(
        out, pace, feed_addresses=responses.writeStream.foreachBatch(process_batch)
    )
    return tracking_table.read()


def _aggregate_url_tracking(entries: DataFrame) -> DataFrame:
    return entries.groupBy("report_id", url_key(col("url")).alias("url_key")).agg(
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        count_distinct("response_id").alias("n_responses"),
        F.min("position").alias("best_position"),
    )


def _merge_url_tracking(rows: DataFrame) -> DataFrame:
    return rows.groupBy("report_id", "url_key").agg(
        F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"),
        F.sum("n_responses").alias("n_responses"),
        F.min("best_position").alias("best_position"),
    )
