"""Ingest stored search responses into article tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    desc_nulls_last,
    isnull,
    lit,
    struct,
    when,
)

from daybrief.operators.search import deduplicate_by_url, latest_article_per_url
from daybrief.sources.feeds import (
    FEED_ARTICLE_SCHEMA,
    FEED_QUARANTINE_SCHEMA,
    accepted_entries,
    read_response_files,
    rejected_entries,
    scan_article_feed,
)
from daybrief.sources.inputs import InputTables
from daybrief.storage.batches import BatchLog, KeyedTable, last_write_wins
from daybrief.storage.files import Location
from daybrief.storage.scratch import materialize, output_folder

ARTICLE_STORE_SCHEMA = """
    url_key string, article_id bigint, url string, title string, description string,
    published_at timestamp, action string, merge_id bigint
"""

_VERSION_COLUMNS = ["url", "title", "description", "published_at"]


def feed_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    json_dir: str | None = None,
    out_dir: str | None = None
) -> DataFrame:
    """Append the articles from valid responses to `feed_articles`, with their positions, and return that table.

    Responses are read from the input table, or from `report_id=<id>/<response id>.json` files under
    `json_dir`. Invalid records go to `feed_quarantine`. Writes to both tables are idempotent.
    """
    responses = (
        read_response_files(spark, json_dir)
        if json_dir
        else InputTables(spark, data_dir).read("feed_responses")
    )
    output_root = output_folder(spark, out_dir)
    article_log = BatchLog(output_root / "feed_articles", FEED_ARTICLE_SCHEMA)
    new_responses = responses.join(
        article_log.read().select("response_id").distinct(), "response_id", "left_anti"
    )
    article_log.append(
        accepted_entries(scan_with_quarantine(new_responses, output_root))
    )
    return article_log.read()


def feed_article_merge(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert fetched articles into `article_store`, which holds the current version for each URL key.

    The store is seeded from the article index. The latest fetched version replaces the stored one
    unless it was published earlier, and `action` records what this merge did to each row. Only changed
    rows are written, in one atomic commit, so an interrupted run leaves either the old or the new state.
    """
    inputs = InputTables(spark, data_dir)
    output_root = output_folder(spark, out_dir)
    store = KeyedTable(
        output_root / "article_store", ARTICLE_STORE_SCHEMA, last_write_wins("url_key")
    )
    indexed_articles = latest_article_per_url(
        inputs.read("articles"), ["article_id", *_VERSION_COLUMNS]
    )
    store.seed(
        indexed_articles.withColumns(
            {"action": lit("kept"), "merge_id": lit(None).cast("long")}
        )
    )

    feed = scan_with_quarantine(inputs.read("feed_responses"), output_root)
    newest_first = [
        desc_nulls_last("published_at"),
        desc("response_id"),
        asc("position"),
    ]
    incoming = deduplicate_by_url(accepted_entries(feed), [], newest_first)
    # Wrap in a struct for a null-safe comparison: nulls are equal to each other and sort before any timestamp.
    stored = store.read().select(
        "url_key", "article_id", struct("published_at").alias("stored")
    )
    action = when(isnull("stored"), "inserted").when(
        struct("published_at") >= col("stored"), "updated"
    )
    merge_id = store.next_batch_id()
    changes = (
        incoming.join(stored, "url_key", "left")
        .withColumn("action", action)
        .dropna(subset="action")
    )
    store.upsert(changes.withColumn("merge_id", lit(merge_id).cast("long")), merge_id)

    current_action = when(col("merge_id") == merge_id, col("action")).otherwise("kept")
    return store.read().select(
        "url_key", "article_id", *_VERSION_COLUMNS, current_action.alias("action")
    )


def scan_with_quarantine(responses: DataFrame, output_root: Location) -> DataFrame:
    """Return the parsed feed, idempotently appending invalid responses and rejected entries to `feed_quarantine`."""
    feed = materialize(scan_article_feed(responses))
    quarantine = BatchLog(output_root / "feed_quarantine", FEED_QUARANTINE_SCHEMA)
    quarantine.append_new(rejected_entries(feed), ["response_id", "position"])
    return feed
