"""Parse stored JSON responses from the news search service."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    isnull,
    lit,
    max_by,
    posexplode_outer,
    regexp_replace,
    replace,
    schema_of_variant,
    struct,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from daybrief.functions.text import or_empty

# Keep values as variants so that a value of the wrong JSON type is treated as missing instead of being cast.
RESPONSE_SCHEMA = """struct<
    status: variant, code: variant, totalResults: variant,
    articles: array<struct<
        url: variant, title: variant, description: variant, content: variant,
        language: variant, publishedAt: variant
    >>
>"""

FEED_ARTICLE_SCHEMA = """
    response_id bigint, position int, report_id bigint, url string, title string,
    description string, content string, language string, published_at timestamp
"""
FEED_QUARANTINE_SCHEMA = (
    "response_id bigint, position int, report_id bigint, reason string, rejected string"
)

GOOD = "good"
SERVICE_ERROR = "service_error"
UNREADABLE = "unreadable"

_TEXT_FIELDS = ("url", "title", "description", "content", "language")
_ISO_TIMESTAMP_PATTERN = r"\A(\d{4})-?(\d\d)-?(\d\d)T(\d\d):?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?(Z|[+-]\d\d(?::?\d\d)?)\z"


def read_response_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the `report_id=<id>/<response id>.json` files under `folder` as a table of responses.

    Each file's modification time is used as `fetched_at`.
    """
    files = spark.read.option("pathGlobFilter", "*.json").text(folder, wholetext=True)
    return files.select(
        substring_index(col("_metadata.file_name"), ".", 1)
        .cast("long")
        .alias("response_id"),
        col("report_id").cast("long"),
        col("_metadata.file_modification_time").alias("fetched_at"),
        col("value").alias("body"),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add each response's `outcome`, error `code`, `total_results` and array of `entries`.

    The outcome is `GOOD` if the body is exactly one JSON object with status 'ok', `SERVICE_ERROR` for
    any other object, and `UNREADABLE` otherwise. Only `GOOD` responses have entries.
    """
    parsed_body = col("answer")
    is_ok = _json_string(parsed_body["status"]) == "ok"
    total = parsed_body["totalResults"]
    columns = {
        "outcome": when(parsed_body.isNull(), UNREADABLE)
        .when(is_ok, GOOD)
        .otherwise(SERVICE_ERROR),
        "code": _json_string(parsed_body["code"]),
        "total_results": when(
            schema_of_variant(total).rlike("^(BIGINT|DECIMAL|DOUBLE)"),
            total.cast("double"),
        ),
        "entries": when(is_ok, parsed_body["articles"]),
    }
    return _with_parsed_body(responses).withColumns(columns).drop("answer")


def scan_article_feed(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per entry, with its parsed fields and 1-based `position`.

    A response with no entries yields one row at position 0. Invalid responses and entries without a
    URL have a `reason`, and their JSON in `rejected`. Parsing is the expensive part of every feed
    job, so materialize the result once and split it with `accepted_entries` and `rejected_entries`.
    """
    entry = col("entry")
    position = coalesce(col("index") + 1, lit(0))
    is_invalid_response = col("outcome") != GOOD
    is_invalid_entry = (position > 0) & (or_empty(_json_string(entry["url"])) == "")
    rejection_reason = when(entry.isNull(), "not_an_object").otherwise("no_url")
    entries = parse_responses(responses).select(
        "*", posexplode_outer("entries").alias("index", "entry")
    )
    return entries.select(
        "response_id",
        position.alias("position"),
        "report_id",
        "fetched_at",
        *(_json_string(entry[name]).alias(name) for name in _TEXT_FIELDS),
        _parse_iso_timestamp(_json_string(entry["publishedAt"])).alias("published_at"),
        when(is_invalid_response, col("outcome"))
        .when(is_invalid_entry, rejection_reason)
        .alias("reason"),
        when(is_invalid_response, col("body"))
        .when(is_invalid_entry, to_json(entry))
        .alias("rejected"),
    )


def accepted_entries(feed: DataFrame) -> DataFrame:
    """Return the valid article rows of a parsed feed."""
    return feed.filter(isnull("reason") & (col("position") > 0))


def rejected_entries(feed: DataFrame) -> DataFrame:
    """Return the rows of a parsed feed that should be quarantined."""
    return feed.dropna(subset="reason")


def valid_responses(feed: DataFrame) -> DataFrame:
    """Return one row per valid response in a parsed feed, whether or not it has articles."""
    position = col("position")
    return feed.filter((position == 1) | ((position == 0) & isnull("reason")))


def latest_valid_responses(feed: DataFrame) -> DataFrame:
    """Return the ID of the most recently fetched valid response per report_id and report_date in a parsed feed."""
    latest_response_id = max_by("response_id", struct("fetched_at", "response_id"))
    return (
        valid_responses(feed)
        .groupBy("report_id", "report_date")
        .agg(latest_response_id.alias("response_id"))
    )


def _with_parsed_body(responses: DataFrame) -> DataFrame:
    """Parse the body into an `answer` column with the response schema; null unless it is exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the body is wrapped
    in an array followed by its checksum, which is the second element only if there is no trailing content.
    """
    # JSON allows duplicate keys, but Spark only accepts them via a session config that is read at execution time.
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    checksum = xxhash64("body").cast("string")
    wrapped_body = try_parse_json(
        concat(lit("["), "body", lit(',"'), checksum, lit('"]'))
    )
    is_single_value = try_variant_get("listed", "$[1]", "string") == checksum
    parsed_body = when(
        is_single_value, try_variant_get("listed", "$[0]", RESPONSE_SCHEMA)
    )
    return (
        responses.withColumn("listed", _evaluate_once(wrapped_body))
        .withColumn("answer", _evaluate_once(parsed_body))
        .drop("listed")
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a generator so that the optimizer does not re-evaluate it in each filter."""
    return explode(array(value))


def _json_string(value: Column) -> Column:
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def _parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with Z or a UTC offset; return null for anything else."""
    extended_format = regexp_replace(
        text, _ISO_TIMESTAMP_PATTERN, "$1-$2-$3T$4:$5:$6.$7$8"
    )
    with_seconds = replace(extended_format, lit(":."), lit(":00."))
    return when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp_ltz")
    )
