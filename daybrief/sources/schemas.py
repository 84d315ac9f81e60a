"""Declared schemas for the input tables, and schema validation for stored files."""

from collections.abc import Iterator

from pyspark.sql.types import ArrayType, DataType, StructType

INPUT_SCHEMAS = {
    "web_events": """
        site_id bigint, event_date date, event_ts timestamp, received_at timestamp,
        user_pseudo_id string, event_name string, geo struct<country: string>,
        traffic_source struct<source: string, medium: string>,
        event_params array<struct<key: string, value: struct<string_value: string, int_value: bigint>>>
    """,
    "articles": """
        article_id bigint, url string, title string, description string, content string,
        language string, published_at timestamp, indexed_at timestamp
    """,
    "feed_responses": "response_id bigint, report_id bigint, fetched_at timestamp, body string",
    "model_replies": """
        reply_id bigint, report_id bigint, article_id bigint, replied_at timestamp, reply string, error string
    """,
    "subscriptions": "report_id bigint, site_id bigint, subject string, recipients string, themes array<string>",
    "watch_keywords": "report_id bigint, keyword string",
    "watch_domains": "report_id bigint, domain string",
    "raw_messages": "message_id bigint, report_id bigint, received_at timestamp, raw binary",
    "processed_messages": "message_id bigint",
    "allowed_senders": "report_id bigint, address string",
    "cadence_settings": "report_id bigint, cadence string",
}


class SchemaMismatchError(ValueError):
    """Raised when a declared field is missing from a stored table or has a different type."""


def input_schema(table: str) -> StructType:
    """Return the declared schema of an input table."""
    return StructType.fromDDL(INPUT_SCHEMAS[table])


def check_schema(table: str, expected: StructType, actual: StructType) -> None:
    """Raise unless `actual` has every field of `expected` with the same type. Extra fields are allowed.

    Without this check, Spark would read a missing column as nulls and the reports would silently be empty.
    """
    mismatches = list(_iter_schema_mismatches(table, expected, actual))
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))


def _iter_schema_mismatches(
    name: str, expected: DataType, actual: DataType
) -> Iterator[str]:
    if isinstance(expected, StructType) and isinstance(actual, StructType):
        for field in expected:
            if field.name in actual.names:
                yield from _iter_schema_mismatches(
                    f"{name}.{field.name}", field.dataType, actual[field.name].dataType
                )
            else:
                yield f"{name}.{field.name} is missing"
    elif isinstance(expected, ArrayType) and isinstance(actual, ArrayType):
        yield from _iter_schema_mismatches(
            f"{name}[]", expected.elementType, actual.elementType
        )
    elif expected != actual:
        yield f"{name} is {actual.simpleString()}, not {expected.simpleString()}"
