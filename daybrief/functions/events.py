"""Extract fields from web analytics events."""

from pyspark.sql import Column
from pyspark.sql.functions import array_position, concat, get, lit

# The two event types that are counted, and the metrics in report display order.
PAGE_VIEW = "page_view"
SESSION_START = "session_start"
METRICS = ("pageviews", "countries", "sources")
CHARTED_METRICS = ("sources", "countries")


def get_event_param(params: Column, key: str | None = "page_title") -> Column:
    """Return the string value of the first parameter named `key`, or null if there is none.

    With `key=None`, `params` is a single parameter struct instead of an array.
    """
    values = params["value"]["string_value"]
    if key is None:
        return values
    return get(values, array_position(params["key"], key).cast("int") - 1)


def source_label(source: Column, medium: Column) -> Column:
    """Return 'source / medium', or null if either is null."""
    return concat(source, lit(" / "), medium)
