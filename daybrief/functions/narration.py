"""Format a site's traffic comparison as text.

A comparison is a small array of (metric, rank, label, value_now, value_prev, change) structs in report order.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    coalesce,
    concat_ws,
    format_string,
    lit,
    struct,
    transform,
    when,
)

from daybrief.functions.events import METRICS

# Heading and row templates for comparison tables, and the placeholder for null labels.
TABLE_HEADING_TEMPLATE = (
    "Top %s (current vs. previous 3 days):\nlabel value_now value_prev change"
)
TABLE_ROW_TEMPLATE = "%s %d %d %.1f"
MISSING_LABEL = "(not set)"
HIGHLIGHT_TEMPLATE = "In %s, %s %s, a change of %.1f%%."


def display_label(row: Column) -> Column:
    """Return the row's label, or `MISSING_LABEL` if it is null."""
    return coalesce(row["label"], lit(MISSING_LABEL))


def format_comparison_tables(comparison: Column) -> Column:
    """Format one text table per metric, separated by blank lines. Empty tables keep their heading."""

    def format_row(row: Column) -> Column:
        return format_string(
            TABLE_ROW_TEMPLATE,
            display_label(row),
            row["value_now"],
            row["value_prev"],
            row["change"],
        )

    def format_table(metric: Column) -> Column:
        lines = transform(_filter_by_metric(comparison, metric), format_row)
        return concat_ws("\n", format_string(TABLE_HEADING_TEMPLATE, metric), lines)

    return array_join(transform(lit(list(METRICS)), format_table), "\n\n")


def extract_highlights(comparison: Column) -> Column:
    """Return (metric, label, change) for each non-empty metric's largest absolute change. Ties go to the lower rank."""

    def to_sortable_struct(row: Column) -> Column:
        fields = (
            row[name].alias(name) for name in ("rank", "metric", "label", "change")
        )
        return struct((-F.abs(row["change"])).alias("size"), *fields)

    def get_largest_change(metric: Column) -> Column:
        return array_min(
            transform(_filter_by_metric(comparison, metric), to_sortable_struct)
        )

    highlights = array_compact(transform(lit(list(METRICS)), get_largest_change))
    return transform(highlights, lambda row: row.dropFields("size", "rank"))


def build_offline_narrative(comparison: Column) -> Column:
    """Build one sentence per highlight, for reports that don't use a language model."""

    def format_highlight(row: Column) -> Column:
        change = row["change"]
        direction = (
            when(change > 0, "rose").when(change < 0, "fell").otherwise("stayed level")
        )
        return format_string(
            HIGHLIGHT_TEMPLATE, row["metric"], display_label(row), direction, change
        )

    return array_join(transform(extract_highlights(comparison), format_highlight), " ")


def _filter_by_metric(comparison: Column, metric: Column) -> Column:
    return F.filter(comparison, lambda row: row["metric"] == metric)
