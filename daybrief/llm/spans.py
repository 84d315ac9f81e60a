"""Remove byte ranges from document texts."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from daybrief.llm.documents import (
    DOCUMENT_KEY,
    attach,
    document_key,
    materialize_without_broadcast,
    text_bytes,
    unused_column_name,
)
from daybrief.llm.expressions import bind_once

_REMOVAL_COLUMNS = ("removed", "kept_bytes")


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the byte ranges (doc, version, start, end) from `docs`. Ranges may overlap; `end` is exclusive.

    All rows are kept, with these columns added or updated:

    - `removed`: the merged ranges of removed bytes, as a sorted list of (start, end);
    - `kept_bytes`: exactly the remaining bytes, which may not be valid UTF-8;
    - `text`: the characters with no bytes removed; null stays null;
    - `n_chars`, if the column exists: recomputed for texts that were modified.
    """
    spans_by_doc = spans.groupBy(*DOCUMENT_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    sorted_bounds = spans_by_doc.withColumns(
        {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    )
    # Regardless of nesting, the union of the ranges has a gap exactly where the i-th end precedes the next start.
    starts, ends = col("starts"), col("ends")
    merged_ranges = zip_with(
        F.filter(starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))),
        F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (end < get(starts, i + 1))
        ),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    docs_with_ranges = attach(
        docs,
        materialize_without_broadcast(
            sorted_bounds.select(*DOCUMENT_KEY, merged_ranges.alias("removed"))
        ),
        document_key(),
    )

    removed = col("removed")
    is_unchanged = removed.isNull()
    result = docs_with_ranges.withColumns(
        {
            "kept_bytes": when(is_unchanged, text_bytes()).otherwise(
                _remaining_text(removed, False).cast("binary")
            ),
            "text": when(is_unchanged, col("text")).otherwise(
                _remaining_text(removed, True)
            ),
        }
    )
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        result = result.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length)
        )
    return result.withColumn("removed", coalesce(removed, array()))


def only_texts(remove: Callable[[DataFrame], DataFrame], docs: DataFrame) -> DataFrame:
    """Apply an operator that ends in `remove_spans`, returning the updated texts with only the original columns of `docs`."""
    temp_names = {
        name: unused_column_name(docs) + name
        for name in docs.columns
        if name.lower() in _REMOVAL_COLUMNS
    }
    result = remove(docs.withColumnsRenamed(temp_names)).drop(*_REMOVAL_COLUMNS)
    return result.toDF(*docs.columns)


def _remaining_text(removed: Column, whole_characters: bool) -> Column:
    """Concatenate the segments of the `text` column outside the `removed` ranges."""

    def concat_segments(data: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            if whole_characters:
                start = _snap_to_char_boundary(data, start, 1)
                end = _snap_to_char_boundary(data, end, -1)
            return substring(data, start + 1, end - start).cast("string")

        starts = array_prepend(removed["end"], 0)
        ends = array_append(removed["start"], F.length(data))
        return array_join(zip_with(starts, ends, extract_segment), "")

    return bind_once(text_bytes(), concat_segments)


def _snap_to_char_boundary(data: Column, position: Column, direction: int) -> Column:
    """Return the nearest UTF-8 character boundary, searching from `position` (inclusive) in `direction`."""
    offsets = [position + direction * step for step in range(4)]
    continuation_flags = [
        substring(data, offset + 1, 1).between(lit(b"\x80"), lit(b"\xbf"))
        for offset in offsets
    ]
    return coalesce(
        *(
            when(~is_continuation, offset)
            for offset, is_continuation in zip(offsets, continuation_flags)
        ),
        position
    )
