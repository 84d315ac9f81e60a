"""Partition a corpus into small families of text so that equal windows land in the same family.

Only segments with a repeated anchor are kept. If an anchor always has the same predecessor, its
segments are merged with the preceding ones, so a shared passage is shuffled as one contiguous
stretch. A family is the set of stretches that start with the same anchor.

An anchor with too many segments is a hot key, flagged as `crowded`. Its segments are extracted
individually, duplicates are reduced to two copies, and the remainder is split again with longer
anchors. The longest anchor is the whole window.

Hashes only determine which texts are compared, so collisions add work but never change the result.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from daybrief.llm.documents import (
    document_key,
    alias_columns,
    materialize,
    materialize_without_broadcast,
    text_bytes,
)
from daybrief.llm.expressions import bind_once
from daybrief.llm.repeats.anchors import LOCATION_KEY, build_segments

# Force a new stretch at about one in this many anchors, which keeps families of long duplicates small.
STRETCH_ANCHORS = 1024


class RepeatFamilies(NamedTuple):
    """All candidate text for repeats, grouped into families.

    `stretches` has the columns (family, doc, version, start, data). `copies` has one DataFrame per
    anchor length that produced hot keys. Each lists the strings dropped as duplicates of an earlier
    one, as (doc, version, start, length, original), where `original` is that earlier string's location.
    """

    stretches: DataFrame
    copies: list[DataFrame]


def split_into_families(
    docs: DataFrame, window: int, family_limit: int
) -> RepeatFamilies:
    """Split `docs` into families of at most `family_limit` stretches, using windows of `window` bytes."""
    if window < 3 or family_limit < 2:
        raise ValueError(
            "windows need at least 3 bytes, and families room for at least 2 stretches"
        )
    texts = docs.select(
        *alias_columns(document_key()),
        lit(0).alias("start"),
        text_bytes().alias("data")
    )
    final_stretches, copies = [], []
    for anchor in (window // 3, 3 * window // 4, window):
        stretches = materialize(_extract_stretches(texts, window, anchor, family_limit))
        final_stretches.append(stretches.filter("not crowded").drop("crowded"))
        hot_stretches = stretches.filter("crowded")
        if hot_stretches.isEmpty():
            break
        texts, duplicates = _deduplicate_copies(hot_stretches)
        copies.append(duplicates)
    else:
        final_stretches.append(texts)
    return RepeatFamilies(reduce(DataFrame.unionByName, final_stretches), copies)


def _extract_stretches(
    texts: DataFrame, window: int, anchor: int, family_limit: int
) -> DataFrame:
    """Extract the stretches of `texts`. Anchors are counted and joined without the text, which is shuffled only once."""
    segments = build_segments(texts, window, anchor)
    is_hot_key = F.sum("weight") > family_limit
    has_one_predecessor = (F.min("previous") == F.max("previous")) & (
        pmod("anchor", STRETCH_ANCHORS) != 0
    )
    repeated_anchors = materialize_without_broadcast(
        segments.groupBy("anchor")
        .agg(
            F.sum("weight").alias("weight"),
            is_hot_key.alias("crowded"),
            (has_one_predecessor & ~is_hot_key).alias("joins"),
        )
        .filter("weight > 1")
        .drop("weight")
    )
    sorted_segments = sort_array(
        collect_set(struct("at", "windows", "anchor", "crowded", "joins"))
    )
    segments_by_text = (
        segments.join(repeated_anchors, "anchor")
        .groupBy(*LOCATION_KEY)
        .agg(sorted_segments.alias("marks"))
    )
    bounds_by_text = materialize_without_broadcast(
        segments_by_text.select(
            *LOCATION_KEY, bind_once(col("marks"), _stretch_bounds).alias("outlines")
        )
    )

    # Only periodic text has segments longer than this. Splitting at this length makes most of their parts identical.
    step = when(col("crowded"), window - anchor + 1).otherwise(col("end") - col("at"))
    num_windows = least(step, col("end") - col("part"))
    return (
        texts.join(bounds_by_text, list(LOCATION_KEY))
        .select(*LOCATION_KEY, "data", inline("outlines"))
        .withColumn("part", explode(sequence("at", col("end") - 1, step)))
        .withColumns(
            {
                "start": col("start") + col("part"),
                "data": substring("data", col("part") + 1, num_windows + window - 1),
            }
        )
        .select("family", *LOCATION_KEY, "data", "crowded")
    )


def _stretch_bounds(marks: Column) -> Column:
    """Merge `marks`, the sorted repeated segments of one text, into stretches (family, crowded, at, end)."""

    def segment_end(segment: Column) -> Column:
        return segment["at"] + segment["windows"]

    def is_stretch_start(index: Column) -> Column:
        segment = get(marks, index)
        previous = get(marks, index - 1)
        return (
            (index == 0)
            | ~segment["joins"]
            | previous["crowded"]
            | (segment_end(previous) != segment["at"])
        )

    def build_stretch(start_index: Column, next_start_index: Column) -> Column:
        first = get(marks, start_index)
        last = get(marks, coalesce(next_start_index, size(marks)) - 1)
        fields = {
            "family": first["anchor"],
            "crowded": first["crowded"],
            "at": first["at"],
            "end": segment_end(last),
        }
        return struct(*alias_columns(fields))

    return bind_once(
        F.filter(sequence(lit(0), size(marks) - 1), is_stretch_start),
        lambda start_indices: transform(
            start_indices,
            lambda start_index, i: build_stretch(
                start_index, get(start_indices, i + 1)
            ),
        ),
    )


def _deduplicate_copies(hot_stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return (retained, duplicates), retaining each string's first and last copy so it is still detected as a repeat."""
    location = struct(*LOCATION_KEY)
    distinct_strings = materialize(
        hot_stretches.groupBy("family", "data").agg(
            F.min(location).alias("original"), F.max(location).alias("last")
        )
    )
    retained = distinct_strings.select(
        "family", inline(array_distinct(array("original", "last"))), "data"
    )
    duplicates = (
        hot_stretches.join(
            distinct_strings.filter("original != last"), ["family", "data"]
        )
        .filter((location != col("original")) & (location != col("last")))
        .select(*LOCATION_KEY, length("data").alias("length"), "original")
    )
    return retained, duplicates
