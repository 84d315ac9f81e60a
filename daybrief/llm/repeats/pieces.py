"""Combine the repeats found within families into corpus-wide repeats.

A family contains only its own fragment of a repeat and excludes the copies that were dropped. The
public functions take and return occurrences (doc, version, start, length, first), where the location
of the `first` occurrence and the `length` identify the repeat.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    reverse,
    sequence,
    startswith,
    struct,
    substring,
    when,
    xxhash64,
)

from daybrief.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    alias_columns,
    materialize,
    materialize_without_broadcast,
    text_bytes,
)
from daybrief.llm.expressions import bind_once
from daybrief.llm.repeats.anchors import LOCATION_KEY
from daybrief.operators.skew import MergeableAggregate, with_group_aggregates

REPEAT_KEY = ["first", "length"]

# Bytes compared on each side of a repeat in the first iteration, and the growth factor for each later one.
_FIRST_REACH, _REACH_GROWTH = 64, 32
_MAX_EXTENSION_BYTES = 1 << 21


def propagate_to_copies(
    occurrences: DataFrame, copies: DataFrame, window: int
) -> DataFrame:
    """Replicate the `occurrences` found inside a string to each of its dropped `copies`."""
    # A copy contains fewer than `window` windows, so their start offsets span at most two cells of that size.
    original = col("copy.original")
    last_window_offset = col("copy.length") - window
    cells = sequence(
        floor(original["start"] / window),
        floor((original["start"] + last_window_offset) / window),
    )
    copies_by_cell = (
        copies.distinct()
        .select(struct("*").alias("copy"))
        .withColumn("cell", explode(cells))
    )
    offset = col("start") - original["start"]
    join_condition = [
        *(col(name) == original[name] for name in DOCUMENT_KEY),
        floor(col("start") / window) == col("cell"),
        offset.between(0, last_window_offset),
    ]
    start = (col("copy.start") + offset).alias("start")
    return occurrences.unionByName(
        occurrences.join(copies_by_cell, join_condition).select(
            "copy.doc", "copy.version", start, *REPEAT_KEY
        )
    )


def merge_overlapping_repeats(occurrences: DataFrame) -> DataFrame:
    """Merge overlapping repeats whose occurrences differ only by a constant offset, as they are fragments of one repeat."""
    relative_location_hash = xxhash64(*DOCUMENT_KEY, col("start") - col("first.start"))
    fragments = occurrences.groupBy(*REPEAT_KEY).agg(
        count("*").alias("size"), bit_xor(relative_location_hash).alias("set")
    )

    partition_cols = ["first.doc", "first.version", "size", "set"]
    start_window = Window.partitionBy(*partition_cols).orderBy("first.start")
    end = col("first.start") + col("length")
    prev_max_end = F.max(end).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    leading_fragments = (
        fragments.withColumn(
            "opens", prev_max_end.isNull() | (col("first.start") > prev_max_end)
        )
        .withColumn("repeat", count_if("opens").over(start_window))
        .withColumn(
            "whole",
            F.max(end).over(Window.partitionBy(*partition_cols, "repeat"))
            - col("first.start"),
        )
        .filter("opens")
    )
    return occurrences.join(
        materialize_without_broadcast(leading_fragments), REPEAT_KEY
    ).select(*LOCATION_KEY, col("whole").alias("length"), "first")


def extend_repeats(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Extend each repeat in both directions while all its occurrences match, even through text shared with other repeats."""
    pending = occurrences.withColumns({"left": lit(0), "right": lit(0)})
    finished = []
    step_bytes = _FIRST_REACH
    while True:
        extents = materialize(_compute_common_extent(pending, docs, step_bytes))
        finished.append(extents.filter("not goes_on"))
        if extents.filter("goes_on").isEmpty():
            break
        pending = occurrences.join(extents.filter("goes_on"), REPEAT_KEY)
        step_bytes = min(step_bytes * _REACH_GROWTH, _MAX_EXTENSION_BYTES)

    left = col("left")
    extended_cols = {
        "start": col("start") - left,
        "length": left + col("length") + col("right"),
        "first": col("first").withField("start", col("first.start") - left),
    }
    return (
        occurrences.join(reduce(DataFrame.union, finished), REPEAT_KEY)
        .select(*DOCUMENT_KEY, *alias_columns(extended_cols))
        .distinct()
    )


def with_descendants(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Add every maximal repeat that has an input repeat as a prefix, by descending the corpus's LCP interval tree.

    A node's children are its occurrences grouped by the next byte. Each iteration extends the
    children of the repeats added by the previous one, so there is one iteration per missing level.
    """
    frontier = occurrences
    while not frontier.isEmpty():
        children = extend_repeats(
            materialize(_find_child_repeats(frontier, docs)), docs
        )
        frontier = materialize(
            children.join(
                materialize_without_broadcast(
                    occurrences.select(*REPEAT_KEY).distinct()
                ),
                REPEAT_KEY,
                "left_anti",
            )
        )
        occurrences = materialize(occurrences.unionByName(frontier))
    return occurrences


def _find_child_repeats(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the repeats that extend the input repeats by one byte to the right."""
    next_byte = substring("data", col("start") + col("length") + 1, 1).alias(
        "following"
    )
    with_next_byte = (
        _join_document_text(occurrences, docs)
        .select(*LOCATION_KEY, *REPEAT_KEY, next_byte)
        .filter(length("following") > 0)
    )
    location = struct(*LOCATION_KEY)
    aggregates = {
        "earliest": MergeableAggregate(F.min, location),
        "latest": MergeableAggregate(F.max, location),
    }
    children = with_group_aggregates(
        materialize(with_next_byte),
        [*REPEAT_KEY, "following"],
        LOCATION_KEY,
        **aggregates,
    ).filter("earliest != latest")
    return children.select(
        *LOCATION_KEY,
        (col("length") + 1).alias("length"),
        col("earliest").alias("first"),
    )


def _join_document_text(occurrences: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the document text to `occurrences` as `data`, shuffling each text once regardless of its occurrence count."""
    payload = struct(
        *(name for name in occurrences.columns if name not in DOCUMENT_KEY)
    )
    occurrences_by_doc = occurrences.groupBy(*DOCUMENT_KEY).agg(
        collect_list(payload).alias("all")
    )
    texts = docs.select(*alias_columns(document_key()), text_bytes().alias("data"))
    return texts.join(occurrences_by_doc, list(DOCUMENT_KEY)).select(
        *DOCUMENT_KEY, "data", inline("all")
    )


def _compute_common_extent(
    occurrences: DataFrame, docs: DataFrame, step_bytes: int
) -> DataFrame:
    """Return each repeat's `left` and `right` extent after comparing `step_bytes` more bytes; `goes_on` if it may extend further.

    The common prefix of a set of strings is that of its minimum and maximum, so each task emits only those two.
    """
    start = col("start") - col("left")
    end = col("start") + col("length") + col("right")
    preceding_bytes = substring(
        "data", greatest(start - step_bytes, lit(0)) + 1, least(start, lit(step_bytes))
    )
    context_hex = {
        "left": reverse(F.hex(preceding_bytes)),
        "right": F.hex(substring("data", end + 1, step_bytes)),
    }
    context_min_max = (
        _join_document_text(occurrences, docs)
        .select(
            *REPEAT_KEY,
            *context_hex,
            *(digits.alias(f"{side}_hex") for side, digits in context_hex.items()),
        )
        .groupBy(*REPEAT_KEY, *context_hex)
        .agg(
            *(
                array(F.min(f"{side}_hex"), F.max(f"{side}_hex")).alias(f"{side}_pair")
                for side in context_hex
            )
        )
    )
    match_lengths = {
        side: bind_once(
            col(f"{side}_pair"), lambda pair: _common_prefix_length(pair, step_bytes)
        )
        for side in context_hex
    }
    extents = {
        side: col(side) + match_length for side, match_length in match_lengths.items()
    }
    return context_min_max.select(
        *REPEAT_KEY,
        *alias_columns(extents),
        (greatest(*match_lengths.values()) == step_bytes).alias("goes_on"),
    )


def _common_prefix_length(pair: Column, max_length: int) -> Column:
    """Return the common prefix length, in bytes, of two hex strings, using binary search."""

    def advance_if_match(prefix_length: Column, step: Column) -> Column:
        num_digits = 2 * (prefix_length + step)
        is_match = (length(pair[0]) >= num_digits) & startswith(
            pair[1], F.left(pair[0], num_digits)
        )
        return when(is_match, prefix_length + step).otherwise(prefix_length)

    return aggregate(
        lit([1 << power for power in reversed(range(max_length.bit_length()))]),
        lit(0),
        advance_if_match,
    )
