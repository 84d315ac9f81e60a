"""List the maximal repeats in a corpus, and remove all but the first occurrence of each."""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from daybrief.llm.arrays import (
    Batches,
    chunks,
    map_batches,
    concat_ranges,
    run_starts,
    unpack_bytes,
)
from daybrief.llm.documents import DOCUMENT_KEY, doc_id_from_key, materialize
from daybrief.llm.repeats.anchors import LOCATION_KEY
from daybrief.llm.repeats.families import split_into_families
from daybrief.llm.repeats.pieces import (
    REPEAT_KEY,
    extend_repeats,
    merge_overlapping_repeats,
    propagate_to_copies,
    with_descendants,
)
from daybrief.llm.repeats.suffix_array import (
    RepeatGroups,
    build_suffix_array,
    find_repeat_groups,
)
from daybrief.llm.spans import remove_spans
from daybrief.operators.skew import MergeableAggregate, with_group_aggregates

MIN_LENGTH = 100
MAX_FAMILY_SIZE = 256

_SCHEMA = "doc long, version long, start int, length int, first struct<doc: long, version: long, start: int>"
# Families are indexed together in blocks of up to this many bytes, so that the sort fits in the CPU cache.
_BLOCK_BYTES = 1 << 16
_OUTPUT_ROWS = 1 << 16

# Selects occurrences from a block's repeat groups, yielding (group, position) array pairs.
OccurrenceSelector = Callable[[RepeatGroups], Iterator[tuple[np.ndarray, np.ndarray]]]


def remove_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, family_limit: int = MAX_FAMILY_SIZE
) -> DataFrame:
    """Remove every byte covered by a substring of `min_length` bytes that also starts at an earlier position.

    This removes all but the first occurrence of each maximal repeat. "Earlier" means in an earlier
    document or at a lower offset in the same one. Occurrences may overlap, never cross document
    boundaries, and are identified in the original input. The result is exact.

    All rows are preserved, with the output columns of `remove_spans`. Null, empty and short texts are
    unchanged, and duplicate rows do not count as repeats of each other. `family_limit` bounds memory
    per task and does not affect the result.
    """
    families = split_into_families(docs, min_length, family_limit)
    duplicate_dfs = [
        _scan_families(families.stretches, _later_occurrences, min_length),
        *families.copies,
    ]
    spans = (
        df.select(*LOCATION_KEY, (col("start") + col("length")).alias("end"))
        for df in duplicate_dfs
    )
    return remove_spans(docs, reduce(DataFrame.union, spans))


def maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    family_limit: int = MAX_FAMILY_SIZE,
    exhaustive: bool = False,
) -> DataFrame:
    """Return one row (group_id, length, n_occurrences, doc_id, start, is_first) per occurrence of a maximal repeat.

    A group consists of a string of at least `min_length` bytes and all its occurrences in the corpus.
    The string cannot be extended on either side without losing an occurrence. Every repeated string of
    `min_length` bytes is contained in a group with exactly the same occurrences. Null, empty and short
    texts produce no rows; duplicate rows count once.

    A maximal repeat that spans families and is less frequent than each of its parts is covered by
    those parts' groups. Set `exhaustive` to list these too, giving every maximal repeat in the corpus.
    This requires extra passes, and the output can be huge: a text that repeats one word n times has n
    groups of up to n occurrences, in n levels. `remove_repeats` does not need these and stays linear.
    """
    families = split_into_families(docs, min_length, family_limit)
    occurrences = materialize(
        _scan_families(families.stretches, _all_occurrences, min_length)
    )
    for copies in reversed(families.copies):
        occurrences = materialize(propagate_to_copies(occurrences, copies, min_length))
    repeats = materialize(
        extend_repeats(materialize(merge_overlapping_repeats(occurrences)), docs)
    )
    if exhaustive:
        repeats = with_descendants(repeats, docs)
    return with_group_aggregates(
        repeats,
        REPEAT_KEY,
        LOCATION_KEY,
        n_occurrences=MergeableAggregate(F.sum, lit(1)),
    ).select(
        xxhash64(*REPEAT_KEY).alias("group_id"),
        "length",
        "n_occurrences",
        doc_id_from_key(col("doc")).alias("doc_id"),
        "start",
        (struct(*LOCATION_KEY) == col("first")).alias("is_first"),
    )


def _scan_families(
    stretches: DataFrame, select: OccurrenceSelector, min_length: int
) -> DataFrame:
    """Return the selected occurrences of each family's repeats, with the location of the `first` occurrence."""
    sorted_stretches = stretches.repartition("family").sortWithinPartitions(
        "family", *LOCATION_KEY
    )
    return map_batches(
        sorted_stretches,
        partial(_scan_blocks, select=select, min_length=min_length),
        _SCHEMA,
    )


def _scan_blocks(
    batches: Batches, select: OccurrenceSelector, min_length: int
) -> Batches:
    for block in chunks(batches, _BLOCK_BYTES, "data", group="family"):
        # Deduplicate stretches from duplicate input rows. Stretches are sorted, so a lower position is an earlier one.
        block = block.take(
            reduce(
                np.union1d,
                (run_starts(block[name].to_numpy()) for name in LOCATION_KEY),
            )
        )
        data, bounds = unpack_bytes(block["data"])
        groups = find_repeat_groups(build_suffix_array(data, bounds, min_length))
        for group_ids, positions in select(groups):
            first_locations = pa.StructArray.from_arrays(
                _corpus_locations(block, bounds, groups.first[group_ids]), LOCATION_KEY
            )
            columns = [
                *_corpus_locations(block, bounds, positions),
                pa.array(groups.length[group_ids], pa.int32()),
                first_locations,
            ]
            yield pa.record_batch(columns, names=[*LOCATION_KEY, "length", "first"])


def _corpus_locations(
    block: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> list[pa.Array]:
    """Map `positions` from a block's suffix array to corpus locations (doc, version, start)."""
    row_starts = bounds + np.arange(len(bounds))
    row_idx = np.searchsorted(row_starts, positions, "right") - 1
    start = block["start"].to_numpy()[row_idx] + positions - row_starts[row_idx]
    return [
        *(block[name].take(row_idx) for name in DOCUMENT_KEY),
        pa.array(start, pa.int32()),
    ]


def _all_occurrences(groups: RepeatGroups) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    sizes = groups.high - groups.low
    for group_ids in np.split(
        np.arange(len(sizes)), run_starts(np.cumsum(sizes) // _OUTPUT_ROWS)[1:]
    ):
        yield np.repeat(group_ids, sizes[group_ids]), groups.positions[
            concat_ranges(groups.low[group_ids], sizes[group_ids])
        ]


def _later_occurrences(groups: RepeatGroups) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the occurrences after each group's first, skipping any nested inside another such occurrence."""
    suffix_idx = np.flatnonzero(groups.later_in >= 0)
    suffix_idx = suffix_idx[np.argsort(groups.positions[suffix_idx])]
    group_ids = groups.later_in[suffix_idx]
    positions = groups.positions[suffix_idx]
    outermost = run_starts(np.maximum.accumulate(positions + groups.length[group_ids]))
    yield group_ids[outermost], positions[outermost]
