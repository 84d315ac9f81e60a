"""Anchors (minimizers): short, content-defined substrings shared by any two equal windows of text.

A window is a substring of the minimum repeat length. Its anchor is the shorter substring within it
that has the smallest hash. Adjacent windows usually share an anchor, and a run of windows with the
same anchor is a segment. A segment whose anchor occurs only once contains no repeated window.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybrief.llm.arrays import (
    Batches,
    chunks,
    map_batches,
    mix_hashes,
    concat_ranges,
    run_starts,
    unpack_bytes,
)
from daybrief.llm.documents import DOCUMENT_KEY

# Locates a text by its document key and its starting byte offset in that document.
LOCATION_KEY = (*DOCUMENT_KEY, "start")

_SCHEMA = "doc long, version long, start int, at int, windows int, anchor long, previous long, weight int"
_CHUNK_BYTES = 4 << 20
# Number of windows hashed at a time. Small enough to fit in the CPU cache regardless of text length.
_SLICE_SIZE = 1 << 15


def build_segments(texts: DataFrame, window: int, anchor: int) -> DataFrame:
    """Split `texts` (doc, version, start, data) into segments for the given window and anchor lengths.

    Each row has the text's location, the offset `at` of the segment's first window, its number of
    `windows`, its `anchor` hash, and the anchor hash of the `previous` segment. Only a text's first
    segment has `previous` equal to its own anchor. `weight` is 1 unless the anchor recurs within the
    segment, as in periodic text, in which case it grows with the segment's length.
    """
    return map_batches(
        texts.select(*LOCATION_KEY, "data"),
        partial(_segment_batches, window=window, anchor=anchor),
        _SCHEMA,
    )


def _segment_batches(batches: Batches, window: int, anchor: int) -> Batches:
    for chunk in chunks(batches, _CHUNK_BYTES, "data"):
        data, bounds = unpack_bytes(chunk["data"])
        eligible_rows = np.flatnonzero(np.diff(bounds) >= window)
        if not eligible_rows.size:
            continue
        # Find runs over the concatenated texts, then clip them to each text's own windows.
        run_bounds, hashes, recurrences = _anchor_runs(data, window, anchor)
        first_run = np.searchsorted(run_bounds, bounds[eligible_rows], "right") - 1
        run_counts = (
            np.searchsorted(run_bounds, bounds[eligible_rows + 1] - window, "right")
            - first_run
        )
        run_idx, row_idx = concat_ranges(first_run, run_counts), np.repeat(
            eligible_rows, run_counts
        )
        start = np.maximum(run_bounds[run_idx], bounds[row_idx])
        end = np.minimum(run_bounds[run_idx + 1], bounds[row_idx + 1] - window + 1)
        has_recurrence = np.searchsorted(recurrences, start) < np.searchsorted(
            recurrences, end - 1
        )
        yield pa.record_batch(
            {
                **{name: chunk[name].take(row_idx) for name in LOCATION_KEY},
                "at": (start - bounds[row_idx]).astype(np.int32),
                "windows": (end - start).astype(np.int32),
                "anchor": hashes[run_idx],
                "previous": hashes[run_idx - (start > bounds[row_idx])],
                "weight": np.where(
                    has_recurrence, 2 + (end - start) // window, 1
                ).astype(np.int32),
            }
        )


def _anchor_runs(
    data: np.ndarray, window: int, anchor: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the bounds and hashes of runs of windows sharing an anchor, and the windows after which it recurs."""
    num_windows = len(data) - window + 1
    starts, hashes, recurrences = [], [], []
    for offset in range(0, num_windows, _SLICE_SIZE):
        # Slices overlap by one window so that anchor changes at slice boundaries are detected.
        candidate_hashes = _string_hashes(
            data[offset : offset + _SLICE_SIZE + window], anchor
        )
        min_hashes = _sliding_reduce(
            candidate_hashes, 1, window - anchor + 1, np.minimum
        )
        change_points = run_starts(min_hashes)[1 if offset else 0 :]
        anchor_exits = np.flatnonzero(
            candidate_hashes[: len(min_hashes) - 1] == min_hashes[:-1]
        )
        starts.append(change_points + offset)
        hashes.append(min_hashes[change_points])
        recurrences.append(
            anchor_exits[min_hashes[anchor_exits] == min_hashes[anchor_exits + 1]]
            + offset
        )
    return (
        np.concatenate([*starts, [num_windows]]),
        np.concatenate(hashes).view(np.int64),
        np.concatenate(recurrences),
    )


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of `length` bytes in `data`."""
    width = 8 if length >= 8 else 1
    packed_bytes = np.ndarray(
        len(data) - width + 1, f"<u{width}", data, strides=1
    ).astype(np.uint64)
    return mix_hashes(
        _sliding_reduce(
            mix_hashes(packed_bytes),
            width,
            length,
            lambda left, right: mix_hashes(left) + right,
        )
    )


def _sliding_reduce(
    values: np.ndarray, span: int, target_span: int, combine
) -> np.ndarray:
    """Widen sliding-window aggregates from `span` to `target_span` elements by repeated doubling."""
    while span < target_span:
        step = min(span, target_span - span)
        values = combine(values[:-step], values[step:])
        span = span + step
    return values
