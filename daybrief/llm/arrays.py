"""Pass Arrow columns to NumPy in bounded-size chunks, without creating a Python object per row."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from daybrief.llm.documents import unused_column_name
from daybrief.session import set_conf_default

# Fixed per-row overhead added to the content size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]
# Computes a chunk's output columns from its input column.
Kernel = Callable[[pa.Array], Sequence[pa.Array]]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a batch size suited to text data.

    A task holds several copies of each batch during the round trip to Python, which would take up most
    of its memory at Spark's 64 MB default. The session's limit is lowered unless it is already set.
    """
    set_conf_default(
        df.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    )
    return df.mapInArrow(func, schema)


def with_kernel_columns(
    df: DataFrame,
    input_col: Column,
    make_kernel: Callable[[], Kernel],
    added_ddl: str,
    chunk_bytes: int,
) -> DataFrame:
    """Add the columns declared in `added_ddl` to `df`, replacing any with the same name.

    Each task calls `make_kernel` once and applies the kernel to each chunk of `input_col`.
    """
    added_schema = StructType.fromDDL(added_ddl)
    input_name = unused_column_name(df)
    input_df = df.withColumn(input_name, input_col).drop(*added_schema.names)
    positional_df = input_df.toDF(
        *(f"_{position}" for position in range(len(input_df.columns)))
    )
    input_alias = positional_df.columns[-1]
    output_schema = StructType(positional_df.schema.fields[:-1] + added_schema.fields)
    output_names = output_schema.names

    def apply_kernel(batches: Batches) -> Batches:
        kernel = None
        for chunk in chunks(batches, chunk_bytes, input_alias):
            kernel = kernel or make_kernel()
            yield pa.record_batch(
                [*chunk.columns[:-1], *kernel(chunk[input_alias])], names=output_names
            )

    return map_batches(positional_df, apply_kernel, output_schema).toDF(
        *input_df.columns[:-1], *added_schema.names
    )


def chunks(
    batches: Batches,
    chunk_bytes: int,
    content_col: str | None = None,
    group: str | None = None,
) -> Batches:
    """Rechunk `batches` so that each chunk holds about `chunk_bytes` bytes of `content_col`.

    Consecutive rows with the same `group` value are never split, so the caller must bound the group size.
    """
    remainder = None
    for batch in batches:
        batch = batch if remainder is None else pa.concat_batches([remainder, batch])
        row_sizes = np.full(len(batch), ROW_BYTES) + (
            _estimate_value_bytes(batch[content_col]) if content_col else 0
        )
        split_candidates = (
            run_starts(batch[group].to_numpy())[1:]
            if group
            else np.arange(1, len(batch))
        )
        chunk_indices = np.cumsum(row_sizes)[split_candidates - 1] // chunk_bytes
        split_points = [0, *split_candidates[np.diff(chunk_indices, prepend=0) > 0]]
        yield from (batch[start:end] for start, end in pairwise(split_points))
        remainder = batch[split_points[-1] :]
        if not group and len(remainder):
            yield remainder
            remainder = None
    if remainder is not None and len(remainder):
        yield remainder


def _estimate_value_bytes(column: pa.Array) -> np.ndarray | int:
    """Estimate the size in bytes of each value's variable-length data. Primitive types count as 0."""
    if pa.types.is_struct(column.type):
        return sum(map(_estimate_value_bytes, column.flatten()))
    if pa.types.is_list(column.type):
        return (
            np.diff(column.offsets.to_numpy()).astype(np.int64)
            * column.type.value_type.byte_width
        )
    return 0 if pa.types.is_primitive(column.type) else np.diff(unpack_bytes(column)[1])


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and the offsets of its values within them."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose i-th value is the raw bytes of `data[offsets[i]:offsets[i + 1]]`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal `values`."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(starts[i], starts[i] + counts[i])` for all `i`."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = hashes * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed
