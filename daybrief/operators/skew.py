"""Skew-resistant group-wise operators, for data where one site, report or outlet has most of the rows.

A plain window function would send each group to a single task. These operators give the same
results while limiting each task to a fraction of any group.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from daybrief.storage.scratch import materialize

# Size of the prefilter bitmap in 64-bit words. It bounds the broadcast size regardless of data volume.
SCREEN_WORDS = 1 << 19

# Approximate number of rows from each side per grid cell in a salted many-to-many join.
ROWS_PER_CELL = 256

SLICE_COLUMN = "_slice"


class MergeableAggregate(NamedTuple):
    """An aggregate of `value` whose partial results can be merged with the same function: sum, min or max."""

    function: Callable[[Column], Column]
    value: Column


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the first `k` rows of each group in `order`, with a 1-based `rank` column.

    Spark applies the limit in every task before the shuffle, so large groups are reduced map-side.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= k)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    **aggregates: MergeableAggregate
) -> DataFrame:
    """Add the named group-level aggregates to every row. Keys must not be null.

    Groups are salted by `salt_columns`, which should have high cardinality within a group. Only a group's
    subtotals are shuffled to a single task. `rows` is read twice, so materialize it if it is expensive.
    """
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*salt_columns), lit(num_salts)))
    subtotals = salted_df.groupBy(*keys, "_salt").agg(
        *(
            aggregate.function(aggregate.value).alias(name)
            for name, aggregate in aggregates.items()
        )
    )
    group_window = Window.partitionBy(*keys)
    totals = subtotals.withColumns(
        {
            name: aggregate.function(col(name)).over(group_window)
            for name, aggregate in aggregates.items()
        }
    )
    return salted_df.join(totals, [*keys, "_salt"]).drop("_salt")


class OrderedGroups(NamedTuple):
    """Running aggregates over groups defined by non-null `keys` and sorted by `order`."""

    keys: Sequence[str]
    order: Sequence[Column]

    def slice(self, rows: DataFrame) -> DataFrame:
        """Range-partition `rows` into evenly sized slices and record the partition id in `SLICE_COLUMN`.

        Range boundaries are sampled, so the result is materialized to keep them stable across task retries.
        """
        partitioned_df = rows.repartitionByRange(*self.keys, *self.order)
        return materialize(
            partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())
        )

    def with_running(
        self,
        sliced_df: DataFrame,
        name: str,
        fold: MergeableAggregate,
        include_own: bool = True,
    ) -> DataFrame:
        """Add the running aggregate `fold` per group as column `name`, including the current row if `include_own`.

        Each slice is scanned independently, seeded with the aggregate of the group's preceding slices.
        """
        preceding_slices_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_offsets = (
            sliced_df.groupBy(*self.keys, SLICE_COLUMN)
            .agg(fold.function(fold.value).alias("_value"))
            .withColumn(
                "_value", fold.function(col("_value")).over(preceding_slices_window)
            )
            .dropna(subset="_value")
            .withColumn("_is_row", lit(False))
        )
        running_window = (
            Window.partitionBy(*self.keys, SLICE_COLUMN)
            .orderBy("_is_row", *self.order)
            .rowsBetween(Window.unboundedPreceding, 0 if include_own else -1)
        )
        return (
            sliced_df.withColumns({"_value": fold.value, "_is_row": lit(True)})
            .unionByName(slice_offsets, allowMissingColumns=True)
            .withColumn(name, fold.function(col("_value")).over(running_window))
            .filter("_is_row")
            .drop("_value", "_is_row")
        )


def prepare_skew_join_lookup(table: DataFrame) -> DataFrame:
    """Rebalance a table that was just grouped by a key, ahead of a skewed join on the same key.

    Adaptive query execution only splits a hot key if each side of the join has its own shuffle.
    Without the hint, the table would reuse the shuffle from its aggregation.
    """
    return table.hint("rebalance")


def fan_out(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner-join two materialized tables many-to-many on non-null `keys`, salting the hot keys.

    Adaptive query execution detects skew from a task's input bytes and cannot see its output size. So
    each side of a hot key is hashed into buckets by its id, and each pair of buckets is joined as a
    separate grid cell. This replicates about one input row per `ROWS_PER_CELL` / 2 output rows.
    """
    tagged_keys = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    is_left = col("is_left")
    num_cells = col("_x") * col("_y")
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The limit bounds the broadcast. Any key it excludes has under 1/8 of a task's share and is joined unsalted.
    hot_key_grids = (
        tagged_keys.groupBy(*keys)
        .agg(
            *(
                ceil(count_if(side) / ROWS_PER_CELL).alias(axis)
                for axis, side in (("_x", is_left), ("_y", ~is_left))
            )
        )
        .filter(num_cells > 1)
        .orderBy(num_cells.desc(), *keys)
        .limit(8 * num_partitions)
    )

    def salt_and_replicate(
        df: DataFrame, id_column: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        return (
            df.join(broadcast(hot_key_grids), list(keys), "left")
            .withColumn(
                salt_axis, pmod(xxhash64(id_column), coalesce(salt_axis, lit(1)))
            )
            .withColumn(
                replica_axis,
                explode(sequence(lit(0), coalesce(replica_axis, lit(1)) - 1)),
            )
        )

    # Fix the partition count, or adaptive execution would coalesce a hot key's small cells back into one partition.
    salted_left = salt_and_replicate(left, left_id, "_x", "_y").repartition(
        num_partitions, *keys, "_x", "_y"
    )
    return salted_left.join(
        salt_and_replicate(right, right_id, "_y", "_x").hint("shuffle_hash"),
        [*keys, "_x", "_y"],
    ).drop("_x", "_y")


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most rows whose `keys` are not in `wanted`, without shuffling `rows`.

    Like a Bloom filter, it has false positives but no false negatives, so an exact join must follow.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(key_hash, lit(SCREEN_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    # Equal numbers of different types hash differently, so cast the `wanted` keys to their types in `rows`.
    wanted = wanted.select(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    bitmap = wanted.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def find_duplicate_rows(rows: DataFrame) -> DataFrame:
    """Return the distinct rows that occur more than once, with their count as `copies`. `rows` is read twice.

    Grouping by every column would hold all rows in task memory. Instead, 64-bit hashes are counted
    first and only rows with a repeated hash are compared in full, which also rules out hash collisions.
    """
    hashed_df = rows.withColumn("_hash", xxhash64(*rows.columns))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_hash").count().filter(col("count") > 1).select("_hash")
    )
    candidates = prefilter_by_keys(hashed_df, duplicate_hashes, ["_hash"]).join(
        duplicate_hashes.hint("shuffle_hash"), "_hash", "left_semi"
    )
    row_counts = candidates.groupBy(*hashed_df.columns).agg(count("*").alias("copies"))
    return row_counts.filter(col("copies") > 1).drop("_hash")
