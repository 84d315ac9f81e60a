"""Bounded-size HyperLogLog sketches for approximate distinct visitor counts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

# 2^13 registers: at most 8 kB per sketch, and a standard error of about 1.2%.
_REGISTER_BITS = 13


def visitor_sketch(user_id: Column) -> Column:
    """Aggregate non-null user ids into a HyperLogLog sketch.

    Ids are hashed first because the sketch would skip an empty id, which also counts as a visitor.
    """
    return hll_sketch_agg(when(user_id.isNotNull(), xxhash64(user_id)), _REGISTER_BITS)


def estimate_distinct_visitors(sketch: Column) -> Column:
    """Aggregate a group's sketches into an estimated distinct user count."""
    return hll_sketch_estimate(hll_union_agg(sketch))
