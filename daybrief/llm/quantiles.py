"""A mergeable quantile sketch (DDSketch), stored as a plain table of counts in logarithmic buckets.

Quantile estimates have a relative error of at most `RELATIVE_ERROR`. Merging sums the counts, so the
result is independent of partitioning, and sketches from several crawls can be stored and combined.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    greatest,
    lit,
    log,
    sort_array,
    struct,
    when,
)

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = -(2**31)


def build_sketches(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Sketch the non-negative `value` in each group as (keys, bucket, count) rows. Nulls are skipped."""
    bucket = (
        when(value == 0, _ZERO_BUCKET)
        .otherwise(ceil(log(value) / math.log(_BUCKET_GROWTH_FACTOR)))
        .cast("int")
    )
    return df.groupBy(*keys, bucket.alias("bucket")).count().dropna(subset="bucket")


def merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches that share the same `keys` by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the `count` of values and the named quantiles, grouped by `keys`.

    Each group's buckets are collected into one array, with about 115 per order of magnitude its values span.
    """
    sorted_buckets = sort_array(collect_list(struct("bucket", "count")))
    histograms = (
        merge_sketches(sketches, keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), sorted_buckets.alias("buckets"))
    )

    def estimate_quantile(probability: float) -> Column:
        def accumulate(acc: Column, entry: Column) -> Column:
            is_below_target = acc["count"] < greatest(
                probability * col("count"), lit(1)
            )
            return when(
                is_below_target, entry.withField("count", acc["count"] + entry["count"])
            ).otherwise(acc)

        initial = struct(
            lit(_ZERO_BUCKET).alias("bucket"), lit(0).cast("long").alias("count")
        )
        return (
            2
            * F.pow(
                lit(_BUCKET_GROWTH_FACTOR),
                aggregate("buckets", initial, accumulate)["bucket"],
            )
            / (_BUCKET_GROWTH_FACTOR + 1)
        )

    return histograms.select(
        *keys,
        "count",
        *(
            estimate_quantile(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )
