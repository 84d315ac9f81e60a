"""Test that the skew-safe operators match the equivalent standard window or join."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, lit

from daybrief.operators import skew
from daybrief.operators.skew import (
    SLICE_COLUMN,
    MergeableAggregate,
    OrderedGroups,
    prefilter_by_keys,
    with_group_aggregates,
)
from tests.support import assert_same_rows, collect_rows


@pytest.fixture
def rows(spark, configure):
    """Return a skewed DataFrame where half the rows share one key, with AQE partition coalescing disabled."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    return spark.range(4000).selectExpr(
        "id",
        "if(id % 2 = 0, 5, id % 23) as key",
        "if(id % 7 = 0 or id between 900 and 3000, null, hash(id)) as value",
    )


def test_group_aggregates_match_window_functions(rows):
    window = Window.partitionBy("key")
    actual_df = with_group_aggregates(
        rows,
        ["key"],
        ["id"],
        top=MergeableAggregate(F.max, col("value")),
        size=MergeableAggregate(F.sum, lit(1)),
    )
    expected_df = rows.select(
        "id",
        F.max("value").over(window).alias("top"),
        count("*").over(window).alias("size"),
    )
    assert_same_rows(actual_df.select("id", "top", "size"), collect_rows(expected_df))


@pytest.mark.parametrize(("function", "include_own"), [(F.sum, True), (F.max, False)])
def test_running_aggregates_match_window_functions(rows, function, include_own):
    groups = OrderedGroups(["key"], [desc("id")])
    actual_df = groups.with_running(
        groups.slice(rows),
        "so_far",
        MergeableAggregate(function, col("value")),
        include_own,
    )
    window = (
        Window.partitionBy("key")
        .orderBy(desc("id"))
        .rowsBetween(Window.unboundedPreceding, include_own - 1)
    )
    expected_df = rows.select("id", function("value").over(window).alias("so_far"))
    assert_same_rows(actual_df.select("id", "so_far"), collect_rows(expected_df))


def test_slicing_splits_hot_key(rows):
    slice_counts = collect_rows(
        OrderedGroups(["key"], [asc("id")]).slice(rows).groupBy(SLICE_COLUMN).count()
    )
    assert max(row["count"] for row in slice_counts) < 1000


def test_prefilter_drops_most_unmatched_rows(rows):
    retained_ids = {
        row["id"]
        for row in collect_rows(
            prefilter_by_keys(
                rows, rows.filter("id < 100").selectExpr("int(id) id"), ["id"]
            )
        )
    }
    assert retained_ids >= set(range(100))
    assert len(retained_ids) < 110


def test_saturated_prefilter_retains_each_matching_row_once(rows, monkeypatch):
    monkeypatch.setattr(skew, "SCREEN_WORDS", 2)
    filtered_df = prefilter_by_keys(rows, rows.filter("id < 100"), ["id"])
    assert_same_rows(
        filtered_df.filter("id < 100"), collect_rows(rows.filter("id < 100"))
    )
