"""Greedy set cover: select a small set of keywords that matches all of a report's articles."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    pandas_udf,
    row_number,
    struct,
)

from daybrief.operators.skew import MergeableAggregate, with_group_aggregates
from daybrief.storage.scratch import materialize

# Maximum total keyword count across a report's groups for it to be solved in a single task.
TASK_LIMIT = 100_000


def greedy_set_cover(matches: DataFrame, task_limit: int = TASK_LIMIT) -> DataFrame:
    """Return (report_id, step, keyword, n_new, n_covered), given one row of `keywords` per report and article.

    Each step selects the keyword that matches the most uncovered articles, breaking ties by code point.
    Articles with identical keywords form one weighted group. Reports too large for a single task
    are reduced with distributed joins until they fit, which does not change the result.
    """
    groups = materialize(
        matches.groupBy("report_id", "keywords").agg(count("*").alias("n"))
    )
    size = MergeableAggregate(F.sum, F.size("keywords"))
    is_large = col("size") > task_limit
    selections = []
    while (
        not groups.groupBy("report_id")
        .agg(F.sum(size.value).alias("size"))
        .where(is_large)
        .isEmpty()
    ):
        sized_groups = materialize(
            with_group_aggregates(groups, ["report_id"], ["keywords"], size=size)
        )
        selected, groups = _select_dominant_keywords(
            sized_groups.where(is_large).drop("size")
        )
        selections += [selected, _solve_per_report(sized_groups.where(~is_large))]
    selections.append(_solve_per_report(groups))

    # Marginal gains never increase, so sorting by gain and keyword restores the greedy selection order.
    step_window = Window.partitionBy("report_id").orderBy(desc("n_new"), "keyword")
    return reduce(DataFrame.unionByName, selections).select(
        "report_id",
        row_number().over(step_window).alias("step"),
        "keyword",
        "n_new",
        F.sum("n_new").over(step_window).alias("n_covered"),
    )


def _select_dominant_keywords(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the keywords that outrank every keyword they share an article with, and the groups left uncovered.

    No overlapping keyword can be selected first, so the greedy algorithm selects each with exactly its current gain.
    """
    keyword_key = ["report_id", "keyword"]
    group_key = ["report_id", "keywords"]
    exploded = groups.withColumn("keyword", explode("keywords"))
    exploded = with_group_aggregates(
        exploded, keyword_key, ["keywords"], n_new=MergeableAggregate(F.sum, col("n"))
    )
    best_per_group = exploded.groupBy(*group_key, "n").agg(
        F.min(struct(-col("n_new"), "keyword", "n_new")).alias("best")
    )
    candidates = best_per_group.groupBy("report_id", "best.keyword", "best.n_new").agg(
        F.sum("n").alias("won")
    )
    selected = materialize(candidates.where(col("won") == col("n_new")).drop("won"))
    covered = groups.withColumn("keyword", explode("keywords")).join(
        selected, keyword_key, "left_semi"
    )
    return selected, materialize(groups.join(covered, group_key, "left_anti"))


def _solve_per_report(groups: DataFrame) -> DataFrame:
    @pandas_udf("array<struct<keyword: string, n_new: bigint>>")
    def solve(reports: pd.Series) -> pd.Series:
        return reports.map(_greedy_picks)

    per_report = groups.groupBy("report_id").agg(
        collect_list(struct("keywords", "n")).alias("groups")
    )
    return per_report.select("report_id", inline(solve("groups")))


def _greedy_picks(groups: Sequence[Mapping]) -> list[dict]:
    """Run lazy greedy set cover for one report. Stale heap entries are reinserted with their current gain."""
    gains = Counter()
    uncovered_groups = defaultdict(set)
    for group_index, group in enumerate(groups):
        for keyword in group["keywords"]:
            gains[keyword] += group["n"]
            uncovered_groups[keyword].add(group_index)
    heap = sorted((-gain, keyword) for keyword, gain in gains.items())
    selections = []
    while heap:
        negated_gain, keyword = heapq.heappop(heap)
        if -negated_gain == gains[keyword]:
            selections.append({"keyword": keyword, "n_new": gains[keyword]})
            for group_index in list(uncovered_groups[keyword]):
                for group_keyword in groups[group_index]["keywords"]:
                    gains[group_keyword] -= groups[group_index]["n"]
                    uncovered_groups[group_keyword].remove(group_index)
        elif gains[keyword] > 0:
            heapq.heappush(heap, (-gains[keyword], keyword))
    return selections
