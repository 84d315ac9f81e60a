"""Period-over-period comparison and top-k label ranking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
)

from daybrief.functions.events import CHARTED_METRICS, METRICS
from daybrief.functions.numbers import pct_change, round_change, zero_fill
from daybrief.operators.metrics import filter_metrics
from daybrief.operators.skew import top_k

TOP_LABELS = 5
COMPARISON_FIELDS = ("metric", "rank", "label", "value_now", "value_prev", "change")
CHART_FIELDS = ("metric", "rank", "label", "value")
COMPARISON_TYPE = "array<struct<metric:string,rank:int,label:string,value_now:bigint,value_prev:bigint,change:double>>"
CHARTS_TYPE = "array<struct<metric:string,rank:int,label:string,value:bigint>>"


def sum_by_label(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `recent` and `previous` by `keys`, metric and label. Null labels are grouped together."""
    return values.groupBy(*keys, "metric", "label").agg(
        F.sum("recent").alias("recent"), F.sum("previous").alias("previous")
    )


def join_periods(
    recent: DataFrame, previous: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Combine two (metric, label, value) tables into `recent` and `previous` columns, like a full outer join."""
    unioned = recent.withColumnRenamed("value", "recent").unionByName(
        previous.withColumnRenamed("value", "previous"), allowMissingColumns=True
    )
    return sum_by_label(unioned, keys)


def with_change(values: DataFrame) -> DataFrame:
    """Add value_now and value_prev, defaulting to 0 for a missing label, and their percentage change."""
    recent = zero_fill(col("recent"))
    previous = zero_fill(col("previous"))
    return values.withColumns(
        {
            "value_now": recent,
            "value_prev": previous,
            "change": round_change(pct_change(recent, previous)),
        }
    )


def top_compared(
    values: DataFrame, keys: Sequence[str], k: int = TOP_LABELS
) -> DataFrame:
    """Return the top `k` labels per metric by current value, with their rank and percentage change."""
    return top_k(
        with_change(values),
        [*keys, "metric"],
        [desc("value_now"), asc_nulls_last("label")],
        k,
    )


def top_chart_bars(
    values: DataFrame, keys: Sequence[str], k: int = TOP_LABELS
) -> DataFrame:
    """Return the top `k` labels per charted metric by `value`, ignoring null values."""
    bars = filter_metrics(values, CHARTED_METRICS).dropna(subset="value")
    ranked = top_k(bars, [*keys, "metric"], [desc("value"), asc_nulls_last("label")], k)
    return ranked.select(*keys, *CHART_FIELDS)


def nest_comparison(ranked: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the output of `top_compared` into one `comparison` array per `keys`, in report order."""
    return _collect_ranked_rows(ranked, keys, "comparison", COMPARISON_FIELDS, METRICS)


def nest_charts(bars: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect the output of `top_chart_bars` into one `charts` array per `keys`, in report order."""
    return _collect_ranked_rows(bars, keys, "charts", CHART_FIELDS, CHARTED_METRICS)


def _collect_ranked_rows(
    ranked: DataFrame,
    keys: Sequence[str],
    output_col: str,
    fields: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Collect rows into an array ordered by metric and rank. The top-k limit bounds the array size."""
    metric_position = array_position(lit(list(metrics)), col("metric"))
    entries = collect_list(
        struct(metric_position, "rank", struct(*fields).alias("entry"))
    )
    return ranked.groupBy(*keys).agg(sort_array(entries)["entry"].alias(output_col))
