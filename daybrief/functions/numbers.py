"""Percent change and exact statistics for daily counts."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, rint, when


def zero_fill(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def pct_change(current: Column, previous: Column) -> Column:
    """Return the percent change from `previous` to `current`. A zero denominator is treated as 1, so 0 to 7 is 700."""
    return (current - previous) / when(previous == 0, 1).otherwise(previous) * 100


def round_change(change: Column) -> Column:
    """Round `change` to one decimal place, half to even. Adding zero normalizes -0.0 to 0.0."""
    return rint(change * 10) / 10 + 0.0


def to_exact_decimal(count: Column) -> Column:
    """Cast `count` to decimal(38,0) so that its products don't overflow or lose precision."""
    return count.cast("decimal(38,0)")


def co_moment(n: int, sum_xy: Column, sum_x: Column, sum_y: Column) -> Column:
    """Compute exactly n^2 times the covariance of `n` pairs of counts from their sums.

    Days with a count of 0 add nothing to the sums, so their rows can be omitted.
    """
    return to_exact_decimal(sum_xy) * n - to_exact_decimal(sum_x) * to_exact_decimal(
        sum_y
    )
