"""Date ranges and report comparison periods."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, lit, sequence


def to_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def shift_days(days: Iterable[date], offsets: Sequence[int]) -> set[date]:
    """Shift each date by each offset, dropping out-of-range results, which a bad clock can cause."""
    ordinals = {day.toordinal() + offset for day in days for offset in offsets}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"the first day {self.first} is after the last day {self.last}"
            )

    @classmethod
    def ending(cls, last: date, num_days: int) -> DayRange:
        """Create a range of `num_days` days ending on `last`."""
        return cls(last - timedelta(days=num_days - 1), last)

    def __len__(self) -> int:
        return (self.last - self.first).days + 1

    def __iter__(self) -> Iterator[date]:
        return (self.first + timedelta(days=offset) for offset in range(len(self)))

    def with_lead_in(self, lookback_days: int) -> DayRange:
        """Return a copy of the range that starts `lookback_days` earlier."""
        return DayRange(self.first - timedelta(days=lookback_days), self.last)

    def holds(self, day: Column) -> Column:
        """Check whether `day` is in the range. On a stored column, the predicate is pushed down to the scan."""
        return day.between(self.first, self.last)

    def explode(self) -> Column:
        """Return a generator expression that produces one row per date in the range."""
        return F.explode(sequence(lit(self.first), lit(self.last)))


@dataclass(frozen=True)
class Periods:
    """Two comparison periods, each given as inclusive (oldest, newest) offsets in days before the run date.

    The default periods are four days long and overlap by one day, which counts in both.
    """

    recent: tuple[int, int] = (3, 0)
    previous: tuple[int, int] = (6, 3)

    def __post_init__(self) -> None:
        for oldest, newest in (self.recent, self.previous):
            if oldest < newest:
                raise ValueError(
                    f"a period runs from its larger offset to its smaller, not {oldest} to {newest}"
                )

    @classmethod
    def back_to_back(cls, num_days: int) -> Periods:
        """Create two consecutive, non-overlapping periods of `num_days` days, ending the day before the run."""
        return cls(recent=(num_days, 1), previous=(2 * num_days, num_days + 1))

    @property
    def oldest(self) -> int:
        """The largest offset in either period."""
        return max(self.recent[0], self.previous[0])

    @property
    def newest(self) -> int:
        """The smallest offset in either period."""
        return min(self.recent[1], self.previous[1])

    def span(self, first_run: date, last_run: date | None = None) -> DayRange:
        """Return the date range needed by one run, or by all runs from `first_run` to `last_run`."""
        last_run = last_run or first_run
        return DayRange(
            first_run - timedelta(days=self.oldest),
            last_run - timedelta(days=self.newest),
        )

    def recent_days(self, run_date: date) -> DayRange:
        """Return the date range of the recent period for `run_date`."""
        return DayRange(*(run_date - timedelta(days=offset) for offset in self.recent))

    def membership(self, day: Column, run_date: Column | date) -> dict[str, Column]:
        """Return predicates, keyed by 'recent' and 'previous', that check whether `day` is in each period."""
        age_days = datediff(lit(run_date), day)
        return {
            "recent": age_days.between(self.recent[1], self.recent[0]),
            "previous": age_days.between(self.previous[1], self.previous[0]),
        }


REPORT_PERIODS = Periods()
