"""An incrementally loaded, date-partitioned table whose update cost scales with the number of new rows."""

import uuid
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod
from pyspark.sql.types import StructType

from daybrief.storage.batches import MergeFunction
from daybrief.storage.daily import overwrite_partitions
from daybrief.storage.files import Location, empty_dataframe

# Number of hash buckets of the lookup key, by which files are sorted. Also bounds the list a lookup collects to the driver.
NUM_BUCKETS = 1024

# The first and last load ID stored in one directory.
_LoadRange = tuple[int, int]


class DailyLoadTable:
    """A table stored in `day=<date>/loads=<first>_<last>` directories, each committed atomically.

    A load adds one directory to each day it has rows for. Once a day has `compaction_threshold`
    directories, the most recent ones are compacted into one, along with each preceding directory that
    is at most twice their combined size. This keeps reads fast and write amplification logarithmic.

    `merge_fn` reduces rows from multiple loads to one row per key; without it, loads are simply unioned.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        merge_fn: MergeFunction | None = None,
        lookup_by: Sequence[str] = (),
        compaction_threshold: int = 16,
    ) -> None:
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge_fn
        self._lookup_by = lookup_by
        self._fold_at = compaction_threshold

    def add(
        self, df: DataFrame, load_id: int, fold: bool = True, rebalance: bool = True
    ) -> list[date]:
        """Append a load of already merged rows and return its days. IDs must increase; replaying a load is idempotent.

        `fold=False` skips compaction and the listing of earlier loads, which suits a long series compacted once at the end.
        `rebalance=False` skips the shuffle, so every task writes one file for each day it has rows for.
        """
        days = self._commit(df, lambda _: (load_id, load_id), rebalance)
        if fold:
            self.fold(days)
        return days

    def fold(self, days: Iterable[date]) -> None:
        """Compact the most recent load directories of any of `days` that has reached the compaction threshold."""
        to_compact = {
            day: self._worth_folding(day, ranges)
            for day in days
            if len(ranges := self._spans(day)) >= self._fold_at
        }
        if to_compact:
            self._commit(
                self._read_spans(to_compact),
                lambda day: (to_compact[day][0][0], to_compact[day][-1][1]),
            )

    def replace(self, df: DataFrame, load_id: int) -> list[date]:
        """Overwrite a load with `df` and return the days it covers now or covered before. Do not mix with `add`."""
        load_range = load_id, load_id
        previous_files = {
            day: self._folder(day, load_range).names() for day in self.days()
        }
        load_df = self._arranged(df).withColumn(
            "loads", lit(_format_load_range(load_range))
        )
        overwrite_partitions(load_df, self.location, "day", "loads")
        current_files = {
            day: self._folder(day, load_range).names() for day in self.days()
        }
        for day, file_names in current_files.items():
            # File names are unique per write, so an unchanged listing means the directory received no rows.
            if file_names and file_names == previous_files.get(day):
                empty_df = empty_dataframe(self.location.spark, self.schema).drop("day")
                empty_df.write.mode("overwrite").parquet(
                    self._folder(day, load_range).path
                )
        return [day for day, file_names in current_files.items() if file_names]

    def days(self) -> list[date]:
        """Return the dates of the existing partitions in ascending order."""
        return _list_partition_days(self.location)

    def next_load_id(self, days: Iterable[date]) -> int:
        """Return an ID greater than every load ID stored for `days`."""
        return (
            max(
                (last_id for day in days for _, last_id in self._spans(day)), default=-1
            )
            + 1
        )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the merged rows for `days` (default: all) without listing files in other partitions."""
        return self._read_spans(
            {day: self._spans(day) for day in (self.days() if days is None else days)}
        )

    def look_up(
        self, days: Iterable[date], keys_df: DataFrame, before: int | None = None
    ) -> DataFrame:
        """Like `read`, but only for the buckets of the keys in `keys_df`; the scan skips other buckets' Parquet pages.

        If `before` is set, directories with no loads earlier than that ID are also pruned.
        """
        ranges_by_day = {
            day: [
                load_range
                for load_range in self._spans(day)
                if before is None or load_range[0] < before
            ]
            for day in days
        }
        buckets = (
            keys_df.agg(collect_set(self._bucket())).first()[0]
            if any(ranges_by_day.values())
            else []
        )
        return self._read_spans(ranges_by_day, col("bucket").isin(buckets))

    def _read_spans(
        self,
        ranges_by_day: dict[date, list[_LoadRange]],
        condition: Column | None = None,
    ) -> DataFrame:
        paths = [
            self._folder(day, load_range).path
            for day in ranges_by_day
            for load_range in ranges_by_day[day]
        ]
        if not paths:
            return empty_dataframe(self.location.spark, self.schema)
        stored_schema = (
            StructType(list(self.schema))
            .add("bucket", "integer")
            .add("loads", "string")
        )
        df = (
            self.location.spark.read.schema(stored_schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )
        if condition is not None:
            df = df.filter(condition)
        if self._merge is not None and max(map(len, ranges_by_day.values())) > 1:
            df = self._merge(df)
        return df.selectExpr(*self.schema.names)

    def _commit(
        self,
        df: DataFrame,
        get_load_range: Callable[[date], _LoadRange],
        rebalance: bool = True,
    ) -> list[date]:
        """Write `df` to a staging directory, then move each day into place unless it is already committed."""
        staging_dir = self.location / "_staged" / uuid.uuid4().hex
        self._arranged(df, rebalance).write.partitionBy("day").parquet(staging_dir.path)
        days = _list_partition_days(staging_dir)
        for day in days:
            target_dir = self._folder(day, get_load_range(day))
            if not target_dir.exists():
                (self.location / f"day={day}").make_folder()
                (staging_dir / f"day={day}").move_to(target_dir)
        return days

    def _arranged(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        bucketed = df.selectExpr(*self.schema.names).withColumn(
            "bucket", self._bucket()
        )
        return (
            bucketed.hint("rebalance", "day") if rebalance else bucketed
        ).sortWithinPartitions("day", "bucket")

    def _bucket(self) -> Column:
        return pmod(F.hash(lit(0), *self._lookup_by), lit(NUM_BUCKETS))

    def _spans(self, day: date) -> list[_LoadRange]:
        """Return the load ranges for `day` that have not been superseded by compaction, oldest first."""
        stored_ranges = [
            tuple(map(int, name.split("_")))
            for name in (self.location / f"day={day}").partition_values("loads")
        ]
        active_ranges = []
        for first_id, last_id in sorted(
            stored_ranges, key=lambda load_range: (load_range[0], -load_range[1])
        ):
            if not active_ranges or last_id > active_ranges[-1][1]:
                active_ranges.append((first_id, last_id))
        return active_ranges

    def _worth_folding(self, day: date, ranges: list[_LoadRange]) -> list[_LoadRange]:
        sizes = [self._folder(day, load_range).size() for load_range in ranges]
        start = min(len(ranges) // 2, len(ranges) - 2)
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return ranges[start:]

    def _folder(self, day: date, load_range: _LoadRange) -> Location:
        return self.location / f"day={day}" / f"loads={_format_load_range(load_range)}"


def _format_load_range(load_range: _LoadRange) -> str:
    return f"{load_range[0]}_{load_range[1]}"


def _list_partition_days(location: Location) -> list[date]:
    return [date.fromisoformat(value) for value in location.partition_values("day")]
