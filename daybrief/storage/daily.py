"""Date-partitioned tables in which a rerun overwrites only its own partitions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from daybrief.storage.files import Location, empty_dataframe


def overwrite_partitions(
    df: DataFrame, location: Location, *partition_columns: str
) -> None:
    """Overwrite only the partitions at `location` for which `df` has rows.

    Spark stages the files in a hidden directory and moves each partition into place atomically, so
    an interrupted write leaves no partial partitions and a rerun creates no duplicates.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).parquet(location.path)


class DailyTable:
    """A Parquet table partitioned by a date column."""

    def __init__(
        self, location: Location, schema: StructType | str, day_column: str
    ) -> None:
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.day_column = day_column

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        return {
            date.fromisoformat(value)
            for value in self.location.partition_values(self.day_column)
        }

    def folder(self, day: date) -> Location:
        """Return the partition directory for `day`."""
        return self.location / f"{self.day_column}={day.isoformat()}"

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read `days` (default: all) without listing files in other partitions. Missing days are treated as empty."""
        selected_days = self.days() if days is None else self.days().intersection(days)
        if not selected_days:
            return empty_dataframe(self.location.spark, self.schema)
        reader = self.location.spark.read.schema(self.schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(
            *(self.folder(day).path for day in sorted(selected_days))
        ).selectExpr(*self.schema.names)

    def write(
        self, df: DataFrame, days: Iterable[date] = (), rebalance: bool = True
    ) -> None:
        """Overwrite every partition present in `df`, and truncate any of `days` for which it has no rows.

        `rebalance` adds a shuffle to even out file sizes: small partitions get one file, large ones several.
        """
        df = df.selectExpr(*self.schema.names)
        if rebalance:
            df = df.hint("rebalance", self.day_column)
        previous_files = {
            day: self.folder(day).names() for day in self.days().intersection(days)
        }
        overwrite_partitions(df, self.location, self.day_column)
        # File names are unique per write, so an unchanged listing means the partition received no rows.
        for day, file_names in previous_files.items():
            if self.folder(day).names() == file_names:
                df.drop(self.day_column).limit(0).write.mode("overwrite").parquet(
                    self.folder(day).path
                )


def overwrite_days(
    df: DataFrame, location: Location, day_column: str, days: Iterable[date]
) -> DataFrame:
    """Overwrite the `days` partitions of a daily table with `df`, then read them back."""
    days = list(days)
    table = DailyTable(location, df.schema, day_column)
    table.write(df, days)
    return table.read(days)
