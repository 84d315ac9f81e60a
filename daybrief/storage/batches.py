"""Tables written as numbered batches, each committed atomically."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from daybrief.storage.files import Location, empty_dataframe

BATCH_COLUMN = "batch"

# Reduces rows from multiple batches to one row per key. Each input row has its batch ID in `BATCH_COLUMN`.
MergeFunction = Callable[[DataFrame], DataFrame]


class BatchLog:
    """An append-only Parquet table with one `batch=N` partition per write."""

    def __init__(self, location: Location, schema: StructType | str) -> None:
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._numbered_schema = StructType(list(self.schema)).add(BATCH_COLUMN, "long")

    def batch_ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self.location.partition_values(BATCH_COLUMN)))

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write `df` as batch `batch_id`, which defaults to the next ID.

        An already committed ID is skipped, so replaying a micro-batch is idempotent.
        """
        if batch_id is None:
            batch_id = max(self.batch_ids(), default=-1) + 1
        target_dir = self._folder(batch_id)
        if not target_dir.exists():
            staging_dir = self.location / f"_staged-{uuid.uuid4().hex}"
            df.selectExpr(*self.schema.names).write.parquet(staging_dir.path)
            staging_dir.move_to(target_dir)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only the rows whose `keys` are not in the table yet, so reruns do not create duplicates."""
        self.append(df.join(self.read().select(*keys), list(keys), "left_anti"))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        return self.read_numbered(batch_ids).drop(BATCH_COLUMN)

    def read_last(self) -> DataFrame:
        """Read the latest batch, for logs in which each batch is a full snapshot of a table."""
        return self.read(self.batch_ids()[-1:])

    def read_numbered(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Like `read`, but include each row's batch ID in `BATCH_COLUMN`."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            return empty_dataframe(self.location.spark, self._numbered_schema)
        reader = self.location.spark.read.schema(self._numbered_schema).option(
            "basePath", self.location.path
        )
        return reader.parquet(*(self._folder(batch_id).path for batch_id in batch_ids))

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(self._folder(batch_id).size() for batch_id in batch_ids)

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all existing and future batches."""
        self.location.make_folder()
        return (
            self.location.spark.readStream.schema(self._numbered_schema)
            .parquet(self.location.path)
            .drop(BATCH_COLUMN)
        )

    def _folder(self, batch_id: int) -> Location:
        return self.location / f"{BATCH_COLUMN}={batch_id}"


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed keys.

    Reads merge the latest snapshot with subsequent changes. Every `snapshot_every` upserts, the changes
    are compacted into a new snapshot if they total at least half the current snapshot's size. Large
    tables are therefore rarely rewritten, and read amplification stays low.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        merge_fn: MergeFunction,
        snapshot_every: int = 16,
    ) -> None:
        self._changes = BatchLog(location / "changes", schema)
        self._snapshots = BatchLog(location / "snapshots", self._changes.schema)
        self._merge = merge_fn
        self._snapshot_every = snapshot_every

    def seed(self, df: DataFrame) -> bool:
        """Write the initial snapshot, ordered before all upserts, unless a snapshot exists. Return True if written."""
        needs_seed = not self._snapshots.batch_ids()
        if needs_seed:
            self._snapshots.append(df, batch_id=-1)
        return needs_seed

    def next_batch_id(self) -> int:
        """Return the ID following the last upsert, even if that upsert has been compacted into a snapshot."""
        snapshot_ids, change_ids = self._live_batches()
        return max(snapshot_ids + change_ids, default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Upsert `df`, which must have one row per key. Replaying a `batch_id` leaves the data unchanged."""
        self._changes.append(df, self.next_batch_id() if batch_id is None else batch_id)
        snapshot_ids, change_ids = self._live_batches()
        is_snapshot_due = change_ids and len(change_ids) % self._snapshot_every == 0
        if is_snapshot_due and 2 * self._changes.size(
            change_ids
        ) >= self._snapshots.size(snapshot_ids):
            self._snapshots.append(self.read(), change_ids[-1])

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot_ids, change_ids = self._live_batches()
        df = self._snapshots.read_numbered(snapshot_ids).unionByName(
            self._changes.read_numbered(change_ids)
        )
        if len(snapshot_ids) + len(change_ids) > 1:
            df = self._merge(df)
        return df.select(*self._changes.schema.names)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot ID, if any, and the IDs of the change batches after it."""
        snapshot_ids = self._snapshots.batch_ids()[-1:]
        last_compacted_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > last_compacted_id
        ]


def last_write_wins(*keys: str) -> MergeFunction:
    """Return a merge function that keeps the row from the latest batch for each key."""

    def keep_latest(df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*keys).orderBy(desc(BATCH_COLUMN))
        )
        return df.withColumn("_age", row_number).filter(col("_age") == 1)

    return keep_latest
