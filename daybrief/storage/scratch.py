"""Scratch storage in the shared checkpoint directory, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from daybrief.storage.files import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def scratch_folder(spark: SparkSession) -> Location:
    """A path that nothing uses yet, inside the folder that `spark.checkpoint.dir` names.

    Only a local session may leave that setting out; it gets a temporary folder instead.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = Path(_local_temp_folder().name).as_uri()
    return (
        Location(spark, root)
        / f"daybrief-{spark.sparkContext.applicationId}"
        / uuid.uuid4().hex
    )


def output_folder(spark: SparkSession, out_dir: str | None) -> Location:
    """Return a job's output location: `out_dir`, or a new scratch directory for a one-off run."""
    return scratch_folder(spark) if out_dir is None else Location(spark, out_dir)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and gives Spark accurate size statistics: a join broadcasts the table only
    if it is under the broadcast threshold, and otherwise shuffles it with adaptive skew handling.
    """
    path = scratch_folder(rows.sparkSession).path
    rows.write.parquet(path, partitionBy=partition_by or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Unlike `materialize`, this leaves no files behind."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="daybrief-", ignore_cleanup_errors=True)
