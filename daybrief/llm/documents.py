"""Helpers for reading documents, building document keys and materializing derived tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when, xxhash64

from daybrief.functions.text import or_empty
from daybrief.session import setting
from daybrief.storage.files import Location
from daybrief.storage.scratch import scratch_folder

# Composite key that identifies a document in derived tables. It also defines the document sort order.
DOCUMENT_KEY = ("doc", "version")

_MAX_DOC_ID = 2**63 - 1
_SMALL_FILE_BYTES = 64 << 20
_COMPRESSION_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`. A single small file would be one task, so it is repartitioned across all cores."""
    location = Location(spark, data_dir) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    if location.is_folder() or location.size() > _SMALL_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return or_empty(col("text")).cast("binary")


def document_key() -> dict[str, Column]:
    """Return the expressions for the `DOCUMENT_KEY` columns. Neither is ever null."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID)),
        "version": xxhash64(text_bytes()),
    }


def doc_id_from_key(doc: Column) -> Column:
    """Recover the nullable `doc_id` from the `doc` column of a document key."""
    return when(doc != _MAX_DOC_ID, doc)


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its key in the mapping, for use in a `select`."""
    return [column.alias(name) for name, column in columns.items()]


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def attach(
    df: DataFrame, lookup_df: DataFrame, join_keys: Mapping[str, Column]
) -> DataFrame:
    """Left join the non-key columns of `lookup_df`, which must be unique on `join_keys`, onto `df`.

    The join is null-safe, and unmatched rows get nulls. Pass a materialized `lookup_df` so that
    adaptive query execution can split skewed keys.
    """
    struct_col = unused_column_name(df)
    join_condition = [
        value.eqNullSafe(col(struct_col)[name]) for name, value in join_keys.items()
    ]
    joined_df = df.join(
        lookup_df.select(struct("*").alias(struct_col)), join_condition, "left"
    )
    return joined_df.withColumns(
        {
            name: col(struct_col)[name]
            for name in lookup_df.columns
            if name not in join_keys
        }
    ).drop(struct_col)


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet in the shared checkpoint directory and read it back.

    Later stages never need the upstream shuffle files, even after executor loss, so they are cleaned
    up immediately. Peak disk usage then depends on a job's largest step rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = scratch_folder(spark).path
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_COMPRESSION_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_without_broadcast(df: DataFrame) -> DataFrame:
    """Materialize a narrow table that grows with the corpus, and prevent its broadcast in a single join.

    Spark would decide from the compressed size, which can be a twentieth of the in-memory size. The
    shuffle hash join hint gives the same plan at every scale and avoids sorting the text.
    """
    return materialize(df).hint("shuffle_hash")
