"""Batch and streaming readers for the input tables."""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybrief.session import FORCE_SKEW_JOIN_SETTING, set_conf_default, run_concurrently
from daybrief.sources.schemas import check_schema, input_schema
from daybrief.storage.files import Location, empty_dataframe

# These tables may not exist until the service has received mail or stored settings.
OPTIONAL_TABLES = frozenset({"raw_messages", "processed_messages", "cadence_settings"})


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan by its first column if it has fewer partitions than cores; otherwise return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= parallelism
        else df.repartition(parallelism, df.columns[0])
    )


class InputTables:
    """Reader for a directory that stores each input table as a Parquet file or directory named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        set_conf_default(spark, FORCE_SKEW_JOIN_SETTING, "true")
        self.spark = spark
        self._folder = Location(spark, data_dir)
        self._tables: dict[str, DataFrame] = {}

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Raises `SchemaMismatchError` if the files do not match it."""
        if table not in self._tables:
            location = self._location(table)
            if table in OPTIONAL_TABLES and not location.exists():
                self._tables[table] = empty_dataframe(self.spark, input_schema(table))
            else:
                schema = self._checked_schema(table)
                self._tables[table] = (
                    self.spark.read.schema(schema)
                    .parquet(location.path)
                    .selectExpr(*schema.names)
                )
        return self._tables[table]

    def check(self, *tables: str) -> None:
        """Fail fast, before a job writes anything, if any of `tables` is missing or has a schema mismatch."""
        run_concurrently(self.spark, *(partial(self.read, table) for table in tables))

    def read_spread(self, table: str) -> DataFrame:
        """Like `read`, for a table whose rows are expensive to process; see `repartition_small_scan`."""
        return repartition_small_scan(self.read(table))

    def stream(self, table: str, max_files: int | None = None) -> DataFrame:
        """Read a table as a file stream, with at most `max_files` files per micro-batch."""
        location = self._location(table)
        schema = self._checked_schema(table)
        reader = self.spark.readStream.schema(schema)
        if max_files is not None:
            reader = reader.option("maxFilesPerTrigger", max_files)
        if not location.is_folder():
            # The streaming file source rejects a single-file path, but accepts a glob that matches it.
            location = self._folder / f"{{{table}.parquet}}"
        return reader.parquet(location.path).selectExpr(*schema.names)

    def _location(self, table: str) -> Location:
        return self._folder / f"{table}.parquet"

    def _checked_schema(self, table: str) -> StructType:
        """Validate the table's files against the declared schema and return it. An empty directory passes."""
        declared_schema = input_schema(table)
        try:
            check_schema(
                table,
                declared_schema,
                self.spark.read.parquet(self._location(table).path).schema,
            )
        except AnalysisException as exc:
            if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
        return declared_schema
