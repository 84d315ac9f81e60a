"""Resolve each report's cadence from the input table and the commands applied by batch and streaming jobs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from daybrief.sources.inputs import InputTables
from daybrief.sources.schemas import input_schema
from daybrief.storage.batches import BatchLog, KeyedTable
from daybrief.storage.files import Location

# `message_id` is the command applied in this run. `set_by` is the command that set the cadence, in any run.
SETTINGS_SCHEMA = (
    "report_id bigint, cadence string, message_id bigint, action string, set_by bigint"
)
LIVE_SETTINGS_SCHEMA = "report_id bigint, cadence string, message_id bigint"


def settings_version_log(out: Location) -> BatchLog:
    """Return the log of settings versions written by the cadence update job, one per run."""
    return BatchLog(out / "cadence_settings", SETTINGS_SCHEMA)


def processed_messages(out: Location) -> BatchLog:
    """Return the log of message IDs processed in addition to those in the `processed_messages` input table."""
    return BatchLog(out / "processed_messages", input_schema("processed_messages"))


def live_settings_table(out: Location) -> KeyedTable:
    """Return the settings table maintained by the mail stream, with the source message ID of each setting."""
    return KeyedTable(
        out / "live_cadence_settings",
        LIVE_SETTINGS_SCHEMA,
        lambda df: _latest_setting_per_report(df, "message_id"),
    )


def current_settings(inputs: InputTables, out_dir: str | None) -> DataFrame:
    """Return (report_id, cadence, set_by) for every report that has a setting.

    The latest command takes precedence, whether a batch run or the stream applied it under `out_dir`.
    Reports without a command fall back to the last run's setting, or to the input table if added since.
    """
    sources = [
        inputs.read("cadence_settings").withColumn("set_by", lit(None).cast("long"))
    ]
    if out_dir is not None:
        out = Location(inputs.spark, out_dir)
        version_log = settings_version_log(out)
        live_table = live_settings_table(out)
        if version_log.batch_ids():
            sources.append(version_log.read_last().select(*sources[0].columns))
        if live_table.next_batch_id():
            sources.append(
                live_table.read()
                .dropna(subset="message_id")
                .withColumnRenamed("message_id", "set_by")
            )
    if len(sources) == 1:
        return sources[0]
    ranked_sources = (
        source.withColumn("precedence", lit(rank))
        for rank, source in enumerate(sources)
    )
    return _latest_setting_per_report(
        reduce(DataFrame.unionByName, ranked_sources), "set_by", "precedence"
    ).drop("precedence")


def _latest_setting_per_report(settings: DataFrame, *order_columns: str) -> DataFrame:
    latest = settings.groupBy("report_id").agg(
        F.max(struct(*order_columns, "cadence")).alias("last")
    )
    return latest.select("report_id", "last.*")
