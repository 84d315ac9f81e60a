"""Current and historical report cadences, derived from readers' email replies."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    greatest,
    lit,
    min_by,
    struct,
)

from daybrief.days import DayRange
from daybrief.defaults import HISTORY_RANGE, REPORT_HOUR, RUN_DATE
from daybrief.functions.cadence import DEFAULT_CADENCE, is_due
from daybrief.functions.times import next_run_date
from daybrief.operators.commands import (
    MAIL_QUARANTINE_SCHEMA,
    extract_accepted_commands,
    filter_allowed_senders,
    get_latest_commands,
    parse_replies,
    filter_unprocessed_messages,
    upsert_cadence,
)
from daybrief.operators.skew import MergeableAggregate, OrderedGroups
from daybrief.sources.inputs import InputTables
from daybrief.sources.settings import (
    current_settings,
    processed_messages,
    settings_version_log,
)
from daybrief.storage.batches import BatchLog
from daybrief.storage.files import Location
from daybrief.storage.scratch import materialize, output_folder

PAST_RUN_DAYS = DayRange(HISTORY_RANGE.first, RUN_DATE)


def cadence_update(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Update each report's cadence with the latest unprocessed command from an allowed sender.

    Returns the settings as written. The input tables provide the initial state and are never modified.
    After the first run, the state under `out_dir` takes precedence for the reports it contains.
    """
    return apply_unread_mail(
        InputTables(spark, data_dir), output_folder(spark, out_dir)
    )


def apply_unread_mail(inputs: InputTables, output_root: Location) -> DataFrame:
    """Write the next version of `cadence_settings`, then mark the messages as processed, and return that version.

    The write order matters: a failure between the two writes only causes the same commands to be reapplied.
    Messages from allowed senders that cannot be decoded go to `mail_quarantine`.
    """
    settings_log = settings_version_log(output_root)
    processed_log = processed_messages(output_root)
    quarantine = BatchLog(output_root / "mail_quarantine", MAIL_QUARANTINE_SCHEMA)
    settings = current_settings(inputs, output_root.path)

    processed_ids = inputs.read("processed_messages").union(processed_log.read())
    replies = materialize(
        parse_replies(
            filter_unprocessed_messages(
                inputs.read_spread("raw_messages"), processed_ids
            )
        )
    )
    allowed_replies = filter_allowed_senders(replies, inputs.read("allowed_senders"))

    quarantine.append_new(allowed_replies.dropna(subset="error"), ["message_id"])
    settings_log.append(upsert_cadence(settings, get_latest_commands(allowed_replies)))
    processed_log.append(replies)
    return settings_log.read_last().drop("set_by")


def cadence_history(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Rebuild each report's cadence history (SCD Type 2) from the full mail archive.

    Commands that repeat the current cadence extend its version. The latest batch of `cadence_history`
    is always a full snapshot, so a rerun adds no versions.
    """
    inputs = InputTables(spark, data_dir)
    by_report = OrderedGroups(["report_id"], [asc("message_id")])
    commands = by_report.slice(
        extract_accepted_commands(
            inputs.read_spread("raw_messages"), inputs.read("allowed_senders")
        )
    )
    commands = by_report.with_running(
        commands,
        "before",
        MergeableAggregate(F.max, struct("message_id", "command")),
        include_own=False,
    )
    is_change = ~col("command").eqNullSafe(col("before.command"))
    versions = (
        by_report.with_running(
            commands, "version", MergeableAggregate(F.sum, is_change.cast("int"))
        )
        .groupBy(
            "report_id",
            col("version").cast("int").alias("version"),
            col("command").alias("cadence"),
        )
        .agg(
            F.min("message_id").alias("message_id"),
            count("*").alias("n_commands"),
            min_by("received_at", "message_id").alias("valid_from"),
        )
    )
    versions = materialize(versions)
    end_times = versions.select(
        "report_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    history = versions.join(end_times, ["report_id", "version"], "left")

    history_log = BatchLog(
        output_folder(spark, out_dir) / "cadence_history", history.schema
    )
    history_log.append(history)
    return history_log.read_last()


def cadence_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    days: DayRange = PAST_RUN_DAYS,
    run_hour: time = REPORT_HOUR
) -> DataFrame:
    """Return each report's cadence as of each daily run, based on the mail received by then, and whether it was due."""
    inputs = InputTables(spark, data_dir)
    effective_date = greatest(
        next_run_date(col("received_at"), run_hour), lit(days.first)
    )
    commands = extract_accepted_commands(
        inputs.read_spread("raw_messages"), inputs.read("allowed_senders")
    )
    latest_command_per_run = commands.groupBy(
        "report_id", effective_date.alias("report_date")
    ).agg(F.max(struct("message_id", "command")).alias("arrived"))
    runs = inputs.read("subscriptions").select(
        "report_id", days.explode().alias("report_date")
    )
    effective_command = F.max("arrived").over(
        Window.partitionBy("report_id").orderBy("report_date")
    )
    return (
        runs.join(latest_command_per_run, ["report_id", "report_date"], "left")
        .withColumn("deciding", effective_command)
        .withColumn("cadence", coalesce("deciding.command", lit(DEFAULT_CADENCE)))
        .withColumn("due", is_due(col("cadence"), col("report_date")))
        .select("report_id", "report_date", "cadence", "deciding.message_id", "due")
    )
