"""Streaming jobs that process email replies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    lit,
    lower,
    sequence,
    transform,
)

from daybrief.defaults import RUN_DATE
from daybrief.functions.addresses import is_deliverable
from daybrief.functions.cadence import is_due
from daybrief.functions.text import comma_list
from daybrief.operators.commands import (
    MAIL_QUARANTINE_SCHEMA,
    filter_allowed_senders,
    get_latest_commands,
    parse_replies,
    filter_unprocessed_messages,
)
from daybrief.operators.schedule import resolve_cadence
from daybrief.operators.skew import prefilter_by_keys
from daybrief.sources.inputs import InputTables, repartition_small_scan
from daybrief.sources.settings import (
    current_settings,
    live_settings_table,
    processed_messages,
)
from daybrief.storage.batches import BatchLog, KeyedTable, last_write_wins
from daybrief.storage.files import Location
from daybrief.storage.scratch import cached, output_folder
from daybrief.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_streams

QUEUE_SCHEMA = "report_id bigint, cadence string, message_id bigint, dates array<date>, addresses array<string>"


def stream_cadence(
    spark: SparkSession,
    data_dir: str,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert each report's cadence into `live_cadence_settings` as messages arrive.

    Each setting stores its source message ID, so late or duplicate messages never override a newer
    command. Messages from allowed senders that cannot be decoded go to `streamed_mail_quarantine`.
    The commands apply to every job that uses the same `out_dir`.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    processor = _ReplyProcessor(inputs, out, "streamed_mail_quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processor.apply(parse_replies(repartition_small_scan(batch_df)), batch_id)

    messages = inputs.stream("raw_messages", pace.max_files)
    run_streams(
        out,
        pace,
        live_cadence_settings=messages.writeStream.foreachBatch(process_batch),
    )
    return processor.settings.read()


def stream_delivery_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = RUN_DATE,
    n_days: int = 14,
    pace: TriggerConfig = AVAILABLE_NOW,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain upcoming deliveries in `delivery_queue` as unprocessed messages change report cadences.

    Commands are applied to the settings shared by all jobs with this `out_dir`, then the messages are marked
    as processed. The queue stores one row per report, so an upsert also removes deliveries that are no longer due.
    On startup, the queue is reconciled with any changes since the last run. Messages that cannot be decoded
    go to `queued_mail_quarantine`.
    """
    inputs = InputTables(spark, data_dir)
    out = output_folder(spark, out_dir)
    processor = _ReplyProcessor(inputs, out, "queued_mail_quarantine")
    processed_log = processed_messages(out)
    queue = KeyedTable(
        out / "delivery_queue", QUEUE_SCHEMA, last_write_wins("report_id")
    )
    days = sequence(lit(first_day), lit(first_day + timedelta(days=n_days - 1)))

    def build_schedule(reports: DataFrame) -> DataFrame:
        return resolve_cadence(reports, current_settings(inputs, out.path)).select(
            "report_id",
            "cadence",
            col("set_by").alias("message_id"),
            F.filter(days, lambda day: is_due(col("cadence"), day)).alias("dates"),
            array_distinct(transform(comma_list(col("recipients")), lower)).alias(
                "addresses"
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        processed_ids = prefilter_by_keys(
            inputs.read("processed_messages").union(processed_log.read()),
            batch_df,
            ["message_id"],
        )
        with cached(
            filter_unprocessed_messages(
                parse_replies(repartition_small_scan(batch_df)), processed_ids
            )
        ) as replies:
            processor.apply(replies, batch_id)
            affected_reports = inputs.read("subscriptions").join(
                replies.dropna(subset="command"), "report_id", "left_semi"
            )
            queue.upsert(build_schedule(affected_reports))
            processed_log.append(replies)

    new_schedule = build_schedule(inputs.read("subscriptions"))
    stored_schedule = queue.read()
    unsubscribed = stored_schedule.join(new_schedule, "report_id", "left_anti").select(
        "report_id"
    )
    queue.upsert(
        new_schedule.unionByName(unsubscribed, allowMissingColumns=True).subtract(
            stored_schedule
        )
    )
    messages = inputs.stream("raw_messages", pace.max_files)
    run_streams(
        out, pace, delivery_queue=messages.writeStream.foreachBatch(process_batch)
    )

    scheduled_reports = queue.read().withColumn("report_date", explode("dates"))
    deliveries = scheduled_reports.withColumn("address", explode("addresses"))
    is_valid = is_deliverable(col("address")).alias("valid")
    return deliveries.select(
        "report_id", "report_date", "address", is_valid, "cadence", "message_id"
    )


class _ReplyProcessor:
    """Applies parsed replies to the live settings table, after seeding any missing reports from the input table."""

    def __init__(
        self, inputs: InputTables, out: Location, quarantine_name: str
    ) -> None:
        self._senders = inputs.read("allowed_senders")
        self._quarantine = BatchLog(out / quarantine_name, MAIL_QUARANTINE_SCHEMA)
        self.settings = live_settings_table(out)
        input_settings = inputs.read("cadence_settings").withColumn(
            "message_id", lit(None).cast("long")
        )
        if not self.settings.seed(input_settings):
            self.settings.upsert(
                input_settings.join(self.settings.read(), "report_id", "left_anti")
            )

    def apply(self, replies: DataFrame, batch_id: int) -> None:
        actionable_replies = replies.dropna(how="all", subset=["command", "error"])
        with cached(
            filter_allowed_senders(actionable_replies, self._senders)
        ) as allowed_replies:
            self._quarantine.append(allowed_replies.dropna(subset="error"), batch_id)
            # Both mail streams write to this table, so it assigns its own batch IDs. Replays are still idempotent.
            self.settings.upsert(
                get_latest_commands(allowed_replies).withColumnRenamed(
                    "command", "cadence"
                )
            )
