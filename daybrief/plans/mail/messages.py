"""Parse email replies and classify their processing outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from daybrief.functions.cadence import first_own_line, extract_cadence, reply_command
from daybrief.operators.commands import (
    SENDER_KEY,
    filter_allowed_senders,
    normalize_allowed_senders,
    parse_replies,
)
from daybrief.operators.skew import MergeableAggregate, with_group_aggregates
from daybrief.sources.inputs import InputTables
from daybrief.sources.mail import extract_message_text
from daybrief.storage.scratch import materialize


def message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's sender and plain-text body, flagging undecodable messages as `failed`.

    For multipart messages, the body contains all plain-text parts in order; otherwise it is the content as is.
    """
    decoded = extract_message_text(
        InputTables(spark, data_dir).read_spread("raw_messages")
    )
    return decoded.select(
        "message_id", "report_id", "sender", "body", isnotnull("error").alias("failed")
    ).distinct()


def reply_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's first non-blank, unquoted line and parse it as a cadence command, if it is one."""
    decoded = extract_message_text(
        InputTables(spark, data_dir).read_spread("raw_messages")
    )
    first_lines = decoded.select(
        "message_id", first_own_line(col("body")).alias("first_line")
    ).distinct()
    return first_lines.withColumn("command", reply_command(col("first_line")))


def message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each message by how the cadence update handles it.

    `outcome` is the first match among: read, denied, failed, no_command, superseded, applied.
    """
    inputs = InputTables(spark, data_dir)
    processed_ids = (
        inputs.read("processed_messages").distinct().withColumn("is_read", lit(True))
    )
    allowlist = normalize_allowed_senders(inputs.read("allowed_senders")).withColumn(
        "is_listed", lit(True)
    )
    rejection_reason = (
        when(col("is_read"), "read")
        .when(isnull("is_listed"), "denied")
        .when(isnotnull("error"), "failed")
        .when(isnull("command"), "no_command")
    )
    replies = materialize(
        parse_replies(inputs.read_spread("raw_messages"))
        .join(allowlist, SENDER_KEY, "left")
        .join(processed_ids, "message_id", "left")
        .select(
            "message_id",
            "report_id",
            "sender",
            "command",
            rejection_reason.alias("rejection"),
        )
    )
    last_accepted_id = MergeableAggregate(
        F.max, when(isnull("rejection"), col("message_id"))
    )
    outcome = coalesce(
        "rejection",
        when(col("message_id") == col("winner"), "applied").otherwise("superseded"),
    )
    return with_group_aggregates(
        replies, ["report_id"], ["message_id"], winner=last_accepted_id
    ).select("message_id", "report_id", "sender", "command", outcome.alias("outcome"))


def missed_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replies from allowed senders that mention a cadence, but not alone on the first line.

    `followed_up` is true if the report later received a valid command, in which case no reminder is needed.
    """
    inputs = InputTables(spark, data_dir)
    body = col("body")
    decoded = extract_message_text(inputs.read_spread("raw_messages")).select(
        "message_id",
        *SENDER_KEY,
        reply_command(body).alias("command"),
        extract_cadence(body).alias("wanted"),
    )
    mentions = materialize(
        filter_allowed_senders(
            decoded.dropna(subset="wanted").distinct(), inputs.read("allowed_senders")
        )
    )
    last_accepted_id = MergeableAggregate(
        F.max, when(isnotnull("command"), col("message_id"))
    )
    followed_up = coalesce(col("last_accepted") > col("message_id"), lit(False))
    return (
        with_group_aggregates(
            mentions, ["report_id"], ["message_id"], last_accepted=last_accepted_id
        )
        .filter(isnull("command"))
        .select(
            "message_id",
            "report_id",
            "sender",
            "wanted",
            followed_up.alias("followed_up"),
        )
    )
