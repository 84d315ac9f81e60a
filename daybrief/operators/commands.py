"""Parse commands from email replies and apply them to cadence settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lower, struct, when

from daybrief.functions.cadence import reply_command
from daybrief.operators.skew import prepare_skew_join_lookup
from daybrief.sources.mail import extract_message_text

MAIL_QUARANTINE_SCHEMA = "message_id bigint, report_id bigint, received_at timestamp, sender string, error string, raw binary"
SENDER_KEY = ["report_id", "sender"]


def filter_unprocessed_messages(messages: DataFrame, processed: DataFrame) -> DataFrame:
    """Return the messages that no earlier run has processed."""
    return messages.join(processed, "message_id", "left_anti")


def parse_replies(messages: DataFrame) -> DataFrame:
    """Parse each distinct message into a narrow row with its sender and `command`, or its decoding `error`.

    `raw` is only retained for errors. Messages are deduplicated after decoding, because
    decoding a few duplicates is cheaper than shuffling every raw message.
    """
    return (
        extract_message_text(messages)
        .select(
            "message_id",
            "report_id",
            "received_at",
            "sender",
            reply_command(col("body")).alias("command"),
            "error",
            when(isnotnull("error"), col("raw")).alias("raw"),
        )
        .distinct()
    )


def normalize_allowed_senders(senders: DataFrame) -> DataFrame:
    """Return the allowlist as distinct (report_id, sender) rows. Addresses are lowercased but otherwise unchanged."""
    return prepare_skew_join_lookup(
        senders.select("report_id", lower("address").alias("sender")).distinct()
    )


def filter_allowed_senders(replies: DataFrame, senders: DataFrame) -> DataFrame:
    """Keep replies whose sender is on the target report's allowlist."""
    return replies.join(normalize_allowed_senders(senders), SENDER_KEY, "left_semi")


def extract_accepted_commands(messages: DataFrame, senders: DataFrame) -> DataFrame:
    """Return (message_id, report_id, received_at, command) for raw messages with a command from an allowed sender."""
    accepted = filter_allowed_senders(
        parse_replies(messages).dropna(subset="command"), senders
    )
    return accepted.select("message_id", "report_id", "received_at", "command")


def get_latest_commands(replies: DataFrame) -> DataFrame:
    """Return each report's latest `command` in mailbox order, with its message_id. Other replies are ignored."""
    commands = replies.dropna(subset="command")
    latest = commands.groupBy("report_id").agg(
        F.max(struct("message_id", "command")).alias("last")
    )
    return latest.select("report_id", "last.command", "last.message_id")


def upsert_cadence(settings: DataFrame, commands: DataFrame) -> DataFrame:
    """Upsert each report's command into the current settings, adding its message_id and the `action` taken."""
    action = (
        when(isnull("command"), "kept")
        .when(isnull("cadence"), "inserted")
        .otherwise("updated")
    )
    return settings.join(commands, "report_id", "full").select(
        "report_id",
        coalesce("command", "cadence").alias("cadence"),
        "message_id",
        action.alias("action"),
        coalesce("message_id", "set_by").alias("set_by"),
    )
