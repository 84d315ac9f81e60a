"""Plain-Python reference implementation of message parsing, used to verify the email jobs."""

import codecs
from dataclasses import dataclass
from datetime import datetime
from email import message_from_bytes, policy

from tests.support import Dataset


@dataclass
class Mail:
    """The fields of a parsed email that the jobs depend on."""

    message_id: int
    report_id: int
    received_at: datetime
    sender: str | None
    body: str | None
    is_allowed: bool
    is_read: bool

    @property
    def own_lines(self) -> list[str]:
        return [
            line
            for line in map(str.strip, (self.body or "").splitlines())
            if line[:1] not in ("", ">")
        ]

    @property
    def command(self) -> str | None:
        first_line = "".join(self.own_lines[:1]).lower()
        return (
            first_line.upper()
            if first_line in ("daily", "weekly", "fortnightly")
            else None
        )

    @property
    def is_accepted(self) -> bool:
        return self.is_allowed and self.command is not None

    def fields(self, *names: str) -> dict:
        return {name: getattr(self, name) for name in names}


def read_mailbox(dataset: Dataset) -> list[Mail]:
    """Return the deduplicated, parsed messages ordered by message ID."""
    allowed_senders = {
        (row["report_id"], row["address"].lower())
        for row in dataset.rows("allowed_senders")
        if row["address"]
    }
    processed_ids = {row["message_id"] for row in dataset.rows("processed_messages")}
    messages = []
    for row in dataset.query("SELECT DISTINCT * FROM raw_messages ORDER BY message_id"):
        sender, body = _parse_message(row.pop("raw"))
        is_allowed = (row["report_id"], sender) in allowed_senders
        is_read = row["message_id"] in processed_ids
        messages.append(
            Mail(
                **row, sender=sender, body=body, is_allowed=is_allowed, is_read=is_read
            )
        )
    return messages


def expected_settings(dataset: Dataset, messages: list[Mail]) -> list[dict]:
    """Return the (report_id, cadence, message_id) rows after applying the accepted `messages` in order."""
    settings = {
        row["report_id"]: {**row, "message_id": None}
        for row in dataset.rows("cadence_settings")
    }
    for message in messages:
        if message.is_accepted:
            settings[message.report_id] = {
                "report_id": message.report_id,
                "cadence": message.command,
                "message_id": message.message_id,
            }
    return list(settings.values())


def _parse_message(raw: bytes | None) -> tuple[str | None, str | None]:
    """Parse the sender and body with the standard library's newer email API, which the jobs do not use."""
    if raw is None:
        return None, None
    message = message_from_bytes(raw, policy=policy.default)
    sender = (
        message["From"].addresses[0].addr_spec.lower().strip("<>")
        if message["From"]
        else None
    )
    text_parts = []
    for part in message.walk():
        if part.get_content_type() == "text/plain" or not message.is_multipart():
            try:
                part.set_param(
                    "charset", codecs.lookup(part.get_content_charset("utf-8")).name
                )
                text_parts.append(part.get_content(errors="ignore"))
            except LookupError:
                return sender or None, None
    return sender or None, "".join(text_parts)
