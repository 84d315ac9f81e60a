"""Parse raw MIME email messages."""

import codecs
import email
import re
from collections.abc import Iterator
from email.message import Message
from email.utils import parseaddr

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf, regexp_extract, regexp_replace

from daybrief.functions.text import null_if_empty, trimmed

DEFAULT_CHARSET = "utf-8"

# Matches one line of a header block: a field, a continuation line, or an mbox "From " envelope line.
_HEADER_LINE_PATTERN = r"(?:[!-9;-~]*+:|[ \t]|From )[^\n]*+\n"

# The stdlib parser recurses into nested parts. Recursion stops at this depth, and deeper parts are parsed separately.
_MAX_PARSER_DEPTH = 50
_ADDRESS_TOKEN_PATTERN = re.compile(r"\\.|<[^<>()\"]*>|[()\"]")


def extract_message_text(messages: DataFrame) -> DataFrame:
    """Add the `sender` and the plain-text `body` of each `raw` message.

    A message that cannot be decoded gets an `error` instead of a body and never fails the job.
    """

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for raw_messages in batches:
            yield pd.DataFrame(
                map(_decode_message, raw_messages), columns=["sender", "body", "error"]
            )

    # Mark the UDF as nondeterministic so that a filter on its result does not decode each message twice.
    decode_udf = pandas_udf(
        decode, "sender string, body string, error string"
    ).asNondeterministic()
    return messages.withColumn("_decoded", decode_udf("raw")).select(
        *messages.columns, "_decoded.*"
    )


def header_value(raw: Column, name: str) -> Column:
    """Extract the first top-level `name` header of a raw message, unfolded and trimmed; null if absent or empty."""
    pattern = rf"(?i)\A(?:(?!{name}:){_HEADER_LINE_PATTERN})*+{name}:([^\n]*+(?:\n[ \t][^\n]*+)*+)"
    folded_value = regexp_extract(raw.cast("string"), pattern, 1)
    return null_if_empty(trimmed(regexp_replace(folded_value, r"\r?\n", "")))


class _Part(Message):
    """A MIME part that defers parsing its payload when nested at `_MAX_PARSER_DEPTH`."""

    depth = 0

    def attach(self, payload: "_Part") -> None:
        payload.depth = self.depth + 1
        super().attach(payload)

    def get_content_type(self) -> str:
        return (
            "application/octet-stream"
            if self.depth == _MAX_PARSER_DEPTH
            else super().get_content_type()
        )

    def opened(self) -> "_Part":
        """Return this part with its actual content type and subparts, parsing it now if parsing was deferred."""
        if self.depth < _MAX_PARSER_DEPTH:
            return self
        headers = [*self.raw_items(), ("Content-Type", self.get_default_type())]
        source = (
            "".join(f"{name}: {value}\n" for name, value in headers)
            + "\n"
            + self._payload
        )
        return email.message_from_string(source, _Part)


def _decode_message(raw: bytes | None) -> tuple[str | None, str | None, str | None]:
    if raw is None:
        return None, None, "the message has no content"
    sender = None
    try:
        message = email.message_from_bytes(raw, _Part)
        sender = _extract_sender(message)
        return (
            sender,
            "".join(
                map(
                    _decode_part_text,
                    (
                        _iter_plain_text_parts(message)
                        if message.is_multipart()
                        else [message]
                    ),
                )
            ),
            None,
        )
    except Exception as exc:
        return sender, None, ascii(exc)


def _iter_plain_text_parts(message: _Part) -> Iterator[_Part]:
    stack = [message]
    while stack:
        part = stack.pop().opened()
        if part.is_multipart():
            stack += reversed(part.get_payload())
        elif part.get_content_type() == "text/plain":
            yield part


def _extract_sender(message: Message) -> str | None:
    header = next(
        (value for name, value in message.raw_items() if name.lower() == "from"), ""
    )
    # The parser stores non-ASCII bytes as surrogate escapes; modern email encodes them as UTF-8.
    unfolded = b"".join(header.encode("ascii", "surrogateescape").splitlines()).decode(
        errors="ignore"
    )
    return (
        _extract_bracketed_address(unfolded) or parseaddr(unfolded)[1]
    ).lower() or None


def _extract_bracketed_address(header: str) -> str:
    """Return the last <address> outside quotes and comments. Preceding text is a display name, even if unquoted."""
    address, is_quoted, comment_depth = "", False, 0
    for token in _ADDRESS_TOKEN_PATTERN.findall(header):
        if token == '"' and not comment_depth:
            is_quoted = not is_quoted
        elif token in "()" and not is_quoted:
            comment_depth = (
                comment_depth + 1 if token == "(" else max(comment_depth - 1, 0)
            )
        elif token.startswith("<") and not is_quoted and not comment_depth:
            address = token
    return parseaddr(address)[1]


def _decode_part_text(part: Message) -> str:
    charset = codecs.lookup(part.get_content_charset() or DEFAULT_CHARSET).name
    text = part.get_payload(decode=True).decode(charset, errors="ignore")
    # Some charsets can produce lone surrogates. Drop them, since they cannot be stored as UTF-8.
    return text.encode(errors="ignore").decode()
