"""Email address parsing and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

from daybrief.functions.text import WHITESPACE_CHARS, normalize_text, null_if_empty


def is_deliverable(address: Column) -> Column:
    """Check whether `address` has exactly one '@', text on both sides of it and no whitespace."""
    return address.rlike(rf"\A[^@{WHITESPACE_CHARS}]+@[^@{WHITESPACE_CHARS}]+\z")


def sender_address(mailbox: Column) -> Column:
    """Extract the lowercase address from 'Name <address>' or a plain address, or null if it is empty."""
    return null_if_empty(
        normalize_text(substring_index(substring_index(mailbox, "<", -1), ">", 1))
    )
