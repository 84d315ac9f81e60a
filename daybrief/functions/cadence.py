"""Parse cadence keywords from email replies and compute report due dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    create_map,
    date_add,
    datediff,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    try_element_at,
    upper,
)

from daybrief.functions.phrases import whole_word_pattern
from daybrief.functions.text import (
    INLINE_WHITESPACE_CHARS,
    LINE_BREAK_CHARS,
    WHITESPACE_CHARS,
    null_if_empty,
    trimmed,
)

# Days between reports. Every cycle is counted from the anchor date, which is a Monday.
CADENCE_DAYS = {"DAILY": 1, "WEEKLY": 7, "FORTNIGHTLY": 14}
CYCLE_ANCHOR = date(2024, 5, 6)
DEFAULT_CADENCE = "DAILY"

_COMMAND_WORDS = [cadence.lower() for cadence in CADENCE_DAYS]
_UNQUOTED_LINE_PATTERN = rf"(?:\A|[{LINE_BREAK_CHARS}])[{INLINE_WHITESPACE_CHARS}]*+([^>{WHITESPACE_CHARS}][^{LINE_BREAK_CHARS}]*)"


def normalize_cadence(text: Column) -> Column:
    """Trim and uppercase a stored cadence without validating it."""
    return upper(trimmed(text))


def cadence_days(cadence: Column) -> Column:
    """Return the cycle length in days, or null for an unknown cadence."""
    days_by_cadence = create_map(
        *(lit(part) for entry in CADENCE_DAYS.items() for part in entry)
    )
    return try_element_at(days_by_cadence, cadence)


def is_due(cadence: Column, day: Column, anchor: date = CYCLE_ANCHOR) -> Column:
    """Check whether a report is due on `day`. Always false for an unknown cadence."""
    return _days_into_cycle(cadence, day, anchor).eqNullSafe(0)


def next_due(cadence: Column, day: Column, anchor: date = CYCLE_ANCHOR) -> Column:
    """Return the first due date after `day`, or null for an unknown cadence."""
    return date_add(day, cadence_days(cadence) - _days_into_cycle(cadence, day, anchor))


def _days_into_cycle(cadence: Column, day: Column, anchor: date) -> Column:
    return pmod(datediff(day, lit(anchor)), cadence_days(cadence))


def first_own_line(body: Column) -> Column:
    """Return a reply's first line that is neither blank nor quoted with '>', trimmed, or null if there is none."""
    return null_if_empty(trimmed(regexp_extract(body, _UNQUOTED_LINE_PATTERN, 1)))


def reply_command(body: Column) -> Column:
    """Return the requested cadence if a reply's first unquoted line is just a cadence keyword, otherwise null."""
    cadence_by_keyword = create_map(
        *(
            lit(part)
            for keyword in _COMMAND_WORDS
            for part in (keyword, keyword.upper())
        )
    )
    return try_element_at(cadence_by_keyword, lower(first_own_line(body)))


def extract_cadence(body: Column) -> Column:
    """Return the first cadence keyword anywhere in a reply's unquoted lines, uppercased, or null if there is none."""
    unquoted_text = lower(
        array_join(regexp_extract_all(body, lit(_UNQUOTED_LINE_PATTERN), 1), "\n")
    )
    return null_if_empty(
        upper(regexp_extract(unquoted_text, whole_word_pattern(_COMMAND_WORDS), 1))
    )
