"""Column expression helpers for splitting text into words and hashing word n-grams."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    get,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    xxhash64,
)

from daybrief.functions.text import or_empty

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once.

    Spark re-evaluates every expression inside a lambda for each array element. Without this, a lambda
    that indexes into an array of words would split the whole text once per word.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def split_words(text: Column) -> Column:
    """Split `text` on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(or_empty(text), lit(WORD_PATTERN), 0)


def window_at(words: Column, start: Column, length: int) -> list[Column]:
    """Return `length` words starting at index `start`, with nulls for out-of-bounds positions."""
    return [get(words, start + offset if offset else start) for offset in range(length)]


def window_hashes(words: Column, length: int) -> Column:
    """Return a 64-bit hash of each sliding window of `length` words, in order.

    `words` should be bound with `bind_once`. An array shorter than `length` gives a single window.
    """
    starts = sequence(lit(0), greatest(size(words) - length, lit(0)))
    return transform(starts, lambda start: xxhash64(*window_at(words, start, length)))
