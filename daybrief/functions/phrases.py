"""Whole-phrase matching for phrases stored in columns.

A phrase matches if it appears literally in the text, ignoring case, with no letter, combining mark,
digit or underscore directly before or after it. All regex patterns here are constant, because compiling
one per phrase and row would cost more than the search.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    contains,
    exists,
    format_string,
    instr,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring,
    transform,
    when,
)

from daybrief.functions.text import non_blank_entries

_WORD_CHARACTERS = r"\p{L}\p{M}\p{Nd}_"

# Text and phrases are lowercased, so uppercase letters are safe to use as sentinels.
_FIELD_SEPARATOR = " X "


def build_search_text(*fields: Column | str) -> Column:
    """Lowercase and concatenate `fields`, using a separator that prevents matches across fields."""
    return concat_ws(_FIELD_SEPARATOR, lit(""), *map(lower, fields))


def normalize_phrases(entries: Column) -> Column:
    """Trim and lowercase user-entered phrases and drop blanks. A null array becomes empty."""
    return transform(non_blank_entries(entries), lower)


def contains_phrase(phrase: Column, text: Column) -> Column:
    """Check whether a trimmed, lowercase, non-empty `phrase` occurs in `text` from `build_search_text`.

    Checking the first occurrence is usually enough. Word boundaries are only marked if it is part of a longer word.
    """
    start = instr(text, phrase)
    adjacent_chars = concat(
        substring(text, start - 1, 1), substring(text, start + length(phrase), 1)
    )
    is_whole_phrase = when(
        has_word(adjacent_chars),
        contains(_mark_word_boundaries(text), _mark_word_boundaries(phrase)),
    ).otherwise(True)
    return contains(text, phrase) & is_whole_phrase


def contains_any_phrase(phrases: Column, *fields: Column | str) -> Column:
    """Check whether any phrase from `normalize_phrases` occurs in any of `fields`. Never returns null."""
    # Wrap the search text in an array so it is built once per row rather than once per phrase.
    has_match = exists(
        array(build_search_text(*fields)),
        lambda text: exists(phrases, lambda phrase: contains_phrase(phrase, text)),
    )
    return coalesce(has_match, lit(False))


def tokens(text: Column) -> Column:
    """Return the distinct words and single symbols in `text`. A text that matches a phrase contains all its tokens."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"[{_WORD_CHARACTERS}]+|\S"), 0)
    )


def has_word(text: Column) -> Column:
    """Check whether `text` contains a word character."""
    return text.rlike(f"[{_WORD_CHARACTERS}]")


def whole_word_pattern(words: list[str]) -> str:
    """Build a regex whose first group captures any of `words` as a whole word. The words are not escaped."""
    return rf"(?:\A|[^{_WORD_CHARACTERS}])({'|'.join(words)})(?![{_WORD_CHARACTERS}])"


def _mark_word_boundaries(text: Column) -> Column:
    """Insert 'S' wherever a phrase can start in `text` and 'E' wherever one can end.

    A phrase matches if and only if the marked text contains the marked phrase.
    """
    return format_string("S%sE", regexp_replace(text, f"[^{_WORD_CHARACTERS}]", "E$0S"))
