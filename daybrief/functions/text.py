"""Text trimming, splitting and truncation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    transform,
)

# Unicode whitespace plus the separators U+001C to U+001F, split into line breaks and inline whitespace.
LINE_BREAK_CHARS = "\n\v\f\r\x1c\x1d\x1e\x85\u2028\u2029"
INLINE_WHITESPACE_CHARS = "\t\x1f \xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
WHITESPACE_CHARS = INLINE_WHITESPACE_CHARS + LINE_BREAK_CHARS


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace. Spark's `trim` would only remove spaces."""
    return btrim(text, lit(WHITESPACE_CHARS))


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_filled(text: Column) -> Column:
    """Check whether `text` contains a non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(trimmed(text))


def non_blank_entries(entries: Column) -> Column:
    """Drop null and blank array elements and trim the rest. A null array becomes empty."""
    return coalesce(transform(F.filter(entries, is_filled), trimmed), array())


def comma_list(text: Column) -> Column:
    """Split comma-separated text into trimmed, non-blank entries, preserving order, case and duplicates."""
    return non_blank_entries(split(text, ","))


def first_sentences(text: Column, num_sentences: int) -> Column:
    """Trim `text` and return its first `num_sentences` sentences, or all of it if it has fewer.

    A sentence ends at '.', '!' or '?' directly followed by whitespace.
    """
    sentence_pattern = rf"(?>.*?[.!?](?=[{WHITESPACE_CHARS}]))"
    return regexp_extract(
        trimmed(text), rf"(?s)\A(?:{sentence_pattern}{{{num_sentences}}}|.*)", 0
    )


def extract_letter_tokens(text: Column) -> Column:
    """Lowercase `text` and extract its maximal runs of letters, preserving order and duplicates."""
    return regexp_extract_all(lower(or_empty(text)), lit(r"\p{L}+"), 0)


def article_text(description: Column, content: Column) -> Column:
    """Return the text used to assess an article: its description, falling back to its content."""
    return coalesce(null_if_empty(description), content, lit(""))
