"""URL parsing. Malformed URLs never raise errors."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_replace,
    sequence,
    substring_index,
    transform,
)

from daybrief.functions.text import null_if_empty


def url_key(url: Column) -> Column:
    """Return an article's deduplication key: the URL before its first '?'."""
    return substring_index(url, "?", 1)


def url_host(url: Column) -> Column:
    """Extract the lowercase host without user info or port, or null if the URL has no host."""
    return null_if_empty(
        lower(regexp_extract(url, r"\A[A-Za-z]+://(?:[^/?#]*@)?([^/?#:]*)", 1))
    )


def enclosing_domains(host: Column) -> Column:
    """Return an array of `host` and all its parent domains."""
    label_counts = sequence(lit(1), regexp_count(host, lit(r"\.")) + 1)
    return transform(
        label_counts,
        lambda count: call_function("substring_index", host, lit("."), -count),
    )


def is_host_name(domain: Column) -> Column:
    """Check whether `domain` is two or more dot-separated labels of ASCII letters, digits and hyphens."""
    return domain.rlike(r"\A[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++\z")


def outlet_name(host: Column) -> Column:
    """Normalize a host or traffic source for matching: lowercase it and strip a leading 'www.' or 'm.'."""
    return regexp_replace(lower(host), r"\A(?:www|m)\.", "")
