"""Filter crawled pages against URL blocklists and allowlists as of each page's fetch time.

A list entry is a row (list_name, pattern, action, effective_at). The pattern is a domain, which also
matches its subdomains, and an optional path, which also matches its subpaths: `example.com/forum`.
The action `block` or `allow` adds the pattern to that list, and `remove` deletes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    col,
    concat,
    desc,
    element_at,
    explode,
    flatten,
    length,
    lit,
    lower,
    max_by,
    nullif,
    regexp_count,
    regexp_extract,
    rtrim,
    sequence,
    struct,
    substring_index,
    transform,
)

from daybrief.functions.text import normalize_text, null_if_empty, trimmed
from daybrief.functions.urls import enclosing_domains
from daybrief.llm.documents import (
    attach,
    materialize,
    materialize_without_broadcast,
    unused_column_name,
)
from daybrief.llm.expressions import bind_once
from daybrief.operators.skew import MergeableAggregate, OrderedGroups

# In ascending order of precedence, to break ties between entries with the same pattern, list and timestamp.
ACTIONS = ("remove", "allow", "block")

_LISTING_KEY = ["rule", "list_name"]
_INTERVAL_COLUMNS = ["valid_from", "valid_to", "action"]
_CAPTURE_KEY = ["url", "fetched_at"]
# An optional scheme and user, the host with an optional wildcard and port, and the path.
_URL_PATTERN = r"\A(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(?:\*?\.)?(\[[^\]/]*\]|[^/?#:]*)[^/?#]*([^?#]*)"


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals (rule, list_name, action, valid_from, valid_to) during which each pattern was on a list.

    `rule` is the normalized pattern. An interval includes its start and ends at the next entry for that
    rule and list; if there is none, `valid_to` is null. A null list name is treated as an empty string.
    Entries without a host, a known action or a timestamp are skipped, and duplicates count once.
    """
    host, path = _parse_host_and_path(col("pattern"))
    precedence = array_position(lit(list(ACTIONS)), normalize_text(col("action"))).cast(
        "int"
    )
    changes = (
        entries.select(
            concat(host, path).alias("rule"),
            coalesce("list_name", lit("")).alias("list_name"),
            col("effective_at").cast("timestamp").alias("valid_from"),
            nullif(precedence, lit(0)).alias("strength"),
        )
        .dropna()
        .groupBy(*_LISTING_KEY, "valid_from")
        .agg(element_at(lit(list(ACTIONS)), F.max("strength")).alias("action"))
    )
    latest_first = OrderedGroups(_LISTING_KEY, [desc("valid_from")])
    next_change = MergeableAggregate(F.min, col("valid_from"))
    intervals = latest_first.with_running(
        latest_first.slice(changes), "valid_to", next_change, include_own=False
    )
    return intervals.filter(col("action") != "remove").select(
        *_LISTING_KEY, "action", "valid_from", "valid_to"
    )


def flag_blocked_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add a `blocked` flag to each capture (url, fetched_at), and the interval that determines it as `listing`.

    Of the intervals matching the URL at fetch time, the most specific takes precedence: the longest
    domain, then the longest path, then block over allow, then the list name that sorts last. If none
    matches, `listing` is null and the capture is not blocked. The same applies to a null or hostless
    URL and a null timestamp. All rows are kept, and existing columns with those two names are replaced.
    """
    with_listing = attach(
        captures,
        materialize_without_broadcast(_join_listings_as_of(captures, intervals)),
        _capture_key(),
    )
    return with_listing.withColumn("blocked", col("listing.action").eqNullSafe("block"))


def filter_captures(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return the rows of `captures`, unchanged, that `flag_blocked_captures` does not mark as blocked."""
    flag_col = unused_column_name(captures)
    blocked = _join_listings_as_of(captures, intervals).filter(
        col("listing.action") == "block"
    )
    flagged = attach(
        captures,
        materialize_without_broadcast(
            blocked.select(*_CAPTURE_KEY, lit(True).alias(flag_col))
        ),
        _capture_key(),
    )
    return flagged.filter(col(flag_col).isNull()).drop(flag_col)


def _join_listings_as_of(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join captures to intervals by unioning them into one timeline per listing and forward-filling the latest interval.

    Timelines are split into ranges to handle skew, so a host with a third of all captures spreads over many tasks.
    A capture is never joined to a rule's other intervals, however often the rule has changed.
    """
    intervals = materialize(intervals)
    # Truncate URLs to the maximum rule depth. Deeper parts cannot match, so deeply nested URLs cost no more than others.
    domain = substring_index("rule", "/", 1)
    max_labels, max_path_depth = intervals.agg(
        F.max(regexp_count(domain, lit(r"\.")) + 1), F.max(_path_depth(col("rule")))
    ).first()
    host, path = _parse_host_and_path(col("url"))
    host = substring_index(host, ".", -(max_labels or 1))
    path = substring_index(path, "/", (max_path_depth or 0) + 1)
    candidate_rules = _candidate_rules(host, path)

    distinct_captures = (
        captures.select(*(value.alias(name) for name, value in _capture_key().items()))
        .dropna()
        .distinct()
    )
    listings = materialize_without_broadcast(intervals.select(*_LISTING_KEY).distinct())
    matched_captures = distinct_captures.withColumn(
        "rule", explode(candidate_rules)
    ).join(listings, "rule")
    timeline = matched_captures.withColumn("at", col("fetched_at")).unionByName(
        intervals.select(
            *_LISTING_KEY,
            col("valid_from").alias("at"),
            struct(*_INTERVAL_COLUMNS).alias("interval")
        ),
        allowMissingColumns=True,
    )
    # Interval rows have a null URL, so they sort before captures with the same timestamp.
    time_ordered = OrderedGroups(_LISTING_KEY, [col("at"), col("url")])
    forward_filled = time_ordered.with_running(
        time_ordered.slice(timeline),
        "latest",
        MergeableAggregate(F.max, col("interval")),
    )
    is_active = col("latest").isNotNull() & coalesce(
        col("at") < col("latest.valid_to"), lit(True)
    )

    listing = struct(
        *_LISTING_KEY, "latest.action", "latest.valid_from", "latest.valid_to"
    )
    specificity = struct(
        length(domain), length("rule"), col("latest.action") == "block", "list_name"
    )
    return (
        forward_filled.filter(is_active)
        .groupBy(*_CAPTURE_KEY)
        .agg(max_by(listing, specificity).alias("listing"))
    )


def _capture_key() -> dict[str, Column]:
    return {"url": col("url"), "fetched_at": col("fetched_at").cast("timestamp")}


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return the lowercased host (null if missing) and the path without trailing slashes. Other URL components are ignored."""
    host, path = (regexp_extract(trimmed(url), _URL_PATTERN, group) for group in (1, 2))
    return null_if_empty(rtrim(lower(host), lit("."))), rtrim(path, lit("/"))


def _path_depth(path: Column) -> Column:
    return regexp_count(path, lit("/"))


def _candidate_rules(host: Column, path: Column) -> Column:
    """Return every combination of a domain that encloses `host` and a path prefix of `path`."""

    def path_prefixes(full_path: Column) -> Column:
        counts = sequence(lit(1), _path_depth(full_path) + 1)
        return transform(
            counts,
            lambda count: call_function("substring_index", full_path, lit("/"), count),
        )

    def combine_with_domains(prefixes: Column) -> Column:
        domains = bind_once(host, enclosing_domains)
        return flatten(
            transform(
                domains,
                lambda domain: transform(
                    prefixes, lambda prefix: concat(domain, prefix)
                ),
            )
        )

    return bind_once(bind_once(path, path_prefixes), combine_with_domains)
