"""Quality filters with adaptive thresholds per language and source, implemented entirely as SQL expressions.

A cutoff that suits English news is wrong for German or for source code, so each signal is compared
with the quartiles of the document's own group and only extreme outliers are dropped. Unlike
percentile trimming, this removes no documents from a clean group.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    map_from_entries,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from daybrief.functions.text import or_empty
from daybrief.llm.documents import (
    DOCUMENT_KEY,
    attach,
    document_key,
    alias_columns,
    materialize,
    materialize_without_broadcast,
    unused_column_name,
)
from daybrief.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    window_at,
    window_hashes,
    split_words,
)
from daybrief.llm.quantiles import estimate_quantiles, build_sketches

GROUP_KEYS = ("lang", "source")

# Base rules, applied to every group.
MIN_WORDS = 20
REPEAT_WINDOW_WORDS = 8
MAX_REPEAT_PERCENT = 30

# Smaller groups fall back to language-level thresholds, then to corpus-level ones.
MIN_GROUP_SIZE = 50
# A value is an outlier beyond this many interquartile ranges from the nearer quartile (Tukey's outer fence).
FENCE_MULTIPLIER = 3.0


class QualitySignal(NamedTuple):
    """A ratio of two counts. `margin` widens its fences, because a clean group may have zero spread."""

    numerator: str
    denominator: str
    margin: float
    has_floor: bool = False


QUALITY_SIGNALS: Mapping[str, QualitySignal] = {
    "word_length": QualitySignal("word_chars", "n_words", margin=2.0, has_floor=True),
    "symbols": QualitySignal("n_symbols", "n_words", margin=0.1),
    "capitals": QualitySignal("n_capitals", "word_chars", margin=0.15),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", margin=0.4),
    "repeated_passages": QualitySignal("n_repeat_words", "n_words", margin=0.25),
    "doubled_words": QualitySignal("n_doubled_words", "n_words", margin=0.1),
}


def evaluate_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return doc_id, lang, source, the `text_counts`, `base_failed`, `kept` and `outliers` for each row of `docs`.

    A document is kept if it passes the base rules and none of its signals is an outlier for its
    `lang` and `source`. Thresholds are computed from all of `docs` unless precomputed ones are given;
    groups missing from those are checked against the base rules only. A null language or source is
    treated as a distinct value. Null and empty texts fail the base rules, and duplicate rows each
    count toward the quartiles.
    """
    return _apply_quality_rules(docs, thresholds).drop(*DOCUMENT_KEY)


def filter_quality(docs: DataFrame, thresholds: DataFrame | None = None) -> DataFrame:
    """Return the rows of `docs` that pass `evaluate_quality`, unchanged."""
    flag_col = unused_column_name(docs)
    rejected = (
        _apply_quality_rules(docs, thresholds)
        .filter("not kept")
        .select(*_row_key(), lit(True).alias(flag_col))
    )
    return (
        attach(docs, materialize_without_broadcast(rejected.distinct()), _row_key())
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules, over the full text. All are 0 for null text.

    Words are split on ASCII whitespace and lines on line feeds. `n_lines` counts lines containing a
    word, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words` counts words
    covered by an 8-gram that occurs at least twice in the text. `n_doubled_words` counts words equal
    to the previous word.
    """

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        def count_matching_chars(pattern: str) -> Column:
            return length(full_text) - length(regexp_replace(full_text, pattern, ""))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": count_matching_chars("[#*$%&|<>]+"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_capitals": count_matching_chars(r"\p{Lu}+"),
            "n_doubled_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split_and_count(full_text: Column) -> Column:
        non_blank_lines = F.filter(
            split(full_text, "\n"), lambda line: line.rlike(WORD_PATTERN)
        )
        return bind_once(
            split_words(full_text),
            lambda words: bind_once(
                non_blank_lines, lambda lines: build_counts(full_text, words, lines)
            ),
        )

    return bind_once(or_empty(text), split_and_count)


def build_signal_sketches(counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal from rows with `text_counts` columns.

    Documents that fail the base rules are excluded. Results can be merged with a union.
    """
    signal_values = array(
        *(
            struct(lit(name).alias("signal"), _signal_ratio(name).alias("value"))
            for name in QUALITY_SIGNALS
        )
    )
    return build_sketches(
        counts.filter(~_fails_base_rules()).select(*GROUP_KEYS, inline(signal_values)),
        [*GROUP_KEYS, "signal"],
        col("value"),
    )


def compute_adaptive_thresholds(
    sketches: DataFrame,
    min_group_size: int = MIN_GROUP_SIZE,
    fence_multiplier: float = FENCE_MULTIPLIER,
) -> DataFrame:
    """Compute `fences` per language and source: a map from signal to (low, high) bounds, before margins."""
    keys_by_level = {
        "own": [*GROUP_KEYS, "signal"],
        "language": ["lang", "signal"],
        "corpus": ["signal"],
    }
    groups = sketches.select(*keys_by_level["own"]).distinct()
    fence_distance = fence_multiplier * (col("upper") - col("lower"))
    bounds = struct(
        (col("lower") - fence_distance).alias("low"),
        (col("upper") + fence_distance).alias("high"),
    )
    for level, keys in keys_by_level.items():
        quartiles = estimate_quantiles(sketches, keys, {"lower": 0.25, "upper": 0.75})
        eligible_groups = quartiles.filter(
            col("count") >= (1 if level == "corpus" else min_group_size)
        )
        groups = attach(
            groups,
            eligible_groups.select(*keys, bounds.alias(level)),
            {key: col(key) for key in keys},
        )
    entry = struct("signal", coalesce(*keys_by_level))
    return groups.groupBy(*GROUP_KEYS).agg(
        map_from_entries(collect_list(entry)).alias("fences")
    )


def _apply_quality_rules(docs: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    """Apply the rules in a single scan of the texts: materialize the counts, sketch them, and join the thresholds."""
    counts = materialize(
        docs.select(
            "doc_id",
            *alias_columns(_row_key()),
            inline(array(text_counts(col("text"))))
        )
    )
    if thresholds is None:
        thresholds = materialize(
            compute_adaptive_thresholds(materialize(build_signal_sketches(counts)))
        )

    def flag_outlier(name: str, signal: QualitySignal) -> Column:
        # Ratios are noisier for short texts, so their margins are up to twice as wide.
        margin = signal.margin * (
            1 + sqrt(MIN_WORDS / greatest("n_words", lit(MIN_WORDS)))
        )
        fences = try_element_at("fences", lit(name))
        too_low = lit(signal.has_floor) & (_signal_ratio(name) < fences["low"] - margin)
        return when(too_low | (_signal_ratio(name) > fences["high"] + margin), name)

    outliers = array_compact(
        array(*(flag_outlier(name, signal) for name, signal in QUALITY_SIGNALS.items()))
    )
    result_columns = {
        "base_failed": _fails_base_rules(),
        "kept": ~_fails_base_rules() & (size(outliers) == 0),
        "outliers": outliers,
    }
    return (
        attach(counts, thresholds, {key: col(key) for key in GROUP_KEYS})
        .withColumns(result_columns)
        .drop("fences")
    )


def _row_key() -> dict[str, Column]:
    return document_key() | {key: col(key) for key in GROUP_KEYS}


def _signal_ratio(name: str) -> Column:
    return try_divide(
        QUALITY_SIGNALS[name].numerator, QUALITY_SIGNALS[name].denominator
    )


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Candidates are found by hash, then verified word for word."""

    def find_duplicate_starts(entries: Column) -> Column:
        def filter_duplicates(sorted_entries: Column) -> Column:
            def is_duplicate(entry: Column, i: Column) -> Column:
                return reduce(
                    lambda a, b: a | b,
                    (
                        entry["key"] == get(sorted_entries, i + offset)["key"]
                        for offset in (-1, 1)
                    ),
                )

            return F.filter(sorted_entries, is_duplicate)["start"]

        return bind_once(sort_array(entries), filter_duplicates)

    def make_entry(key: Column, start: Column) -> Column:
        return struct(key.alias("key"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(
                start - get(starts, i - 1), lit(REPEAT_WINDOW_WORDS)
            ),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(hashes: Column) -> Column:
        candidate_starts = find_duplicate_starts(transform(hashes, make_entry))
        candidate_windows = transform(
            candidate_starts,
            lambda start: make_entry(
                concat_ws(" ", *window_at(words, start, REPEAT_WINDOW_WORDS)), start
            ),
        )
        repeated_count = bind_once(
            sort_array(find_duplicate_starts(candidate_windows)), count_covered_words
        )
        return when(size(array_distinct(hashes)) == size(hashes), 0).otherwise(
            repeated_count
        )

    return bind_once(window_hashes(words, REPEAT_WINDOW_WORDS), count_from_hashes)
