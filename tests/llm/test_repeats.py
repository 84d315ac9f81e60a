"""Test suffix-array deduplication and maximal repeat groups against brute-force reference implementations."""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybrief.llm.queries import repeat_dedup
from daybrief.llm.repeats import maximal_repeats, remove_repeats
from daybrief.llm.repeats.families import split_into_families
from daybrief.llm.repeats.suffix_array import build_suffix_array, find_repeat_groups
from daybrief.llm.spans import only_texts
from tests.llm.corpus import (
    make_documents,
    sort_and_encode_texts,
    edge_case_texts,
    generate_text,
    sample_folder,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import group_rows, collect_rows, collect_tuples


def reference_remove_repeats(texts, min_length):
    """Return (doc_id, removed spans, kept bytes) for each row by tracking every sliding window seen so far."""
    seen, results = set(), {}
    for doc_id, data in dict.fromkeys(sort_and_encode_texts(texts)):
        spans = []
        for pos in range(len(data) - min_length + 1):
            if data[pos : pos + min_length] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + min_length,
                    )
                )
            seen.add(data[pos : pos + min_length])
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        results[doc_id, data] = (
            doc_id,
            tuple(spans),
            b"".join(
                data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ),
        )
    return [results[row] for row in sort_and_encode_texts(texts)]


def assert_removal_matches_reference(spark, texts, min_length, **options):
    rows = collect_rows(
        remove_repeats(make_documents(spark, texts), min_length, **options)
    )
    actual = [
        (
            r["doc_id"],
            tuple((span["start"], span["end"]) for span in r["removed"]),
            r["kept_bytes"],
        )
        for r in rows
    ]
    assert Counter(actual) == Counter(reference_remove_repeats(texts, min_length))


def find_occurrences(strings, min_length):
    """Map each substring of at least `min_length` bytes to its set of (text index, start offset) occurrences."""
    occurrences = defaultdict(set)
    for text_index, data in enumerate(strings):
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                occurrences[data[start:end]].add((text_index, start))
    return occurrences


def reference_maximal_repeats(strings, min_length):
    """Return a Counter of (length, occurrences) for all maximal repeats.

    A repeat is maximal if, on each side, its occurrences have different adjacent bytes or one reaches a text boundary.
    """

    def is_diverse(neighbours):
        return b"" in neighbours or len(neighbours) > 1

    return Counter(
        (len(repeat), frozenset(occurrences))
        for repeat, occurrences in find_occurrences(strings, min_length).items()
        if len(occurrences) > 1
        and is_diverse({strings[n][:pos][-1:] for n, pos in occurrences})
        and is_diverse({strings[n][pos + len(repeat) :][:1] for n, pos in occurrences})
    )


def collect_repeat_groups(spark, strings, min_length, **options):
    rows = collect_rows(
        maximal_repeats(
            make_documents(spark, enumerate(map(bytes.decode, strings))),
            min_length,
            **options,
        )
    )
    groups = group_rows(rows, "group_id").values()
    assert all(row["n_occurrences"] == len(group) for group in groups for row in group)
    return Counter(
        (group[0]["length"], frozenset((row["doc_id"], row["start"]) for row in group))
        for group in groups
    )


def build_index(strings, min_length):
    return build_suffix_array(
        np.frombuffer(b"".join(strings), np.uint8),
        np.cumsum([0, *map(len, strings)]),
        min_length,
    )


def duplicate_heavy_texts():
    """Return texts with many exact duplicates, near duplicates, a common boilerplate line and periodic runs."""
    rng = random.Random(1)
    base = generate_text("base", 60)
    boilerplate = generate_text("line", 12)
    near_duplicates = [
        base[:pos] + rng.choice("xyzé") + base[pos + 1 :]
        for pos in rng.choices(range(len(base)), k=40)
    ]
    with_boilerplate = [
        f"{generate_text(n % 30, 12)} {boilerplate} {generate_text(-n, 12)}"
        for n in range(50)
    ]
    periodic = [
        generate_text(n, n % 4) + unit * rng.randint(20, 300)
        for n, unit in enumerate(["a", "ab", "the "] * 5)
    ]
    texts = (
        [base] * 30
        + near_duplicates
        + with_boilerplate
        + periodic
        + ["z" * 101, "q" * 40_000]
    )
    rng.shuffle(texts)
    return list(enumerate(texts))


BYTE_STRINGS_STRATEGY = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), min_size=1, max_size=30).map(bytes),
    min_size=1,
    max_size=5,
)


@settings(max_examples=200, deadline=None, database=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 6))
def test_suffix_array_is_sorted_with_correct_lcp_lengths(strings, min_length):
    index = build_index(strings + strings[:1], min_length)
    suffixes_by_position = [
        data[pos:] for data in strings + strings[:1] for pos in range(len(data) + 1)
    ]
    suffixes = [suffixes_by_position[position] for position in index.positions]
    assert suffixes == sorted(suffixes_by_position)
    lcp_lengths = [
        len(commonprefix(pair)) for pair in zip(suffixes, [*suffixes[1:], b""])
    ]
    assert index.shared.tolist() == [lcp * (lcp >= min_length) for lcp in lcp_lengths]


@settings(max_examples=200, deadline=None, database=None)
@given(BYTE_STRINGS_STRATEGY, st.integers(1, 6))
def test_repeat_groups_match_reference_maximal_repeats(strings, min_length):
    expected = reference_maximal_repeats(strings, min_length)
    groups = find_repeat_groups(build_index(strings, min_length))
    locations = [
        (text_index, pos)
        for text_index, data in enumerate(strings)
        for pos in range(len(data) + 1)
    ]
    members = [groups.positions[low:high] for low, high in zip(groups.low, groups.high)]
    assert (
        Counter(
            (length, frozenset(locations[pos] for pos in positions))
            for length, positions in zip(groups.length, members)
        )
        == expected
    )
    assert groups.first.tolist() == [min(positions) for positions in members]


def test_handles_block_too_large_for_packed_sort_keys():
    random_bytes = random.Random(0).randbytes(2_200_000)
    groups = find_repeat_groups(build_index([random_bytes, random_bytes[500:900]], 100))
    assert (groups.length.tolist(), sorted(groups.positions)) == (
        [400],
        [500, len(random_bytes) + 1],
    )


def test_dedup_matches_reference_on_sample_corpus(spark):
    sizes = {
        doc_id: len(data) for doc_id, data in sort_and_encode_texts(read_sample_texts())
    }
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_remove_repeats(
            read_sample_texts(), 100
        )
    ]
    assert collect_tuples(repeat_dedup(spark, sample_folder()), "*") == expected


def test_dedup_handles_edge_cases_and_min_length_boundary(spark):
    passage = generate_text("passage", 40)
    boundary_cases = [
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"[{passage[:100]}]"),
        (4, passage[:60]),
        (5, passage[60:130]),
    ]
    assert_removal_matches_reference(
        spark,
        [*edge_case_texts(), *boundary_cases, (950, generate_text("long", 30_000))],
        100,
    )


@pytest.mark.parametrize(("length", "family_limit"), [(100, 256), (100, 4), (12, 2)])
def test_splitting_skewed_anchors_does_not_change_result(
    spark, at_scale, length, family_limit
):
    assert_removal_matches_reference(
        spark, duplicate_heavy_texts(), length, family_limit=family_limit
    )


def test_family_size_does_not_exceed_limit(spark):
    segments_df = split_into_families(
        make_documents(spark, duplicate_heavy_texts()), 100, 8
    ).stretches
    assert max(size for _, size in segments_df.groupBy("family").count().collect()) <= 8


def test_group_lists_every_occurrence_of_full_passage(spark):
    passage = generate_text("passage", 50)
    duplicated_text = generate_text("copied", 20_000)
    texts = [(n, f"{'<' * n}{n}{passage}{n}") for n in range(1, 6)] + [
        (10, duplicated_text),
        (11, duplicated_text),
        (12, None),
    ]
    for family_limit in (256, 2):
        repeats_df = maximal_repeats(
            make_documents(spark, texts), family_limit=family_limit
        )
        assert collect_tuples(
            repeats_df, "doc_id", "start", "length", "n_occurrences", "is_first"
        ) == [
            *((n, n + 1, len(passage), 5, n == 1) for n in range(1, 6)),
            *((n, 0, len(duplicated_text), 2, n == 10) for n in (10, 11)),
        ]


def test_repeat_extends_across_more_frequent_substrings(spark):
    passage = generate_text("passage", 90)
    texts = [
        f"<{passage}>",
        f"[{passage}]",
        *(f"{n}{passage[150:330]}{n}" for n in range(6)),
        f"({passage[400:]})",
    ]
    strings = list(map(str.encode, texts))
    assert collect_repeat_groups(
        spark, strings, 100, family_limit=4
    ) == reference_maximal_repeats(strings, 100)


def test_overlapping_repeat_groups_are_maximal_and_cover_every_repeated_window(spark):
    rng = random.Random(2)
    fragments = [generate_text(n, 3) for n in range(6)] + ["ab" * 12]
    strings = ["".join(rng.choices(fragments, k=4)).encode() for _ in range(25)]
    groups = collect_repeat_groups(spark, strings, 15, family_limit=5)
    assert groups <= reference_maximal_repeats(strings, 15)
    repeat_counts = [
        (strings[min(occurrences)[0]][min(occurrences)[1] :][:length], len(occurrences))
        for length, occurrences in groups
    ]
    for window, occurrences in find_occurrences(strings, 15).items():
        if len(window) == 15 and len(occurrences) > 1:
            assert any(
                window in repeat and count == len(occurrences)
                for repeat, count in repeat_counts
            )


def test_exhaustive_mode_includes_repeats_rarer_than_each_of_their_windows(spark):
    passage = generate_text("passage", 24)
    strings = [
        f"{passage[:pos]}#{passage[pos + 1 :]}".encode() for pos in (5, 50, 95, 140)
    ] + [b"ab" * 14, b""]
    expected = reference_maximal_repeats(strings, 15)
    assert collect_repeat_groups(spark, strings, 15, family_limit=2) < expected
    assert (
        collect_repeat_groups(spark, strings, 15, family_limit=2, exhaustive=True)
        == expected
    )


def test_exhaustive_mode_counts_duplicate_rows_once_and_handles_empty_input(spark):
    passage = generate_text("passage", 30)
    docs = with_conflicting_columns(
        make_documents(
            spark,
            [
                (1, f"{passage} a"),
                (1, f"{passage} a"),
                (None, f"{passage}!"),
                (3, None),
            ],
        )
    )
    actual = collect_tuples(
        maximal_repeats(docs, exhaustive=True), "doc_id", "length", "n_occurrences"
    )
    assert Counter(actual) == Counter([(1, len(passage), 2), (None, len(passage), 2)])
    assert maximal_repeats(docs.limit(0), exhaustive=True).isEmpty()


def test_partially_removed_utf8_character_is_dropped_from_text(spark):
    # In UTF-8, 'é' and 'è' share their first byte, and '¨' and 'è' share their last byte.
    passage = generate_text("passage", 30)
    deduped_df = remove_repeats(
        make_documents(spark, [(1, f"a¨{passage}éb"), (2, f"cè{passage}èd"), (3, None)])
    )
    _, second, third = collect_tuples(
        deduped_df, "doc_id", "text", "kept_bytes", "n_chars"
    )
    assert (second, third) == ((2, "cd", b"c\xc3\xa8d", 2), (3, None, b"", None))


def test_handles_conflicting_columns_and_empty_input(spark):
    docs = with_conflicting_columns(
        make_documents(spark, [(1, generate_text(1, 40)), (2, generate_text(1, 40))]),
        "removed",
        "kept_bytes",
        "family",
    )
    deduped_df = only_texts(remove_repeats, docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "text", "removed", "kept_bytes")[1] == (
        2,
        "",
        "extra",
        "extra",
    )
    assert (
        remove_repeats(docs.limit(0)).isEmpty()
        and maximal_repeats(docs.limit(0)).isEmpty()
    )
