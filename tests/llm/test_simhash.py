"""Test SimHash groups against an all-pairs comparison, and verify the recall guarantee of the Golay keys."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from daybrief.llm.golay import GolayCode
from daybrief.llm.queries import simhash_groups
from daybrief.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents,
    sort_and_encode_texts,
    edge_case_texts,
    generate_text,
    sample_folder,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def reference_simhash(data):
    words = data.lower().split()
    shingles = (
        [b" ".join(words[pos : pos + 3]) for pos in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def reference_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_close_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def brute_force_groups(texts):
    doc_fingerprints = [
        (doc_id, reference_simhash(data))
        for doc_id, data in sort_and_encode_texts(texts)
    ]
    fingerprints = [value for _, value in doc_fingerprints]
    components = reference_components(fingerprints, find_close_pairs(fingerprints, 3))
    return Counter(
        (
            doc_id,
            value,
            next(
                other_id
                for other_id, other in doc_fingerprints
                if other in components[value]
            ),
        )
        for doc_id, value in doc_fingerprints
    )


def test_nearby_returns_codewords_of_word_and_its_one_bit_neighbours():
    code = GolayCode()
    words = np.random.default_rng(0).integers(0, 1 << 23, 500)
    neighbour_codewords = np.stack(
        [code.nearby(words ^ (1 << bit >> 1))[:, 0] for bit in range(24)], axis=1
    )
    assert [set(row) for row in code.nearby(words)] == [
        set(row) for row in neighbour_codewords
    ]
    assert {len(set(row)) for row in neighbour_codewords} == {1, 6}


@pytest.mark.parametrize(
    "fingerprint", [0, -1, 0x1234_5678_9ABC_DEF0, -0x7A3C_19E5_D204_88B1]
)
def test_fingerprints_within_hamming_distance_three_share_a_key(fingerprint):
    flip_masks = [
        sum(bits)
        for count in (1, 2, 3)
        for bits in combinations([1 << bit for bit in range(64)], count)
    ]
    code = GolayCode()
    neighbours = np.array(flip_masks, np.uint64).view(np.int64) ^ fingerprint
    keys, neighbour_indices = code.keys(neighbours)
    assert len(
        set(neighbour_indices[np.isin(keys, code.keys(np.array([fingerprint]))[0])])
    ) == len(neighbours)


@pytest.mark.parametrize(("distance", "bucket_limit"), [(3, 2048), (3, 24), (1, 8)])
def test_connected_components_match_all_pairs_comparison(spark, distance, bucket_limit):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), n % 7)) for n in range(750)
    ]
    fingerprints = {
        (centres[n % 3] ^ mask) - 2**63 for n, mask in enumerate(flip_masks)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, bucket_limit).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_groups_match_brute_force_on_sample_corpus(spark):
    rows = collect_tuples(simhash_groups(spark, sample_folder()), "*")
    assert all(
        len(hex_digits) == 16 and hex_digits == hex_digits.lower()
        for _, hex_digits, _ in rows
    )
    assert Counter(
        (doc_id, int(hex_digits, 16), group_id) for doc_id, hex_digits, group_id in rows
    ) == brute_force_groups(read_sample_texts())


def test_groups_match_brute_force_on_edge_cases(spark, at_scale):
    texts = [
        *edge_case_texts(),
        (1, "One TWO É"),
        (2, "one\ttwo É"),
        (3, "one two é"),
        (4, "a b c d"),
        (5, "x " * 70_000),
    ]
    rows = collect_tuples(find_near_duplicate_groups(make_documents(spark, texts)), "*")
    assert Counter(
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in rows
    ) == brute_force_groups(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_text("text", 3000)
    rows = [
        (5, text, "bb"),
        (5, text, "aa"),
        (6, text + " more"),
        (None, text),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "fingerprint", "leader", "rank", "row"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert collect_tuples(deduped_df, "doc_id", "lang", "rank") == [
        (None, "aa", "extra"),
        (5, "aa", "extra"),
        (7, "aa", "extra"),
    ]
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError):
        link_fingerprints(spark.range(1).toDF("fingerprint"), 4)
