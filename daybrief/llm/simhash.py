"""Detect near-duplicate documents with SimHash, using Golay-code keys for candidate generation."""

from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh64_intdigest

from daybrief.llm.arrays import Batches, chunks, with_kernel_columns
from daybrief.llm.documents import (
    DOCUMENT_KEY,
    doc_id_from_key,
    document_key,
    alias_columns,
    materialize,
    materialize_without_broadcast,
    text_bytes,
)
from daybrief.llm.golay import MAX_DISTANCE, GolayCode
from daybrief.operators.graphs import connected_components
from daybrief.operators.skew import MergeableAggregate, top_k, with_group_aggregates

SHINGLE_WORDS = 3
MAX_BUCKET_SIZE = 2048

_SEED = 42
_TEXT_CHUNK_BYTES = 4 << 20
_SHINGLE_BATCH_SIZE = 1 << 15
_KEYING_CHUNK_BYTES = 1 << 18
_BUCKET_CHUNK_BYTES = 4 << 20


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add `fingerprint`, a signed 64-bit SimHash computed by bitwise majority vote over the text's shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased, joined by spaces and hashed
    with XXH64. Repeated shingles count each time, and a tied bit is 0. A text with fewer words forms
    a single shingle. A null or blank text has fingerprint 0.
    """

    def kernel(texts: pa.Array) -> list[pa.Array]:
        fingerprints = b"".join(
            _simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return [pa.array(np.frombuffer(fingerprints, "<i8"))]

    return with_kernel_columns(
        docs, text_bytes(), lambda: kernel, "fingerprint long", _TEXT_CHUNK_BYTES
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return one row (doc_id, fingerprint, component_id) for each row of `docs`.

    Documents are linked if their fingerprints are within Hamming distance `max_distance`, with no false
    negatives. `component_id` is the smallest `doc_id` in the connected component, and is null only if
    all its ids are null. Texts without words are linked like any others.
    """
    grouped = _assign_group_leaders(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id",
        "fingerprint",
        doc_id_from_key(col("leader.doc")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group from `find_near_duplicate_groups`, with all its columns.

    If that document has several rows, keep the one whose non-text columns sort first as JSON.
    """
    leaders = materialize_without_broadcast(
        _assign_group_leaders(docs, shingle_words, max_distance)
        .select("leader.*")
        .distinct()
    )
    tiebreaker = to_json(struct("*").dropFields("text"))
    keyed_rows = docs.select(
        *alias_columns(document_key() | {"row": struct("*"), "others": tiebreaker})
    )
    # Both steps partition by the document key, so the texts are shuffled only once.
    deduplicated = top_k(keyed_rows, DOCUMENT_KEY, [col("others")], 1)
    return deduplicated.join(leaders, list(DOCUMENT_KEY), "left_semi").select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (a, b) between distinct `fingerprint` values, giving the same components as all pairs within `max_distance`.

    Fingerprints that share a key are compared in one task, which emits one edge per fingerprint
    rather than every pair. No task receives a bucket larger than `max_bucket_size`. Oversized buckets
    are split repeatedly, again using the pigeonhole principle, until they are within the limit.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or max_bucket_size < 2**max_distance:
        raise ValueError(
            f"the distance must be 0 to {MAX_DISTANCE}, and buckets must hold 2 ** distance fingerprints"
        )
    # Each fingerprint expands to dozens of keys, so partitions sized by input bytes would be too large.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.select("fingerprint").repartition(
        num_partitions, "fingerprint"
    )
    keyed = repartitioned.mapInArrow(
        partial(_golay_keys, GolayCode()), "key long, fingerprint long"
    )
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    small_buckets = []
    for level in count():
        oversized_buckets = materialize(
            keyed.groupBy("key")
            .agg(F.count("*").alias("size"), varying_mask.alias("varying"))
            .filter(col("size") > max_bucket_size)
            .select("key", *(["varying"] if level else []))
        )
        if oversized_buckets.isEmpty():
            break
        small_buckets.append(keyed.join(oversized_buckets, "key", "left_anti"))
        members = keyed.join(oversized_buckets, "key")
        # A large cluster of near-duplicates overflows many Golay buckets at once. Pool them under one key to split it only once.
        pooled = members.select(
            lit(-1).cast("long").alias("key"), "fingerprint"
        ).distinct()
        keyed = materialize(_split_buckets(members, max_distance) if level else pooled)

    buckets = (
        reduce(DataFrame.unionByName, [*small_buckets, keyed])
        .repartition("key")
        .sortWithinPartitions("key")
    )
    return buckets.mapInArrow(partial(_verify_buckets, max_distance), "a long, b long")


def _assign_group_leaders(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (doc_id, fingerprint, leader) for each row, where `leader` is the key of its group's first document."""
    keyed = docs.select("doc_id", "text", *alias_columns(document_key()))
    fingerprints = materialize(with_simhash(keyed, shingle_words).drop("text"))
    # Exact duplicates share a fingerprint, so any number of them enter the search as one row.
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY)).alias("first")
        )
    )
    components = connected_components(
        materialize(link_fingerprints(distinct_fingerprints, max_distance))
    )
    members = distinct_fingerprints.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    members = members.withColumn("component", coalesce("component", "fingerprint"))
    with_leaders = with_group_aggregates(
        members,
        ["component"],
        ["fingerprint"],
        leader=MergeableAggregate(F.min, col("first")),
    )
    return fingerprints.join(
        materialize_without_broadcast(with_leaders.select("fingerprint", "leader")),
        "fingerprint",
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while (hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")).size:
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += hash_batch.size
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _golay_keys(code: GolayCode, batches: Batches) -> Batches:
    for chunk in chunks(batches, _KEYING_CHUNK_BYTES):
        fingerprints = chunk["fingerprint"].to_numpy()
        keys, row_indices = code.keys(fingerprints)
        yield pa.record_batch({"key": keys, "fingerprint": fingerprints[row_indices]})


def _split_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Split each bucket's varying bits round-robin into `max_distance + 1` bands. A linked pair matches in at least one band."""
    num_bands = max_distance + 1
    bits = array(*(shiftleft(lit(1).cast("long"), shift) for shift in range(64)))
    varying_bits = F.filter(bits, lambda bit: bit.bitwiseAND(col("varying")) != 0)

    def band_key(band: int) -> Column:
        band_bits = F.filter(varying_bits, lambda _, i: i % num_bands == band)
        mask = aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )
        return xxhash64("key", lit(band), col("fingerprint").bitwiseAND(mask))

    return members.select(
        explode(array(*map(band_key, range(num_bands)))).alias("key"), "fingerprint"
    )


def _verify_buckets(max_distance: int, batches: Batches) -> Batches:
    """Self-join each sorted bucket and reduce the pairs within `max_distance` to edges from each fingerprint to its component root."""
    for chunk in chunks(batches, _BUCKET_CHUNK_BYTES, group="key"):
        keys = chunk["key"].to_numpy()
        fingerprints = chunk["fingerprint"].to_numpy().view(np.uint64)
        distinct_fingerprints, vertex_ids = np.unique(
            fingerprints.view(np.int64), return_inverse=True
        )
        roots = np.arange(len(distinct_fingerprints))
        rows = np.arange(len(keys))
        bucket_end = np.searchsorted(keys, keys, "right")
        for offset in count(1):
            rows = rows[rows + offset < bucket_end[rows]]
            if not rows.size:
                break
            matched_rows = rows[
                np.bitwise_count(fingerprints[rows] ^ fingerprints[rows + offset])
                <= max_distance
            ]
            roots = _union_components(
                roots, vertex_ids[matched_rows], vertex_ids[matched_rows + offset]
            )
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {
                "a": distinct_fingerprints[non_roots],
                "b": distinct_fingerprints[roots[non_roots]],
            }
        )


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Apply union-find to the edges (`src`, `dst`) and return each vertex's updated root."""
    while (roots[src] != roots[dst]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
