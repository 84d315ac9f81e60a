"""Test one-permutation MinHash against a reference implementation and exact Jaccard similarity."""

import statistics
from itertools import count

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64_intdigest

from daybrief.llm.minhash import MinHash
from tests.llm.corpus import (
    make_documents,
    edge_case_texts,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_tuples


def spark_hash(*parts):
    """Compute Spark's xxhash64 of bytes and (integer, byte width) pairs.

    The sign bit is flipped so that the unsigned result sorts in the same order as Spark's signed hash.
    """
    seed = 42
    for part in parts:
        seed = xxh64_intdigest(
            part if isinstance(part, bytes) else part[0].to_bytes(part[1], "little"),
            seed,
        )
    return seed ^ 1 << 63


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[pos : pos + 5]) for pos in range(max(1, len(words) - 4))}


def reference_fingerprint(text, bins, bits):
    min_hash_by_bin = {
        value * bins >> 64: value
        for value in sorted(
            (spark_hash(*shingle) for shingle in shingles(text)), reverse=True
        )
    }
    bit_string = ""
    for bin_index in range(bins):
        probes = (
            spark_hash((bin_index, 4), (attempt, 4)) * bins >> 64
            for attempt in count(4)
        )
        source_bin = (
            bin_index
            if bin_index in min_hash_by_bin
            else next(probe for probe in probes if probe in min_hash_by_bin)
        )
        bit_string += f"{spark_hash((min_hash_by_bin[source_bin] ^ 1 << 63, 8), (bin_index, 4)) % 2**bits:0{bits}b}"
    return [int(bit_string[pos : pos + 64], 2) for pos in range(0, len(bit_string), 64)]


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (64, 1)])
def test_fingerprints_match_reference_on_edge_cases(spark, bins, bits):
    fingerprinted_df = MinHash(bins=bins, bits=bits).with_fingerprints(
        make_documents(spark, edge_case_texts())
    )
    rows = collect_tuples(fingerprinted_df, "text", "fingerprint")
    assert len(rows) == len(edge_case_texts())
    assert all(
        [value % 2**64 for value in fingerprint]
        == reference_fingerprint(text, bins, bits)
        for text, fingerprint in rows
    )


@pytest.mark.parametrize("bits", [1, 4])
def test_similarity_estimates_are_accurate_and_unbiased_across_text_lengths(
    spark, bits
):
    pairs = [
        (
            generate_text(n, size),
            generate_text(n, size * (n % 7 + 3) // 10)
            + " "
            + generate_text(f"other {n}", size // 4),
        )
        for size in (30, 200, 2000)
        for n in range(60)
    ]
    minhash = MinHash(bits=bits)
    estimate = minhash.similarity(
        minhash.fingerprint(col("a")), minhash.fingerprint(col("b"))
    )
    errors = [
        value - len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b, value in spark.createDataFrame(pairs, "a string, b string")
        .withColumn("value", estimate)
        .collect()
    ]
    assert abs(statistics.mean(errors)) < 0.015
    assert statistics.stdev(errors) < (0.07 if bits == 1 else 0.045)


def test_similarity_of_equal_unrelated_and_null_fingerprints(spark):
    minhash = MinHash()
    pairs = [
        (None, " "),
        ("Two words", "two\twords"),
        ("", "word"),
        *((f"word{n}", "word") for n in range(40)),
    ]
    estimate = minhash.similarity(
        minhash.fingerprint(col("a")), minhash.fingerprint(col("b"))
    )
    values = [
        value
        for (value,) in spark.createDataFrame(pairs, "a string, b string")
        .select(estimate)
        .collect()
    ]
    assert values[:2] == [1.0, 1.0] and all(0 <= value < 0.1 for value in values[2:])
    null_fingerprint = lit(None).cast("array<long>")
    assert (
        spark.range(1)
        .select(minhash.similarity(null_fingerprint, minhash.fingerprint(lit("a"))))
        .first()[0]
        is None
    )


def test_handles_conflicting_columns_and_empty_input_without_udf_or_shuffle(spark):
    docs = with_conflicting_columns(
        spark.range(3).select(col("id").cast("string").alias("text")), "fingerprint"
    )
    fingerprinted_df = MinHash().with_fingerprints(docs)
    assert (
        fingerprinted_df.columns == docs.columns
        and len(fingerprinted_df.first()["fingerprint"]) == 16
    )
    assert not any(
        keyword in get_physical_plan(fingerprinted_df)
        for keyword in ("Python", "Arrow", "Exchange")
    )
    assert MinHash().with_fingerprints(docs.limit(0)).isEmpty()
