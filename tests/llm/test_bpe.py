"""Test the prefix BPE encoder against tiktoken and the reference merge algorithm."""

import hashlib
import random
from functools import cache

import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from daybrief.llm import bpe
from daybrief.llm.prefix_bpe import PrefixEncoder, Vocabulary, merge_bytes
from daybrief.llm.queries import RANK_FILE, bpe_round_trip
from daybrief.llm.words import SPLIT_PATTERN
from tests.llm.corpus import (
    edge_case_strings,
    make_documents,
    edge_case_texts,
    generate_text,
    sample_folder,
    read_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_tuples


@cache
def vocabulary():
    return Vocabulary.read(tokenizer_path(RANK_FILE))


@cache
def library():
    return tiktoken.Encoding(
        "own",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary().ranks,
        special_tokens={},
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), max_size=25, unique=True),
    st.text("ab", min_size=1, max_size=25),
)
def test_every_prefix_matches_reference_merge_for_any_rank_order(tokens, text):
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*map(str.encode, tokens), *(bytes([n]) for n in range(256))]
        )
    }
    encoder = PrefixEncoder(Vocabulary.of(ranks))
    piece = text.encode()
    table = []
    encoder.extend(table, piece[: len(piece) // 2])
    encoder.extend(table, piece)
    for end in range(1, len(piece) + 1):
        assert encoder.tokens(table[:end]) == [
            ranks[part] for part in merge_bytes(piece[:end], ranks)[0]
        ]


def test_piece_in_vocabulary_is_single_token_even_if_unreachable_by_merges():
    ranks = {bytes([n]): n for n in range(256)} | {b"abc": 256}
    encoder = PrefixEncoder(Vocabulary.of(ranks))
    assert [encoder.tokens(encoder.table(piece)) for piece in (b"abc", b"abcd")] == [
        [256],
        list(b"abcd"),
    ]


def test_round_trip_matches_tiktoken_on_sample_corpus(spark):
    encoded = [
        (doc_id, library().encode_ordinary(text), text)
        for doc_id, text in sorted(read_sample_texts())
    ]
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]
    assert collect_tuples(bpe_round_trip(spark, sample_folder()), "*") == expected


def test_round_trip_matches_tiktoken_on_edge_cases(spark):
    texts = [
        *edge_case_texts(),
        *enumerate([*edge_case_strings(2000), "a" * 30_000, " " * 5000 + "x"]),
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "ids", "decoded")
    rows = collect_tuples(
        bpe.decode(bpe.encode(docs, vocabulary()), vocabulary()),
        "text",
        "ids",
        "decoded",
    )
    assert len(rows) == len(texts)
    for text, ids, decoded in rows:
        assert (ids, decoded) == (
            library().encode_ordinary(text or ""),
            (text or "").encode(),
        )
    assert bpe.decode(bpe.encode(docs.limit(0), vocabulary()), vocabulary()).isEmpty()


def test_unicode_letter_and_digit_classes_match_tiktoken(spark):
    # An apostrophe and an 's' form one piece after a letter or digit, but two after any other symbol.
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(f"{chr(code_point)}'s " for code_point in code_points[offset::8])
        for offset in range(8)
    ]
    rows = collect_tuples(
        bpe.encode(make_documents(spark, enumerate(texts)), vocabulary()),
        "doc_id",
        "ids",
    )
    assert [ids for _, ids in rows] == library().encode_ordinary_batch(texts)


def test_invalid_utf8_round_trips_and_invalid_ids_decode_to_null(spark):
    # Synthetic text with deliberately invalid UTF-8.
    invalid_utf8 = b"caf\xc3 \xff\xfe ok \xe2\x80"
    docs = spark.range(1).select(lit(invalid_utf8).cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(docs, vocabulary()).drop("text"), vocabulary()).first()[
            "decoded"
        ]
        == invalid_utf8
    )
    ids_df = spark.createDataFrame(
        enumerate([None, [64, None], [-1], [10**6], [], [64]]), "n int, ids array<int>"
    )
    decoded = [
        value
        for _, value in collect_tuples(bpe.decode(ids_df, vocabulary()), "n", "decoded")
    ]
    assert decoded == [None] * 4 + [b"", b"a"]


def test_incremental_edits_match_full_reencoding(spark):
    rng = random.Random(0)
    strings = edge_case_strings(1500)
    rows = [
        (old, rng.randint(-1, len(old) + 1), rng.randint(0, 4), rng.choice(strings)[:3])
        for old in strings
    ]
    rows += [(None, None, None, "new"), ("kept", 2, 10**9, None)]
    indexed_rows = [(n, *row) for n, row in enumerate(rows)]
    edits = spark.createDataFrame(
        indexed_rows, "n int, text string, at int, size int, new string"
    )
    edited = bpe.apply_edit(
        bpe.encode_for_editing(edits, vocabulary()),
        vocabulary(),
        *map(col, ("at", "size", "new")),
    )
    actual = collect_tuples(edited, "n", "text", "ids", "last_tokens")
    assert actual == collect_tuples(
        bpe.encode_for_editing(edited, vocabulary()), "n", "text", "ids", "last_tokens"
    )
    expected = [
        old[: max(start, 0)] + new + old[max(start, 0) + size :]
        for old, start, size, new in rows[:-2]
    ] + ["new", "ke"]
    assert [row[1:3] for row in actual] == [
        (text, library().encode_ordinary(text)) for text in expected
    ]


def test_reencodes_only_text_near_the_edit(spark):
    texts = [generate_text(1, 2000), "日本語の文章。" * 2000, "ab" * 4000]
    encoded = bpe.encode_for_editing(
        make_documents(spark, enumerate(texts)), vocabulary()
    )
    appended = collect_rows(bpe.append(encoded, vocabulary(), lit("abc")))
    edited = collect_rows(
        bpe.apply_edit(
            encoded.filter("doc_id < 2"), vocabulary(), lit(5000), lit(3), lit("x y")
        )
    )
    for row in appended + edited:
        assert row["n_encoded"] < 40 and row["ids"] == library().encode_ordinary(
            row["text"]
        )
