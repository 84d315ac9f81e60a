"""Test sequence packing against a reference that slices one concatenated token stream."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from daybrief.llm.packing import assemble_sequences, pack_documents
from daybrief.llm.queries import PACKING_TOKENIZER, packed_pieces
from tests.llm.corpus import (
    edge_case_strings,
    make_documents,
    sort_and_encode_texts,
    edge_case_texts,
    sample_folder,
    read_sample_texts,
    tokenizer_path,
    with_conflicting_columns,
)
from tests.support import collect_rows, collect_tuples

PLACEMENT_COLUMNS = ("sequence_id", "offset", "doc_id", "start", "length", "doc_tokens")


def reference_packing(
    texts, sequence_length, tokenizer_name=PACKING_TOKENIZER, separator=0
):
    """Yield the `PLACEMENT_COLUMNS` values and the serialized token IDs for each piece."""
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    position = 0
    tokenizer.encode_special_tokens = True
    for doc_id, data in sort_and_encode_texts(texts):
        token_ids = [
            *tokenizer.encode(data.decode(), add_special_tokens=False).ids,
            separator,
        ]
        start = 0
        while piece := token_ids[
            start : start + sequence_length - position % sequence_length
        ]:
            yield *divmod(position, sequence_length), doc_id, start, len(piece), len(
                token_ids
            ), np.array(piece, "<u4").tobytes()
            start = start + len(piece)
            position = position + len(piece)


def test_packing_matches_reference_on_sample_corpus(spark, at_scale):
    expected = [
        (*piece[:-1], zlib.crc32(piece[-1]))
        for piece in reference_packing(read_sample_texts(), 1024)
    ]
    assert (
        collect_tuples(
            packed_pieces(spark, sample_folder()), *PLACEMENT_COLUMNS, "ids_crc32"
        )
        == expected
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_packing_matches_reference_on_edge_cases(spark, at_scale, name):
    texts = [*edge_case_texts(), *enumerate(edge_case_strings(3000), 1000)]
    docs = with_conflicting_columns(
        make_documents(spark, texts), "ids", "partition", "offset"
    )
    pieces = pack_documents(docs, tokenizer_path(name), 64, separator=7)
    assert collect_tuples(pieces, *PLACEMENT_COLUMNS, "ids") == list(
        reference_packing(texts, 64, name, separator=7)
    )


@pytest.mark.parametrize(
    ("words", "last"), [(8, [257, 257, 257, 0]), (9, [257, 257, 257, 257, 0, 9, 9, 9])]
)
def test_sequences_are_padded_unless_length_is_power_of_two(spark, words, last):
    docs = make_documents(spark, [(1, "a"), (2, None), (3, " a" * words)])
    pieces = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), 8)
    first, second = collect_rows(
        assemble_sequences(pieces, 8, padding=9).orderBy("sequence_id")
    )
    assert (first["input_ids"], second["input_ids"]) == (
        [64, 0, 0, 257, 257, 257, 257, 257],
        last,
    )
    assert [tuple(record.values()) for record in first["boundaries"]] == [
        (0, 2, 1, 0),
        (2, 1, 2, 0),
        (3, 5, 3, 0),
    ]


def test_handles_empty_texts_and_empty_input(spark):
    docs = make_documents(spark, [(1, ""), (2, None)])
    tokenizer_file = tokenizer_path(PACKING_TOKENIZER)
    assert collect_tuples(pack_documents(docs, tokenizer_file), *PLACEMENT_COLUMNS) == [
        (0, 0, 1, 0, 1, 1),
        (0, 1, 2, 0, 1, 1),
    ]
    assert assemble_sequences(pack_documents(docs.limit(0), tokenizer_file)).isEmpty()


def test_documents_can_be_packed_in_input_order(spark):
    # IDs are in descending order and the middle partitions are empty.
    docs = (
        spark.range(60, 0, -1, 6)
        .filter("id not between 15 and 45")
        .selectExpr("id doc_id", "repeat(' a', id) text")
    )
    pieces = pack_documents(docs, tokenizer_path(PACKING_TOKENIZER), 16, by_id=False)
    token_placements = [
        (16 * sequence_id + offset + i, (doc_id, start + i))
        for sequence_id, offset, doc_id, start, length in collect_tuples(
            pieces, "sequence_id", "offset", "doc_id", "start", "length"
        )
        for i in range(length)
    ]
    expected_tokens = [
        (doc_id, pos)
        for doc_id in [*range(60, 45, -1), *range(14, 0, -1)]
        for pos in range(doc_id + 1)
    ]
    assert sorted(token_placements) == list(enumerate(expected_tokens))
