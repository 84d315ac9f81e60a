"""Sequence packing: concatenate tokenized documents and split them into fixed-length training sequences."""

import json
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer

from daybrief.functions.text import or_empty
from daybrief.llm.arrays import (
    Batches,
    chunks,
    map_batches,
    pack_bytes,
    unpack_bytes,
    with_kernel_columns,
)
from daybrief.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    alias_columns,
    materialize,
)
from daybrief.llm.words import CHUNK_BYTES, ID_TYPE, WordEncoder, word_start_mask

SEQUENCE_LENGTH = 1024

_WORDS_PER_CALL = 128

# Maps binary texts to their concatenated token ids and the offsets that delimit each text.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = SEQUENCE_LENGTH,
    separator: int = 0,
    by_id: bool = True,
) -> DataFrame:
    """Pack documents into sequences, returning one row for each piece of a document within a sequence.

    Each whole text is encoded with the given `tokenizers` file, treating special token strings as plain
    text, and `separator` is appended. A null or empty text therefore has one token. With `by_id`,
    documents are concatenated in document key order, including duplicate rows, and the result does not
    depend on partitioning. Otherwise they are concatenated in the partition order of `docs`, which
    preserves the caller's ordering and avoids shuffling the text. In both cases, only the last
    sequence can be short.

    The output columns are `doc_id`, the piece's `start` within the document, its `length`, `doc_tokens`,
    `sequence_id`, its `offset` within the sequence, and `ids` as little-endian unsigned 32-bit integers.
    """
    utf8_bytes = make_valid_utf8(or_empty(col("text"))).cast("binary")
    texts_df = docs.select(
        *alias_columns(document_key()), "doc_id", utf8_bytes.alias("data")
    )
    if by_id:
        texts_df = texts_df.repartitionByRange(*DOCUMENT_KEY).sortWithinPartitions(
            *DOCUMENT_KEY
        )
    ordered_df = texts_df.select("doc_id", "data")
    tokenize = partial(
        _tokenize_partition,
        _make_encoder_factory(Path(tokenizer_file).read_text("utf-8")),
        separator,
    )
    encoded_df = map_batches(
        ordered_df, tokenize, "doc_id long, ids binary, doc_tokens long, within long"
    )
    # Range boundaries are sampled, so materialize to give both passes the same partitions even after retries.
    tokenized_df = materialize(encoded_df.withColumn("partition", spark_partition_id()))

    # There is only one row per partition, so both the global window and the broadcast stay small.
    totals_df = tokenized_df.groupBy("partition").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offset = F.sum("tokens").over(Window.orderBy("partition")) - col("tokens")
    with_offsets_df = tokenized_df.join(
        broadcast(totals_df.select("partition", partition_offset.alias("before"))),
        "partition",
    )

    def to_sequence_id(position: Column) -> Column:
        return call_function("div", position, lit(sequence_length))

    doc_start = col("before") + col("within")
    doc_end = doc_start + col("doc_tokens")
    sequence_start = col("sequence_id") * sequence_length
    piece_start = greatest(doc_start, sequence_start)
    piece_end = least(doc_end, sequence_start + sequence_length)
    return with_offsets_df.withColumn(
        "sequence_id",
        explode(sequence(to_sequence_id(doc_start), to_sequence_id(doc_end - 1))),
    ).select(
        "doc_id",
        (piece_start - doc_start).alias("start"),
        (piece_end - piece_start).alias("length"),
        "doc_tokens",
        "sequence_id",
        (piece_start - sequence_start).alias("offset"),
        substring(
            "ids",
            (piece_start - doc_start) * ID_TYPE.itemsize + 1,
            (piece_end - piece_start) * ID_TYPE.itemsize,
        ).alias("ids"),
    )


def assemble_sequences(
    pieces_df: DataFrame, sequence_length: int = SEQUENCE_LENGTH, padding: int = 0
) -> DataFrame:
    """Aggregate `pack_documents` output into one (sequence_id, n_tokens, boundaries, input_ids) row per sequence.

    `boundaries` lists (offset, length, doc_id, start) so that a trainer can mask cross-document
    attention. A short sequence is padded with `padding`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, sequence_length - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    parts = concat(
        "pieces.ids",
        array_repeat(lit(np.array(padding, ID_TYPE).tobytes()), pad_length),
    )
    assembled_df = sequences_df.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("boundaries"),
        aggregate(parts, lit(b""), lambda acc, part: concat(acc, part)).alias(
            "input_ids"
        ),
    )

    def unpack_ids(packed: pa.Array) -> list[pa.Array]:
        data, bounds = unpack_bytes(packed)
        return [pa.ListArray.from_arrays(bounds // ID_TYPE.itemsize, data.view("<i4"))]

    return with_kernel_columns(
        assembled_df,
        col("input_ids"),
        lambda: unpack_ids,
        "input_ids array<int>",
        CHUNK_BYTES,
    )


def _tokenize_partition(
    make_encoder: Callable[[], Encoder], separator: int, batches: Batches
) -> Batches:
    """Yield each document's token ids, token count and token offset `within` the partition."""
    encoder, token_offset = None, 0
    for chunk in chunks(batches, CHUNK_BYTES, "data"):
        encoder = encoder or make_encoder()
        ids, bounds = encoder(chunk["data"])
        ids = np.insert(ids, bounds[1:], separator)
        bounds = bounds + np.arange(len(bounds))
        columns = [
            chunk["doc_id"].cast(pa.int64()),
            pack_bytes(ids, bounds),
            np.diff(bounds),
            token_offset + bounds[:-1],
        ]
        yield pa.record_batch(columns, names=["doc_id", "ids", "doc_tokens", "within"])
        token_offset += len(ids)


def _make_encoder_factory(tokenizer_json: str) -> Callable[[], Encoder]:
    """Return a factory for per-task encoders.

    They encode distinct words if the tokenizer config guarantees identical output, and whole texts otherwise.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    can_encode_by_word = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )
    if not can_encode_by_word:
        return lambda: partial(_encode_texts, _load_tokenizer(tokenizer_json))
    # In a byte-level vocabulary, each character of a token represents one byte.
    token_bytes = np.zeros(max(model["vocab"].values()) + 1, np.int64)
    token_bytes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return lambda: WordEncoder(
        partial(_encode_words, _load_tokenizer(tokenizer_json), token_bytes)
    )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


def _encode_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    # A single-item batch runs on the task's own core and skips the offset tracking that `encode` does.
    ids = [
        tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        for text in texts.to_pylist()
    ]
    return np.fromiter(chain.from_iterable(ids), ID_TYPE), np.cumsum(
        [0, *map(len, ids)]
    )


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: list[bytes]
) -> list[bytes]:
    """Return each word's packed token ids. Words are concatenated where safe, to amortize per-call overhead."""
    data, bounds = unpack_bytes(pa.array(words, pa.binary()))
    split_mask = ~np.append(word_start_mask(data), False)[bounds]
    split_mask[::_WORDS_PER_CALL] = True
    ids, _ = _encode_texts(tokenizer, pack_bytes(data, bounds[split_mask]))
    id_bounds = np.searchsorted(np.append(0, np.cumsum(token_bytes[ids])), bounds)
    return pack_bytes(ids, id_bounds).to_numpy(zero_copy_only=False).tolist()
