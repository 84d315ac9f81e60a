"""Byte-level BPE encoding, decoding and incremental re-encoding after edits.

Each match of `SPLIT_PATTERN` (a piece) is encoded separately, without special tokens. Rows are independent,
so there is no shuffle and duplicate rows are preserved. Runtime is linear in the length of a text, even if
it is a single piece. Null text encodes to no ids, and invalid UTF-8 bytes round-trip unchanged.
"""

from array import array
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, left, lit, octet_length, struct
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from daybrief.functions.text import or_empty
from daybrief.llm.arrays import Kernel, pack_bytes, unpack_bytes, with_kernel_columns
from daybrief.llm.documents import alias_columns, text_bytes
from daybrief.llm.prefix_bpe import PrefixEncoder, Vocabulary
from daybrief.llm.words import CHUNK_BYTES, SPLIT_PATTERN, WordEncoder, word_start_mask

# Number of preceding bytes that determine whether a word starts at a given byte.
_LOOK_BEHIND = 3
_EDIT_CHUNK_BYTES = 1 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of each row's full `text`."""

    def make_kernel() -> Kernel:
        encoder = _TextEncoder(vocabulary)
        encode_texts = WordEncoder(lambda words: map(encoder.packed_ids, words))

        def kernel(texts: pa.Array) -> list[pa.Array]:
            ids, offsets = encode_texts(texts)
            return [pa.ListArray.from_arrays(offsets, ids.view(np.int32))]

        return kernel

    return with_kernel_columns(
        docs, text_bytes(), make_kernel, "ids array<int>", CHUNK_BYTES
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a binary `decoded` column from `ids`. It is null if `ids` is null or contains a null or unknown id."""
    bytes_by_id = pa.array(vocabulary.spellings(), pa.large_binary())

    def kernel(id_lists: pa.Array) -> list[pa.Array]:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = bytes_by_id.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(bytes_by_id)))
        )
        row_offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        is_decodable = pc.and_(
            id_lists.is_valid(),
            np.diff(np.searchsorted(unknown_indices, row_offsets)) == 0,
        )
        data, token_offsets = unpack_bytes(tokens)
        return [
            pc.if_else(is_decodable, pack_bytes(data, token_offsets[row_offsets]), None)
        ]

    return with_kernel_columns(
        encoded_df,
        col("ids").cast("array<int>"),
        lambda: kernel,
        "decoded binary",
        CHUNK_BYTES,
    )


def encode_for_editing(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `ids` and `last_tokens`, which holds the last token of the piece prefix ending at each byte of `text`.

    Storing this table lets `apply_edit` and `append` re-encode only what a change can affect. The output
    has the same columns as theirs, as if the text had been appended to an empty string.
    """
    return _splice(
        docs,
        vocabulary,
        lit(b""),
        F.array().cast("array<int>"),
        lit(0),
        lit(0),
        text_bytes(),
    )


def apply_edit(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    start: Column,
    length: Column,
    replacement: Column,
) -> DataFrame:
    """Replace `length` characters of `text` at the 0-based `start`, in rows from `encode_for_editing`.

    The updated `text`, `ids` and `last_tokens` are identical to a full re-encode of the new text, and
    `n_encoded` is the number of bytes whose table entries were recomputed. Positions are clamped to the
    text. A null start means the end of the text, a null length 0, and a null replacement an empty string.
    """
    text = or_empty(col("text"))
    start_char = greatest(least(start.cast("long"), F.length(text)), lit(0))
    end_char = start_char + least(greatest(length, lit(0)), F.length(text))
    start_byte, end_byte = (
        octet_length(left(text, char_offset)) for char_offset in (start_char, end_char)
    )
    replacement_bytes = or_empty(replacement).cast("binary")
    return _splice(
        encoded_df,
        vocabulary,
        text_bytes(),
        col("last_tokens"),
        start_byte,
        end_byte,
        replacement_bytes,
    )


def append(encoded_df: DataFrame, vocabulary: Vocabulary, suffix: Column) -> DataFrame:
    """Append `suffix` to `text` using `apply_edit`. Encoding of the last piece resumes from its stored table."""
    return apply_edit(encoded_df, vocabulary, lit(None), lit(0), suffix)


def _splice(
    docs: DataFrame,
    vocabulary: Vocabulary,
    old: Column,
    table: Column,
    start: Column,
    end: Column,
    new: Column,
) -> DataFrame:
    def make_kernel() -> Kernel:
        encoder = _TextEncoder(vocabulary)

        def kernel(edits: pa.Array) -> list[pa.Array]:
            texts, tables, encoded_counts = zip(
                *(encoder.splice(**edit) for edit in edits.to_pylist())
            )
            list_arrays = [
                pa.array(values, pa.list_(pa.int32()))
                for values in (list(map(encoder.tokens, tables)), tables)
            ]
            return [
                pa.array(texts, pa.binary()),
                *list_arrays,
                pa.array(encoded_counts, pa.int32()),
            ]

        return kernel

    edit_struct = struct(
        *alias_columns(
            {"old": old, "table": table, "start": start, "end": end, "new": new}
        )
    )
    added_ddl = "text binary, ids array<int>, last_tokens array<int>, n_encoded int"
    spliced_df = with_kernel_columns(
        docs, edit_struct, make_kernel, added_ddl, _EDIT_CHUNK_BYTES
    )
    return spliced_df.withColumn("text", col("text").cast("string"))


class _TextEncoder(PrefixEncoder):
    """Pre-tokenizes texts into pieces and encodes each piece with `PrefixEncoder`."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__(vocabulary)
        # Used only as a regex engine. It agrees with tiktoken on which characters are letters and digits.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def packed_ids(self, text: bytes) -> bytes:
        table = []
        for piece in self._pieces(text):
            table += self.table(piece)
        return array("I", self.tokens(table)).tobytes()

    def splice(
        self, old: bytes, table: list[int] | None, start: int, end: int, new: bytes
    ) -> tuple[bytes, list[int], int]:
        """Replace `old[start:end]` with `new` and return the text, its table and the number of recomputed entries."""
        text = old[:start] + new + old[end:]
        if table is None or len(table) != len(old):
            return self.splice(b"", [], 0, 0, text)
        # Outside the words affected by the edit, the pieces and their table entries are unchanged.
        word_starts = np.flatnonzero(word_start_mask(np.frombuffer(old, np.uint8)))
        window_start = int(word_starts[word_starts < start].max(initial=0))
        window_end = int(
            word_starts[word_starts >= end + _LOOK_BEHIND].min(initial=len(old))
        )
        old_pieces = dict(self._placed_pieces(old, window_start, window_end))

        new_table = table[:window_start]
        num_encoded = 0
        length_delta = len(text) - len(old)
        for offset, piece in self._placed_pieces(
            text, window_start, window_end + length_delta
        ):
            old_offset = offset if offset < start else offset - length_delta
            if old_pieces.get(old_offset) == piece:
                new_table += table[old_offset : old_offset + len(piece)]
                continue
            # If an old piece started at this offset, reuse its entries before the edit, excluding its final entry.
            num_reused = max(
                0,
                min(
                    start - offset, len(old_pieces.get(offset, b"")) - 1, len(piece) - 1
                ),
            )
            new_table += self.table(piece, table[offset : offset + num_reused])
            num_encoded += len(piece) - num_reused
        return text, new_table + table[window_end:], num_encoded

    def _placed_pieces(
        self, text: bytes, start: int, end: int
    ) -> Iterator[tuple[int, bytes]]:
        pieces = self._pieces(text[start:end])
        return zip(accumulate(map(len, pieces), initial=start), pieces)

    def _pieces(self, text: bytes) -> list[bytes]:
        decoded = text.decode(errors="surrogateescape")
        if decoded.removeprefix(" ").isalpha():
            return [text]
        matches = self._split(decoded.encode(errors="replace").decode())
        return [
            decoded[start:end].encode(errors="surrogateescape")
            for _, (start, end) in matches
        ]
