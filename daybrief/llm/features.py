"""Feature hashing of whole texts into sparse vectors for the linear classifiers."""

import re
import unicodedata
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from daybrief.llm.arrays import mix_hashes, run_starts

# Texts are vectorized in chunks of this size so that the working set fits in the CPU cache.
CHUNK_BYTES = 1 << 15
# Longer texts are split into pieces of about this size, which bounds memory without changing their vectors.
PIECE_BYTES = 1 << 18

CHARACTER_ORDERS = 4
CHARACTER_SLOTS = 1 << 18

# Unigrams have their own slot range, so the far more numerous word pairs cannot collide with them.
_SINGLE_SLOTS, _PAIR_SLOTS = 1 << 22, 1 << 20
WORD_SLOTS = _SINGLE_SLOTS + _PAIR_SLOTS
# Distances between the words of a pair: 1 is a bigram, and anything larger is a skip-gram.
PAIR_DISTANCES = (1, 2, 3)
# Most pairs are noise from a single text. Scaled below unigrams, they need more evidence to get a nonzero weight.
PAIR_VALUE = 0.25

_SPACE = ord(" ")
_HASH_BASE = 0x100000001B3
_WHITESPACE_PATTERN = re.compile(rb"\s")
# Maximum lookback, in symbols, of any n-gram or word pair.
_CONTEXT_LENGTH = max(CHARACTER_ORDERS - 1, *PAIR_DISTANCES)

# Code points or word hashes, and the row index of each.
Symbols = tuple[np.ndarray, np.ndarray]
# Per feature type: the distance from its first symbol to its last, and its slot at each start position.
NGrams = Iterable[tuple[int, np.ndarray]]


class SparseVectors(NamedTuple):
    """Sparse matrix in CSR format. Row `i` spans `bounds[i]:bounds[i + 1]` of both `slots` and `values`."""

    bounds: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum `entries` by row along the last axis, which must be aligned with `values`."""
        nonempty_rows = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros((*entries.shape[:-1], len(self.bounds) - 1))
        sums[..., nonempty_rows] = np.add.reduceat(
            entries, self.bounds[nonempty_rows], axis=-1
        )
        return sums


def character_counts(texts: pa.Array) -> SparseVectors:
    """Count the character n-grams up to length `CHARACTER_ORDERS` in each binary text.

    Text is lowercased, and each run of characters other than letters and marks collapses to one space.
    A text with no letters gives an empty row.
    """
    has_letter = np.zeros(len(texts), bool)

    def iter_letters() -> Iterator[Symbols]:
        for chunk_index, (characters, row_ids) in enumerate(
            _extract_word_characters(texts, "LM")
        ):
            has_letter[row_ids[_in_categories(characters, "L")]] = True
            # After the first chunk, the leading space duplicates the previous chunk's trailing space.
            yield (
                (characters[1:], row_ids[1:]) if chunk_index else (characters, row_ids)
            )

    def hash_ngrams(characters: np.ndarray) -> NGrams:
        hashes = np.ones(len(characters) + 1, np.uint64)
        for span in range(CHARACTER_ORDERS):
            hashes = mix_hashes(hashes[:-1] + characters[span:])
            yield span, _hashes_to_slots(hashes, CHARACTER_SLOTS)

    counts = _count_ngrams(iter_letters(), hash_ngrams, len(texts), CHARACTER_SLOTS)
    row_sizes = np.diff(counts.bounds)
    keep_mask = np.repeat(has_letter, row_sizes)
    return SparseVectors(
        np.append(0, np.cumsum(row_sizes * has_letter)),
        counts.slots[keep_mask],
        counts.values[keep_mask],
    )


def word_presence(texts: pa.Array) -> SparseVectors:
    """Return presence features for each binary text: 1 per word and `PAIR_VALUE` per pair at `PAIR_DISTANCES`.

    A word is a lowercased run of letters, marks and digits. A text with no words gives an empty row.
    """

    def hash_ngrams(word_hashes: np.ndarray) -> NGrams:
        yield 0, _hashes_to_slots(word_hashes, _SINGLE_SLOTS)
        for distance in PAIR_DISTANCES:
            pair_hashes = mix_hashes(
                mix_hashes(word_hashes[:-distance] + distance) + word_hashes[distance:]
            )
            yield distance, _SINGLE_SLOTS + _hashes_to_slots(pair_hashes, _PAIR_SLOTS)

    counts = _count_ngrams(
        map(_hash_words, _extract_word_characters(texts, "LMN")),
        hash_ngrams,
        len(texts),
        WORD_SLOTS,
    )
    return counts._replace(
        values=np.where(
            counts.slots < _SINGLE_SLOTS, np.float32(1), np.float32(PAIR_VALUE)
        )
    )


def _hash_words(symbols: Symbols) -> Symbols:
    """Compute a polynomial hash of each word, weighting each character by its position in the word."""
    characters, row_ids = symbols
    starts = np.flatnonzero((characters[:-1] == _SPACE) & (characters[1:] != _SPACE))
    positions = np.arange(len(characters)) - np.repeat(
        [0, *starts], np.diff(starts, prepend=0, append=len(characters))
    )
    powers = np.cumprod(np.full(positions.max(initial=0) + 1, _HASH_BASE, np.uint64))
    return (
        mix_hashes(np.add.reduceat((characters - _SPACE) * powers[positions], starts)),
        row_ids[starts],
    )


def _chunk_texts(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield (first row index, texts) chunks. A long text is split at whitespace and continues in the next chunk."""
    first_row, chunk = 0, []
    for row_id, text in enumerate(texts.to_pylist()):
        start = 0
        while whitespace := _WHITESPACE_PATTERN.search(text, start + PIECE_BYTES):
            yield first_row, [*chunk, text[start : whitespace.start()]]
            first_row = row_id
            chunk = []
            start = whitespace.start()
        chunk.append(text[start:])
    yield first_row, chunk


def _extract_word_characters(texts: pa.Array, categories: str) -> Iterator[Symbols]:
    """Yield each chunk's lowercased code points in the Unicode `categories`, with one space around each run."""
    for first_row, chunk in _chunk_texts(texts):
        padded = [f" {text.decode(errors='replace').lower()} " for text in chunk]
        lengths = np.fromiter(map(len, padded), np.int64)
        characters = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        is_word_char = _in_categories(characters, categories)
        keep_mask = is_word_char.copy()
        keep_mask[1:] |= is_word_char[:-1]
        keep_mask[np.cumsum(lengths) - lengths] = True
        row_ids = np.repeat(
            np.arange(first_row, first_row + len(chunk), dtype=np.uint32), lengths
        )
        yield ((characters - _SPACE) * is_word_char + _SPACE)[keep_mask], row_ids[
            keep_mask
        ]


def _in_categories(characters: np.ndarray, categories: str) -> np.ndarray:
    """Return a mask of the code points whose Unicode category starts with one of the letters in `categories`."""
    lookup = np.bincount(characters) > 0
    code_points = np.flatnonzero(lookup)
    lookup[code_points] = [
        unicodedata.category(chr(code_point))[0] in categories
        for code_point in code_points.tolist()
    ]
    return lookup.take(characters)


def _hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return (hashes >> (65 - n_slots.bit_length())).astype(np.uint32)


def _count_ngrams(
    chunks: Iterable[Symbols],
    hash_ngrams: Callable[[np.ndarray], NGrams],
    rows: int,
    n_slots: int,
) -> SparseVectors:
    """Count the n-grams that do not cross a row boundary, by sorting packed (row, slot) integer keys."""
    slot_bits = (n_slots - 1).bit_length()
    key_dtype = np.uint32 if rows << slot_bits < 1 << 32 else np.uint64

    def count_chunk(
        symbols: np.ndarray, row_ids: np.ndarray, context_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        key_arrays = []
        for span, slots in hash_ngrams(symbols):
            should_count = row_ids[: len(slots)] == row_ids[span:]
            should_count[: max(0, context_length - span)] = False
            key_arrays.append(
                row_ids[span:][should_count].astype(key_dtype, copy=False) << slot_bits
                | slots[should_count]
            )
        keys = np.concatenate(key_arrays)
        keys.sort()
        starts = run_starts(keys)
        return keys[starts], np.diff(starts, append=len(keys))

    keys, counts = reduce(_merge_counts, starmap(count_chunk, _with_context(chunks)))
    bounds = np.searchsorted(keys, np.arange(rows + 1, dtype=key_dtype) << slot_bits)
    return SparseVectors(
        bounds,
        (keys & ((1 << slot_bits) - 1)).astype(np.int64),
        counts.astype(np.float32),
    )


def _with_context(
    chunks: Iterable[Symbols],
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each chunk's symbols and row indices prefixed with the preceding context, and that context's length."""
    context = None
    for chunk in chunks:
        symbols, row_ids = map(np.append, context, chunk) if context else chunk
        yield symbols, row_ids, len(row_ids) - len(chunk[1])
        context = symbols[-_CONTEXT_LENGTH:], row_ids[-_CONTEXT_LENGTH:]


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (sorted keys, counts) pairs, summing the counts by key."""
    keys, counts = map(np.concatenate, zip(*tallies))
    order = np.argsort(keys, kind="stable")
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)
