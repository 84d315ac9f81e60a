"""Word-level caching for byte-level tokenizers that use GPT-2 pre-tokenization."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from daybrief.llm.arrays import pack_bytes, unpack_bytes

# GPT-2 pre-tokenization regex. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Token IDs are packed as little-endian uint32 bytes.
ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 4 << 20

# A task's cache stops growing at either limit. Frequent words are already cached by then.
_MAX_CACHED_WORDS = 1 << 18
_MAX_CACHED_BYTES = 8 << 20


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes at which `SPLIT_PATTERN` starts a match regardless of the wider context.

    These boundaries occur where a space or line feed follows a non-whitespace character, and where an
    ASCII letter is followed by an ASCII non-letter. The text between two boundaries, called a word
    here, yields the same tokens in isolation as in context.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    # In UTF-8, all non-ASCII whitespace has the lead byte C2, or E1 to E3.
    ends_non_whitespace = data - 0x21 < 0x5E
    ends_non_whitespace[1:] |= (data[:-1] - 0xC3 < 0x1D) & (data[1:] >> 6 == 2)
    ends_non_whitespace[2:] |= (
        (data[:-2] >> 4 == 0xE)
        & (data[:-2] - 0xE1 > 2)
        & (data[1:-1] >> 6 == 2)
        & (data[2:] >> 6 == 2)
    )
    starts = np.zeros(len(data), bool)
    starts[1:] = ends_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    starts[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return starts


class WordEncoder:
    """Encodes texts word by word with a per-task cache. `encode_words` returns packed token IDs for cache misses."""

    def __init__(self, encode_words: Callable[[list[bytes]], Iterable[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of binary `texts` and the offsets that delimit each text."""
        data, text_offsets = unpack_bytes(texts)
        is_boundary = np.append(word_start_mask(data), True)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_bytes(data, boundaries).dictionary_encode()

        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._known.get, distinct_words))
        uncached_words = [
            word for word, ids in zip(distinct_words, cached_ids) if ids is None
        ]
        new_entries = dict(zip(uncached_words, self._encode_words(uncached_words)))
        if (
            len(self._known) < _MAX_CACHED_WORDS
            and self._known_bytes < _MAX_CACHED_BYTES
        ):
            self._known |= new_entries
            self._known_bytes += sum(map(len, uncached_words))

        encoded = pa.array(
            list(map(new_entries.get, distinct_words, cached_ids)), pa.large_binary()
        )
        packed, word_offsets = unpack_bytes(encoded.take(words.indices))
        return (
            packed.view(ID_TYPE),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize,
        )
