"""Golay code blocking keys: two 64-bit fingerprints within Hamming distance 3 always share a key.

The (23, 12) Golay code is perfect: every 23-bit word is within distance 3 of exactly one of its
4096 codewords. A word and its 23 neighbors decode to either one codeword or six. Two words within
distance 2 have a common neighbor, and therefore share one of those codewords.

A fingerprint is split into three segments. There are two cases for the differing bits:

- If any segment matches exactly, then some matching segment is followed, cyclically, by one within
  distance 2. So each segment's exact value is paired with every nearby codeword of the next.
- Otherwise each segment differs in exactly one bit. Of two segments at distance 1, the one with odd
  parity decodes to a codeword near the other. So all three segments are combined, using every nearby
  codeword at even parity and only the nearest at odd parity.

This gives about 47 keys of 33 to 36 bits. Unrelated fingerprints collide in about one of 2^25 pairs.
"""

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NEARBY = 6
# Bit offset and width of each segment.
_SEGMENTS = ((0, 21), (21, 21), (42, 22))


class GolayCode:
    """Syndrome table decoder for the Golay code. A codeword's index is its top 12 bits."""

    def __init__(self) -> None:
        self._checks = np.arange(1 << _INDEX_BITS) << _CHECK_BITS
        for bit in reversed(range(_CHECK_BITS, _WORD_BITS)):
            self._checks ^= (self._checks >> bit & 1) * (
                _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
            )

        # Per syndrome, the XOR masks from a word's top bits to the indices of the codewords within distance 4.
        # The nearest codeword comes first, and is repeated across the row if it is the only one.
        self._corrections = np.empty((1 << _CHECK_BITS, _NEARBY), np.int64)
        correctable_errors = np.concatenate(
            [_bit_patterns(weight) for weight in range(4)]
        )
        self._corrections[self._syndromes(correctable_errors)] = (
            correctable_errors[:, None] >> _CHECK_BITS
        )
        four_bit_errors = _bit_patterns(4)
        four_bit_errors = four_bit_errors[
            np.argsort(self._syndromes(four_bit_errors), kind="stable")
        ].reshape(-1, _NEARBY - 1)
        self._corrections[self._syndromes(four_bit_errors[:, 0]), 1:] = (
            four_bit_errors >> _CHECK_BITS
        )

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return six codeword indices per word: the one it decodes to, then those its neighbors decode to."""
        return (words[:, None] >> _CHECK_BITS) ^ self._corrections[
            self._syndromes(words)
        ]

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys of each signed 64-bit fingerprint, and the fingerprint index of each key."""
        segments = [
            fingerprints >> offset & ((1 << width) - 1) for offset, width in _SEGMENTS
        ]
        nearby = [self.nearby(segment) for segment in segments]
        pair_keys = [
            exact[:, None] << _INDEX_BITS | fuzzy
            for exact, fuzzy in zip(segments, nearby[1:] + nearby[:1])
        ]

        combined_keys = np.zeros((len(fingerprints), 1), np.int64)
        for segment, indices in zip(segments, nearby):
            indices = np.where(
                np.bitwise_count(segment)[:, None] % 2, indices[:, :1], indices
            )
            combined_keys = (
                combined_keys[:, :, None] << _INDEX_BITS | indices[:, None, :]
            ).reshape(len(fingerprints), -1)

        keys = np.sort(
            np.hstack(
                [
                    table << 2 | table_id
                    for table_id, table in enumerate([*pair_keys, combined_keys])
                ]
            )
        )
        fingerprint_indices, key_indices = np.nonzero(np.diff(keys, prepend=-1))
        return keys[fingerprint_indices, key_indices], fingerprint_indices

    def _syndromes(self, words: np.ndarray) -> np.ndarray:
        return self._checks[words >> _CHECK_BITS] ^ (words & ((1 << _CHECK_BITS) - 1))


def _bit_patterns(weight: int) -> np.ndarray:
    """Return all 23-bit words with the given Hamming weight."""
    return np.array(
        [
            sum(bits)
            for bits in combinations([1 << bit for bit in range(_WORD_BITS)], weight)
        ],
        np.int64,
    )
