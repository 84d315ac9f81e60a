"""Byte-pair encoding (BPE) of a single piece of text using dynamic programming over its prefixes.

Two tokens are compatible if running BPE on their concatenated bytes yields exactly those two tokens.
A token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible. Every
prefix of a piece therefore has exactly one valid last token: the one compatible with the last token
of the preceding prefix. The table of last tokens is append-only and grows one byte at a time, and
the encoding of any prefix is recovered by backtracking through it.
"""

import base64
import math
from collections.abc import Callable, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

_MAX_CACHE_ENTRIES = 1 << 18


class Vocabulary(NamedTuple):
    """A BPE vocabulary in which a token's rank is also its id.

    `halves` maps each token reachable by merging to the two tokens of its final merge. `irregular`
    holds the tokens whose merges are not applied in ascending rank order.
    """

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]
    irregular: frozenset[int]

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from `ranks`, which must contain all 256 single-byte tokens."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        halves, irregular = {}, set()
        for token, rank in ranks.items():
            parts, merges = merge_bytes(token, ranks)
            if len(parts) == 1 and merges:
                merge_ranks = [ranks[left + right] for left, right in merges]
                halves[rank] = tuple(ranks[half] for half in merges[-1])
                if merge_ranks != sorted(merge_ranks):
                    irregular.add(rank)
        return cls(ranks, halves, frozenset(irregular))

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        with open(path, "rb") as lines:
            return cls.of(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in map(bytes.split, lines)
                }
            )

    def spellings(self) -> list[bytes | None]:
        """Return the token bytes indexed by id, with None for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return list(map(tokens_by_id.get, range(max(tokens_by_id) + 1)))


def merge_bytes(
    data: bytes, ranks: dict[bytes, int]
) -> tuple[list[bytes], list[tuple[bytes, bytes]]]:
    """Run reference BPE, repeatedly merging the leftmost lowest-rank pair. Return the parts and the merges."""
    parts = [data[i : i + 1] for i in range(len(data))]
    merges = []
    while len(parts) > 1:
        rank, index = min(
            (ranks.get(left + right, math.inf), i)
            for i, (left, right) in enumerate(pairwise(parts))
        )
        if rank == math.inf:
            break
        merges.append((parts[index], parts[index + 1]))
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    return parts, merges


class PrefixEncoder:
    """Builds and reads prefix tables, where entry `i` is the last token of the first `i + 1` bytes of a piece."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ranks = vocabulary.ranks
        spellings = vocabulary.spellings()
        self._lengths = [len(token or b"") for token in spellings]
        self._longest = max(self._lengths)
        self._advance = _BoundedCache(_build_automaton(vocabulary))
        self._compatible = _BoundedCache(partial(_is_compatible, vocabulary, spellings))

    def extend(self, table: list[int], piece: bytes) -> None:
        """Extend `table` in place from a prefix of `piece` to the whole piece."""
        transitions = self._advance
        compatible = self._compatible
        vocab_size = len(self._lengths)
        prefix_len = len(table)
        state = 0
        for byte in (
            piece[max(0, prefix_len - self._longest) : prefix_len] if prefix_len else ()
        ):
            state, _ = transitions[state + byte]
        for byte in piece[prefix_len:]:
            state, candidates = transitions[state + byte]
            for token, length in candidates:
                if (
                    length > prefix_len
                    or compatible[table[prefix_len - length] * vocab_size + token]
                ):
                    break
            table.append(token)
            prefix_len += 1

    def table(self, piece: bytes, prefix_table: Sequence[int] = ()) -> list[int]:
        """Build the table for a whole piece, resuming from the `prefix_table` of a shorter prefix.

        By convention, a piece that is in the vocabulary is a single token even if no merges produce it.
        """
        table = list(prefix_table)
        self.extend(table, piece)
        table[-1] = self._ranks.get(piece, table[-1])
        return table

    def tokens(self, table: Sequence[int]) -> list[int]:
        """Return the token ids by backtracking through `table`, which may concatenate several pieces' tables."""
        tokens, end = [], len(table)
        while end > 0:
            tokens.append(table[end - 1])
            end -= self._lengths[tokens[-1]]
        return tokens[::-1]


class _BoundedCache(dict):
    """Memoizes a function of one integer. The whole cache is cleared when it reaches its size limit."""

    def __init__(self, compute: Callable[[int], object]) -> None:
        self._compute = compute

    def __missing__(self, key: int) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        return self.setdefault(key, self._compute(key))


def _build_automaton(
    vocabulary: Vocabulary,
) -> Callable[[int], tuple[int, tuple[tuple[int, int], ...]]]:
    """Return a transition function from `state + byte` to the next state and its (token, length) matches.

    Matches are the tokens ending at that byte, longest first. A state represents the longest suffix
    of the input so far that is a prefix of some token. States are multiples of 256, and the initial
    state is 0.
    """
    tokens = {
        token: (rank, len(token))
        for token, rank in vocabulary.ranks.items()
        if len(token) == 1 or rank in vocabulary.halves
    }
    prefixes = list(
        dict.fromkeys(token[:end] for token in tokens for end in range(len(token) + 1))
    )
    states = {prefix: 256 * index for index, prefix in enumerate(prefixes)}

    def transition(state_and_byte: int) -> tuple[int, tuple[tuple[int, int], ...]]:
        index, byte = divmod(state_and_byte, 256)
        extended = prefixes[index] + bytes([byte])
        suffixes = [
            extended[i:] for i in range(len(extended)) if extended[i:] in states
        ]
        return states[suffixes[0]], tuple(
            tokens[suffix] for suffix in suffixes if suffix in tokens
        )

    return transition


def _is_compatible(vocabulary: Vocabulary, spellings: list[bytes], pair: int) -> bool:
    """Undo the merges at a token pair's boundary, latest first, and check that no cross-boundary merge takes priority."""
    (ranks, halves, irregular), (left, right) = vocabulary, divmod(pair, len(spellings))
    if left in irregular or right in irregular:
        return merge_bytes(spellings[left] + spellings[right], ranks)[0] == [
            spellings[left],
            spellings[right],
        ]
    min_allowed_rank = math.inf
    while ranks.get(spellings[left] + spellings[right], math.inf) >= min_allowed_rank:
        if left in halves and (left > right or right not in halves):
            min_allowed_rank, left = left, halves[left][1]
        elif right in halves:
            # Rank ties go to the leftmost merge, which here is the cross-boundary one.
            min_allowed_rank = right + 1
            right = halves[right][0]
        else:
            return True
    return False
