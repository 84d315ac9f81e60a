"""Build an enhanced suffix array for a block of strings and traverse its longest-common-prefix (LCP) interval tree."""

from typing import NamedTuple

import numpy as np

# Byte values are incremented to reserve 0 for the end-of-string sentinel, which matches nothing, not even itself.
_END_SYMBOL = 0
_SYMBOL_BITS = 9
# Number of symbols in the initial sort key.
_INITIAL_SORT_DEPTH = 4


class EnhancedSuffixArray(NamedTuple):
    """The suffixes of a block in sorted order.

    `positions` holds each suffix's start offset, counting one sentinel after every string. `shared`
    is its LCP length with the next suffix, or 0 if that is below the minimum length. `left` is the
    symbol preceding it.
    """

    positions: np.ndarray
    shared: np.ndarray
    left: np.ndarray


class RepeatGroups(NamedTuple):
    """Maximal repeats. Repeat `g` has `length[g]` bytes and occurs at `positions[low[g]:high[g]]`.

    `first[g]` is the smallest of these positions. `later_in[i]` is the longest repeat that occurs at
    `positions[i]` and also at an earlier position, or -1 if there is none or it is not left-maximal.
    """

    positions: np.ndarray
    later_in: np.ndarray
    length: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first: np.ndarray


def build_suffix_array(
    data: np.ndarray, bounds: np.ndarray, min_length: int
) -> EnhancedSuffixArray:
    """Index the strings between consecutive `bounds` of `data`, recording common prefixes of at least `min_length` bytes."""
    sentinel_positions = np.append(
        bounds[1:], np.repeat(bounds[-1], _INITIAL_SORT_DEPTH - 1)
    )
    symbols = np.insert(data.astype(np.int16) + 1, sentinel_positions, _END_SYMBOL)
    positions = _sort_suffixes(symbols)
    return EnhancedSuffixArray(
        positions, _compute_lcp(symbols, positions, min_length), symbols[positions - 1]
    )


def find_repeat_groups(index: EnhancedSuffixArray) -> RepeatGroups:
    """Return the maximal repeats of a block, each with all its occurrences.

    Suffixes with a common prefix form an LCP interval. The intervals nest as a tree, which is
    traversed bottom-up with a stack. An interval's prefix is always right-maximal. It is also
    left-maximal if the symbols preceding its suffixes differ.
    """
    index = _prune_uniform_intervals(index)
    groups, later_in = [], [-1] * len(index.positions)
    # These variables hold the current interval; the stack holds the enclosing ones.
    stack = []
    depth = 0
    low = 0
    left_symbol = _END_SYMBOL
    first_slot = 0
    later_slots = []
    positions = index.positions.tolist()
    for slot, (lcp, child_left_symbol) in enumerate(
        zip(index.shared.tolist(), index.left.tolist())
    ):
        child_low = child_first_slot = slot
        while depth and depth >= lcp:
            if left_symbol != child_left_symbol:
                left_symbol = _END_SYMBOL
            if positions[child_first_slot] < positions[first_slot]:
                first_slot, child_first_slot = child_first_slot, first_slot
            later_slots.append(child_first_slot)
            if depth == lcp:
                break
            if left_symbol == _END_SYMBOL:
                for occurrence in later_slots:
                    later_in[occurrence] = len(groups)
                groups.append((depth, low, slot + 1, positions[first_slot]))
            child_low = low
            child_left_symbol = left_symbol
            child_first_slot = first_slot
            depth, low, left_symbol, first_slot, later_slots = stack.pop()
        if depth < lcp:
            stack.append((depth, low, left_symbol, first_slot, later_slots))
            depth = lcp
            low = child_low
            left_symbol = child_left_symbol
            first_slot = child_first_slot
            later_slots = []
    return RepeatGroups(
        index.positions,
        np.array(later_in, np.int64),
        *np.array(groups, np.int64).reshape(-1, 4).T
    )


def _prune_uniform_intervals(index: EnhancedSuffixArray) -> EnhancedSuffixArray:
    """Drop top-level intervals whose suffixes all have the same preceding symbol, as no nested interval can be left-maximal."""
    shares_prefix = index.shared[:-1] > 0
    interval_ids = np.append(0, np.cumsum(~shares_prefix))
    left_differs = (index.left[:-1] != index.left[1:]) | (
        index.left[:-1] == _END_SYMBOL
    )
    is_left_diverse = np.zeros(interval_ids[-1] + 1, bool)
    is_left_diverse[interval_ids[:-1][shares_prefix & left_differs]] = True
    slots = np.flatnonzero(is_left_diverse[interval_ids])
    return EnhancedSuffixArray(*(table[slots] for table in index))


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each round sorts only the suffixes that are still tied.

    Equal suffixes are ordered by position, so they stay adjacent when their first symbol is dropped.
    """
    num_suffixes = len(symbols) - _INITIAL_SORT_DEPTH + 1
    position_bits = num_suffixes.bit_length()
    keys = np.zeros(num_suffixes, np.int64)
    has_ended = np.zeros(num_suffixes, bool)
    for offset in range(_INITIAL_SORT_DEPTH):
        has_ended |= symbols[offset : offset + num_suffixes] == _END_SYMBOL
        keys <<= _SYMBOL_BITS
        keys |= symbols[offset : offset + num_suffixes] * ~has_ended

    suffix_array = np.empty(num_suffixes, np.int64)
    rank = np.empty(num_suffixes, np.int64)
    slots = tied = np.arange(num_suffixes)
    depth = _INITIAL_SORT_DEPTH
    while slots.size:
        keys, tied = _sort_pairs(keys, tied, position_bits)
        is_group_start = np.ones(len(slots) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        if depth == _INITIAL_SORT_DEPTH:
            is_group_start[:-1] |= has_ended[tied]
        suffix_array[slots] = tied
        rank[tied] = np.maximum.accumulate(slots * is_group_start[:-1])
        unresolved = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, tied = slots[unresolved], tied[unresolved]
        keys = rank[tied] << position_bits | rank[depth:][tied]
        depth *= 2
    return suffix_array


def _sort_pairs(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by `keys`. Pairs are packed into one integer when they fit, which sorts several times faster."""
    if 3 * position_bits > 63:
        order = np.lexsort((positions, keys))
        return keys[order], positions[order]
    packed = keys << position_bits | positions
    packed.sort()
    return packed >> position_bits, packed & ((1 << position_bits) - 1)


def _compute_lcp(
    symbols: np.ndarray, suffix_array: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the LCP length of each sorted suffix with the next, or 0 where it is below `min_length`.

    If two adjacent suffixes stay adjacent after dropping their first symbol, their LCP decreases by
    one. Only the first pair of each such chain therefore needs to be compared.
    """
    next_suffix = np.full(len(suffix_array), len(symbols) - 1)
    next_suffix[suffix_array[:-1]] = suffix_array[1:]
    padded = np.append(symbols, np.full(min_length, _END_SYMBOL, symbols.dtype))
    candidates = np.flatnonzero(
        padded[min_length - 1 :][next_suffix]
        == padded[min_length - 1 :][: len(suffix_array)]
    )
    successors = next_suffix[candidates]
    is_chain_start = np.ones(len(candidates), bool)
    is_chain_start[1:] = (
        (np.diff(candidates) != 1)
        | (np.diff(successors) != 1)
        | ~_symbols_match(symbols[candidates[:-1]], symbols[successors[:-1]])
    )
    chain_starts = np.flatnonzero(is_chain_start)
    match_ends = candidates[chain_starts] + _match_lengths(
        symbols, candidates[chain_starts], successors[chain_starts]
    )
    lengths = (
        np.repeat(match_ends, np.diff(chain_starts, append=len(candidates)))
        - candidates
    )
    lcp = np.zeros(len(suffix_array), np.int32)
    lcp[candidates] = lengths * (lengths >= min_length)
    return lcp[suffix_array]


def _match_lengths(
    symbols: np.ndarray, starts_a: np.ndarray, starts_b: np.ndarray
) -> np.ndarray:
    """Return the number of consecutive matching symbols from each pair of start positions."""
    lengths, pending, width = (
        np.zeros(len(starts_a), np.int64),
        np.arange(len(starts_a)),
        16,
    )
    while pending.size:
        offsets = lengths[pending, None] + np.arange(width)
        matches = _symbols_match(
            *(
                symbols.take(starts[pending, None] + offsets, mode="clip")
                for starts in (starts_a, starts_b)
            )
        )
        all_match = matches.all(axis=1)
        lengths[pending] += np.where(all_match, width, matches.argmin(axis=1))
        pending = pending[all_match]
        width *= 2 if pending.size * width < len(symbols) else 1
    return lengths


def _symbols_match(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b) & (a != _END_SYMBOL)
