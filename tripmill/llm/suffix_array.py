"""Per-task enhanced suffix array: sorted suffixes, longest common prefix (LCP) array, and LCP-interval traversal.

The traversal is the bottom-up algorithm of Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with
enhanced suffix arrays" (2004). The data may be bytes or non-negative 64-bit symbols.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tripmill.llm.arrays import mark_run_starts, mix64, find_runs
from tripmill.llm.chunks import SpanHasher

# Left-context sentinel: the suffix starts its document, or the preceding bytes are not all the same.
DIVERSE = 256
# Minimum range length supported by `Fingerprints`.
GRAM_BYTES = 8


class Fingerprints:
    """Rolling-hash fingerprints of byte ranges.

    The hash sums bit-mixed 8-grams, because a polynomial hash of the raw bytes modulo 2**64 has known
    collisions on regular patterns such as Thue-Morse words.
    """

    def __init__(self, data: np.ndarray):
        if data.itemsize == 1:
            grams = np.ndarray(
                len(data) - GRAM_BYTES + 1, "<u8", np.ascontiguousarray(data), strides=1
            )
        else:
            grams = SpanHasher(data.view(np.uint64)).sliding(GRAM_BYTES)
        self._hasher = SpanHasher(mix64(grams + 1))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._hasher(starts, ends - (GRAM_BYTES - 1))

    def sliding(self, length: int) -> np.ndarray:
        return self._hasher.sliding(length - (GRAM_BYTES - 1))


class SuffixArray(NamedTuple):
    """Arrays indexed by rank: the suffix index, its LCP with the previous suffix, and its preceding byte."""

    suffix: np.ndarray
    lcp: np.ndarray
    left: np.ndarray

    def maximal_intervals(self) -> Iterator[tuple[int, int, int]]:
        """Yield (length, first rank, last rank) for every maximal repeat, child intervals before their parents.

        An LCP interval contains all occurrences of a string that cannot be extended to the right. The
        string is a maximal repeat if it is also left-diverse: its preceding bytes are not all the same.
        """
        stack = [[0, 0, DIVERSE]]
        for rank, (left, next_lcp) in enumerate(
            zip(self.left.tolist(), [*self.lcp[1:].tolist(), 0])
        ):
            first = rank
            while stack[-1][0] > next_lcp:
                length, first, interval_left = stack.pop()
                if interval_left != left:
                    left = DIVERSE
                if left == DIVERSE:
                    yield length, first, rank
            if stack[-1][0] < next_lcp:
                stack.append([next_lcp, first, left])
            elif stack[-1][2] != left:
                stack[-1][2] = DIVERSE

    def longest_repeats(self, length_limits: np.ndarray) -> np.ndarray:
        """Return the length of the longest maximal repeat under `length_limits` starting at each rank, or 0."""
        longest = [0] * len(self.suffix)
        limits = length_limits.tolist()
        pending_ranks, next_rank = [], 0
        for length, first, last in self.maximal_intervals():
            if length < limits[first]:
                pending_ranks.extend(range(next_rank, last + 1))
                next_rank = last + 1
                while pending_ranks and pending_ranks[-1] >= first:
                    longest[pending_ranks.pop()] = length
        return np.array(longest, np.int64)


def widen_symbols(symbols: np.ndarray) -> np.ndarray:
    """Cast `symbols` to a dtype that can also represent -1 and `DIVERSE`."""
    return symbols.astype(np.promote_types(symbols.dtype, np.int16), copy=False)


def build_suffix_array(
    data: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    left: np.ndarray,
    depth: np.ndarray,
    shard: np.ndarray,
) -> SuffixArray:
    """Build the enhanced suffix array of the suffixes `data[starts:ends]`, for repeats of at least `depth` bytes.

    Suffixes with the same `shard` and the same first `depth` bytes form one subtree of the interval tree.
    Subtrees in which every suffix has the same `left` byte contain no maximal repeat and are pruned.
    The remaining subtrees are concatenated in arbitrary order, with an LCP of 0 at each boundary.
    """
    fingerprints = Fingerprints(data)
    prefix_hashes = fingerprints(starts, starts + depth) ^ shard.view(np.uint64)
    order = np.argsort(prefix_hashes)
    run_starts, sizes = find_runs(prefix_hashes[order])
    min_left = np.minimum.reduceat(left[order], run_starts)
    max_left = np.maximum.reduceat(left[order], run_starts)
    order = order[
        np.repeat((sizes > 1) & ((min_left != max_left) | (max_left == DIVERSE)), sizes)
    ]
    lcp = np.zeros(len(order), np.int64)

    def byte_at(suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        position = starts[suffix] + offset
        return np.where(
            position < ends[suffix], widen_symbols(data.take(position, mode="clip")), -1
        )

    # Multikey quicksort, vectorized over all subtrees. Suffixes are ordered by the position and byte of
    # their first mismatch with the group's pivot; ties form the groups for the next iteration.
    rng = np.random.default_rng(0)
    active_ranks = np.arange(len(order))
    is_start = mark_run_starts(prefix_hashes[order])
    pivot_lcp = depth[order]
    while len(active_ranks):
        group_ids = np.cumsum(is_start) - 1
        members = order[active_ranks]
        run_starts, sizes = find_runs(group_ids)
        pivots = members[run_starts + rng.integers(sizes)][group_ids]
        max_lcp = np.minimum(
            ends[members] - starts[members], ends[pivots] - starts[pivots]
        )
        pivot_lcp = _common_prefix_lengths(
            fingerprints, starts[members], starts[pivots], pivot_lcp, max_lcp
        )
        next_byte = byte_at(members, pivot_lcp)
        comparison = np.sign(next_byte - byte_at(pivots, pivot_lcp))
        permutation = np.lexsort(
            (next_byte, -comparison * pivot_lcp, comparison, group_ids)
        )
        order[active_ranks], pivot_lcp, next_byte = (
            members[permutation],
            pivot_lcp[permutation],
            next_byte[permutation],
        )
        is_subgroup_start = mark_run_starts(group_ids, pivot_lcp, next_byte) | (
            next_byte < 0
        )
        new_starts = np.flatnonzero(is_subgroup_start & ~is_start)
        lcp[active_ranks[new_starts]] = np.minimum(
            pivot_lcp[new_starts], pivot_lcp[new_starts - 1]
        )
        is_tied = ~(is_subgroup_start & np.roll(is_subgroup_start, -1))
        active_ranks = active_ranks[is_tied]
        is_start = is_subgroup_start[is_tied]
        pivot_lcp = pivot_lcp[is_tied]
    return SuffixArray(order, lcp, left[order])


def _common_prefix_lengths(
    fingerprints: Fingerprints,
    starts_a: np.ndarray,
    starts_b: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    """Find the LCP length of each pair of suffixes by binary search between `low` and `high`."""
    while (low < high).any():
        mid = (low + high + 1) >> 1
        is_match = fingerprints(starts_a, starts_a + mid) == fingerprints(
            starts_b, starts_b + mid
        )
        low = np.where(is_match, mid, low)
        high = np.where(is_match, high, mid - 1)
    return low
