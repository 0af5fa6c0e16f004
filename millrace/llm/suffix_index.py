"""A suffix array and a wavelet tree over it, both supporting vectorized queries."""

from typing import NamedTuple

import numpy as np

INDEX = np.int32
# Ranks are stored only every LEVEL_STRIDE levels. A comparison covers the skipped levels in up to 15 steps.
LEVEL_STRIDE = 4
BITS_BELOW = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class Blocks(NamedTuple):
    """Block start positions, each with the suffix array range containing all occurrences of that block."""

    starts: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray

    def chosen(self, selector: np.ndarray | slice) -> "Blocks":
        return Blocks(*(column[selector] for column in self))


class SuffixArray:
    """A suffix array, stored in `order` and built by prefix doubling (Manber and Myers, 1993).

    For each k >= `lowest_level`, `repeated[k]` holds the aligned blocks of 2 ** k symbols that occur more
    than once, sorted by start position. Each level sorts only the suffixes that are still tied. The first
    and last symbols must be unique sentinels.
    """

    def __init__(self, symbols: np.ndarray, lowest_level: int = 0) -> None:
        self.order = np.arange(len(symbols), dtype=INDEX)
        self.repeated: dict[int, Blocks] = {}
        self._ranks: dict[int, np.ndarray] = {}
        slots = self.order.copy()
        keys = symbols.astype(np.int64)
        rank = np.empty(len(symbols), INDEX)
        level = 0
        while len(slots):
            slots = self._sort_ties(slots, keys, rank)
            tied_suffixes = self.order[slots]
            if level % LEVEL_STRIDE == 0:
                self._ranks[level] = rank.copy()
            if level >= lowest_level:
                starts = np.sort(tied_suffixes[tied_suffixes & ((1 << level) - 1) == 0])
                last_slots = slots[
                    np.searchsorted(rank[tied_suffixes], rank[starts], "right") - 1
                ]
                self.repeated[level] = Blocks(starts, rank[starts], last_slots + 1)
            keys = rank[tied_suffixes].astype(np.int64) << 32
            keys |= rank[tied_suffixes + (1 << level)]
            level += 1

    def common_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length for each pair of distinct start positions."""
        return self._common(left, right, backwards=False)

    def common_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length just before each pair of positions, where `left < right`."""
        return self._common(left, right, backwards=True)

    def _sort_ties(
        self, slots: np.ndarray, keys: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        """Sort the suffixes in `slots` by key, rank each by its group's first slot, and return the slots still tied."""
        suffixes = self.order[slots][np.argsort(keys)]
        keys.sort()
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        self.order[slots], rank[suffixes] = suffixes, np.maximum.accumulate(
            slots * is_boundary[:-1]
        )
        return slots[~(is_boundary[:-1] & is_boundary[1:])]

    def _common(
        self, left: np.ndarray, right: np.ndarray, backwards: bool
    ) -> np.ndarray:
        lengths = np.zeros(len(left), np.int64)
        for level, rank in reversed(self._ranks.items()):
            active = np.arange(len(left))
            block_size = 1 << level
            while len(active):
                offsets = (
                    -np.minimum(lengths[active] + block_size, left[active])
                    if backwards
                    else lengths[active]
                )
                active = active[
                    rank[left[active] + offsets] == rank[right[active] + offsets]
                ]
                lengths[active] += block_size
        return lengths


class BitVector:
    """A bit vector of 64-bit words with cumulative popcounts for rank queries. Uses 1.5 bits per input bit."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.zeros(len(bits) // 64 + 1, "<u8")
        self._words.view(np.uint8)[: len(packed)] = packed
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=INDEX) - counts
        self.count = int(counts.sum())

    def count_before(self, indices: np.ndarray) -> np.ndarray:
        word_idx = indices >> 6
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & BITS_BELOW.take(indices & 63)
        )


class WaveletTree:
    """Range successor queries over a permutation, in the level-wise layout of Claude and Navarro (2012).

    Each level partitions the values by one bit, most significant first, and marks the positions where it is zero.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.size = len(values)
        self._levels: list[tuple[int, BitVector]] = []
        for bit in reversed(range(self.size.bit_length())):
            is_zero = values & (1 << bit) == 0
            self._levels.append((bit, BitVector(is_zero)))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, starts: np.ndarray, ends: np.ndarray, lower_bounds: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value at or above the lower bound in each index range, or `size` if there is none."""
        successors = np.full(len(starts), self.size)
        if len(starts):
            ranges = np.stack([starts, ends]).astype(INDEX)
            num_smaller = self._count_below(ranges, np.minimum(lower_bounds, self.size))
            has_successor = num_smaller < ends - starts
            successors[has_successor] = self._nth_smallest(
                ranges[:, has_successor], num_smaller[has_successor]
            )
        return successors

    def _count_below(self, ranges: np.ndarray, limits: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(limits), INDEX)
        for bit, bit_vector in self._levels:
            zero_counts = bit_vector.count_before(ranges)
            is_bit_set = limits & (1 << bit) != 0
            counts += (zero_counts[1] - zero_counts[0]) * is_bit_set
            ranges = np.where(
                is_bit_set, bit_vector.count + ranges - zero_counts, zero_counts
            )
        return counts

    def _nth_smallest(self, ranges: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        values = np.zeros(len(ranks), np.int64)
        for bit, bit_vector in self._levels:
            zero_counts = bit_vector.count_before(ranges)
            is_bit_set = ranks >= zero_counts[1] - zero_counts[0]
            values += is_bit_set << bit
            ranks = ranks - (zero_counts[1] - zero_counts[0]) * is_bit_set
            ranges = np.where(
                is_bit_set, bit_vector.count + ranges - zero_counts, zero_counts
            )
        return values
