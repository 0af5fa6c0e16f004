"""Vectorized 64-bit hashing of keys, words and word shingles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from millrace.llm.batches import lengths_to_offsets, ranges, to_utf8_buffers

# The increment and the two multipliers of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all words in order, with per-text offsets.

    Texts are ASCII-lowercased and split on ASCII whitespace.
    """
    data, offsets = to_utf8_buffers(pc.ascii_lower(texts))
    in_word = (data != 32) & ((data < 9) | (data > 13))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    return _hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes as sorted int64 values, with per-text offsets.

    A text shorter than `width` words yields a single shingle. A text with no words yields none.
    """
    word_hashes, word_offsets = hash_words(texts)
    lengths = np.diff(word_offsets)
    # Zero-pad between texts so shingles never cross a text boundary.
    padded_starts = word_offsets[:-1] + width * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + width * len(texts) + width, np.uint64)
    padded[ranges(padded_starts, lengths)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * GAMMA + padded[shift : shift + len(rolling_hashes)]
        )

    counts = np.minimum(lengths, np.maximum(lengths - width + 1, 1))
    shingles = mix64(rolling_hashes[ranges(padded_starts, counts)]).view(np.int64)
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[offsets] = True
    return shingles[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets]


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans of any length, eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    chunk_counts = (ends - starts + 7) // 8
    chunk_indices = ranges(np.zeros_like(starts), chunk_counts)
    positions = np.repeat(starts, chunk_counts) + 8 * chunk_indices
    remaining_bytes = np.repeat(ends, chunk_counts) - positions
    excess_bits = (8 * np.maximum(8 - remaining_bytes, 0)).astype(np.uint64)
    chunk_hashes = mix64(
        mix64(uint64_view[positions] << excess_bits)
        + remaining_bytes.astype(np.uint64) * GAMMA
    )
    return np.add.reduceat(chunk_hashes, lengths_to_offsets(chunk_counts)[:-1])
