"""Jaccard comparison of the shingle sets within one tile.

Each set is hashed into a bitmap. Every bit in which two bitmaps differ implies a shingle that is in only
one of the sets, so the Hamming distance gives an upper bound on their overlap (Sandes, Teodoro
and Melo, Bitmap Filter, 2020). The exact intersection is computed only for pairs that pass this filter.
Bits are XORed rather than set, so shingles from a shared template cancel out without masking others.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from millrace.llm.batches import lengths_to_offsets

BITS_PER_SHINGLE = 3


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Compute each set's bitmap signature. Widths are powers of two, so a bitmap can be folded to any narrower one."""
    sizes = np.diff(offsets)
    widths = 1 << np.ceil(np.log2(np.maximum(BITS_PER_SHINGLE * sizes, 64))).astype(
        np.int64
    )
    bit_offsets = lengths_to_offsets(widths)
    flip_counts = np.zeros(bit_offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        np.repeat(bit_offsets[:-1], sizes) + (shingles & np.repeat(widths - 1, sizes)),
        np.uint8(1),
    )
    packed = np.packbits(flip_counts & 1).tobytes()
    return pa.array(
        [packed[start:end] for start, end in pairwise((bit_offsets // 8).tolist())],
        pa.binary(),
    )


class SignatureTile:
    """Candidate filter for documents of similar size, using only their `size` and `bitmap` columns."""

    def __init__(self, table: pa.Table, percent: int) -> None:
        self._percent = percent
        self._sizes = table["size"].to_numpy()
        bitmaps = [
            np.frombuffer(bitmap, np.uint64) for bitmap in table["bitmap"].to_pylist()
        ]
        min_width = min(map(len, bitmaps))
        self._bitmaps = np.array(
            [np.bitwise_xor.reduce(bitmap.reshape(-1, min_width)) for bitmap in bitmaps]
        )

    def candidates(self, probe: int, mask: np.ndarray) -> np.ndarray:
        """Return the indices selected by `mask` that pass the length filter and then the bitmap filter for `probe`."""
        indices = np.flatnonzero(mask)
        size = self._sizes[probe]
        indices = indices[
            self._links(probe, indices, np.minimum(size, self._sizes[indices]))
        ]
        hamming_distances = np.bitwise_count(
            self._bitmaps[indices] ^ self._bitmaps[probe]
        ).sum(axis=1, dtype=np.int64)
        return indices[
            self._links(
                probe, indices, (size + self._sizes[indices] - hamming_distances) // 2
            )
        ]

    def has_candidate(self) -> np.ndarray:
        """Return a boolean mask of the documents that have at least one candidate match."""
        indices = np.arange(len(self._sizes))
        mask = np.zeros(len(self._sizes), bool)
        for probe in indices[:-1]:
            candidates = self.candidates(
                probe, (indices > probe) & ~(mask & mask[probe])
            )
            mask[candidates] = True
            mask[probe] |= len(candidates) > 0
        return mask

    def meetings(
        self, labels: np.ndarray, is_probe: np.ndarray, cells: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each document with the opposite-side (probe or non-probe) cells holding a candidate of another label."""
        cell_ids, cell_indices = np.unique(cells, return_inverse=True)
        candidate_matrix = np.zeros((len(cells), len(cell_ids)), bool)
        for probe in np.flatnonzero(is_probe):
            candidates = self.candidates(probe, ~is_probe & (labels != labels[probe]))
            candidate_matrix[probe, cell_indices[candidates]] = candidate_matrix[
                candidates, cell_indices[probe]
            ] = True
        doc_indices, col_indices = np.nonzero(candidate_matrix)
        return doc_indices, cell_ids[col_indices]

    def _links(
        self, probe: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return 100 * overlaps >= self._percent * (
            self._sizes[probe] + self._sizes[candidates] - overlaps
        )


class Tile(SignatureTile):
    """A tile that also holds the sorted shingle sets. Compares rows flagged `probes` with rows flagged `is_probed`."""

    COLUMNS = ("doc_id", "label", "probes", "is_probed", "size", "bitmap", "shingles")
    LINKS = "a long, b long"
    PAIRS = "a long, b long, similarity double"

    def __init__(self, table: pa.Table, percent: int) -> None:
        super().__init__(table, percent)
        self._ids = table["doc_id"].to_numpy()
        self._labels = table["label"].to_numpy()
        self._probes = np.flatnonzero(table["probes"].to_numpy())
        self._is_probed = table["is_probed"].to_numpy()
        self._sets = np.split(
            table["shingles"].combine_chunks().flatten().to_numpy(),
            np.cumsum(self._sizes),
        )

    def connect(self) -> pa.Table:
        """Return edges from labels to the minimum label of their component in this tile. Skips same-label pairs."""
        labels = self._labels.copy()
        pending = self._is_probed.copy()
        for probe in self._probes:
            pending[probe] = False
            candidates = self.candidates(probe, pending & (labels != labels[probe]))
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if self._links(probe, candidate, self._overlap(probe, candidate)):
                    min_label, max_label = sorted((labels[probe], labels[candidate]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        changed = labels != self._labels
        return pa.table({"a": self._labels[changed], "b": labels[changed]})

    def pairs(self) -> pa.Table:
        """Return every pair of a probe and a document with a larger id that meets the similarity threshold."""
        matches = []
        for probe in self._probes:
            for candidate in self.candidates(
                probe, self._is_probed & (self._ids > self._ids[probe])
            ):
                overlap = self._overlap(probe, candidate)
                if self._links(probe, candidate, overlap):
                    union = self._sizes[probe] + self._sizes[candidate] - overlap
                    matches.append(
                        {
                            "a": self._ids[probe],
                            "b": self._ids[candidate],
                            "similarity": overlap / union,
                        }
                    )
        return pa.Table.from_pylist(
            matches,
            pa.schema({"a": pa.int64(), "b": pa.int64(), "similarity": pa.float64()}),
        )

    def _overlap(self, probe: int, candidate: int) -> int:
        probe_set = self._sets[probe]
        candidate_set = self._sets[candidate]
        return np.count_nonzero(
            candidate_set.take(np.searchsorted(candidate_set, probe_set), mode="clip")
            == probe_set
        )
