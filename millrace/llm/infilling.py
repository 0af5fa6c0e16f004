"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse.

Each text is split into prefix, middle and suffix, and the middle is moved to the end. Pieces are
never sliced out individually. All texts in a chunk share one byte array, in which each piece is
shifted by some offset. The changes in shift are stored in a difference array, whose cumulative sum
gives each byte's output index. Scattering bytes to those indices transforms the chunk, and
gathering from them restores it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, conv, lit, sha2, substring

from millrace.llm.batches import (
    map_texts_with_column,
    lengths_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN, PSM, SPM = range(3)
FORMS = ("plain", "psm", "spm")
# Output order of the pieces for each form.
PIECE_ORDER = np.array(
    [(PREFIX, MIDDLE, SUFFIX), (PREFIX, SUFFIX, MIDDLE), (SUFFIX, PREFIX, MIDDLE)]
)
RESULT_FIELDS = {
    "n_units": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output": "string",
}
NUM_RANDOM_DRAWS = 4
# Each index takes eight bytes, so indices are computed in batches of this size to bound memory on long texts.
BYTES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `percent` of the texts, using suffix-prefix-middle order for `spm_percent` of those.

    Texts are split at unit boundaries, where a unit is a line (with its line feed) or a code point. The
    two split points and the form are derived from the SHA-256 of `<seed>:<doc_id>`, so they are
    deterministic across runs and partitionings. `sentinels` mark the start of the prefix, middle and suffix.

    Empty texts stay plain, as do texts containing a sentinel, which could not be restored. Null texts
    and null ids are treated as empty strings. Texts are never truncated. Rows are processed independently,
    so duplicate rows get identical results and empty input gives empty output. If the two split points
    are equal, the middle is empty. Existing columns with the same names as the results are overwritten.
    """

    seed: int = 7
    percent: int = 100
    spm_percent: int = 50
    unit: Literal["line", "character"] = "line"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")

    def __post_init__(self) -> None:
        if self.unit not in ("line", "character") or not (
            0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100
        ):
            raise ValueError(
                "the unit must be 'line' or 'character', and percentages from 0 to 100"
            )
        for (i, left), (j, right) in product(enumerate(self.sentinels), repeat=2):
            overlaps = any(
                right.startswith(left[start:]) for start in range(1, len(left))
            )
            if overlaps or (left in right and i != j):
                raise ValueError(
                    f"the sentinels {left!r} and {right!r} can overlap, so outputs would be ambiguous"
                )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `n_units`, `form` and `output`, plus `prefix_chars` and `middle_chars` (in code points, null if plain)."""
        schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in RESULT_FIELDS.items()
        )
        transformed = docs.withColumn(
            "output", map_texts_with_column("text", self._draws(), self.scatter, schema)
        )
        return transformed.withColumns(
            {name: transformed["output"][name] for name in RESULT_FIELDS}
        )

    def restore(self, rows: DataFrame) -> DataFrame:
        """Add `restored`, the original text reconstructed from `output` and `form`.

        It is null if the form is null or unknown, or the output does not contain exactly that form's sentinels in order.
        """
        return rows.withColumn(
            "restored", map_texts_with_column("output", "form", self.gather, "string")
        )

    def scatter(self, texts: pa.Array, draws: pa.Array) -> pa.Array:
        """Apply FIM to a `large_string` array without nulls, given four random draws per text."""
        data, offsets = to_utf8_buffers(texts)
        draws = draws.flatten().to_numpy().reshape(-1, NUM_RANDOM_DRAWS)
        boundaries = self._unit_bounds(data, offsets)
        unit_offsets = np.searchsorted(boundaries, offsets)
        unit_counts = np.diff(unit_offsets)
        split_points = boundaries[
            unit_offsets[:-1, None] + np.sort(draws[:, :2] % (unit_counts[:, None] + 1))
        ]
        piece_offsets = np.column_stack([offsets[:-1], split_points, offsets[1:]])

        has_sentinel = self._find_sentinels(data, offsets)[0].any(axis=1)
        is_plain = (
            (unit_counts == 0) | has_sentinel | (draws[:, 2] % 100 >= self.percent)
        )
        forms = np.where(
            is_plain, PLAIN, np.where(draws[:, 3] % 100 < self.spm_percent, SPM, PSM)
        )
        target_starts, output_offsets = self._layout(np.diff(piece_offsets), forms)
        output, char_counts = np.empty(output_offsets[-1], np.uint8), np.diff(
            piece_offsets
        )
        for batch, indices in _places(np.diff(piece_offsets), target_starts):
            output[indices] = data[batch]
            char_counts -= np.diff(
                np.searchsorted(
                    np.flatnonzero(_is_utf8_continuation(data[batch])),
                    piece_offsets - batch.start,
                )
            )
        for piece, sentinel in enumerate(self._sentinel_bytes()):
            output[
                target_starts[~is_plain, piece, None] + np.arange(-len(sentinel), 0)
            ] = sentinel

        lengths = (
            pa.array(char_counts[:, piece], mask=is_plain) for piece in (PREFIX, MIDDLE)
        )
        fields = [
            unit_counts,
            pa.array(FORMS).take(forms),
            *lengths,
            from_utf8_buffers(output, output_offsets),
        ]
        return pa.StructArray.from_arrays(fields, list(RESULT_FIELDS))

    def gather(self, outputs: pa.Array, form_names: pa.Array) -> pa.Array:
        """Restore the original texts from a `large_string` array of outputs and their form names."""
        data, offsets = to_utf8_buffers(outputs)
        forms = (
            pc.index_in(form_names, pa.array(FORMS, form_names.type))
            .fill_null(-1)
            .to_numpy()
        )
        counts, sentinel_starts = self._find_sentinels(data, offsets)
        order = PIECE_ORDER[forms]
        is_plain = forms == PLAIN
        boundaries = np.column_stack(
            [np.take_along_axis(sentinel_starts, order, axis=1), offsets[1:]]
        )
        is_well_formed = (
            (counts == 1).all(axis=1)
            & (boundaries[:, 0] == offsets[:-1])
            & (np.diff(boundaries) > 0).all(axis=1)
        )
        is_valid = is_plain | (is_well_formed & (forms > PLAIN))

        source_starts = sentinel_starts + [
            len(sentinel) for sentinel in self._sentinel_bytes()
        ]
        lengths = _restore_piece_order(boundaries[:, 1:], order) - source_starts
        lengths[is_plain | ~is_valid] = 0
        source_starts[is_plain, PREFIX], lengths[is_plain, PREFIX] = (
            offsets[:-1][is_plain],
            np.diff(offsets)[is_plain],
        )
        restored = np.empty(lengths.sum(), np.uint8)
        for batch, indices in _places(lengths, source_starts):
            restored[batch] = data[indices]
        return pc.if_else(
            is_valid,
            from_utf8_buffers(restored, lengths_to_offsets(lengths.sum(axis=1))),
            None,
        )

    def _draws(self) -> Column:
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        return array(
            *(
                conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
                for i in range(NUM_RANDOM_DRAWS)
            )
        )

    def _unit_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets at which a unit starts or a text ends."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.unit == "line":
            is_boundary[1:] = data == ord("\n")
        else:
            is_boundary[:-1] = ~_is_utf8_continuation(data)
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _find_sentinels(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the match count and the start offset of one match for each text and sentinel."""
        counts, starts = np.zeros((2, len(offsets) - 1, len(self.sentinels)), np.int64)
        for piece, sentinel in enumerate(self._sentinel_bytes()):
            matches = np.flatnonzero(data == sentinel[0])
            for i, byte in enumerate(sentinel[1:], 1):
                matches = matches[data.take(matches + i, mode="clip") == byte]
            text_indices = np.searchsorted(offsets, matches, "right") - 1
            in_bounds = matches + len(sentinel) <= offsets[text_indices + 1]
            counts[:, piece] = np.bincount(
                text_indices[in_bounds], minlength=len(counts)
            )
            starts[text_indices[in_bounds], piece] = matches[in_bounds]
        return counts, starts

    def _layout(
        self, lengths: np.ndarray, forms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's start in the output (after its sentinel) and the offsets of the output texts."""
        output_lengths = lengths + np.outer(
            forms != PLAIN, [len(sentinel) for sentinel in self._sentinel_bytes()]
        )
        ends = np.cumsum(
            np.take_along_axis(output_lengths, PIECE_ORDER[forms], axis=1)
        ).reshape(output_lengths.shape)
        return _restore_piece_order(
            ends, PIECE_ORDER[forms]
        ) - lengths, lengths_to_offsets(output_lengths.sum(axis=1))

    def _sentinel_bytes(self) -> list[np.ndarray]:
        return [
            np.frombuffer(sentinel.encode(), np.uint8) for sentinel in self.sentinels
        ]


def _places(
    lengths: np.ndarray, target_starts: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield `(byte slice, output indices)` batches that map pieces of the given lengths to `target_starts`."""
    offsets = lengths_to_offsets(lengths.ravel())
    starts, total_bytes = offsets[:-1], offsets[-1]
    shift_deltas = np.diff(target_starts.ravel() - starts, prepend=0)
    carry = 0
    for batch_start in range(0, total_bytes, BYTES_AT_ONCE):
        batch_end = min(batch_start + BYTES_AT_ONCE, total_bytes)
        pieces = slice(*np.searchsorted(starts, [batch_start, batch_end]))
        diffs = np.zeros(batch_end - batch_start, np.int64)
        diffs[0] = carry
        np.add.at(diffs, starts[pieces] - batch_start, shift_deltas[pieces])
        shifts = np.cumsum(diffs, out=diffs)
        carry = shifts[-1]
        yield slice(batch_start, batch_end), np.add(
            shifts, np.arange(batch_start, batch_end), out=shifts
        )


def _restore_piece_order(permuted: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.take_along_axis(permuted, np.argsort(order), axis=1)


def _is_utf8_continuation(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 == 0x80
