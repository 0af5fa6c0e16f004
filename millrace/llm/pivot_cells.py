"""Partitioning of a permutation index into segments, so that a query scans only nearby ones.

A pivot's cell contains the vectors that rank it first (Novak and Batko, Metric Index, 2009). Cells are
concatenated with similar pivots adjacent, and the resulting range is split into equal-sized segments.
Small cells therefore share a segment with their neighbours, while a large cell spans several.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, floor, get, pmod, xxhash64

from millrace.llm.batches import lengths_to_offsets, ranges


@dataclass(frozen=True)
class PivotCells:
    """The start offset and vector count of each pivot's cell."""

    starts: np.ndarray
    sizes: np.ndarray
    segment_rows: int

    @classmethod
    def count(
        cls, entries: DataFrame, directions: np.ndarray, max_segment_rows: int
    ) -> PivotCells:
        """Build the layout from rows with a `permutation` column. Collects one count per pivot to the driver."""
        counts = entries.groupBy(_home()).count().toArrow()
        sizes = np.zeros(len(directions), np.int64)
        sizes[counts["home"].to_numpy()] = counts["count"].to_numpy()
        return cls.lay_out(sizes, directions, max_segment_rows)

    @classmethod
    def lay_out(
        cls, sizes: np.ndarray, directions: np.ndarray, max_segment_rows: int
    ) -> PivotCells:
        """Pack cells of the given sizes into the fewest segments of at most `max_segment_rows` rows."""
        pivot_order = _nearest_neighbour_order(directions)
        starts = np.empty_like(sizes)
        num_rows = max(int(sizes.sum()), 1)
        starts[pivot_order] = lengths_to_offsets(sizes[pivot_order])[:-1]
        num_segments = -(-num_rows // max_segment_rows)
        return cls(starts, sizes, -(-num_rows // num_segments))

    def place(self, entries: DataFrame) -> DataFrame:
        """Add a `segment` column, hashing `vec_id` to choose each row's offset within its cell."""
        cells = pa.table(
            {
                "home": np.arange(len(self.sizes)),
                "start": self.starts,
                "size": self.sizes,
            }
        )
        with_cells = entries.select("*", _home()).join(
            broadcast(entries.sparkSession.createDataFrame(cells)), "home"
        )
        offset = col("start") + pmod(xxhash64("vec_id"), "size")
        return with_cells.select(
            *entries.columns, floor(offset / self.segment_rows).alias("segment")
        )

    def segments_near(
        self, pivot_order: np.ndarray, min_pivots: int, min_rows: int
    ) -> np.ndarray:
        """Return the segments covering the first `min_pivots` cells, adding cells as needed to reach `min_rows`."""
        pivots = pivot_order[
            : max(
                min_pivots,
                np.searchsorted(np.cumsum(self.sizes[pivot_order]), min_rows) + 1,
            )
        ]
        pivots = pivots[self.sizes[pivots] > 0]
        first_segments = self.starts[pivots] // self.segment_rows
        last_segments = (
            self.starts[pivots] + self.sizes[pivots] - 1
        ) // self.segment_rows
        return np.unique(ranges(first_segments, last_segments - first_segments + 1))


def _home() -> Column:
    return get("permutation", 0).alias("home")


def _nearest_neighbour_order(directions: np.ndarray) -> np.ndarray:
    """Order the pivots greedily, following each with the most similar unvisited pivot."""
    pivot_order = np.zeros(len(directions), np.int64)
    visited = np.zeros(len(directions), bool)
    for step in range(1, len(directions)):
        visited[pivot_order[step - 1]] = True
        unvisited = np.flatnonzero(~visited)
        pivot_order[step] = unvisited[
            (directions @ directions[pivot_order[step - 1]])[unvisited].argmax()
        ]
    return pivot_order
