"""Track which topic offsets have been loaded, independently of the target tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    lit,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
)

from millrace.operators.keyed import earliest_by_key, null_safe_join
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import MicroBatch

MESSAGE_KEYS = ["topic_partition", "msg_offset"]
BLOCK_KEYS = ["offset_block", "topic_partition"]
BLOCK_BITS = 10


class TouchedBlocks(NamedTuple):
    """A batch's offset blocks: its own range boundaries (`arrived`) and any stored by earlier batches (`known`)."""

    arrived: DataFrame
    known: DataFrame | None


class OffsetTracker:
    """Stores the loaded offsets of each topic partition as ranges.

    Ranges are split into blocks of 1,024 offsets, so rows stay small regardless of the number of gaps,
    and a batch reads only the blocks it touches. Each block stores its sorted range boundaries in
    `edges`: inclusive starts and exclusive ends. An offset is loaded if an odd number of boundaries
    are less than or equal to it. Adjacent ranges are merged, leaving no boundary between them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._blocks = KeyedTable(spark, path, BLOCK_KEYS)

    def touched_by(self, messages: DataFrame, batch: MicroBatch) -> TouchedBlocks:
        """Return the blocks a batch touches, scanning its message keys once for both `unseen` and `record`."""
        blocks = (
            _with_offset_block(messages)
            .groupBy(*BLOCK_KEYS)
            .agg(collect_set("msg_offset").alias("offsets"))
        )
        incoming_blocks = batch.keep(
            blocks.select(
                *BLOCK_KEYS, _offsets_to_boundaries(col("offsets")).alias("edges")
            )
        )
        stored_blocks = (
            batch.keep(self._blocks.lookup(incoming_blocks, batch.id))
            if self._blocks.exists(batch.id)
            else None
        )
        return TouchedBlocks(incoming_blocks, stored_blocks)

    def unseen(
        self,
        messages: DataFrame,
        batch: MicroBatch,
        touched_blocks: TouchedBlocks | None = None,
    ) -> DataFrame:
        """Drop messages loaded by earlier batches and deduplicate the rest, keeping the first delivery."""
        if self._blocks.exists(batch.id):
            _, stored_blocks = touched_blocks or self.touched_by(messages, batch)
            boundary_count = array_size(
                F.filter("edges", lambda boundary: boundary <= col("msg_offset"))
            )
            is_loaded = coalesce(boundary_count % 2 == 1, lit(False))
            joined_df = null_safe_join(
                _with_offset_block(messages), stored_blocks, BLOCK_KEYS, "left"
            )
            messages = joined_df.filter(~is_loaded).select(*messages.columns)
        return earliest_by_key(messages, MESSAGE_KEYS, ["rowtime"])

    def record(
        self,
        new_messages: DataFrame,
        batch: MicroBatch,
        touched_blocks: TouchedBlocks | None = None,
    ) -> None:
        """Commit the offsets of the messages returned by `unseen`. Pass `touched_blocks` to avoid rescanning them."""
        blocks, stored_blocks = touched_blocks or self.touched_by(new_messages, batch)
        if stored_blocks is not None:
            boundaries = col("edges")
            stored_boundaries = col("before")
            joined_df = null_safe_join(
                blocks,
                stored_blocks.withColumnRenamed("edges", "before"),
                BLOCK_KEYS,
                "left",
            )
            merged_boundaries = when(stored_boundaries.isNull(), boundaries).otherwise(
                _offsets_to_boundaries(
                    concat(
                        *map(_boundaries_to_offsets, (stored_boundaries, boundaries))
                    )
                )
            )
            blocks = (
                joined_df.withColumn("edges", merged_boundaries)
                .filter(~boundaries.eqNullSafe(stored_boundaries))
                .drop("before")
            )
        self._blocks.put(blocks.filter(col("offset_block").isNotNull()), batch.id)

    def ranges(self) -> DataFrame:
        """Return the loaded ranges as `(topic_partition, first_offset, last_offset)`, split at block boundaries."""
        boundaries_df = self._blocks.read().select(
            "topic_partition", "edges", posexplode("edges")
        )
        last_offset = (col("edges")[col("pos") + 1] - 1).alias("last_offset")
        return boundaries_df.filter(col("pos") % 2 == 0).select(
            "topic_partition", col("col").alias("first_offset"), last_offset
        )


def _with_offset_block(messages: DataFrame) -> DataFrame:
    return messages.withColumn("offset_block", shiftright("msg_offset", BLOCK_BITS))


def _offsets_to_boundaries(offsets: Column) -> Column:
    next_offsets = transform(offsets, lambda offset: offset + 1)
    return sort_array(
        concat(array_except(offsets, next_offsets), array_except(next_offsets, offsets))
    )


def _boundaries_to_offsets(edges: Column) -> Column:
    range_starts = F.filter(edges, lambda _, index: index % 2 == 0)
    return flatten(
        transform(
            range_starts, lambda start, index: sequence(start, edges[2 * index + 1] - 1)
        )
    )
