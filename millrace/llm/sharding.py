"""Assign rows to shards by traversing a weighted hierarchy of regions, racks and shards.

At each level, every child draws an exponential waiting time from a hash of the key and the child's name,
divided by its weight, and the minimum is selected (Weil et al., CRUSH, 2006). Draws are independent
of siblings, so changing a weight moves rows only into or out of the subtrees whose weights change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, row_number, shiftright, xxhash64

from millrace.llm.batches import distribute_library
from millrace.llm.frames import join_lookup_table
from millrace.llm.hashing import GAMMA, mix64
from millrace.session import get_shuffle_partitions
from millrace.workspace import materialize, unique_name


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf of the shard tree. An out-of-service shard keeps its position and weight but receives no rows."""

    region: str
    rack: str
    number: int
    weight: float = 1.0
    in_service: bool = True


class _Node:
    """A node in the shard tree: the root, a region, a rack or a shard (leaf)."""

    def __init__(self, path: tuple, shards: list[Shard]) -> None:
        self.salt = np.uint64(
            int.from_bytes(hashlib.sha256(repr(path).encode()).digest()[:8])
        )
        self.weight = sum(shard.weight for shard in shards)
        self.number = shards[0].number if shards[0].in_service else -1
        child_groups = groupby(
            shards,
            lambda shard: (shard.region, shard.rack, shard.number)[: len(path) + 1],
        )
        self.children = (
            [_Node(child_path, list(group)) for child_path, group in child_groups]
            if len(path) < 3
            else []
        )

    def waits(self, keys: np.ndarray) -> np.ndarray:
        uniform = ((mix64(keys ^ self.salt) >> np.uint64(12)) + 0.5) / 2.0**52
        return -np.log(uniform) / self.weight

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's shard number within this subtree, or -1 if that shard is out of service."""
        shard_ids = np.full(len(keys), self.number, np.int32)
        if self.children and len(keys):
            selected = np.argmin([child.waits(keys) for child in self.children], axis=0)
            for child_idx, child in enumerate(self.children):
                shard_ids[selected == child_idx] = child.descend(
                    keys[selected == child_idx]
                )
        return shard_ids


class ShardTree:
    """A region/rack/shard hierarchy that distributes rows to in-service shards in proportion to their weights.

    If a key maps to an out-of-service shard, only that region redraws, adding the new waiting time to its
    previous one. As a result, enabling a shard, even the first in a new region, moves rows only into
    that shard, and disabling it moves only its own rows.
    """

    def __init__(self, shards: Iterable[Shard]) -> None:
        weighted_shards = sorted(shard for shard in shards if shard.weight > 0)
        shard_ids = {shard.number for shard in weighted_shards if shard.number >= 0}
        if len(shard_ids) < len(weighted_shards) or not any(
            shard.in_service for shard in weighted_shards
        ):
            raise ValueError(
                "shards need distinct numbers from 0 up, and one with weight must be in service"
            )
        self._regions = _Node((), weighted_shards).children
        self.size = sum(shard.in_service for shard in weighted_shards)

    @classmethod
    def regular(
        cls, count: int, racks_per_region: int = 4, shards_per_rack: int = 4
    ) -> ShardTree:
        """Build a tree of equally weighted shards numbered 0 to `count - 1`.

        The last region is padded with out-of-service shards reserved for growth.
        """
        per_region = racks_per_region * shards_per_rack
        ids = range(-(-count // per_region) * per_region)
        return cls(
            Shard(
                f"region-{n // per_region}",
                f"rack-{n // shards_per_rack}",
                n,
                1,
                n < count,
            )
            for n in ids
        )

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Return the shard number for each unsigned 64-bit key hash."""
        shard_ids = np.full(len(keys), -1, np.int32)
        attempt_keys = np.tile(keys, (len(self._regions), 1))
        wait_times = np.array([region.waits(keys) for region in self._regions])
        pending = np.arange(len(keys))
        while len(pending):
            selected = wait_times[:, pending].argmin(axis=0)
            for region_idx, region in enumerate(self._regions):
                rows = pending[selected == region_idx]
                shard_ids[rows] = region.descend(attempt_keys[region_idx, rows])
                retry_rows = rows[shard_ids[rows] < 0]
                attempt_keys[region_idx, retry_rows] = mix64(
                    attempt_keys[region_idx, retry_rows] + GAMMA
                )
                wait_times[region_idx, retry_rows] += region.waits(
                    attempt_keys[region_idx, retry_rows]
                )
            pending = pending[shard_ids[pending] < 0]
        return shard_ids

    def shard_of(self, key: Column | str) -> Column:
        """Return the shard number for a key column of any type. Null is treated like any other key."""

        def place_hashes(hashes: pa.Array) -> pa.Array:
            return pa.array(self.place(hashes.to_numpy().view(np.uint64)))

        distribute_library(SparkSession.active())
        return arrow_udf(place_hashes, "int")(xxhash64(key))


def assign_shards(df: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add `shard` and `slot`, the zero-based row number within the shard, ordered by key hash.

    To avoid sorting a whole shard in one task, each shard is split into hash ranges whose row counts
    give their slot offsets. Assignment depends only on the key. Rows with equal keys, including null,
    share a shard and get adjacent slots in arbitrary order. Existing `shard` and `slot` columns are
    replaced, and empty input gives empty output.
    """
    range_bits = (
        4 * get_shuffle_partitions(df.sparkSession) // tree.size
    ).bit_length() + 1
    key_hash = xxhash64(key)
    range_col = unique_name("part")
    sharded_df = df.withColumns(
        {"shard": tree.shard_of(key), range_col: shiftright(key_hash, 64 - range_bits)}
    )

    counts_df = sharded_df.groupBy("shard", col(range_col).alias("part")).count()
    first_slot = F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - col(
        "count"
    )
    offsets_df = materialize(
        counts_df.select("shard", "part", first_slot.alias("slot"))
    )
    joined_df, offset_col = join_lookup_table(
        sharded_df, offsets_df, {"shard": col("shard"), "part": col(range_col)}
    )
    row_idx = (
        row_number().over(Window.partitionBy("shard", range_col).orderBy(key_hash, key))
        - 1
    )
    return joined_df.withColumn("slot", col(offset_col)["slot"] + row_idx).drop(
        range_col, offset_col
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the rows and their slots to a new directory as Parquet, partitioned by `shard`."""
    assign_shards(df, tree, key).write.partitionBy("shard").parquet(path)
