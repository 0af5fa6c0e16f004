"""Salting for the few skewed keys in a streaming join, which cannot rebalance its own state.

Rows in state cannot move between shards, so a key's shard count is a step function of event time.
A new step starts only at an event time that no buffered row from the small side can still match.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    from_json,
    lit,
    pmod,
    sequence,
    try_element_at,
    unix_micros,
    xxhash64,
)

from millrace.storage import CommitLog

# A key with fewer rows cannot overload a task, even if it dominates a small backlog.
MIN_SHARD_ROWS = 100
# Caps the size of the map held by every task. Skewed keys beyond this limit are joined without salting.
MAX_SPLIT_KEYS = 1024
MIN_EPOCH_MICROS = -(2**63)


def compute_shard_counts(
    rows: DataFrame, key: str, num_partitions: int
) -> dict[str, int]:
    """Return shard counts by key hash, sized so that no shard exceeds one partition's share of the rows.

    Only keys that need multiple shards are returned, and there are fewer than `num_partitions` of them.
    """
    max_shard_rows = max(rows.count() / num_partitions, MIN_SHARD_ROWS)
    shard_counts = rows.groupBy(_hash_key(col(key))).agg(
        ceil(count("*") / max_shard_rows).alias("shards")
    )
    return dict(shard_counts.filter(col("shards") > 1).collect())


@dataclass(frozen=True)
class SkewedKeys:
    """A salting plan that maps each skewed key's hash to ascending `(start epoch microseconds, shard count)` steps.

    All other keys have one shard. A row from the large side goes to one of the shards its key has at the
    row's event time. A row from the small side is replicated to every shard its key has at the latest
    event time the row can match.
    """

    steps: Mapping[str, Sequence[Sequence[int]]] = field(default_factory=dict)

    @classmethod
    def stored(
        cls,
        spark: SparkSession,
        path: str,
        update_plan: Callable[[SkewedKeys | None], SkewedKeys],
    ) -> SkewedKeys:
        """Create or update the salting plan at `path`, and commit it before any state can depend on it."""
        commit_log = CommitLog(spark, path)
        entry = commit_log.last_entry()
        current_plan = (
            None
            if entry is None
            else cls(
                {key_hash: _normalize_steps(steps) for key_hash, steps in entry.items()}
            )
        )
        if (updated_plan := update_plan(current_plan)) != current_plan:
            commit_log.add(commit_log.last_number() + 1, dict(updated_plan.steps))
        return updated_plan

    def outgrown(self, required_shards: Mapping[str, int]) -> dict[str, int]:
        """Return the keys that need at least twice their current shard count. This threshold limits steps per key."""
        current_shards = {
            key_hash: steps[-1][1] for key_hash, steps in self.steps.items()
        }
        return {
            key_hash: num_shards
            for key_hash, num_shards in required_shards.items()
            if num_shards >= 2 * current_shards.get(key_hash, 1)
        }

    def widened(
        self, required_shards: Mapping[str, int], since: int = MIN_EPOCH_MICROS
    ) -> SkewedKeys:
        """Return a plan that raises the shard counts of the `outgrown` keys from `since` onwards, most skewed first."""
        steps = dict(self.steps)
        for key_hash, num_shards in sorted(
            self.outgrown(required_shards).items(), key=lambda item: (-item[1], item[0])
        ):
            if key_hash in steps or len(steps) < MAX_SPLIT_KEYS:
                steps[key_hash] = [*steps.get(key_hash, []), [since, num_shards]]
        return SkewedKeys(steps)

    def one_shard(self, key: str, identity: str, time: Column) -> Column:
        """Return the shard for a row from the large side by hashing its `identity` column."""
        return pmod(F.hash(identity), self._count(key, time))

    def every_shard(self, key: str, last_match_time: Column) -> Column:
        """Return a generator expression that replicates a row from the small side to every shard of its key."""
        return explode(sequence(lit(0), self._count(key, last_match_time) - 1))

    def _count(self, key: str, time: Column) -> Column:
        steps_by_key = from_json(
            lit(json.dumps(self.steps)), "map<string, array<array<long>>>"
        )
        started_steps = F.filter(
            try_element_at(steps_by_key, _hash_key(col(key))),
            lambda step: step[0] <= unix_micros(time),
        )
        return coalesce(try_element_at(started_steps, lit(-1))[1].cast("int"), lit(1))


def _normalize_steps(stored_steps: int | list[list[int]]) -> list[list[int]]:
    """Return a list of steps, treating a plain integer as a shard count that applies to all event times."""
    return (
        [[MIN_EPOCH_MICROS, stored_steps]]
        if isinstance(stored_steps, int)
        else stored_steps
    )


def _hash_key(key: Column) -> Column:
    return xxhash64(key).cast("string")
