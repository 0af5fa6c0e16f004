"""Point lookups in large Parquet files using Parquet's built-in indexes.

Rows are sorted by key hash and written in small pages. The page index then narrows a lookup
to one page per key, and a bloom filter skips row groups that contain none of the keys.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, shiftright, shiftrightunsigned

from millrace.session import get_shuffle_partitions

HASH_COLUMN = "_hash"
PAGE_ROWS = 256
INDEXED_PARQUET_OPTIONS = {
    "parquet.block.size": 32 << 20,
    "parquet.page.row.count.limit": PAGE_ROWS,
    f"parquet.enable.dictionary#{HASH_COLUMN}": False,
    f"parquet.bloom.filter.enabled#{HASH_COLUMN}": True,
    f"parquet.bloom.filter.fpp#{HASH_COLUMN}": 0.001,
    # Parquet builds this many candidate filters of different sizes and writes the smallest that fits the keys.
    f"parquet.bloom.filter.candidates.number#{HASH_COLUMN}": 10,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 2 << 20,
}
# Spark pushes a longer IN list down as a single predicate, and the page index only uses its min and max.
PROBES_PER_LIST = 8
# Keeps the generated code for a scan's filter within the JVM method size limit.
COMPARISONS_PER_SCAN = 384


class Probe(NamedTuple):
    """A key hash to look up, with optional inclusive time bounds in epoch microseconds."""

    hash: int
    earliest: int | None = None
    latest: int | None = None


def get_range_count(spark: SparkSession) -> int:
    """Return the number of hash ranges this session uses for writes."""
    return 2 * get_shuffle_partitions(spark)


def hash_range(key_hash: Column, ranges: Column) -> Column:
    """Return the index of the range containing `key_hash`, out of `ranges` equal-width ranges."""
    return shiftright(shiftrightunsigned(key_hash, 32) * ranges, 32)


def cluster_by_hash(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Rebalance rows into a few contiguous hash ranges per task and sort them. A hot key's range is split."""
    ranged_df = rows.withColumn(
        "_range", hash_range(col(HASH_COLUMN), lit(get_range_count(rows.sparkSession)))
    )
    return (
        ranged_df.hint("rebalance", "_range")
        .sortWithinPartitions(*order)
        .drop("_range")
    )


def group_probes_by_scan(probes: Sequence[Probe]) -> list[list[Probe]]:
    """Sort probes and split them into groups small enough for one scan. Their hashes must be distinct."""
    probes = sorted(probes)
    group_size = (
        COMPARISONS_PER_SCAN // 4
        if any(map(_has_time_bounds, probes))
        else COMPARISONS_PER_SCAN
    )
    return [
        probes[start : start + group_size]
        for start in range(0, len(probes), group_size)
    ]


def search(probes: Sequence[Probe], time_column: str | None) -> str:
    """Build a scan's SQL predicate as a binary search, to avoid comparing each row against every probe."""
    if len(probes) == 1:
        key_hash, earliest, latest = probes[0]
        bounds = (
            (op, micros)
            for op, micros in ((">=", earliest), ("<=", latest))
            if micros is not None
        )
        return f"{HASH_COLUMN} = {key_hash}L" + "".join(
            f" AND `{time_column}` {op} timestamp_micros({micros}L)"
            for op, micros in bounds
        )
    if len(probes) <= PROBES_PER_LIST and not any(map(_has_time_bounds, probes)):
        return f"{HASH_COLUMN} IN ({', '.join(f'{probe.hash}L' for probe in probes)})"
    lower = probes[: len(probes) // 2]
    upper = probes[len(probes) // 2 :]
    lower_sql = search(lower, time_column)
    upper_sql = search(upper, time_column)
    return f"({HASH_COLUMN} < {upper[0].hash}L AND {lower_sql} OR {HASH_COLUMN} >= {upper[0].hash}L AND {upper_sql})"


def _has_time_bounds(probe: Probe) -> bool:
    return probe.earliest is not None or probe.latest is not None
