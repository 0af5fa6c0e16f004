"""File pruning for key lookups, based on min/max statistics.

Parquet stores its indexes in each file's footer, so a lookup costs one request per file in a directory.
Directories with many files therefore get a small extents table with the min/max hash and timestamp
per file and hash range. A lookup joins its keys to that table and opens only the matching files.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, unix_micros

from millrace.functions.times import timestamp_literal
from millrace.sinks.probes import HASH_COLUMN, Probe, hash_range, get_range_count
from millrace.storage import StoragePath

EXTENTS_DIR = "_extents"
EXTENTS_SCHEMA = "file string, range long, lowest long, highest long, first_time long, last_time long"
# Up to this many files, opening them all is faster than joining to the extents table.
FILE_COUNT_THRESHOLD = 32


class Extent(NamedTuple):
    """A file or directory that may contain matching rows, with the min and max hash to look up in it."""

    path: str
    lowest: int = -(2**63)
    highest: int = 2**63 - 1


def write_extents(
    directory: StoragePath, df: DataFrame, time_column: str | None
) -> None:
    """Write file statistics for an unpublished directory, given a scan of the `cluster_by_hash` output written to it."""
    num_ranges = get_range_count(df.sparkSession)
    time_micros = unix_micros(time_column or timestamp_literal(None))
    by_range = df.groupBy(
        df.metadataColumn("_metadata")["file_name"],
        hash_range(col(HASH_COLUMN), lit(num_ranges)),
    )
    extents_df = by_range.agg(
        F.min(HASH_COLUMN), F.max(HASH_COLUMN), F.min(time_micros), F.max(time_micros)
    )
    column_names = (field.split()[0] for field in EXTENTS_SCHEMA.split(","))
    extents_df.toDF(*column_names).write.parquet(
        f"{directory}/{EXTENTS_DIR}/ranges-{num_ranges}"
    )


def find_extents(
    directories: Sequence[StoragePath], probes_df: DataFrame
) -> list[Extent]:
    """Return candidate extents for any number of `Probe` rows. A directory without extents is returned unpruned.

    The result collected to the driver is bounded by the number of stored extents, which is a few per file.
    """
    range_counts = {
        str(path): count
        for path in directories
        for (count,) in (path / EXTENTS_DIR).numbered("ranges")
    }
    unpruned = [
        Extent(str(path)) for path in directories if str(path) not in range_counts
    ]
    if not range_counts:
        return unpruned

    def read_extents(path: str, num_ranges: int) -> DataFrame:
        df = probes_df.sparkSession.read.schema(EXTENTS_SCHEMA).parquet(
            f"{path}/{EXTENTS_DIR}/ranges-{num_ranges}"
        )
        return df.withColumns(
            {"file": concat(lit(f"{path}/"), "file"), "ranges": lit(num_ranges)}
        )

    # Directories written by sessions of different sizes have different range counts.
    bucketed_df = probes_df.withColumn(
        "ranges", explode(lit(sorted(set(range_counts.values()))))
    )
    bucketed_df = bucketed_df.withColumn(
        "range", hash_range(col("hash"), col("ranges"))
    )
    joined_df = bucketed_df.join(
        reduce(DataFrame.union, map(read_extents, range_counts, range_counts.values())),
        ["ranges", "range"],
    )
    outside_time_range = (col("earliest") > col("last_time")) | (
        col("latest") < col("first_time")
    )
    matched_df = joined_df.filter(
        col("hash").between(col("lowest"), col("highest"))
        & ~outside_time_range.eqNullSafe(True)
    )
    files_df = (
        matched_df.groupBy("file", "range")
        .agg(F.min("hash"), F.max("hash"))
        .drop("range")
    )
    return unpruned + [Extent(*row) for row in files_df.collect()]


def get_scan_paths(
    probes: Sequence[Probe], extents: Sequence[Extent]
) -> tuple[str, ...]:
    """Return the paths to scan for a group of adjacent probes, which must be sorted by hash."""
    min_hash = probes[0].hash
    max_hash = probes[-1].hash
    return tuple(
        sorted(
            {
                extent.path
                for extent in extents
                if extent.lowest <= max_hash and extent.highest >= min_hash
            }
        )
    )
