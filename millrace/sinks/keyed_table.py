"""A primary-key table on plain files, for clusters without a table format that supports MERGE."""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    lit,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.functions.times import timestamp_literal, utc_date
from millrace.operators.keyed import (
    earliest_by_key,
    null_safe_join,
    latest_by_key,
    sum_by_key,
)
from millrace.sinks.extents import (
    FILE_COUNT_THRESHOLD,
    find_extents,
    get_scan_paths,
    write_extents,
)
from millrace.sinks.meter import MetricsCollector
from millrace.sinks.probes import (
    HASH_COLUMN,
    INDEXED_PARQUET_OPTIONS,
    Probe,
    cluster_by_hash,
    group_probes_by_scan,
    search,
)
from millrace.storage import STRICT_READ_OPTIONS, StoragePath

MAX_FOLDERS = 16
# Below this size, a full table scan is faster than data skipping.
SMALL_TABLE_BYTES = 1 << 20
# Push lookup keys down to Parquet only if the table has this many bytes per key and they fit in a query plan.
BYTES_PER_PROBE, MAX_PROBES = 32 << 10, 10_000

# The first and last batch id stored in a directory.
BatchRange = tuple[int, int]

logger = logging.getLogger(__name__)


@dataclass
class KeyedTable:
    """A merge-on-read table. Each batch appends only changed rows, and reads return the latest row per key.

    The directory `batches-<first>-<last>` holds the changes from those batches. Rows are sorted by the date
    of `time_column`, which must never change for a key, then by a hash of the first key, then by time.
    A lookup reads about one small page per value of the first key, for each directory and date that it
    cannot prune. In large directories it opens only the files that may contain those values. As
    directories accumulate, the newest are compacted; an older one is rewritten only once as many bytes
    have been written after it. A failed compaction does not fail the batch and is retried on the next one.

    Merges and inserts support schema evolution: new columns are null in existing rows, and missing
    columns are null in incoming rows. The first key's type cannot change, because its hash depends on it.

    Writes and lookups evaluate their input more than once, so expensive inputs should be materialized.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    time_column: str | None = None
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        self._root = StoragePath(self.spark, self.path)

    def exists(self, before: int | None = None) -> bool:
        return bool(self._spans(before))

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return max((last for _, last in self._spans()), default=-1)

    def read(self, before: int | None = None, since: int | None = None) -> DataFrame:
        """Read the table, optionally as it was `before` the current batch or only `since` a time in epoch microseconds."""
        batch_ranges = self._spans(before)
        return self._current(
            self._changes(batch_ranges, self._between(since, None)), batch_ranges
        )

    def lookup(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows that match `keys_df` on the key columns it contains, which must include the first key."""
        batch_ranges = self._spans(before)
        join_keys = [key for key in self.keys if key in keys_df.columns]
        timestamp = (
            col(self.time_column)
            if self.time_column in keys_df.columns
            else timestamp_literal(None)
        )
        changes_df = self._probed(batch_ranges, keys_df, timestamp, timestamp)
        return self._current(
            null_safe_join(
                changes_df, keys_df.select(*join_keys).distinct(), join_keys, "semi"
            ),
            batch_ranges,
        )

    def lookup_between(
        self,
        keys_df: DataFrame,
        earliest: Column,
        latest: Column | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Like `lookup`, but return each key's rows between its minimum `earliest` and maximum `latest` time."""
        batch_ranges = self._spans(before)
        join_keys = [
            key
            for key in self.keys
            if key in keys_df.columns and key != self.time_column
        ]
        max_time = F.max(timestamp_literal(None) if latest is None else latest)
        bounds_df = keys_df.groupBy(*join_keys).agg(
            F.min(earliest).alias("_from"), max_time.alias("_until")
        )
        timestamp = col(self.time_column)
        start = col("_from")
        end = col("_until")
        changes_df = null_safe_join(
            self._probed(batch_ranges, bounds_df, start, end), bounds_df, join_keys
        )
        return self._current(
            changes_df.filter(timestamp.between(start, coalesce(end, timestamp))).drop(
                start, end
            ),
            batch_ranges,
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Return the rows written by the current batch."""
        batch_ranges = [(batch_id, batch_id)]
        return self._current(self._changes(batch_ranges), batch_ranges)

    def stored_between(self, after: int, last: int) -> DataFrame:
        """Return the rows inserted or updated by batches in (`after`, `last`]."""
        batch_ranges = [
            batch_range for batch_range in self._spans() if batch_range[1] > after
        ]
        return self._current(
            self._changes(batch_ranges, col("_batch").between(after + 1, last)),
            batch_ranges,
        )

    def put(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert or overwrite rows without reading the table. Expects one row per key."""
        self._append(rows.withColumn("_deleted", lit(False)), batch_id)

    def swap(self, old: DataFrame, new: DataFrame, batch_id: int | None = None) -> None:
        """Replace the stored rows `old` with `new` without reading the table. Unchanged rows are not written."""
        old = old.select(*new.columns)
        deletes_df = null_safe_join(old, new, self.keys, "anti").withColumn(
            "_deleted", lit(True)
        )
        upserts_df = null_safe_join(new, old, new.columns, "anti").withColumn(
            "_deleted", lit(False)
        )
        self._append(upserts_df.union(deletes_df), batch_id)

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Merge rows into the table. `combine` must reduce any mix of existing and new rows to one per key."""
        combined_df = (
            self._stored_for(rows).unionByName(rows, allowMissingColumns=True)
            if self.exists()
            else rows
        )
        self.put(combine(combined_df), batch_id)

    def upsert(
        self, rows: DataFrame, order: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Upsert rows, keeping the existing or new row with the highest `order` for each key."""
        self.merge(rows, lambda df: latest_by_key(df, self.keys, order), batch_id)

    def add(self, totals_df: DataFrame, batch_id: int | None = None) -> None:
        """Add partial totals to the stored totals."""
        self.merge(totals_df, lambda df: sum_by_key(df, self.keys), batch_id)

    def insert_absent(
        self, rows: DataFrame, order: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert the row with the lowest `order` for each key that is not already in the table."""
        new_df = earliest_by_key(rows, self.keys, order)
        if self.exists():
            existing_df = self._stored_for(rows)
            new_df = null_safe_join(new_df, existing_df, self.keys, "anti").unionByName(
                existing_df.limit(0), allowMissingColumns=True
            )
        self.put(new_df, batch_id)

    def replace(
        self, scope: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Delete the keys in `scope` and write `rows`, whose keys must be in `scope`. Unchanged rows are skipped."""
        if self.exists():
            self.swap(self.lookup(scope), rows, batch_id)
        else:
            self.put(rows, batch_id)

    def _stored_for(self, rows: DataFrame) -> DataFrame:
        if missing_keys := [key for key in self.keys if key not in rows.columns]:
            raise ValueError(f"rows for {self.path} lack the keys {missing_keys}")
        return self.lookup(rows)

    def _append(self, changes_df: DataFrame, batch_id: int | None) -> None:
        batch_ranges = self._spans()
        next_batch_id = batch_ranges[-1][1] + 1 if batch_ranges else 0
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id >= next_batch_id:
            if batch_ranges:
                self._check_first_key(changes_df.schema, self._schema(batch_ranges))
            # Compact first so that this batch keeps its own directory and a retry can still read the prior state.
            if len(batch_ranges) >= MAX_FOLDERS:
                try:
                    self._merge_folders(batch_ranges)
                except Exception as error:
                    logger.warning(
                        "merging the %d folders of %s failed: %r",
                        len(batch_ranges),
                        self.path,
                        error,
                    )
            batch_df = changes_df.withColumns(
                {
                    HASH_COLUMN: xxhash64(self.keys[0]),
                    "_batch": lit(batch_id).cast("long"),
                }
            )
            self._write(batch_df, (batch_id, batch_id))

    def _check_first_key(self, new: StructType, existing: StructType) -> None:
        actual, expected = (
            schema[self.keys[0]].dataType.simpleString() for schema in (new, existing)
        )
        if actual != expected:
            raise TypeError(
                f"{self.path} is indexed by {self.keys[0]} as {expected}, but the batch has it as {actual}"
            )

    def _merge_folders(self, batch_ranges: list[BatchRange]) -> None:
        sizes = [self._folder(batch_range).size() for batch_range in batch_ranges]
        start = next(
            (i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])),
            len(batch_ranges) - 2,
        )
        latest_df = latest_by_key(
            self._changes(batch_ranges[start:]), self.keys, ["_batch"]
        )
        # Tombstones must be retained while an older directory may still contain their keys.
        self._write(
            latest_df if start else latest_df.filter(~col("_deleted")),
            (batch_ranges[start][0], batch_ranges[-1][1]),
        )
        for batch_range in batch_ranges[start:]:
            self._folder(batch_range).discard_on_exit()
        self._discard_merged(before=batch_ranges[-1][1] - MAX_FOLDERS + 2)

    def _discard_merged(self, before: int) -> None:
        """Delete this run's directories compacted prior to batch `before`, as their readers have had time to finish."""
        active_ranges = self._spans(before)
        for batch_range in map(tuple, self._root.numbered("batches")):
            if batch_range[1] < before and batch_range not in active_ranges:
                self._folder(batch_range).discard()

    def _write(self, changes_df: DataFrame, batch_range: BatchRange) -> None:
        sort_keys = (
            [utc_date(self.time_column), HASH_COLUMN, self.time_column]
            if self.time_column
            else [HASH_COLUMN]
        )
        with self._root.drafting() as staging_dir:
            cluster_by_hash(changes_df, *sort_keys).write.save(
                str(staging_dir), self.file_format, **INDEXED_PARQUET_OPTIONS
            )
            (staging_dir / "_schema.json").create(changes_df.schema.json())
            if (
                self.file_format == "parquet"
                and len(staging_dir.children()) > FILE_COUNT_THRESHOLD
            ):
                files = (f"{staging_dir}/{name}" for name in staging_dir.children())
                written_df = changes_df.sparkSession.read.schema(
                    changes_df.schema
                ).parquet(*files)
                write_extents(staging_dir, written_df, self.time_column)
            staging_dir.publish_as(self._folder(batch_range))
        MetricsCollector.wrote(self.path, lambda: self._scan([batch_range]).count())

    def _probed(
        self,
        batch_ranges: list[BatchRange],
        keys_df: DataFrame,
        earliest: Column,
        latest: Column,
    ) -> DataFrame:
        """Return a superset of the changes matching the first-key values and time bounds. Null means unbounded."""
        total_bytes = sum(
            self._folder(batch_range).size() for batch_range in batch_ranges
        )
        if total_bytes <= SMALL_TABLE_BYTES or self.file_format != "parquet":
            return self._changes(batch_ranges)
        schema = self._schema(batch_ranges)
        key_hash = xxhash64(col(self.keys[0]).try_cast(schema[self.keys[0]].dataType))
        bound_aggs = ((F.min, earliest), (F.max, latest))
        time_bounds = [
            when(bool_and(bound.isNotNull()), agg(unix_micros(bound)))
            for agg, bound in bound_aggs
        ]
        probe_limit = min(MAX_PROBES, 1 + total_bytes // BYTES_PER_PROBE)
        probes_df = keys_df.groupBy(key_hash).agg(*time_bounds).toDF(*Probe._fields)
        probes = [Probe(*row) for row in probes_df.take(probe_limit + 1)]
        extents = find_extents(
            [self._folder(batch_range) for batch_range in batch_ranges], probes_df
        )
        if len(probes) <= probe_limit:
            scan_specs = [
                (get_scan_paths(group, extents), search(group, self.time_column))
                for group in group_probes_by_scan(probes)
            ]
        else:
            global_bounds = (
                keys_df.agg(*time_bounds).first() if self.time_column else (None, None)
            )
            scan_specs = [
                (
                    tuple(sorted({extent.path for extent in extents})),
                    self._between(*global_bounds),
                )
            ]
        read_paths = cache(
            lambda paths: self.spark.read.schema(schema)
            .options(**STRICT_READ_OPTIONS)
            .parquet(*paths)
        )
        scans = [
            read_paths(paths).filter(condition)
            for paths, condition in scan_specs
            if paths
        ]
        return MetricsCollector.reading(
            self.path,
            reduce(
                DataFrame.union,
                scans or [self._scan(batch_ranges[-1:]).filter("false")],
            ),
        )

    def _between(self, earliest: int | None, latest: int | None) -> Column:
        start_filter = (
            lit(True)
            if earliest is None
            else col(self.time_column) >= timestamp_literal(earliest)
        )
        return (
            start_filter
            if latest is None
            else start_filter & (col(self.time_column) <= timestamp_literal(latest))
        )

    def _changes(
        self, batch_ranges: list[BatchRange], condition: Column | str = "true"
    ) -> DataFrame:
        """Return the stored change records that match `condition`."""
        return MetricsCollector.reading(
            self.path, self._scan(batch_ranges).filter(condition)
        )

    def _scan(self, batch_ranges: list[BatchRange]) -> DataFrame:
        paths = [str(self._folder(batch_range)) for batch_range in batch_ranges]
        return self.spark.read.load(
            paths, self.file_format, self._schema(batch_ranges), **STRICT_READ_OPTIONS
        )

    def _schema(self, batch_ranges: list[BatchRange]) -> StructType:
        if not batch_ranges:
            raise FileNotFoundError(f"nothing has been committed to {self._root}")
        return StructType.fromJson(
            json.loads((self._folder(batch_ranges[-1]) / "_schema.json").read_text())
        )

    def _current(
        self, changes_df: DataFrame, batch_ranges: list[BatchRange]
    ) -> DataFrame:
        latest_df = (
            latest_by_key(changes_df.drop(HASH_COLUMN), self.keys, ["_batch"])
            if len(batch_ranges) > 1
            else changes_df
        )
        return latest_df.filter(~col("_deleted")).drop(
            HASH_COLUMN, "_batch", "_deleted"
        )

    def _spans(self, before: int | None = None) -> list[BatchRange]:
        """Return the batch ranges that have not been superseded by compaction, oldest first."""
        batch_ranges: list[BatchRange] = []
        for first, last in sorted(
            self._root.numbered("batches"), key=lambda bounds: (bounds[0], -bounds[1])
        ):
            if (before is None or last < before) and (
                not batch_ranges or first > batch_ranges[-1][1]
            ):
                batch_ranges.append((first, last))
        return batch_ranges

    def _folder(self, batch_range: BatchRange) -> StoragePath:
        return self._root / "batches-{:012d}-{:012d}".format(*batch_range)
