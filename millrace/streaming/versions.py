"""A versioned table maintained from a stream, for as-of joins that stay correct however late a version arrives."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from millrace.operators.keyed import null_safe_join, latest_by_key
from millrace.operators.ordering import NearestNonNull, Ordering
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import MicroBatch

MAX_VALID_TO = datetime(9999, 12, 31, tzinfo=UTC)


class VersionedTable:
    """SCD Type 2 table: each version of a key is valid in [`time`, `valid_to`), until the next version starts.

    Rows are keyed by `key` and `valid_to`. A new version splits the interval it falls into, so it
    upserts two rows and deletes none, and a lookup skips all versions that ended before the
    requested time. Among versions with the same timestamp, the highest `sequence` wins.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, time: str, sequence: str
    ) -> None:
        self._key = key
        self._time = time
        self._sequence = sequence
        self._intervals = KeyedTable(spark, path, [key, "valid_to"], "valid_to")

    def add(self, versions: DataFrame, batch: MicroBatch) -> DataFrame:
        """Upsert versions and return the changed intervals: the previously unseen versions with their `valid_to`."""
        versions = batch.keep(
            latest_by_key(versions, [self._key, self._time], [self._sequence])
        )
        existing = versions.withColumn("valid_to", lit(MAX_VALID_TO)).limit(0)
        if self._intervals.exists(batch.id):
            existing = batch.keep(
                self._intervals.lookup_between(
                    versions, col(self._time), before=batch.id
                )
            )
        intervals = batch.keep(
            self._with_ends(versions.unionByName(existing.drop("valid_to")))
        )
        self._intervals.put(
            null_safe_join(intervals, existing, intervals.columns, "anti"), batch.id
        )
        return null_safe_join(intervals, existing, versions.columns, "anti")

    def in_force_since(self, events: DataFrame, key: Column, time: Column) -> DataFrame:
        """For each key in `events`, return the versions that had not ended before its earliest event."""
        lookup_keys = events.select(key.alias(self._key), time.alias(self._time))
        return self._intervals.lookup_between(lookup_keys, col(self._time))

    def read(self) -> DataFrame:
        return self._intervals.read()

    def _with_ends(self, versions: DataFrame) -> DataFrame:
        ordering = Ordering(versions, [self._key], [self._time])
        deduplicated = latest_by_key(
            versions, [self._key, self._time], [self._sequence]
        )
        with_next = ordering.with_later(
            deduplicated, {"start": NearestNonNull(col(self._time))}
        )
        return with_next.select(
            *versions.columns,
            coalesce("later.start", lit(MAX_VALID_TO)).alias("valid_to")
        )
