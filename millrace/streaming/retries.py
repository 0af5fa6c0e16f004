"""Jobs that retry failed rows with backoff, whether or not new input arrives.

A stream triggers a micro-batch only on new input. When a retry is due, the job writes a wake-up file to
a directory that it reads alongside its input. The retry then runs as a regular batch, applied exactly once.
"""

from __future__ import annotations

import json
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from time import time_ns
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, timestamp_micros, unix_micros

from millrace.functions.times import get_min_epoch_micros, to_micros
from millrace.operators.keyed import null_safe_join
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.feeds import UNLIMITED_FILE_AGE, StartPosition
from millrace.storage import StoragePath
from millrace.streaming.job import (
    JobLocations,
    MicroBatch,
    MicroBatchJob,
    OpenStream,
    RunningJob,
    multiplex_streams,
)

# Cutoff that makes every pending row due, regardless of its scheduled retry time.
MAX_EPOCH_MICROS = 2**63 - 1


@dataclass(frozen=True)
class Backoff:
    """Exponential backoff: the delay starts at `first` and doubles with each failed attempt, up to `longest`."""

    first: timedelta = timedelta(seconds=30)
    longest: timedelta = timedelta(hours=1)

    def wait(self, attempts: Column) -> Column:
        """Return the delay in microseconds after the given number of failed attempts."""
        return least(
            F.pow(2.0, attempts - 1) * to_micros(self.first),
            lit(to_micros(self.longest)),
        ).cast("long")


class PendingRetriesError(RuntimeError):
    """Raised when rows are still failing at the end of input. They remain stored and are retried on the next start."""


class RetryingJob(MicroBatchJob):
    """Stores failed rows in the `waiting` table, with their `failure`, `attempts` and `retry_at`.

    Pending rows are retried on every start, in `finish`, and under `follow` once their backoff has
    elapsed. There is no retry limit, but a new row replaces a pending row with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        keys: Sequence[str],
        backoff: Backoff,
    ) -> None:
        super().__init__(spark, locations)
        self.backoff = backoff
        self.waiting = KeyedTable(spark, self.path("waiting"), keys)
        self._wake_ups = StoragePath(spark, f"{locations.progress}/wake_ups")
        self._alarms: list[int] = []

    @abstractmethod
    def arrivals(self, open_stream: OpenStream) -> DataFrame:
        """Return the stream of incoming rows."""

    @abstractmethod
    def newest(self, incoming_df: DataFrame) -> DataFrame:
        """Deduplicate a batch's incoming rows, keeping the latest row for each key."""

    @abstractmethod
    def attempt(self, df: DataFrame, batch: MicroBatch) -> DataFrame:
        """Process one row per key, and return the keys and `failure` of the rows that need a retry."""

    @abstractmethod
    def settle(self, succeeded_df: DataFrame, batch: MicroBatch) -> None:
        """Emit the rows that succeeded. A replayed batch emits the same rows, even if more succeed on replay."""

    def plan(self, open_stream: OpenStream) -> DataFrame:
        reader = self.spark.readStream.schema("due long").option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        streams = {
            "arrival": self.arrivals(open_stream),
            "wake_up": reader.json(f"{self._wake_ups}/*.json"),
        }
        return multiplex_streams(streams.get, *streams)

    def process(self, batch: MicroBatch) -> None:
        attempt_df = self.newest(batch.feed("arrival")).withColumn("attempts", lit(0))
        cutoff_micros = batch.feed("wake_up").agg(F.max("due")).first()[0]
        if cutoff_micros is not None and self.waiting.exists(batch.id):
            retry_df = (
                self.waiting.read(batch.id)
                .filter(unix_micros("retry_at") <= cutoff_micros)
                .select(*attempt_df.columns)
            )
            attempt_df = attempt_df.union(
                null_safe_join(retry_df, attempt_df, self.waiting.keys, "anti")
            )
        attempt_df = batch.keep(attempt_df.withColumn("attempts", col("attempts") + 1))

        failed_df = null_safe_join(
            attempt_df,
            self.attempt(attempt_df.drop("attempts"), batch),
            self.waiting.keys,
        )
        retry_at = timestamp_micros(_now_micros() + self.backoff.wait(col("attempts")))
        self.waiting.replace(
            attempt_df, failed_df.withColumn("retry_at", retry_at), batch.id
        )
        self.settle(
            null_safe_join(
                attempt_df, self.waiting.written_by(batch.id), self.waiting.keys, "anti"
            ),
            batch,
        )
        next_retry_micros = get_min_epoch_micros(self.waiting.read(), "retry_at")
        self._alarms = [] if next_retry_micros is None else [next_retry_micros]

    def catch_up(self, start: StartPosition = "earliest") -> Self:
        self._wake_all()
        return super().catch_up(start)

    def follow(
        self,
        interval: timedelta = timedelta(seconds=15),
        start: StartPosition = "earliest",
    ) -> RunningJob:
        self._wake_all()
        return super().follow(interval, start).with_timer(interval, self._ring_if_due)

    def finish(self) -> Self:
        """Retry all pending rows once more, and raise `PendingRetriesError` if any remain."""
        if self.catch_up()._has_waiting_rows():
            pending_count, sample_failure = (
                self.waiting.read().agg(count("*"), F.max("failure")).first()
            )
            raise PendingRetriesError(
                f"{pending_count} rows are still waiting in {self.waiting.path}, for instance after {sample_failure}"
            )
        return self

    def _has_waiting_rows(self) -> bool:
        return self.waiting.exists() and not self.waiting.read().isEmpty()

    def _wake_all(self) -> None:
        if self._has_waiting_rows():
            self._wake(MAX_EPOCH_MICROS)

    def _ring_if_due(self) -> None:
        # Each batch assigns a new list, so clearing this one cannot drop a concurrently scheduled retry.
        retry_times = self._alarms
        if retry_times and retry_times[0] <= _now_micros():
            self._wake(_now_micros())
            retry_times.clear()

    def _wake(self, cutoff_micros: int) -> None:
        with self._wake_ups.drafting() as staging_path:
            staging_path.create(json.dumps({"due": cutoff_micros}))
            staging_path.publish_as(self._wake_ups / f"{uuid4().hex}.json")


def _now_micros() -> int:
    return time_ns() // 1000
