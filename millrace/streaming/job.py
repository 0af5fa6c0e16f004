"""Base classes for streaming jobs: input and output locations, startup and checkpoint recovery."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import timedelta
from functools import reduce
from threading import Event, Thread
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.times import to_interval_string
from millrace.sinks.database import Database
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.meter import MetricsCollector
from millrace.sources.feeds import Feeds, FileFeeds, StartPosition
from millrace.storage import StoragePath
from millrace.workspace import Scratch, new_temp_path

OpenStream = Callable[[str], DataFrame]

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobLocations:
    """A job's input, output and checkpoint locations.

    `input` is a directory of Parquet feeds or any other `Feeds`. `output`, `progress` and `database`
    must stay in sync: reuse all three to resume a job, and replace all three to start from scratch.
    """

    input: str | Feeds
    output: str
    progress: str
    database: Database | None = None

    @classmethod
    def fresh(cls, spark: SparkSession, source: str | Feeds) -> JobLocations:
        """Return new temporary locations in the cluster's shared directory, for a single run over `source`."""
        job_dir = new_temp_path(spark, "job")
        return cls(source, f"{job_dir}/output", f"{job_dir}/progress")

    def feeds(self) -> Feeds:
        return FileFeeds(self.input) if isinstance(self.input, str) else self.input


@dataclass(frozen=True)
class MicroBatch:
    """The input rows of one micro-batch. `keep` materializes an intermediate result until the batch ends."""

    id: int
    rows: DataFrame
    keep: Callable[[DataFrame], DataFrame]

    def feed(self, name: str) -> DataFrame:
        """Return one input's rows from a stream built with `multiplex_streams`."""
        return self.rows.filter(col(name).isNotNull()).select(f"{name}.*")


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries, which run and stop together. As a context manager, it stops them on exit."""

    queries: list[StreamingQuery]
    _timers: list[Thread] = field(default_factory=list, init=False)
    _stopped: Event = field(default_factory=Event, init=False)

    def __enter__(self) -> RunningJob:
        return self

    def __exit__(self, *failure: object) -> None:
        self.stop()

    def with_timer(self, interval: timedelta, action: Callable[[], None]) -> RunningJob:
        """Call `action` periodically while the job runs. Exceptions are logged and stop neither timer nor job."""

        def run_timer() -> None:
            while not self._stopped.wait(interval.total_seconds()) and all(
                query.isActive for query in self.queries
            ):
                try:
                    action()
                except Exception:
                    logger.exception("a timed action failed and will be called again")

        self._timers.append(Thread(target=run_timer, daemon=True))
        self._timers[-1].start()
        return self

    def drain(self) -> None:
        """Block until all available input has been processed."""
        # Wait twice: the first call may return after a source poll that started before the latest input arrived.
        for query in 2 * self.queries:
            query.processAllAvailable()

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        self._stopped.set()
        for timer in self._timers:
            timer.join()
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """A streaming query that can be stopped at any time and resumed from its checkpoint directory.

    Topic messages that cannot be decoded are written unchanged to the dead-letter output `undecodable/<input>`.
    """

    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        self.spark = spark
        self.locations = locations

    @abstractmethod
    def plan(self, open_stream: OpenStream) -> DataFrame:
        """Build the streaming DataFrame, using `open_stream` to open inputs by name."""

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Configure the sink for the stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output."""

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.locations.output}/{name}"

    def database(self) -> Database:
        """Return the job's database, falling back to the session's, then to an embedded one in the output directory."""
        return self.locations.database or Database.of_session(
            self.spark, self.path("database")
        )

    def catch_up(self, start: StartPosition = "earliest") -> Self:
        """Process all available input, then stop. `start` applies to the first run only."""
        self._position(start)
        self._start(skip_backlog=False, availableNow=True).wait()
        return self

    def follow(
        self,
        interval: timedelta = timedelta(seconds=15),
        start: StartPosition = "earliest",
    ) -> RunningJob:
        """Process new input at the given trigger interval until the returned job is stopped."""
        self._position(start)
        return self._start(
            skip_backlog=False, processingTime=to_interval_string(interval)
        )

    def finish(self) -> Self:
        """Signal the end of input, so that the job flushes any buffered rows."""
        return self

    def _start(self, skip_backlog: bool, **trigger_options: bool | str) -> RunningJob:
        feeds, writers = self.locations.feeds(), {}

        def open_stream(name: str) -> DataFrame:
            if (
                rejected_df := feeds.rejects(self.spark, name, skip_backlog)
            ) is not None:
                output_name = f"undecodable/{name}"
                writers[output_name] = rejected_df.writeStream.format("parquet").option(
                    "path", self.path(output_name)
                )
            return feeds.stream(self.spark, name, skip_backlog)

        writers["stream"] = self.writer(self.plan(open_stream))
        checkpoint_dirs = (f"{self.locations.progress}/{name}" for name in writers)
        configured_writers = (
            writer.trigger(**trigger_options) for writer in writers.values()
        )
        return RunningJob(
            [
                writer.start(checkpointLocation=checkpoint_dir)
                for writer, checkpoint_dir in zip(configured_writers, checkpoint_dirs)
            ]
        )

    def _position(self, start: StartPosition) -> None:
        if start not in ("earliest", "latest"):
            raise ValueError(f"start must be 'earliest' or 'latest', not {start!r}")
        marker = StoragePath(self.spark, f"{self.locations.progress}/started")
        if not marker.exists():
            if start == "latest":
                self._start(skip_backlog=True, availableNow=True).wait()
            marker.create(start)


class MicroBatchJob(StreamJob):
    """A job that applies each micro-batch to its outputs with batch operators, using `foreachBatch`."""

    @abstractmethod
    def process(self, batch: MicroBatch) -> None:
        """Process a micro-batch. A failed batch is replayed and may already be partially applied."""

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.outputMode("update").foreachBatch(self.deliver)

    def deliver(self, rows: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            self.process(MicroBatch(batch_id, rows, scratch.keep))


class MeteredJob(MicroBatchJob):
    """A job that records in `costs` how many rows each batch reads from and writes to its keyed tables."""

    def __init__(
        self, spark: SparkSession, locations: JobLocations, *extra_table_paths: str
    ) -> None:
        super().__init__(spark, locations)
        self.costs = FolderTable(spark, self.path("costs"))
        self._metered = (locations.output, *extra_table_paths)

    def deliver(self, rows: DataFrame, batch_id: int) -> None:
        with MetricsCollector(*self._metered) as collector:
            super().deliver(rows, batch_id)
        metrics = {
            "batch_id": batch_id,
            "rows_read": collector.rows_read,
            "rows_written": collector.rows_written,
        }
        columns = (
            lit(value).cast("long").alias(name) for name, value in metrics.items()
        )
        self.costs.append(
            self.spark.range(1, numPartitions=1).select(*columns), batch_id
        )


def multiplex_streams(open_stream: OpenStream, *names: str) -> DataFrame:
    """Union several inputs into one stream, with a struct column per input, so that they share batch IDs."""
    streams = [open_stream(name).select(struct("*").alias(name)) for name in names]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), streams
    )
