"""Helpers for running streaming jobs over multiple input batches, with restarts and injected failures."""

import random
from collections.abc import Callable
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from millrace.storage import StoragePath
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, StreamJob
from millrace.workspace import materialize

CRASH_MESSAGE = "simulated crash"


class JobHarness:
    """Manages the input, output and progress directories of a job under test."""

    def __init__(self, folder: Path):
        self.locations = JobLocations(
            *(str(folder / name) for name in ("input", "output", "progress"))
        )
        self._deliveries = count()

    def deliver(self, **tables: pa.Table):
        for name, table in tables.items():
            folder = Path(self.locations.input) / f"{name}.parquet"
            folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(table, folder / "_arriving")
            (folder / "_arriving").rename(
                folder / f"{next(self._deliveries):05d}.parquet"
            )

    def replay(
        self,
        job_factory: Callable[[JobLocations], StreamJob],
        **batches_by_table: list[pa.Table],
    ):
        """Run a new job instance after each input batch and return the last instance.

        A MicroBatchJob also gets two injected failures: after the first commit of the second batch,
        and after all commits of the third. Each failed batch is reprocessed on restart.
        """
        for batch_index, tables in enumerate(
            zip(*batches_by_table.values(), strict=True)
        ):
            self.deliver(**dict(zip(batches_by_table, tables)))
            job = job_factory(self.locations)
            if batch_index in (1, 2) and isinstance(job, MicroBatchJob):
                with crashing(job, after_commits=1 if batch_index == 1 else None):
                    job.catch_up()
                job = job_factory(self.locations)
            job.catch_up()
        return job


@contextmanager
def crashing(job: MicroBatchJob, after_commits: int | None):
    """Fail a micro-batch when it attempts more than `after_commits` commits, or otherwise after processing."""
    commit_counter = count()
    original_publish = StoragePath.publish_as
    original_process = job.process

    def failing_publish(path, target):
        if after_commits is not None and next(commit_counter) >= after_commits:
            raise OSError(CRASH_MESSAGE)
        original_publish(path, target)

    def failing_process(batch):
        original_process(batch)
        raise OSError(CRASH_MESSAGE)

    with (
        patch.object(StoragePath, "publish_as", failing_publish),
        patch.object(job, "process", failing_process),
        pytest.raises(StreamingQueryException, match=CRASH_MESSAGE),
    ):
        yield


def make_micro_batch(df, batch_id: int) -> MicroBatch:
    """Create a micro-batch for testing job components without a streaming query."""
    return MicroBatch(batch_id, df, materialize)


def split_in_order(table: pa.Table, num_batches: int = 3) -> list[pa.Table]:
    batch_size = -(-table.num_rows // num_batches)
    return [
        table.slice(batch_index * batch_size, batch_size)
        for batch_index in range(num_batches)
    ]


def split_randomly(table: pa.Table, num_batches: int = 3) -> list[pa.Table]:
    """Split rows into batches in random order, so most rows in later batches arrive late."""
    return split_in_order(
        table.take(random.Random(0).sample(range(table.num_rows), table.num_rows)),
        num_batches,
    )


def split_with_late_rows(table: pa.Table, num_batches: int = 3) -> list[pa.Table]:
    """Split by event time with about 2% of rows out of order, so some keys advance and others need reprocessing."""
    table, rng = table.sort_by("rowtime"), random.Random(0)
    arrival_positions = [
        rng.uniform(0, table.num_rows) if rng.random() < 0.02 else i
        for i in range(table.num_rows)
    ]
    return split_in_order(
        table.take(sorted(range(table.num_rows), key=arrival_positions.__getitem__)),
        num_batches,
    )
