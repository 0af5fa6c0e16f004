"""Row count metrics for keyed table reads and writes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

_active_collectors: list[MetricsCollector] = []


class MetricsCollector:
    """Context manager that counts rows read and written by keyed tables at or under the given folders.

    `rows_read` comes from the file scan metrics. It includes every row in the pages that could not
    be skipped, whether or not it matches the filter, and counts them each time a scan runs.
    """

    def __init__(self, *folders: str) -> None:
        self._folders = tuple(f"{folder.rstrip('/')}/" for folder in folders)
        self._scans: list[Callable[[], int]] = []
        self._writes: list[int] = []

    def __enter__(self) -> MetricsCollector:
        _active_collectors.append(self)
        return self

    def __exit__(self, *failure: object) -> None:
        _active_collectors.remove(self)

    @property
    def rows_read(self) -> int:
        return sum(get_row_count() for get_row_count in self._scans)

    @property
    def rows_written(self) -> int:
        return sum(self._writes)

    @classmethod
    def reading(cls, path: str, scan_df: DataFrame) -> DataFrame:
        """Return a filtered scan of the table at `path`, instrumented for any collectors tracking that table."""
        collectors = cls._watching(path)
        if not collectors:
            return scan_df
        # Each query would otherwise replan the scan with new metrics, so pin one physical plan for all to reuse.
        spark = scan_df.sparkSession
        execution = scan_df._jdf.queryExecution()
        leaves = execution.executedPlan().collectLeaves()
        for collector in collectors:
            collector._scans += [
                leaves.apply(i).longMetric("numOutputRows").value
                for i in range(leaves.size())
            ]
        pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
            execution.toRdd(), scan_df._jdf.schema(), False
        )
        return DataFrame(pinned_jdf, spark)

    @classmethod
    def wrote(cls, path: str, count: Callable[[], int]) -> None:
        """Record a write in every collector tracking the table at `path`."""
        for collector in cls._watching(path):
            collector._writes.append(count())

    @staticmethod
    def _watching(path: str) -> list[MetricsCollector]:
        return [
            collector
            for collector in list(_active_collectors)
            if f"{path}/".startswith(collector._folders)
        ]
