"""Scheduled lake table maintenance that runs independently of loads."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sinks.folder_table import FolderTable
from millrace.sinks.lake import TARGET_FILE_BYTES
from millrace.sinks.maintained_table import MaintainedTable

REPORT_SCHEMA = """
    run_no int, table_name string, status string, failure string, folders_deleted int, files_before long,
    files_after long, leftovers array<string>
"""

logger = logging.getLogger(__name__)


@dataclass
class MaintenanceResult:
    """A report row with one table's result for one maintenance run. `status` is `done` or `failed`."""

    run_no: int
    table_name: str
    status: str = "done"
    failure: str | None = None
    folders_deleted: int = 0
    files_before: int | None = None
    files_after: int | None = None
    leftovers: list[str] = field(default_factory=list)


class TableMaintenance:
    """Compacts tables and deletes files superseded by earlier runs. Work is planned from folder listings alone.

    Files are superseded in one run and deleted in the next, so readers have the interval between
    runs to finish. Only files written by this process are deleted. The rest are listed in the
    report's `leftovers` until a storage lifecycle policy or their owner removes them.
    """

    def __init__(
        self,
        spark: SparkSession,
        report_path: str,
        target_bytes: int = TARGET_FILE_BYTES,
    ) -> None:
        self.spark = spark
        self.target_bytes = target_bytes
        self.report = FolderTable(spark, report_path)

    def run(self, tables: Sequence[MaintainedTable]) -> list[MaintenanceResult]:
        """Run maintenance and append to the report. A failed table loses no data and does not affect the others."""
        results = [
            MaintenanceResult(self.report.last_batch() + 2, table.name)
            for table in tables
        ]
        for table, result in zip(tables, results):
            try:
                self._look_after(table, result)
            except Exception as error:
                logger.warning(
                    "the upkeep of %s failed and will be tried again: %r",
                    table.name,
                    error,
                )
                result.status, result.failure = "failed", repr(error)
        arrow_table = pa.Table.from_pylist(
            list(map(asdict, results)),
            to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA)),
        )
        self.report.append(self.spark.createDataFrame(arrow_table).coalesce(1))
        return results

    def _look_after(self, table: MaintainedTable, result: MaintenanceResult) -> None:
        if table.exists():
            result.folders_deleted = table.reclaim()
            result.leftovers = table.leftovers()
            result.files_before = sum(stats.files for stats in table.stock())
            table.compact(self.target_bytes)
            result.files_after = sum(stats.files for stats in table.stock())
