"""Jobs that load trades into the data lake and compact them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from millrace.sinks.lake import TARGET_FILE_BYTES, LakeTable, compact_partitions
from millrace.sinks.maintained_table import MaintainedTable
from millrace.sinks.upkeep import TableMaintenance
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream
from millrace.workspace import materialize


class TradeLakeJob(MicroBatchJob):
    """Append the raw trade stream to a lake table that analysts can query by name."""

    def __init__(
        self, spark: SparkSession, locations: JobLocations, table_name: str = "trades"
    ) -> None:
        super().__init__(spark, locations)
        self.lake = LakeTable(spark, self.path("lake"), table_name)

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("trades")

    def process(self, batch: MicroBatch) -> None:
        self.lake.append(batch.rows, batch.id)

    def result(self) -> DataFrame:
        return self.lake.by_name()


class MaintainedTradeLakeJob(TradeLakeJob):
    """Append the raw trade stream to a lake table and periodically compact its small files.

    Maintenance runs every `compact_every` batches, after the commit. A failure is recorded in the
    `upkeep` output without stopping ingestion, and maintenance is retried after the next batch.
    Set `compact_every` to 0 to disable inline maintenance and schedule it separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        table_name: str = "trades",
        target_bytes: int = TARGET_FILE_BYTES,
        compact_every: int = 4,
    ) -> None:
        super().__init__(spark, locations, table_name)
        self.lake = MaintainedTable(spark, self.path("lake"), table_name)
        self.upkeep = TableMaintenance(spark, self.path("upkeep"), target_bytes)
        self.compact_every = compact_every
        self._upkeep_failed = False

    def process(self, batch: MicroBatch) -> None:
        super().process(batch)
        if self._upkeep_failed or (
            self.compact_every and (batch.id + 1) % self.compact_every == 0
        ):
            (maintenance_result,) = self.upkeep.run([self.lake])
            self._upkeep_failed = maintenance_result.failure is not None


def compute_control_totals(trades: DataFrame, *keys: str) -> DataFrame:
    """Compute the control totals used to reconcile stored trades with the source feed."""
    return trades.groupBy(*keys).agg(
        count("*").alias("row_count"),
        count_distinct("msg_offset").alias("distinct_offsets"),
        coalesce(F.sum("quantity"), lit(0)).alias("total_quantity"),
        coalesce(F.sum("price"), lit(0)).alias("total_price"),
    )


def compact_trade_days(
    spark: SparkSession,
    table_name: str,
    path: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a catalog table and return file counts and control totals for each `trade_date` partition."""

    def count_files(count_column: str) -> DataFrame:
        partition_files = (
            spark.table(table_name)
            .select("trade_date", "_metadata.file_path")
            .distinct()
        )
        return partition_files.groupBy("trade_date").agg(count("*").alias(count_column))

    files_before = materialize(count_files("files_before"))
    compact_partitions(spark, table_name, path, target_bytes)
    totals = compute_control_totals(spark.table(table_name), "trade_date")
    return totals.join(files_before, "trade_date").join(
        count_files("files_after"), "trade_date"
    )
