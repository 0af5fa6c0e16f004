"""Streaming aggregation jobs for the trade feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit

from millrace.functions.times import (
    timestamp_literal,
    to_interval_string,
    get_max_epoch_micros,
    shift_timestamp,
)
from millrace.operators.keyed import sum_by_key
from millrace.plans.trading import volumes
from millrace.session import run_concurrently
from millrace.sinks.connectors import Connector
from millrace.sinks.documents import DocumentCollection
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream
from millrace.streaming.watermark import PartitionWatermarks, WatermarkJob

WINDOW_KEYS = ["window_start", "window_end"]


class TradeVolumeJob(MicroBatchJob):
    """Write raw trades, valid trades, and one volume document per trader and ten-minute window.

    The documents serve as the job's state: a trade updates its window's document however late it arrives.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        forward_to: Connector | None = None,
    ) -> None:
        super().__init__(spark, locations)
        self.trades = FolderTable(spark, self.path("trades"))
        self.clean_trades = FolderTable(spark, self.path("clean_trades"))
        self.volumes = DocumentCollection(
            spark,
            self.path("volumes"),
            ["userid", *WINDOW_KEYS],
            "window_start",
            forward_to,
        )

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("trades")

    def process(self, batch: MicroBatch) -> None:
        run_concurrently(
            self.spark,
            lambda: self.trades.append(batch.rows, batch.id),
            lambda: self.clean_trades.append(
                volumes.clean_trades(batch.rows), batch.id
            ),
            lambda: self.volumes.add(
                batch.keep(volumes.compute_trader_volumes(batch.rows)), batch.id
            ),
        )

    def result(self) -> DataFrame:
        return self.volumes.read().withColumn("document_id", col("_id")).drop("_id")


class MinuteRevenueJob(MicroBatchJob):
    """Maintain revenue and order count per minute.

    State grows by only 1,440 small rows a day, so there is no watermark by default. Setting
    `tolerated_disorder` adds a watermark with that delay, evicting older windows and dropping their late orders.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        tolerated_disorder: timedelta | None = None,
    ) -> None:
        super().__init__(spark, locations)
        self.tolerated_disorder = tolerated_disorder
        self.revenue = KeyedTable(spark, self.path("revenue"), ["window_start"])

    def plan(self, open_stream: OpenStream) -> DataFrame:
        orders = open_stream("trades")
        if self.tolerated_disorder is not None:
            orders = orders.withWatermark(
                "rowtime", to_interval_string(self.tolerated_disorder)
            )
        return volumes.windowed_revenue(orders)

    def process(self, batch: MicroBatch) -> None:
        self.revenue.put(batch.keep(batch.rows), batch.id)

    def result(self) -> DataFrame:
        return self.revenue.read()


class SymbolTotalsJob(MicroBatchJob):
    """Maintain each symbol's trade count, total quantity and offset range since the job first started."""

    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        super().__init__(spark, locations)
        self.totals = KeyedTable(spark, self.path("totals"), ["symbol"])

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("trades").select(
            "symbol",
            lit(1).alias("trade_count"),
            col("quantity").alias("total_quantity"),
            col("msg_offset").alias("first_offset"),
            col("msg_offset").alias("last_offset"),
        )

    def process(self, batch: MicroBatch) -> None:
        self.totals.merge(
            batch.keep(self._combined(batch.rows)), self._combined, batch.id
        )

    def result(self) -> DataFrame:
        return self.totals.read()

    @staticmethod
    def _combined(totals: DataFrame) -> DataFrame:
        agg_funcs = {
            "trade_count": F.sum,
            "total_quantity": F.sum,
            "first_offset": F.min,
            "last_offset": F.max,
        }
        return totals.groupBy("symbol").agg(
            *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        )


class WatermarkedWindowJob(WatermarkJob):
    """Emit each window's totals once, when the watermark closes it, and write late trades to a side output.

    The watermark advances per trade rather than per batch, so lateness does not depend on batch size.
    Batches must arrive in offset order, which holds if the feed is written in that order.

    Each topic partition has its own watermark, which alone determines whether its trades are late while their
    window is open. A window closes once at least `partitions` partitions have been seen and all their watermarks
    have passed it. An idle partition stops holding back the global watermark once it lags by `idle_after`.
    If it resumes, its trades for windows that closed in the meantime are late.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        delay: timedelta = timedelta(0),
        size: timedelta = volumes.VOLUME_WINDOW,
        partitions: int = 1,
        idle_after: timedelta | None = None,
    ) -> None:
        super().__init__(spark, locations)
        self.delay, self.size = delay, size
        self._partitions = PartitionWatermarks(
            spark, self.path("partition_watermarks"), partitions, idle_after
        )
        self.open_windows = FolderTable(spark, self.path("open_windows"))
        self.closed_windows = FolderTable(spark, self.path("closed_windows"))
        self.late_trades = FolderTable(spark, self.path("late_trades"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        partition = self.locations.feeds().partition_of("trades").alias("partition")
        return open_stream("trades").select(
            partition, "msg_offset", "quantity", "rowtime"
        )

    def advance(
        self, batch: MicroBatch, watermark: int | None, is_last: bool
    ) -> int | None:
        close_offsets = batch.keep(
            volumes.find_window_close_offsets(batch.rows, self.size, self.delay)
        )
        effective_watermark = greatest(
            timestamp_literal(watermark), self._partitions.before(batch)
        )
        trades = volumes.with_lateness(
            batch.rows, close_offsets, self.size, effective_watermark
        ).drop("partition")
        windows = _compute_window_totals(trades.filter(~col("is_late")), "on_time")
        if self.open_windows.exists(batch.id):
            windows = sum_by_key(
                windows.unionByName(self.open_windows.read(batch.id)), WINDOW_KEYS
            )
        windows = batch.keep(windows)

        if is_last:
            watermark = get_max_epoch_micros(windows, "window_end", at_least=watermark)
        else:
            watermark = self._partitions.advance(
                batch, shift_timestamp("rowtime", -self.delay), at_least=watermark
            )
        is_closed = coalesce(
            col("window_end") <= timestamp_literal(watermark), lit(False)
        )
        run_concurrently(
            self.spark,
            lambda: self.late_trades.append(
                trades.filter("is_late").drop("is_late"), batch.id
            ),
            lambda: self.closed_windows.append(windows.filter(is_closed), batch.id),
            lambda: self.open_windows.replace(windows.filter(~is_closed), batch.id),
        )
        return watermark

    def result(self) -> DataFrame:
        """Return the closed windows joined with their late-trade totals."""
        late_totals = _compute_window_totals(self.late_trades.read(), "late")
        return (
            self.closed_windows.read().join(late_totals, WINDOW_KEYS, "full").fillna(0)
        )


def _compute_window_totals(trades: DataFrame, prefix: str) -> DataFrame:
    return trades.groupBy(*WINDOW_KEYS).agg(
        count("*").alias(f"{prefix}_count"), F.sum("quantity").alias(f"{prefix}_shares")
    )
