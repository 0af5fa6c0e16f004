"""Jobs that maintain trader records and join them to trades and transactions."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.times import (
    timestamp_literal,
    get_max_epoch_micros,
    to_micros,
    shift_timestamp,
)
from millrace.plans.trading.joins import (
    TRANSACTION_FIELDS,
    JoinRetention,
    enrich_transactions,
    join_trades_with_recent_traders,
)
from millrace.session import run_concurrently
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.keyed_table import KeyedTable
from millrace.storage import StoragePath
from millrace.streaming.heavy_keys import (
    MIN_EPOCH_MICROS,
    SkewedKeys,
    compute_shard_counts,
)
from millrace.streaming.job import (
    JobLocations,
    MicroBatch,
    MicroBatchJob,
    OpenStream,
    multiplex_streams,
)
from millrace.streaming.revisions import Revisions
from millrace.streaming.versions import VersionedTable

# Maximum tolerated backward clock drift, e.g. when the job moves to another machine.
CLOCK_DRIFT = timedelta(minutes=1)


def load_traders(versions_df: DataFrame, path: str) -> DataFrame:
    """Upsert trader records into the table at `path` (last write wins) and return the table."""
    traders_table = KeyedTable(versions_df.sparkSession, path, ["userid"])
    records_df = versions_df.select(
        "userid", "registertime", "regionid", "gender", "rowtime", "msg_offset"
    )
    traders_table.upsert(records_df, ["msg_offset"])
    return traders_table.read()


class BoundedTradeJoinJob(MicroBatchJob):
    """Join the trade and trader streams, retaining each side's state for a bounded event-time interval.

    Rows that arrive beyond the allowed lateness can no longer be matched. They are written in full to
    `late_trades` and `late_trader_versions`.

    Skewed trader keys are detected from the feed on the first start, and from the join state on restarts.
    Their sharding is saved in the checkpoint directory. A newly skewed key is sharded from the first
    timestamp that no stored record can match, so no state is migrated and no pair is lost or duplicated.
    """

    time_column = "rowtime"

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        memory: JoinRetention = JoinRetention(),
    ) -> None:
        super().__init__(spark, locations)
        self.memory = memory
        self.pairs = FolderTable(spark, self.path("pairs"))
        self.late = {
            name: FolderTable(spark, self.path(f"late_{name}"))
            for name in ("trades", "trader_versions")
        }

    def plan(self, open_stream: OpenStream) -> DataFrame:
        streams = {name: open_stream(name) for name in self.late}
        skewed_keys = SkewedKeys.stored(
            self.spark, f"{self.locations.progress}/heavy_traders", self._heavy_traders
        )
        streams["pairs"] = join_trades_with_recent_traders(
            *streams.values(), self.memory, self.time_column, skewed_keys
        )
        return multiplex_streams(streams.get, *streams)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return super().writer(stream_df).outputMode("append")

    def process(self, batch: MicroBatch) -> None:
        row_time = coalesce(*(col(name)[self.time_column] for name in self.late))
        is_late = row_time <= timestamp_literal(self._refusal_watermark(batch.id))
        batch = replace(
            batch,
            rows=batch.keep(batch.rows.filter(col("pairs").isNotNull() | is_late)),
        )
        outputs = {"pairs": self.pairs, **self.late}
        append_tasks = (
            partial(table.append, batch.feed(name), batch.id)
            for name, table in outputs.items()
        )
        run_concurrently(self.spark, *append_tasks)

    def result(self) -> DataFrame:
        return self.pairs.read()

    def _heavy_traders(self, known_keys: SkewedKeys | None) -> SkewedKeys:
        if known_keys is None:
            backlog_df = self.locations.feeds().table(self.spark, "trades")
            return SkewedKeys().widened(
                compute_shard_counts(backlog_df, "userid", self.memory.shards)
            )
        # The first batch's state is only known to be committed once a second batch exists.
        if self.pairs.last_batch() < 1:
            return known_keys
        if not (
            undersharded_keys := known_keys.outgrown(
                compute_shard_counts(self._state("left"), "userid", self.memory.shards)
            )
        ):
            return known_keys
        max_version_micros = get_max_epoch_micros(self._state("right"), "version_time")
        return known_keys.widened(
            undersharded_keys,
            (
                MIN_EPOCH_MICROS
                if max_version_micros is None
                else max_version_micros + to_micros(self.memory.traders) + 1
            ),
        )

    def _state(self, side: str) -> DataFrame:
        """Read one side of the join's state store as of the last committed batch."""
        return self.spark.read.load(
            f"{self.locations.progress}/stream", "statestore", joinSide=side
        ).select("value.*")

    def _refusal_watermark(self, batch_id: int) -> int | None:
        """Return the watermark logged for the previous batch. Spark's join drops rows at or before it as late."""
        if self.memory.tolerated_disorder is None:
            return None
        if batch_id == 0:
            return 0
        offset_log_entry = StoragePath(
            self.spark, f"{self.locations.progress}/stream/offsets/{batch_id - 1}"
        ).read_text()
        return 1000 * json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]


class ClockTradeJoinJob(BoundedTradeJoinJob):
    """Join the trade and trader streams on processing time, evicting each row from state after a fixed TTL.

    `trade_time` and `version_time` are the processing times of the two rows. Spark checkpoints each
    batch's timestamp, so a retried batch produces the same pairs.
    """

    time_column = "processed_at"

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        memory: JoinRetention = JoinRetention(),
    ) -> None:
        super().__init__(
            spark, locations, replace(memory, tolerated_disorder=CLOCK_DRIFT)
        )

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return super().plan(
            lambda name: open_stream(name).withColumn(
                self.time_column, current_timestamp()
            )
        )


class TransactionEnrichmentJob(MicroBatchJob):
    """Upsert card transactions by ID, enriched with the trader's region and gender as of the transaction time.

    Corrected transactions are re-enriched. Transactions are also indexed by trader and time, so a late
    trader record only reprocesses the transactions between it and that trader's next record.
    """

    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        super().__init__(spark, locations)
        self.transactions = KeyedTable(
            spark, self.path("transactions"), ["transaction_id"]
        )
        self.versions = VersionedTable(
            spark, self.path("trader_versions"), "userid", "rowtime", "msg_offset"
        )
        self.enriched = KeyedTable(spark, self.path("enriched"), ["transaction_id"])
        index_keys = ["user_id", "rowtime", "transaction_id"]
        self._by_trader = KeyedTable(
            spark, self.path("transactions_by_trader"), index_keys, "rowtime"
        )

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return multiplex_streams(open_stream, "card_transactions", "trader_versions")

    def process(self, batch: MicroBatch) -> None:
        changes, intervals_df = run_concurrently(
            self.spark,
            lambda: Revisions.of_upsert(
                self.transactions, batch.feed("card_transactions"), "msg_offset", batch
            ),
            lambda: self.versions.add(batch.feed("trader_versions"), batch),
        )
        old_df, new_df = (df.select(*TRANSACTION_FIELDS) for df in changes)
        run_concurrently(
            self.spark,
            lambda: self.transactions.put(changes.new, batch.id),
            lambda: self._by_trader.swap(old_df, new_df, batch.id),
        )
        affected_df = (
            batch.keep(new_df.union(self._during(intervals_df)).distinct())
            if self.enriched.exists()
            else new_df
        )
        versions_df = batch.keep(
            self.versions.in_force_since(affected_df, col("user_id"), col("rowtime"))
        )
        self.enriched.replace(
            affected_df,
            batch.keep(enrich_transactions(affected_df, versions_df)),
            batch.id,
        )

    def result(self) -> DataFrame:
        return self.enriched.read()

    def _during(self, intervals_df: DataFrame) -> DataFrame:
        inclusive_end = shift_timestamp("valid_to", -timedelta.resolution)
        trader_intervals_df = intervals_df.withColumnRenamed("userid", "user_id")
        return self._by_trader.lookup_between(
            trader_intervals_df, col("rowtime"), inclusive_end
        )
