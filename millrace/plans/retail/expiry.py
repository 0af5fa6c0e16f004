"""TTL-based retention for the shop's event documents in the data lake."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds

from millrace.functions.numbers import parse_digits
from millrace.operators.json_fields import with_json_fields, unquote_json_column
from millrace.plans.retail.interactions import EPOCH_SECOND_DIGITS
from millrace.session import ensure_min_partitions
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.maintained_table import MaintainedTable
from millrace.storage import CommitLog
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream


def with_expiry(documents_df: DataFrame) -> DataFrame:
    """Add `expires_at` from a TTL in epoch seconds, e.g. `{"ttl": {"N": "1772496000"}}`. Null if missing or invalid."""
    unquoted_df = unquote_json_column(
        documents_df.withColumn("_object", col("document_json")), "_object"
    )
    parsed_df = with_json_fields(
        unquoted_df, col("_object"), {"_ttl": ("ttl.N", "string")}
    )
    epoch_seconds = parse_digits(col("_ttl"), EPOCH_SECOND_DIGITS)
    return parsed_df.select(
        *documents_df.columns, timestamp_seconds(epoch_seconds).alias("expires_at")
    )


class InteractionLakeJob(MicroBatchJob):
    """Append the shop's event documents to a lake table with their expiry timestamps.

    The expiry is a separate column, so a purge needs no JSON parsing and can skip files using column statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        table_name: str = "interaction_docs",
    ) -> None:
        super().__init__(spark, locations)
        self.lake = MaintainedTable(spark, self.path("lake"), table_name)

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("interaction_docs")

    def process(self, batch: MicroBatch) -> None:
        self.lake.append(with_expiry(ensure_min_partitions(batch.rows)), batch.id)

    def result(self) -> DataFrame:
        return self.lake.by_name()


class ExpiredRowPurger:
    """Deletes the expired rows of a lake table, and logs only the `msg_offset` and `expires_at` of each."""

    def __init__(self, table: MaintainedTable, log_path: str) -> None:
        self.table = table
        self.log = KeyedTable(
            table.spark, f"{log_path}/rows", ["msg_offset"], "expires_at"
        )
        self._runs = CommitLog(table.spark, f"{log_path}/runs")

    def purge(self, cutoff: datetime) -> list[str]:
        """Delete rows that expired strictly before `cutoff`, and return the directories that may still contain some.

        Rows are logged before deletion, so a retry completes a failed purge and is a no-op after a
        successful one. Replaced files are deleted immediately, with no grace period for active readers.
        The returned directories were written by other runs. The purge is final once their owner deletes them.
        """
        is_expired = col("expires_at") < lit(cutoff)
        run_number = lit(self._run_number(cutoff)).alias("purged_in_run")
        expired_df = (
            self.table.by_name()
            .filter(is_expired)
            .select("msg_offset", "expires_at", run_number)
        )
        if not (self.log.exists() and expired_df.isEmpty()):
            self.log.insert_absent(expired_df, ["expires_at"])
            self.table.delete_where(is_expired)
        self.table.reclaim()
        return self.table.leftovers()

    def fates(self) -> DataFrame:
        """Return all documents ever stored: retained ones with their content, purged ones with their purge run."""
        retained_df = self.table.by_name().select(
            "msg_offset", "expires_at", "document_json"
        )
        return self.log.read().unionByName(retained_df, allowMissingColumns=True)

    def _run_number(self, cutoff: datetime) -> int:
        """Return the 1-based run number, recording a new run unless the last one used the same cutoff."""
        run_entry = {"clock": cutoff.timestamp()}
        if self._runs.last_entry() != run_entry:
            self._runs.add(max(self._runs.last_number(), 0) + 1, run_entry)
        return self._runs.last_number()
