"""Ingest a topic with multiple schema versions into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from millrace.session import run_concurrently
from millrace.sinks.folder_table import FolderTable
from millrace.sources.registry import RegisteredSchemas
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream
from millrace.streaming.offsets import MESSAGE_KEYS, OffsetTracker

ENVELOPE_COLUMNS = (*MESSAGE_KEYS, "msg_key", "rowtime", "schema_id")


class RegisteredTopicJob(MicroBatchJob):
    """Load a topic into one table with the reader schema, decoding each message by the schema ID in its header.

    A message with an unknown schema or a malformed body does not fail the job: it is written to
    `quarantine` with its raw bytes and the `reason`. Redelivered messages are deduplicated.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        schemas: RegisteredSchemas,
        topic: str = "trade_topic",
    ) -> None:
        super().__init__(spark, locations)
        self.schemas, self.topic = schemas, topic
        self.rows = FolderTable(spark, self.path("rows"))
        self.quarantine = FolderTable(spark, self.path("quarantine"))
        self.offsets = OffsetTracker(spark, self.path("offsets"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        payload = col("payload")
        decoded_columns = {
            "schema_id": self.schemas.id_of(payload),
            "value": self.schemas.decode(payload),
        }
        messages = open_stream(self.topic).withColumns(decoded_columns)
        return messages.withColumn("payload", when(col("value").isNull(), payload))

    def process(self, batch: MicroBatch) -> None:
        messages = batch.keep(self.offsets.unseen(batch.keep(batch.rows), batch))
        is_invalid = col("value").isNull()
        reason = self.schemas.failure(col("payload")).alias("reason")
        run_concurrently(
            self.spark,
            lambda: self.rows.append(
                messages.filter(~is_invalid).select(*ENVELOPE_COLUMNS, "value.*"),
                batch.id,
            ),
            lambda: self.quarantine.append(
                messages.filter(is_invalid).select(
                    *ENVELOPE_COLUMNS, "payload", reason
                ),
                batch.id,
            ),
            lambda: self.offsets.record(messages, batch),
        )

    def result(self) -> DataFrame:
        """Return every message with its `status`, including the decoded fields for loaded messages."""
        decoded_df = self.rows.read()
        loaded_df = decoded_df.select(
            *ENVELOPE_COLUMNS,
            lit("loaded").alias("status"),
            *decoded_df.drop(*ENVELOPE_COLUMNS).columns
        )
        quarantined_df = self.quarantine.read().select(
            *ENVELOPE_COLUMNS, col("reason").alias("status")
        )
        return loaded_df.unionByName(quarantined_df, allowMissingColumns=True)
