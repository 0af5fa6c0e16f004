"""Publish rows as keyed, framed JSON messages."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit

from millrace.functions.records import as_json
from millrace.operators.keyed import latest_by_key
from millrace.sinks.connectors import Connector
from millrace.sinks.folder_table import FolderTable
from millrace.sources.framed_json import encode_payload, decode_payload


@dataclass(frozen=True)
class MessageFormat:
    """Defines a message type: its fields and their SQL types, its key columns, and its schema registry ID."""

    fields: dict[str, str]
    keys: Sequence[str]
    schema_id: int

    def encode(self, df: DataFrame) -> DataFrame:
        return df.select(
            as_json(self.keys).alias("msg_key"),
            encode_payload(self.fields, self.schema_id).alias("payload"),
        )

    def decode(self, messages: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Decode messages with a non-null payload into their fields, followed by any `passthrough_columns`."""
        schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.fields.items()
        )
        non_null_df = messages.filter(col("payload").isNotNull())
        return non_null_df.select(
            inline(array(decode_payload(col("payload"), schema))), *passthrough_columns
        )


class Topic:
    """A message log where the latest message per key wins and a null payload is a tombstone."""

    def __init__(
        self, spark: SparkSession, path: str, forward_to: Connector | None = None
    ) -> None:
        self.log = FolderTable(spark, path)
        self._forward_to = forward_to

    def publish(self, messages: DataFrame, batch_id: int) -> None:
        """Append `(msg_key, payload)` rows, using the batch ID as their offset. Expects at most one row per key."""
        if self._forward_to and not self.log.holds(batch_id):
            self._forward_to.send(
                messages.withColumnsRenamed({"msg_key": "key", "payload": "value"})
            )
        self.log.append(
            messages.withColumn("msg_offset", lit(batch_id).cast("long")), batch_id
        )

    def current(self) -> DataFrame:
        return get_latest_messages(self.log.read())


def get_latest_messages(messages: DataFrame) -> DataFrame:
    """Return the latest message for each key, including tombstones."""
    return latest_by_key(messages, ["msg_key"], ["msg_offset"])


def diff_messages(published_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the minimal set of messages that turns the state in `published_df` into `target_df`."""
    joined_df = target_df.join(
        published_df.withColumnRenamed("payload", "_published"), "msg_key", "full"
    )
    return joined_df.filter(~col("payload").eqNullSafe(col("_published"))).drop(
        "_published"
    )
