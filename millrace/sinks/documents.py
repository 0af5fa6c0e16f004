"""Running totals stored as JSON documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.records import key_digest
from millrace.operators.keyed import sum_by_key
from millrace.sinks.connectors import Connector
from millrace.sinks.keyed_table import KeyedTable


class DocumentCollection:
    """A collection with one document per key, optionally forwarded to a document database.

    A document's `_id` is a digest of its key, so a retry or a late correction overwrites the
    existing document instead of creating a duplicate.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time_column: str | None = None,
        forward_to: Connector | None = None,
    ) -> None:
        self._table = KeyedTable(spark, path, keys, time_column, file_format="json")
        self._forward_to = forward_to

    def add(self, totals_df: DataFrame, batch_id: int | None = None) -> None:
        """Add partial totals to their documents, creating those that are missing."""
        keys = self._table.keys
        self._table.merge(
            self._with_id(totals_df),
            lambda df: self._with_id(sum_by_key(df.drop("_id"), keys)),
            batch_id,
        )
        if self._forward_to:
            self._forward_to.send(self._table.lookup(totals_df))

    def read(self) -> DataFrame:
        return self._table.read()

    def _with_id(self, df: DataFrame) -> DataFrame:
        return df.select(key_digest(self._table.keys).alias("_id"), "*")
