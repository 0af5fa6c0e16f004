"""Jobs that encrypt, decrypt and load profile changes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from millrace.operators.encryption import decrypt_tagged, encrypt_tagged
from millrace.operators.validation import ValidationResult
from millrace.session import run_concurrently
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.keyed_table import KeyedTable
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream

SECRET_SELECTOR_FIELD = "home_region"
SNAPSHOT_OP = "r"


class _DeadLetteringJob(MicroBatchJob):
    """Base job that forwards full change records, dead-lettering those whose tagged fields fail to encrypt or decrypt.

    `secrets` maps each home region to an AES key. Keys are never written to output or progress files.
    """

    def __init__(
        self, spark: SparkSession, locations: JobLocations, secrets: Mapping[str, bytes]
    ) -> None:
        super().__init__(spark, locations)
        self._secrets = secrets
        self.changes = FolderTable(spark, self.path("profile_changes"))
        self.dead_letters = FolderTable(spark, self.path("dead_letters"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("profile_changes")

    def _store(self, result: ValidationResult, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.changes.append(result.accepted, batch_id),
            lambda: self.dead_letters.append(result.rejected, batch_id),
        )

    def _report(self, status: str, **fields: str) -> DataFrame:
        id_columns = ("msg_offset", "user_id", "op")
        value_columns = (col(path).alias(name) for name, path in fields.items())
        accepted = self.changes.read().select(
            *id_columns, lit(status).alias("status"), *value_columns
        )
        rejected = self.dead_letters.read().select(
            *id_columns, lit("dead_letter").alias("status")
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)


class ProfileProtectionJob(_DeadLetteringJob):
    """Publish profile changes with their PII encrypted, dead-lettering those that cannot be encrypted."""

    def process(self, batch: MicroBatch) -> None:
        self._store(
            encrypt_tagged(batch.rows, self._secrets, SECRET_SELECTOR_FIELD), batch.id
        )

    def result(self) -> DataFrame:
        """Return every change with its processing status."""
        return self._report(
            "published",
            after_email="after_row.email",
            before_cipher="before_row.ssn_or_tax_id",
            after_cipher="after_row.ssn_or_tax_id",
        )


class ProfileDecryptionJob(_DeadLetteringJob):
    """Decrypt published changes for one consumer, dead-lettering those that its keys cannot decrypt.

    The input is the output of a `ProfileProtectionJob`.
    """

    def process(self, batch: MicroBatch) -> None:
        self._store(
            decrypt_tagged(batch.rows, self._secrets, SECRET_SELECTOR_FIELD), batch.id
        )

    def result(self) -> DataFrame:
        """Return every change with its processing status."""
        return self._report(
            "restored",
            before_tax_id="before_row.ssn_or_tax_id",
            after_tax_id="after_row.ssn_or_tax_id",
        ).drop("op")


def load_registrations(changes: DataFrame, path: str) -> DataFrame:
    """Insert users missing from the table at `path`, loading snapshot records first, and return the table.

    Existing rows are never updated, so the load is idempotent.
    """
    table = KeyedTable(changes.sparkSession, path, ["user_id"])
    candidates = changes.filter(col("after_row").isNotNull()).select(
        "user_id",
        "msg_offset",
        "after_row.full_name",
        "after_row.email",
        "after_row.home_country",
        (col("op") == SNAPSHOT_OP).alias("from_snapshot"),
    )
    for load_filter in (col("from_snapshot"), ~col("from_snapshot")):
        table.insert_absent(candidates.filter(load_filter), ["msg_offset"])
    return table.read()
