"""Encryption key rotation for the published profile feed."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from millrace.operators.encryption import (
    decrypt_tagged,
    encrypt_tagged,
    with_decryptable_flag,
    reencrypt_tagged,
    get_tagged_paths,
)
from millrace.plans.profiles.jobs import SECRET_SELECTOR_FIELD
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.keyed_table import KeyedTable

Secrets = Mapping[str, bytes]


class KeyRotation:
    """Rotates keys for the two outputs of a `ProfileProtectionJob`, which must be stopped during rotation.

    The feed is rewritten as a new version, so downstream streams must restart from scratch. Keys are never
    stored, and plaintext is never written or shuffled: values are re-encrypted in the task that reads them.
    """

    def __init__(
        self, spark: SparkSession, feed_path: str, dead_letter_path: str
    ) -> None:
        self.feed = FolderTable(spark, feed_path)
        self.dead_letters = FolderTable(spark, dead_letter_path)
        self.replayed = KeyedTable(
            spark, f"{dead_letter_path.rstrip('/')}_replayed", ["msg_offset"]
        )

    def rotate(
        self, source_df: DataFrame, old_keys: Secrets, new_keys: Secrets
    ) -> list[str]:
        """Re-encrypt the feed, and replay from `source_df` the dead letters whose keys are now available.

        Every step is idempotent: a retry completes a failed rotation and writes nothing after a successful
        one. If a value cannot be decrypted with either key, the rotation fails and the feed is unchanged.
        Returns the superseded directories written by other runs. Old ciphertext remains until their owner
        deletes them.
        """
        feed_df = self.feed.read()
        dead_letters_df = self.dead_letters.read()
        encrypted_df = encrypt_tagged(
            source_df, new_keys, SECRET_SELECTOR_FIELD
        ).accepted
        replayable_df = encrypted_df.join(dead_letters_df, "msg_offset", "semi")
        has_replayable = not replayable_df.isEmpty()
        if has_replayable:
            self.replayed.put(
                replayable_df.select(
                    "msg_offset", current_timestamp().alias("replayed_at")
                ).distinct()
            )
        if (
            has_replayable
            or not decrypt_tagged(
                feed_df, new_keys, SECRET_SELECTOR_FIELD
            ).rejected.isEmpty()
        ):
            rotated_df = reencrypt_tagged(
                feed_df, old_keys, new_keys, SECRET_SELECTOR_FIELD
            )
            self.feed.rewrite(
                rotated_df.unionByName(
                    replayable_df.join(feed_df, "msg_offset", "anti")
                )
            )
        if has_replayable:
            self.dead_letters.rewrite(
                dead_letters_df.join(self.feed.read(), "msg_offset", "anti")
            )
        self.dead_letters.discard_old_versions()
        return self.feed.discard_old_versions()

    def audit(self, old_keys: Secrets, new_keys: Secrets) -> DataFrame:
        """Report each change's status, its tax IDs decrypted with the new keys, and whether an old key decrypts any."""
        feed_df = self.feed.read()
        has_values = coalesce(
            *map(".".join, get_tagged_paths(feed_df.schema))
        ).isNotNull()
        status = when(has_values, "rotated").otherwise("unchanged")
        if self.replayed.exists():
            feed_df = feed_df.join(self.replayed.read(), "msg_offset", "left")
            status = when(col("replayed_at").isNotNull(), "replayed").otherwise(status)
        flagged_df = with_decryptable_flag(
            feed_df.withColumn("status", status),
            old_keys,
            SECRET_SELECTOR_FIELD,
            "opens_with_old_key",
        )
        decrypted_df, undecryptable_df = decrypt_tagged(
            flagged_df, new_keys, SECRET_SELECTOR_FIELD
        )
        dead_letters_df = self.dead_letters.read().withColumn(
            "opens_with_old_key", lit(False)
        )

        base_cols = ("msg_offset", "user_id", "status")
        tax_id_cols = (
            col(f"{image}_row.ssn_or_tax_id").alias(f"{image}_tax_id")
            for image in ("before", "after")
        )
        report_df = decrypted_df.select(*base_cols, *tax_id_cols, "opens_with_old_key")
        for failure_status, df in {
            "not_rotated": undecryptable_df,
            "dead_letter": dead_letters_df,
        }.items():
            failed_df = df.withColumn("status", lit(failure_status)).select(
                *base_cols, "opens_with_old_key"
            )
            report_df = report_df.unionByName(failed_df, allowMissingColumns=True)
        return report_df
