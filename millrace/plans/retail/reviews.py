"""Review ingestion and item rating updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by, struct

from millrace.operators.validation import validate
from millrace.plans.retail.catalog import (
    ITEMS,
    REVIEWS,
    has_valid_rating,
    with_fresh_ratings,
)
from millrace.session import run_concurrently
from millrace.sinks.keyed_table import KeyedTable
from millrace.workspace import Scratch

REVIEW_KEYS = ["user_id", "item_id"]
REVIEW_CONTENT = ("rating_score", "review_text", "review_date")


class ReviewStore:
    """Stores one review per user and item. A resubmission updates the content but keeps the original review ID."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.reviews = KeyedTable(spark, f"{path}/reviews", REVIEW_KEYS)
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", ["log_pos"])

    def load(self, log: DataFrame) -> None:
        """Upsert valid reviews from a batch of the shop's change log and quarantine invalid ones. Idempotent."""
        entries_df = (
            REVIEWS.entries(log)
            .filter(col("after_json").isNotNull())
            .select("log_pos", "after_json")
        )
        rules = {
            "json": col("well_formed"),
            "user_id": col("user_id").isNotNull(),
            "item_id": col("item_id").isNotNull(),
            "review_date": col("review_date").isNotNull(),
            "rating_score": has_valid_rating(),
        }
        with Scratch(log.sparkSession) as scratch:
            accepted_df, rejected_df = validate(
                scratch.keep(REVIEWS.decode(entries_df)), rules
            )
            submissions_df = accepted_df.select(
                *REVIEWS.fields, "log_pos", col("log_pos").alias("first_log_pos")
            )
            failures_df = rejected_df.select("log_pos", "after_json", "failed_rules")
            run_concurrently(
                log.sparkSession,
                lambda: self.reviews.merge(submissions_df, _deduplicate_submissions),
                lambda: self.quarantine.insert_absent(failures_df, ["log_pos"]),
            )

    def read(self) -> DataFrame:
        return self.reviews.read().select(*REVIEW_KEYS, "review_id", *REVIEW_CONTENT)


class ItemStore:
    """Stores items, with a `refreshed` flag marking ratings that were recomputed from reviews."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._items = KeyedTable(spark, path, ["row_key"])

    def load(self, log: DataFrame) -> None:
        """Apply the item changes from a batch of the shop's change log."""
        self._items.upsert(
            ITEMS.changes(log).withColumn("refreshed", lit(False)),
            ["log_pos", "refreshed"],
        )

    def refresh_ratings(self, reviews_df: DataFrame) -> None:
        """Recompute ratings for items that have reviews, leaving other items and columns unchanged."""
        rated_df = with_fresh_ratings(self._items.read().filter("present"), reviews_df)
        self._items.put(rated_df.withColumn("refreshed", lit(True)))

    def read(self) -> DataFrame:
        return self._items.read().filter("present").select(*ITEMS.fields, "refreshed")


def _deduplicate_submissions(submissions_df: DataFrame) -> DataFrame:
    first = min_by(struct("review_id", "first_log_pos"), "first_log_pos").alias("first")
    last = max_by(struct(*REVIEW_CONTENT, "log_pos"), "log_pos").alias("last")
    return (
        submissions_df.groupBy(*REVIEW_KEYS)
        .agg(first, last)
        .select(*REVIEW_KEYS, "first.*", "last.*")
    )
