"""Batch retail queries over an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.retail import funnel, ratings, reviews
from millrace.session import ensure_min_partitions
from millrace.sources.tables import read_table
from millrace.streaming.job import JobLocations
from millrace.workspace import materialize, new_temp_path, unique_name


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid reviews and return the resulting table, with one row per user and item."""
    store = reviews.ReviewStore(spark, new_temp_path(spark, "reviews"))
    store.load(_log(spark, data_dir))
    return store.read()


def session_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the view-click-purchase funnel by date and device."""
    return funnel.publish_funnel(
        _documents(spark, data_dir), new_temp_path(spark, "funnel")
    )


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "interaction_docs"))


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_changes")
