"""Inventory queries over an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.inventory import jobs, stock
from millrace.sources.tables import read_table
from millrace.streaming.job import JobLocations
from millrace.workspace import unique_name


def stock_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product and customer change with its before and after values."""
    return stock.build_change_events(read_table(spark, data_dir, "shop_changes"))


def low_stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every change in the full log whose new quantity is below 50."""
    return stock.build_low_stock_alerts(read_table(spark, data_dir, "shop_changes"))


def low_stock_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every low-stock episode, from its first alert to the restock or delete that ended it."""
    return stock.find_low_stock_episodes(read_table(spark, data_dir, "shop_changes"))


def low_stock_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full change log and return the resulting lake table of alerts."""
    locations = JobLocations.fresh(spark, data_dir)
    return (
        jobs.LowStockLakeJob(spark, locations, unique_name("low_stock_alerts"))
        .catch_up()
        .result()
    )
