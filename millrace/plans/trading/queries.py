"""Batch and streaming trading queries over an input directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.keyed import latest_by_key
from millrace.plans.trading import (
    join_jobs,
    joins,
    pattern_jobs,
    patterns,
    volume_jobs,
    volumes,
)
from millrace.sinks import lake
from millrace.sources.tables import read_table
from millrace.streaming.job import JobLocations
from millrace.workspace import materialize, new_temp_path, unique_name


def filtered_trades(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Write valid trades to a table bucketed by message key and return it. Defaults to one bucket per core."""
    valid_trades = volumes.clean_trades(read_table(spark, data_dir, "trades"))
    name = unique_name("filtered_trades")
    path = new_temp_path(spark, "filtered_trades")
    return lake.create_table(
        valid_trades,
        name,
        path,
        buckets=("msg_key", buckets or spark.sparkContext.defaultParallelism),
    )


def broker_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume per trader and ten-minute window over the full history."""
    return volumes.compute_trader_volumes(read_table(spark, data_dir, "trades"))


def windowed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and order count per minute over the full history."""
    return volumes.windowed_revenue(read_table(spark, data_dir, "trades"))


def regional_trade_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ten-minute volumes by the trader's region as of the trade time."""
    return volumes.compute_regional_volumes(
        read_table(spark, data_dir, "trades"), _read_trader_versions(spark, data_dir)
    )


def trades_with_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to every version of its trader record."""
    return joins.join_trades_with_traders(
        read_table(spark, data_dir, "trades"), _read_trader_versions(spark, data_dir)
    )


def transactions_as_of_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the latest version of each card transaction to the trader record as of the transaction time."""
    transactions = latest_by_key(
        read_table(spark, data_dir, "card_transactions"),
        ["transaction_id"],
        ["msg_offset"],
    )
    return joins.enrich_transactions(
        materialize(transactions), _read_trader_versions(spark, data_dir)
    )


def price_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-overlapping price increases between consecutive trades of a symbol."""
    return patterns.find_price_increases(read_table(spark, data_dir, "trades"))


def same_side_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-overlapping pairs of consecutive same-side trades by a trader."""
    return patterns.find_same_side_trades(read_table(spark, data_dir, "trades"))


def trade_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return the volume documents."""
    return (
        volume_jobs.TradeVolumeJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def minute_revenue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return the revenue table."""
    return (
        volume_jobs.MinuteRevenueJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def watermarked_trade_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return on-time and late totals per ten-minute window."""
    job = volume_jobs.WatermarkedWindowJob(spark, JobLocations.fresh(spark, data_dir))
    return job.catch_up().finish().result()


def transaction_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds and return the enriched transactions."""
    return (
        join_jobs.TransactionEnrichmentJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def trade_join_clock_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream-stream join with processing-time state expiry and return the joined rows."""
    return (
        join_jobs.ClockTradeJoinJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def price_increase_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all trades and return the stored price increases, including overlapping matches."""
    return (
        pattern_jobs.PriceIncreaseJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def _read_trader_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trader_versions")
