"""Joins that enrich trades and card transactions with trader attributes."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from millrace.functions.times import to_interval_string, shift_timestamp
from millrace.operators.as_of import as_of_join
from millrace.operators.tiled_join import broadcast_or_tiled_join
from millrace.streaming.heavy_keys import SkewedKeys

TRADE_FIELDS = ("side", "quantity", "symbol", "price", "account", "userid")
TRADER_FIELDS = ("registertime", "regionid", "gender")
TRANSACTION_FIELDS = ("transaction_id", "user_id", "purchase_id", "rowtime")


@dataclass(frozen=True)
class JoinRetention:
    """State retention settings for each side of a stream-stream join.

    `tolerated_disorder` is the watermark delay: how far a row may lag the latest one and still be matched.
    With `None`, no row is considered late, so state is never evicted. A trader with more than `1 / shards`
    of the trades is sharded, so that no key in the join state exceeds that fraction.
    """

    trades: timedelta = timedelta(hours=6)
    traders: timedelta = timedelta(hours=2)
    tolerated_disorder: timedelta | None = timedelta(days=1)
    shards: int = 256


def join_trades_with_traders(trades_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Join each trade to every version of its trader, regardless of timestamps."""
    left_df = trades_df.select(col("msg_offset").alias("trade_offset"), *TRADE_FIELDS)
    right_df = versions_df.select(
        col("msg_offset").alias("version_offset"), "userid", *TRADER_FIELDS
    )
    joined_df = broadcast_or_tiled_join(left_df, right_df, "userid")
    return joined_df.select(
        "trade_offset", "version_offset", *TRADE_FIELDS, *TRADER_FIELDS
    )


def join_trades_with_recent_traders(
    trades_df: DataFrame,
    versions_df: DataFrame,
    memory: JoinRetention = JoinRetention(),
    time_col: str = "rowtime",
    skewed_keys: SkewedKeys = SkewedKeys(),
) -> DataFrame:
    """Interval-join trades to trader records, matching when the later row is within the earlier row's retention.

    Supports batch and streaming inputs. On streams, watermarks let Spark evict state that can no longer
    match. Only the records of traders in `skewed_keys` are replicated across shards.
    """
    left_df = trades_df.select(
        col("msg_offset").alias("trade_offset"),
        col(time_col).alias("trade_time"),
        *TRADE_FIELDS,
        skewed_keys.one_shard("userid", "msg_offset", col(time_col)).alias("shard"),
    )
    right_df = versions_df.select(
        col("msg_offset").alias("version_offset"),
        col(time_col).alias("version_time"),
        col("userid").alias("trader"),
        *TRADER_FIELDS,
        skewed_keys.every_shard(
            "userid", shift_timestamp(time_col, memory.traders)
        ).alias("trader_shard"),
    )
    if memory.tolerated_disorder is not None:
        left_df = left_df.withWatermark(
            "trade_time", to_interval_string(memory.tolerated_disorder)
        )
        right_df = right_df.withWatermark(
            "version_time", to_interval_string(memory.tolerated_disorder)
        )
    join_condition = expr(
        "userid = trader AND shard = trader_shard "
        f"AND trade_time >= version_time - INTERVAL {to_interval_string(memory.trades)} "
        f"AND trade_time <= version_time + INTERVAL {to_interval_string(memory.traders)}"
    )
    id_cols = ("trade_offset", "version_offset", "trade_time", "version_time")
    return left_df.join(right_df, join_condition).select(
        *id_cols, *TRADE_FIELDS, *TRADER_FIELDS
    )


def enrich_transactions(
    transactions_df: DataFrame, versions_df: DataFrame
) -> DataFrame:
    """Add the trader's region and gender as of each transaction, dropping transactions with no trader record yet."""
    events_df = transactions_df.select(*TRANSACTION_FIELDS)
    records_df = versions_df.select(
        col("userid").alias("user_id"), "rowtime", "msg_offset", "regionid", "gender"
    )
    return (
        as_of_join(events_df, records_df, "user_id", "rowtime", "msg_offset")
        .filter(col("version").isNotNull())
        .select(
            "transaction_id",
            "user_id",
            "purchase_id",
            col("rowtime").alias("transaction_event_time"),
            col("version.regionid").alias("user_region_at_transaction_time"),
            col("version.gender").alias("user_gender_at_transaction_time"),
        )
    )
