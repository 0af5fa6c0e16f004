"""Trade validation and windowed aggregations. The amount traded is the sum of prices, not of price times quantity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
)

from millrace.functions.times import (
    shift_timestamp,
    tumbling_window,
    window_bounds,
    window_start,
)
from millrace.operators.as_of import as_of_join

VALID_SIDES = ("BUY", "SELL")
VOLUME_WINDOW = timedelta(minutes=10)
REVENUE_WINDOW = timedelta(minutes=1)


def clean_trades(trades: DataFrame) -> DataFrame:
    """Filter to valid trades: buys and sells with a positive quantity and price."""
    return trades.filter(
        (col("quantity") > 0) & (col("price") > 0) & col("side").isin(*VALID_SIDES)
    )


def compute_trader_volumes(
    trades: DataFrame, size: timedelta = VOLUME_WINDOW
) -> DataFrame:
    """Sum the shares and amount of valid trades per trader and window."""
    totals = (
        clean_trades(trades)
        .groupBy("userid", tumbling_window("rowtime", size))
        .agg(*_volume_aggregates())
    )
    return totals.select(
        "userid", *window_bounds(), "total_number_of_shares", "total_amount_traded"
    )


def compute_regional_volumes(
    trades: DataFrame, trader_versions: DataFrame, size: timedelta = VOLUME_WINDOW
) -> DataFrame:
    """Aggregate valid trades by window and the trader's region as of the trade time (null if unknown)."""
    valid_trades = clean_trades(trades).select(
        "userid", "rowtime", "msg_offset", "quantity", "price"
    )
    regions = trader_versions.select("userid", "rowtime", "msg_offset", "regionid")
    return (
        as_of_join(valid_trades, regions, "userid", "rowtime", "msg_offset")
        .groupBy(
            "version.regionid", window_start("rowtime", size).alias("window_start")
        )
        .agg(
            count("*").alias("trade_count"),
            count_distinct("userid").alias("trader_count"),
            *_volume_aggregates()
        )
    )


def windowed_revenue(orders: DataFrame, size: timedelta = REVENUE_WINDOW) -> DataFrame:
    """Sum prices and count orders per window, with no other grouping key and no filtering."""
    totals = orders.groupBy(tumbling_window("rowtime", size)).agg(
        F.sum("price").alias("total_revenue"), count("*").alias("cnt")
    )
    return totals.select(*window_bounds(), "total_revenue", "cnt")


def find_window_close_offsets(
    trades: DataFrame, size: timedelta, delay: timedelta
) -> DataFrame:
    """Find `closed_by` per partition and window: the first offset whose time minus `delay` reaches `window_end`.

    This avoids a running maximum over the whole partition: only one row per window is sorted.
    """
    reached_boundary = struct(
        window_start(shift_timestamp("rowtime", -delay), size).alias("window_end"),
        "msg_offset",
    )
    window_placeholder = struct(
        _window_end(size).alias("window_end"),
        lit(None).cast("long").alias("msg_offset"),
    )
    descending_window = Window.partitionBy("partition").orderBy(desc("window_end"))
    return (
        trades.select("partition", inline(array(reached_boundary, window_placeholder)))
        .groupBy("partition", "window_end")
        .agg(F.min("msg_offset").alias("reached_by"))
        .select(
            "partition",
            "window_end",
            F.min("reached_by").over(descending_window).alias("closed_by"),
        )
    )


def with_lateness(
    trades: DataFrame, close_offsets: DataFrame, size: timedelta, watermark: Column
) -> DataFrame:
    """Add window bounds and `is_late`, true if `watermark` or an earlier trade in the partition closed the window."""
    is_late = (col("closed_by") < col("msg_offset")) | (col("window_end") <= watermark)
    return (
        trades.withColumns(
            {
                "window_start": window_start("rowtime", size),
                "window_end": _window_end(size),
            }
        )
        .join(close_offsets, ["partition", "window_end"])
        .withColumn("is_late", coalesce(is_late, lit(False)))
        .drop("closed_by")
    )


def _window_end(size: timedelta) -> Column:
    return shift_timestamp(window_start("rowtime", size), size)


def _volume_aggregates() -> tuple[Column, Column]:
    return F.sum("quantity").alias("total_number_of_shares"), F.sum("price").alias(
        "total_amount_traded"
    )
