"""Pattern matching on consecutive trades. Trades are unfiltered and ordered by time, then by offset."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millrace.functions.times import to_micros, micros_between
from millrace.operators.patterns import match_consecutive_rows, previous

TRADE_ORDER = ["rowtime", "msg_offset"]
PRICE_COLUMNS = {"offset": "msg_offset", "price": "price", "time": "rowtime"}
SIDE_COLUMNS = {
    "offset": "msg_offset",
    "symbol": "symbol",
    "side": "side",
    "qty": "quantity",
    "time": "rowtime",
}
PRICE_RISE_WITHIN = timedelta(seconds=30)
SAME_SIDE_WITHIN = timedelta(minutes=1)


def find_price_increases(
    trades: DataFrame, within: timedelta = PRICE_RISE_WITHIN, overlap: bool = False
) -> DataFrame:
    """Find price increases between consecutive trades of a symbol that are less than `within` apart."""
    prices = trades.select("symbol", *PRICE_COLUMNS.values())
    return format_price_increases(
        match_consecutive_rows(
            prices, ["symbol"], TRADE_ORDER, is_price_increase(within), overlap
        )
    )


def is_price_increase(within: timedelta) -> Column:
    """Check whether a trade has a higher price than the previous one and occurs less than `within` after it."""
    return (col("price") > previous("price")) & _follows_within(within)


def format_price_increases(matches: DataFrame) -> DataFrame:
    """Flatten each match into one row with `initial_*` and `higher_*` columns for its two trades."""
    initial_columns = (
        previous(column).alias(f"initial_{name}")
        for name, column in PRICE_COLUMNS.items()
    )
    higher_columns = (
        col(column).alias(f"higher_{name}") for name, column in PRICE_COLUMNS.items()
    )
    return matches.select("symbol", *initial_columns, *higher_columns)


def find_same_side_trades(
    trades: DataFrame, within: timedelta = SAME_SIDE_WITHIN, overlap: bool = False
) -> DataFrame:
    """Find consecutive trades by a trader that are on the same side and less than `within` apart."""
    sides = trades.select("userid", *SIDE_COLUMNS.values())
    is_match = (col("side") == previous("side")) & _follows_within(within)
    first_columns = (
        previous(column).alias(f"{name}1") for name, column in SIDE_COLUMNS.items()
    )
    second_columns = (
        col(column).alias(f"{name}2") for name, column in SIDE_COLUMNS.items()
    )
    return match_consecutive_rows(
        sides, ["userid"], TRADE_ORDER, is_match, overlap
    ).select("userid", *first_columns, *second_columns)


def _follows_within(within: timedelta) -> Column:
    return micros_between(previous("rowtime"), "rowtime") < to_micros(within)
