"""Credit and debit totals per account. Payments are not deduplicated, and currency is ignored."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    spark_partition_id,
    struct,
)

from millrace.functions.numbers import from_cents, to_cents
from millrace.functions.times import tumbling_window, utc_date, window_bounds
from millrace.operators.keyed import latest_by_key, sum_by_key

LEDGER_WINDOW = timedelta(minutes=5)
LEDGER_INPUT_COLUMNS = ("payer_account_no", "payee_account_no", "amount", "rowtime")


def build_ledger_legs(payments: DataFrame) -> DataFrame:
    """Explode each payment into a credit leg for the payee and a debit leg for the payer, in a single scan."""

    def build_leg(account_column: str, received: Column, debited: Column) -> Column:
        return struct(
            col(account_column).alias("account_no"),
            received.alias("received_amount"),
            debited.alias("debited_amount"),
        )

    amount, zero = col("amount"), lit(0.0)
    legs = array(
        build_leg("payee_account_no", amount, zero),
        build_leg("payer_account_no", zero, amount),
    )
    return payments.select(inline(legs), "rowtime")


def compute_window_totals(
    payments: DataFrame, size: timedelta = LEDGER_WINDOW, newest_only: bool = False
) -> DataFrame:
    """Aggregate cents and counts per account and window. Totals from separate batches can be summed exactly.

    With `newest_only`, only each account's latest window is returned, and each task drops legs from older
    windows before the shuffle. This requires a static DataFrame or a single micro-batch.
    """
    legs = build_ledger_legs(payments)
    window = tumbling_window("rowtime", size)
    received = col("received_amount")
    debited = col("debited_amount")
    aggregates = {
        "received_cents": F.sum(to_cents(received)),
        "debited_cents": F.sum(to_cents(debited)),
        "credits": count_if(received > 0),
        "debits": count_if(debited > 0),
        "legs": count("*"),
    }
    if newest_only:
        # Pre-aggregate per partition, so a skewed account's window never has to fit in a single task.
        legs = legs.withColumns({"window": window, "task": spark_partition_id()})
        partial_totals = _aggregate_latest_window(
            legs, ["account_no", "task"], aggregates
        )
        totals = _aggregate_latest_window(
            partial_totals, ["account_no"], {name: F.sum(name) for name in aggregates}
        )
    else:
        totals = legs.groupBy("account_no", window).agg(*_alias_columns(aggregates))
    return totals.select("*", *window_bounds()).drop("window")


def newest_windows(totals: DataFrame) -> DataFrame:
    """Merge partial results from `compute_window_totals` and return each account's latest window.

    An older window can never become the latest again, so this is all the state a streaming ledger needs.
    """
    merged = sum_by_key(totals, ["account_no", "window_start", "window_end"])
    return latest_by_key(merged, ["account_no"], ["window_start"])


def to_ledger_rows(totals: DataFrame) -> DataFrame:
    """Convert window totals to ledger rows. Only positive amounts count as credit or debit transactions."""
    received = col("received_cents")
    debited = col("debited_cents")
    return totals.select(
        "account_no",
        "window_start",
        "window_end",
        from_cents(received).alias("total_received_amount_5min"),
        from_cents(debited).alias("total_debited_amount_5min"),
        from_cents(received - debited).alias("net_amount_change_5min"),
        col("credits").alias("total_credit_transactions_5min"),
        col("debits").alias("total_debit_transactions_5min"),
        col("legs").alias("total_combined_transactions_5min"),
    )


def account_ledger(payments: DataFrame, size: timedelta = LEDGER_WINDOW) -> DataFrame:
    """Return one ledger row per account and window with at least one leg."""
    return to_ledger_rows(compute_window_totals(payments, size))


def compute_daily_balances(payments: DataFrame) -> DataFrame:
    """Compute totals per account and UTC day, with a running balance starting from zero."""
    daily_totals = (
        compute_window_totals(payments)
        .groupBy("account_no", utc_date("window_start").alias("ledger_date"))
        .agg(
            F.sum("received_cents").alias("received_cents"),
            F.sum("debited_cents").alias("debited_cents"),
            F.sum("legs").alias("leg_count"),
            count("*").alias("active_windows"),
        )
    )
    # Each account now has at most one row per day, so a plain window function is safe from skew.
    running_window = Window.partitionBy("account_no").orderBy("ledger_date")
    net_cents = col("received_cents") - col("debited_cents")
    return daily_totals.select(
        "account_no",
        "ledger_date",
        from_cents(col("received_cents")).alias("received"),
        from_cents(col("debited_cents")).alias("debited"),
        from_cents(net_cents).alias("net_change"),
        from_cents(F.sum(net_cents).over(running_window)).alias("closing_balance"),
        "leg_count",
        "active_windows",
    )


def _aggregate_latest_window(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Aggregate each key's latest `window`. Spark applies the rank limit per partition before the shuffle."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(desc("window")))
    latest = df.withColumn("rank", rank).filter(col("rank") == 1)
    return latest.groupBy(*keys).agg(
        F.max("window").alias("window"), *_alias_columns(aggregates)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
