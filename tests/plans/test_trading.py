import pytest

from millrace.functions.times import utc_date
from millrace.plans.trading import (
    join_jobs,
    joins,
    lake_jobs,
    patterns,
    queries,
    sql,
    volumes,
)
from millrace.sinks.lake import create_table
from millrace.sources.schemas import TRADER_VERSIONS, TRADES
from millrace.sources.tables import read_table
from millrace.workspace import unique_name
from tests.support.examples import trades
from tests.support.tables import (
    assert_same_rows,
    at,
    by_function_name,
    make_dataframe,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.filtered_trades, sql.CLEAN_TRADES),
        (queries.broker_trade_volume, sql.TRADER_VOLUMES),
        (queries.windowed_revenue, sql.MINUTE_REVENUE),
        (queries.regional_trade_volume, sql.REGIONAL_VOLUMES),
        (queries.trades_with_traders, sql.TRADES_WITH_TRADERS),
        (queries.transactions_as_of_user, sql.ENRICHED_TRANSACTIONS),
        (queries.price_increases, sql.PRICE_INCREASES),
        (queries.same_side_trades, sql.SAME_SIDE_TRADES),
    ],
    ids=by_function_name,
)
def test_query_matches_reference_sql(spark, inputs, query, statement):
    assert_same_rows(query(spark, inputs.path), inputs.sql(statement))


def test_trader_volumes_sum_prices_and_shares_without_int32_overflow(spark):
    rows = trades(
        {"quantity": 2**31 - 1, "price": 5},
        {"quantity": 2, "price": 7},
        {"side": "buy"},
        {"price": 0},
    )
    totals_df = volumes.compute_trader_volumes(make_dataframe(spark, TRADES, rows))
    assert collect_tuples(
        totals_df, "total_number_of_shares", "total_amount_traded"
    ) == [(2**31 + 1, 12)]


@pytest.mark.parametrize(
    ("overlap", "pairs"),
    [(False, [(1, 2), (3, 4)]), (True, [(1, 2), (2, 3), (3, 4), (4, 5)])],
)
def test_price_increase_after_exactly_thirty_seconds_does_not_match(
    spark, overlap, pairs
):
    rows = trades(
        *(
            {"price": price, "rowtime": at(seconds)}
            for price, seconds in enumerate([0, 0, 1, 30.999, 31, 61], 1)
        )
    )
    matches_df = patterns.find_price_increases(
        make_dataframe(spark, TRADES, rows), overlap=overlap
    )
    assert collect_tuples(matches_df, "initial_price", "higher_price") == pairs


def test_interval_join_bounds_are_inclusive(spark):
    rows = trades(
        *({"rowtime": at(seconds)} for seconds in (-21600.001, -21600, 7200, 7200.001))
    )
    versions_df = make_dataframe(
        spark,
        TRADER_VERSIONS,
        [{"msg_offset": 0, "userid": "trader", "rowtime": at(0)}],
    )
    joined_df = joins.join_trades_with_recent_traders(
        make_dataframe(spark, TRADES, rows), versions_df
    )
    assert collect_tuples(joined_df, "trade_offset") == [(1,), (2,)]


def test_load_traders_is_idempotent_and_independent_of_batching(
    spark, awkward, tmp_path
):
    first_df, second_df = read_table(
        spark, awkward.path, "trader_versions"
    ).randomSplit([1.0, 1.0], seed=0)
    for batch_df in (first_df, second_df, first_df):
        stored_df = join_jobs.load_traders(batch_df, str(tmp_path))
    assert_same_rows(stored_df, awkward.sql(sql.LATEST_TRADER_RECORDS))


def test_compaction_writes_one_file_per_day_and_preserves_trades(
    spark, sample, tmp_path
):
    table_name = unique_name("days")
    trades_df = read_table(spark, sample.path, "trades")
    dated_df = trades_df.withColumn("trade_date", utc_date("rowtime"))
    create_table(
        dated_df.repartition(5), table_name, str(tmp_path / "small"), ["trade_date"]
    )
    report_df = lake_jobs.compact_trade_days(spark, table_name, str(tmp_path / "large"))
    assert collect_tuples(report_df, "files_before", "files_after") == [(5, 1)] * 3
    assert_same_rows(spark.table(table_name), dated_df)
