import json
import time
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count
from unittest.mock import patch

import pytest

from millrace.plans.trading import join_jobs, lake_jobs, pattern_jobs, sql, volume_jobs
from millrace.plans.trading.joins import JoinRetention
from millrace.sinks.connectors import Connector
from millrace.sinks.maintained_table import MaintainedTable
from millrace.sinks.meter import MetricsCollector
from millrace.sources.feeds import ArchivedTopics
from millrace.sources.schemas import (
    CARD_TRANSACTIONS,
    TOPIC_RECORDS,
    TRADER_VERSIONS,
    TRADES,
)
from millrace.workspace import unique_name
from tests.support.examples import MESSAGE_HEADER, trades
from tests.support.feeds import split_in_order, split_with_late_rows, split_randomly
from tests.support.tables import make_arrow_table, assert_same_rows, at, collect_tuples

HOUR = 3600


def make_trader_record(offset, seconds):
    return make_arrow_table(
        TRADER_VERSIONS,
        [{"msg_offset": offset, "userid": "trader", "rowtime": at(seconds)}],
    )


def make_trade(offset, seconds):
    return make_arrow_table(
        TRADES, trades({"msg_offset": offset, "rowtime": at(seconds)})
    )


def test_lake_ingests_each_trade_exactly_once(spark, awkward, feed):
    table_name = unique_name("trades")
    feed.replay(
        partial(lake_jobs.TradeLakeJob, spark, table_name=table_name),
        trades=split_in_order(awkward.table("trades")),
    )
    assert_same_rows(spark.table(table_name), awkward.table("trades"))


def test_failed_compaction_does_not_block_ingestion_and_is_retried_next_batch(
    spark, awkward, feed
):
    *batches, last_batch = split_in_order(awkward.table("trades"), 5)
    make_job = partial(
        lake_jobs.MaintainedTradeLakeJob,
        spark,
        table_name=unique_name("trades"),
        compact_every=2,
    )
    with patch.object(MaintainedTable, "compact", side_effect=OSError):
        job = feed.replay(make_job, trades=batches)
    assert spark.table(job.lake.name).count() == sum(map(len, batches))
    feed.deliver(trades=last_batch)
    assert_same_rows(job.catch_up().result(), awkward.table("trades"))
    *earlier_statuses, last_status = (
        status
        for _, status in collect_tuples(job.upkeep.report.read(), "run_no", "status")
    )
    assert (set(earlier_statuses), last_status, len(job.result().inputFiles())) == (
        {"failed"},
        "done",
        1,
    )


def test_trade_volumes_handle_out_of_order_data_and_crashes(
    spark, awkward, feed, tmp_path
):
    forward_path = str(tmp_path / "forwarded")
    make_job = partial(
        volume_jobs.TradeVolumeJob,
        spark,
        forward_to=Connector("parquet", {"path": forward_path}),
    )
    job = feed.replay(make_job, trades=split_with_late_rows(awkward.table("trades")))
    assert_same_rows(job.result().drop("document_id"), awkward.sql(sql.TRADER_VOLUMES))
    assert (
        job.result().select("document_id").dropna().distinct().count()
        == job.result().count()
    )
    assert_same_rows(job.trades.read(), awkward.table("trades"))
    assert_same_rows(job.clean_trades.read(), awkward.sql(sql.CLEAN_TRADES))
    assert set(collect_tuples(job.volumes.read())) <= set(
        collect_tuples(spark.read.parquet(forward_path))
    )


def test_minute_revenue_handles_out_of_order_data_and_crashes(spark, awkward, feed):
    job = feed.replay(
        partial(volume_jobs.MinuteRevenueJob, spark),
        trades=split_randomly(awkward.table("trades")),
    )
    assert_same_rows(job.result(), awkward.sql(sql.MINUTE_REVENUE))


def test_minute_revenue_drops_trades_beyond_allowed_lateness(spark, feed):
    job = volume_jobs.MinuteRevenueJob(
        spark, feed.locations, tolerated_disorder=timedelta(minutes=5)
    )
    for event_times in ([0, HOUR], [1, HOUR - 200]):
        feed.deliver(
            trades=make_arrow_table(
                TRADES, trades(*({"rowtime": at(seconds)} for seconds in event_times))
            )
        )
        job.catch_up()
    assert collect_tuples(job.result(), "window_start", "cnt") == [
        (at(0), 1),
        (at(HOUR - 240), 1),
        (at(HOUR), 1),
    ]


@pytest.mark.parametrize(
    ("first_start", "first_offset"), [("latest", 1), ("earliest", 0)]
)
def test_start_position_applies_only_to_first_run(
    spark, feed, first_start, first_offset
):
    for offset, start in enumerate([first_start, "latest", "earliest"]):
        feed.deliver(trades=make_trade(offset, -offset))
        job = volume_jobs.SymbolTotalsJob(spark, feed.locations).catch_up(start)
    assert collect_tuples(
        job.result(), "trade_count", "first_offset", "last_offset"
    ) == [(3 - first_offset, first_offset, 2)]


def test_running_job_picks_up_new_files(spark, feed):
    feed.deliver(trades=make_trade(0, 0))
    job = volume_jobs.SymbolTotalsJob(spark, feed.locations)
    with job.follow(timedelta(milliseconds=200), start="latest") as running_job:
        feed.deliver(trades=make_trade(1, 0))
        running_job.drain()
    assert collect_tuples(job.result(), "trade_count", "first_offset") == [(1, 1)]


def test_lateness_is_independent_of_batch_boundaries(spark, awkward, feed):
    batches = split_in_order(awkward.table("trades").sort_by("msg_offset"))
    job = (
        feed.replay(partial(volume_jobs.WatermarkedWindowJob, spark), trades=batches)
        .finish()
        .finish()
    )
    assert_same_rows(job.result(), awkward.sql(sql.WATERMARKED_WINDOWS))


def test_window_is_emitted_once_when_delayed_watermark_reaches_window_end(spark, feed):
    job = volume_jobs.WatermarkedWindowJob(
        spark, feed.locations, delay=timedelta(seconds=5)
    )
    rows = trades(*({"rowtime": at(seconds)} for seconds in (0, 604.999, 1, 605, 2)))
    feed.deliver(trades=make_arrow_table(TRADES, rows[:2]))
    assert job.catch_up().closed_windows.read().isEmpty()
    feed.deliver(trades=make_arrow_table(TRADES, rows[2:]))
    assert collect_tuples(job.catch_up().result()) == [(at(0), at(600), 2, 2, 1, 1)]
    job.finish()
    feed.deliver(trades=make_trade(9, 700))
    assert collect_tuples(job.catch_up().result())[1:] == [
        (at(600), at(1200), 2, 2, 1, 1)
    ]


@pytest.mark.parametrize("parts", [1, 3])
def test_fast_partition_does_not_make_trades_in_other_partitions_late(
    spark, feed, parts
):
    value = MESSAGE_HEADER + json.dumps({"quantity": 1}).encode()
    events = [
        (0, 0, 10),
        (0, 1, 1300),
        (0, 2, 20),
        (1, 50, 30),
        (1, 51, 700),
        (1, 52, 40),
    ]
    records = make_arrow_table(
        TOPIC_RECORDS,
        [(p, offset, None, value, at(seconds)) for p, offset, seconds in events],
    )
    topics = ArchivedTopics(feed.locations.feeds())

    def make_job(locations):
        return volume_jobs.WatermarkedWindowJob(
            spark, replace(locations, input=topics), partitions=2
        )

    job = feed.replay(make_job, trades=split_in_order(records, parts))
    assert collect_tuples(job.result()) == [(at(0), at(600), 2, 2, 2, 2)]
    assert collect_tuples(job.finish().result(), "window_start", "on_time_count") == [
        (at(0), 2),
        (at(600), 1),
        (at(1200), 1),
    ]


@pytest.mark.parametrize("has_sent", [True, False])
def test_idle_partition_does_not_block_windows_and_its_later_trades_are_late(
    spark, feed, has_sent
):
    def run_batch(seconds, partitions):
        value = MESSAGE_HEADER + json.dumps({"quantity": 1}).encode()
        records = [
            (partition, next(offsets), None, value, at(seconds))
            for partition in partitions
        ]
        feed.deliver(trades=make_arrow_table(TOPIC_RECORDS, records))
        locations = replace(
            feed.locations, input=ArchivedTopics(feed.locations.feeds())
        )
        job = volume_jobs.WatermarkedWindowJob(
            spark, locations, partitions=6, idle_after=timedelta(minutes=20)
        )
        return collect_tuples(
            job.catch_up().result(), "window_start", "on_time_count", "late_count"
        )

    offsets = count()
    run_batch(0, range(5 + has_sent))
    assert run_batch(1200, range(5)) == []
    assert run_batch(1201, range(5)) == [(at(0), 5 + has_sent, 0)]
    assert run_batch(30, [5]) == [(at(0), 5 + has_sent, 1)]


def test_late_trader_version_reprocesses_only_that_trader_until_next_version(
    spark, feed, always_probe
):
    def make_versions(*rows):
        fields = ("msg_offset", "userid", "rowtime", "regionid")
        return make_arrow_table(
            TRADER_VERSIONS, [dict(zip(fields, row)) for row in rows]
        )

    users = ["hot", "second", "third"]
    transactions = [
        dict(msg_offset=n, transaction_id=n, user_id=users[n % 3], rowtime=at(n))
        for n in range(90_000)
    ]
    initial_versions = make_versions(
        *((0, user, at(0), "old") for user in users), (1, "hot", at(1010), "next")
    )
    feed.deliver(
        card_transactions=make_arrow_table(CARD_TRANSACTIONS, transactions),
        trader_versions=initial_versions,
    )
    job = join_jobs.TransactionEnrichmentJob(spark, feed.locations).catch_up()
    feed.deliver(trader_versions=make_versions((2, "hot", at(1000), "late")))
    with MetricsCollector(feed.locations.output) as metrics:
        job.catch_up()
    updated_df = job.result().filter("user_region_at_transaction_time = 'late'")
    assert collect_tuples(updated_df, "transaction_id") == [(1002,), (1005,), (1008,)]
    assert metrics.rows_read < 5000 and metrics.rows_written == 2 + 3


def test_enrichment_applies_corrections_and_late_trader_versions(spark, awkward, feed):
    batches = {
        name: split_randomly(awkward.table(name))
        for name in ("card_transactions", "trader_versions")
    }
    job = feed.replay(partial(join_jobs.TransactionEnrichmentJob, spark), **batches)
    assert_same_rows(job.result(), awkward.sql(sql.ENRICHED_TRANSACTIONS))


def test_price_increases_are_matched_once_across_batches(
    spark, awkward, feed, small_slices
):
    job = feed.replay(
        partial(pattern_jobs.PriceIncreaseJob, spark),
        trades=split_with_late_rows(awkward.table("trades")),
    )
    assert_same_rows(job.result(), awkward.sql(sql.OVERLAPPING_PRICE_INCREASES))


def test_late_trade_updates_only_its_own_match_and_the_next(spark, feed):
    rows = trades(
        *({"rowtime": at(10 * n), "price": 2 * n} for n in range(100)),
        {"rowtime": at(25), "price": 5},
    )
    job = pattern_jobs.PriceIncreaseJob(spark, feed.locations)
    for batch in (rows[:100], rows[100:]):
        feed.deliver(trades=make_arrow_table(TRADES, batch))
        job.catch_up()
    assert collect_tuples(
        job.matches.written_by(1), "initial_offset", "higher_offset"
    ) == [(2, 100), (100, 3)]
    assert job.result().count() == 100


def test_equal_offsets_across_partitions_keep_all_matches_and_malformed_value_is_quarantined(
    spark, feed
):
    def make_record(partition, offset):
        body = json.dumps({"symbol": "AB"[partition], "price": offset}).encode()
        return partition, offset, None, MESSAGE_HEADER + body, at(offset)

    # Deliberately truncate the last record's value so it cannot be decoded.
    truncated = (0, 2, None, make_record(0, 2)[3][:-1], at(2))
    feed.deliver(
        trades=make_arrow_table(
            TOPIC_RECORDS,
            [*(make_record(p, offset) for p in (0, 1) for offset in (0, 1)), truncated],
        )
    )
    locations = replace(feed.locations, input=ArchivedTopics(feed.locations.feeds()))
    job = pattern_jobs.PriceIncreaseJob(spark, locations).catch_up()
    assert collect_tuples(job.result(), "symbol", "higher_price") == [
        ("A", 1),
        ("B", 1),
    ]
    assert collect_tuples(spark.read.parquet(job.path("undecodable/trades"))) == [
        truncated
    ]


def test_row_beyond_allowed_lateness_is_routed_to_late_output(spark, feed):
    retention = JoinRetention(tolerated_disorder=timedelta(hours=1), shards=2)
    job = join_jobs.BoundedTradeJoinJob(spark, feed.locations, retention)
    feed.deliver(
        trades=make_trade(0, 2 * HOUR), trader_versions=make_trader_record(0, 2 * HOUR)
    )
    job.catch_up()
    for offset, seconds in enumerate([HOUR + 0.001, HOUR], 1):
        feed.deliver(trades=make_trade(offset, seconds))
    assert collect_tuples(job.catch_up().result(), "trade_offset") == [(0,), (1,)]
    assert_same_rows(job.late["trades"].read(), make_trade(2, HOUR))


def test_bounded_join_emits_each_pair_once_within_allowed_lateness(
    spark, awkward, feed
):
    make_job = partial(
        join_jobs.BoundedTradeJoinJob,
        spark,
        memory=JoinRetention(tolerated_disorder=timedelta(days=4)),
    )
    job = feed.replay(
        make_job,
        **{
            name: split_randomly(awkward.table(name), 2)
            for name in ("trades", "trader_versions")
        },
    )
    assert_same_rows(job.result(), awkward.sql(sql.TRADES_WITH_RECENT_TRADERS))


def test_bounded_join_evicts_expired_state(spark, feed):
    job = join_jobs.BoundedTradeJoinJob(
        spark, feed.locations, JoinRetention(tolerated_disorder=timedelta(hours=1))
    )
    for offset, seconds in enumerate([0, 8 * HOUR]):
        feed.deliver(
            trades=make_trade(offset, seconds),
            trader_versions=make_trader_record(offset, seconds),
        )
    assert collect_tuples(
        job.catch_up().result(), "trade_offset", "version_offset"
    ) == [(0, 0), (1, 1)]
    state_df = spark.read.load(
        f"{feed.locations.progress}/stream", "statestore", joinSide="left"
    )
    assert collect_tuples(state_df.select("value.trade_offset")) == [(1,)]


def test_only_hot_keys_are_sharded_and_sharding_persists_across_restarts(spark, feed):
    def make_user_trades(first_offset, users):
        return make_arrow_table(
            TRADES,
            trades(
                *(
                    {"msg_offset": n, "userid": u}
                    for n, u in enumerate(users, first_offset)
                )
            ),
        )

    records = [
        {"msg_offset": n, "userid": user, "rowtime": at(0)}
        for n, user in enumerate(["heavy", "ordinary"])
    ]
    make_job = partial(join_jobs.BoundedTradeJoinJob, spark, feed.locations)
    feed.deliver(trades=make_user_trades(0, ["heavy"] * 400 + ["ordinary"]))
    feed.deliver(trader_versions=make_arrow_table(TRADER_VERSIONS, records))
    make_job().catch_up()
    feed.deliver(trades=make_user_trades(1000, ["heavy", "ordinary"] * 300))
    assert collect_tuples(make_job().catch_up().result().groupBy("userid").count()) == [
        ("heavy", 700),
        ("ordinary", 301),
    ]
    state_df = spark.read.load(
        f"{feed.locations.progress}/stream", "statestore", joinSide="right"
    )
    assert collect_tuples(state_df.groupBy("value.trader").count()) == [
        ("heavy", 4),
        ("ordinary", 1),
    ]


def test_new_hot_key_is_sharded_only_beyond_join_window_of_stored_versions(spark, feed):
    def run_batch(trade_times, version_times):
        new_trades = [(next(offsets), seconds) for seconds in trade_times]
        rows = trades(
            *(
                {"msg_offset": n, "userid": "trader", "rowtime": at(seconds)}
                for n, seconds in new_trades
            )
        )
        feed.deliver(trades=make_arrow_table(TRADES, rows))
        all_trades.extend(new_trades)
        for seconds in version_times:
            all_versions.append((next(offsets), seconds))
            feed.deliver(trader_versions=make_trader_record(*all_versions[-1]))
        return join_jobs.BoundedTradeJoinJob(spark, feed.locations).catch_up()

    def read_state(side):
        return spark.read.load(
            f"{feed.locations.progress}/stream", "statestore", joinSide=side
        ).select("value.*")

    offsets = count()
    all_trades = []
    all_versions = []
    run_batch([0], [0])
    run_batch([1] * 399, [])
    job = run_batch([2, 2 * HOUR, 2 * HOUR + 0.001] * 40, [-1, HOUR])
    expected = [
        (n, m)
        for n, trade_ts in all_trades
        for m, version_ts in all_versions
        if -6 * HOUR <= trade_ts - version_ts <= 2 * HOUR
    ]
    assert collect_tuples(job.result(), "trade_offset", "version_offset") == expected
    assert collect_tuples(read_state("right").groupBy("version_time").count()) == [
        (at(-1), 1),
        (at(0), 1),
        (at(HOUR), 4),
    ]
    sharded_df = (
        read_state("left").filter("shard > 0").select("trade_time", "shard").distinct()
    )
    assert collect_tuples(sharded_df) == [
        (at(2 * HOUR + 0.001), shard) for shard in (1, 2, 3)
    ]


def test_processing_time_join_applies_separate_ttl_to_each_side(spark, feed):
    retention = JoinRetention(
        trades=timedelta(hours=1), traders=timedelta(milliseconds=100)
    )
    for offset in range(2):
        feed.deliver(
            trades=make_trade(offset, 0),
            trader_versions=make_trader_record(offset, 100 * HOUR),
        )
        job = join_jobs.ClockTradeJoinJob(spark, feed.locations, retention).catch_up()
        time.sleep(0.1)
    assert collect_tuples(job.result(), "trade_offset", "version_offset") == [
        (0, 0),
        (0, 1),
        (1, 1),
    ]
