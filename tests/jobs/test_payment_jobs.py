from functools import partial
from pathlib import Path

import pytest

from millrace.operators.keyed import latest_by_key
from millrace.plans.payments import jobs, queries, sql
from millrace.plans.payments.ledger import newest_windows, compute_window_totals
from millrace.sources.schemas import PAYMENTS, PROFILE_CHANGES, TOPIC_RECORDS
from millrace.streaming.job import JobLocations
from millrace.workspace import unique_name
from tests.support.costs import costs_of
from tests.support.examples import MESSAGE_HEADER, payments
from tests.support.feeds import split_in_order, split_with_late_rows, split_randomly
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    collect_tuples,
)


def test_ledger_handles_out_of_order_data_and_crashes(spark, awkward, feed):
    make_job = partial(jobs.PaymentLedgerJob, spark, table_name=unique_name("ledger"))
    job = feed.replay(make_job, payments=split_randomly(awkward.table("payments")))
    assert_same_rows(job.result(), awkward.sql(sql.LATEST_LEDGER_ROWS))


def test_ledger_does_not_shuffle_superseded_windows(spark, feed):
    rows = payments(
        *(
            {"payer_account_no": f"payer {n % 4}", "rowtime": at(300 * n)}
            for n in range(1000)
        )
    )
    feed.deliver(payments=make_arrow_table(PAYMENTS, rows))
    with costs_of(spark) as metrics:
        job = jobs.PaymentLedgerJob(
            spark, feed.locations, unique_name("ledger")
        ).catch_up()
    assert 0 < metrics.rows_shuffled < 50
    latest_windows = [
        ("payee", at(300 * 999)),
        *((f"payer {n % 4}", at(300 * n)) for n in range(996, 1000)),
    ]
    assert collect_tuples(job.result(), "account_no", "window_start") == latest_windows


@pytest.mark.parametrize("tasks", [1, 5])
def test_latest_totals_handle_nulls_duplicates_and_windows_spanning_partitions(
    spark, tasks
):
    edge_cases = [
        {"payer_account_no": None, "rowtime": at(300)},
        {"payer_account_no": "timeless", "rowtime": None},
        {"payer_account_no": "unpriced", "amount": None},
        {"payer_account_no": "self", "payee_account_no": "self", "amount": -2.5},
        {"payer_account_no": "", "amount": 0.001, "rowtime": at(-2e9)},
    ]
    df = make_dataframe(
        spark,
        PAYMENTS,
        2 * payments(*edge_cases, *({"rowtime": at(n)} for n in range(0, 600, 25))),
    )
    for input_df in (df.repartition(tasks), df.filter("false")):
        expected = newest_windows(compute_window_totals(input_df))
        assert_same_rows(
            compute_window_totals(input_df, newest_only=True),
            expected,
            allow_empty=input_df.isEmpty(),
        )


def test_leads_are_updated_and_retracted_over_time(spark, awkward, feed):
    job = feed.replay(
        partial(jobs.UpsellLeadJob, spark),
        payments=split_with_late_rows(awkward.table("payments")),
    )
    assert_same_rows(job.result(), awkward.sql(sql.CURRENT_LEADS))


def test_streaming_alerts_match_batch_query(spark, awkward, feed, small_slices):
    job = feed.replay(
        partial(jobs.FraudAlertJob, spark),
        payments=split_with_late_rows(awkward.table("payments")),
    )
    expected = queries.fraud_alerts(spark, awkward.path)
    assert_same_rows(job.result().select(*expected.columns), expected)
    expected_latest = latest_by_key(expected, ["user_id"], jobs.ALERT_ORDER)
    assert_same_rows(
        job.result().filter("is_latest").select(*expected.columns), expected_latest
    )


def test_late_payment_retracts_alert_and_previous_alert_becomes_latest(spark, feed):
    events = [(0, "A"), (10, "B"), (30, "C"), (20, None), (5, None)]
    rows = payments(
        *(
            {"rowtime": at(time), "address": {"country": country}}
            for time, country in events
        )
    )
    job = jobs.FraudAlertJob(spark, feed.locations)
    for batch, expected_latest in [
        (rows[:3], [("t002",)]),
        (rows[3:4], [("t001",)]),
        (rows[4:], []),
    ]:
        feed.deliver(payments=make_arrow_table(PAYMENTS, batch))
        assert (
            collect_tuples(job.catch_up().latest_alerts.read(), "transaction_id")
            == expected_latest
        )
    assert job.result().isEmpty()


def test_late_payment_does_not_rewrite_other_payments(spark, feed):
    rows = payments(
        *({"user_id": f"user {n % 3}", "rowtime": at(n + 1)} for n in range(30)),
        {"user_id": "user 0"},
    )
    job = jobs.FraudAlertJob(spark, feed.locations)
    for batch in (rows[:30], rows[29:]):
        feed.deliver(payments=make_arrow_table(PAYMENTS, batch))
        job.catch_up()
    assert collect_tuples(job.history.facts.written_by(1), "transaction_id") == [
        ("t030",)
    ]
    assert collect_tuples(job.history.snapshots.written_by(1), "user_id") == [
        ("user 0",)
    ]


def test_topic_messages_are_loaded_or_quarantined_exactly_once(spark, feed):
    # The malformed payloads are synthetic.
    valid_payload = (
        MESSAGE_HEADER
        + b'{"transaction_id":"t","amount":2.5,"address":{"country":"A"}}'
    )
    payloads = [
        valid_payload,
        valid_payload,
        valid_payload[:30],
        valid_payload.replace(b"2.5", b"[]"),
        None,
    ]
    messages = [
        (i % 2, i // 2, b"user", payload, at(i)) for i, payload in enumerate(payloads)
    ]
    batches = [
        make_arrow_table(TOPIC_RECORDS, batch)
        for batch in (messages[:1], messages[:3] * 2, messages[1:])
    ]
    job = feed.replay(partial(jobs.PaymentTopicJob, spark), payment_topic=batches)
    assert collect_tuples(
        job.result(), "msg_offset", "topic_partition", "status", "amount", "country"
    ) == [
        (0, 0, "loaded", 2.5, "A"),
        (0, 1, "loaded", 2.5, "A"),
        *(
            (*message_id, "quarantined", None, None)
            for message_id in [(1, 0), (1, 1), (2, 0)]
        ),
    ]
    assert {
        payload for (payload,) in collect_tuples(job.quarantine.read(), "payload")
    } == set(payloads[2:])


def test_deduplicates_redelivered_messages_without_reading_stored_payments(spark, feed):
    messages = [
        (0, offset, b"user", MESSAGE_HEADER + b"{}", at(offset)) for offset in range(3)
    ]
    feed.deliver(payment_topic=make_arrow_table(TOPIC_RECORDS, messages[:2]))
    job = jobs.PaymentTopicJob(spark, feed.locations).catch_up()
    original_contents = {
        file: file.read_bytes()
        for file in Path(job.path("payments")).rglob("*.parquet")
    }
    for file in original_contents:
        file.write_bytes(b"unreadable for the test")
    feed.deliver(payment_topic=make_arrow_table(TOPIC_RECORDS, messages))
    job.catch_up()
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert collect_tuples(job.result(), "msg_offset") == [(0,), (1,), (2,)]


def test_topic_batch_is_scanned_at_most_three_times_regardless_of_offset_lookup(
    spark, feed, always_probe
):
    # Every tenth payload is deliberately malformed.
    payloads = [
        MESSAGE_HEADER + (b"{}" if offset % 10 else b"{") for offset in range(6000)
    ]
    messages = [
        (0, offset, b"user", payload, at(offset))
        for offset, payload in enumerate(payloads)
    ]
    job = jobs.PaymentTopicJob(spark, feed.locations)
    for batch in (messages[:3000], messages[2900:]):
        feed.deliver(payment_topic=make_arrow_table(TOPIC_RECORDS, batch))
        with costs_of(spark) as metrics:
            job.catch_up()
        assert len(batch) <= metrics.rows_scanned < 3.1 * len(batch)
    assert collect_tuples(job.result().groupBy("status").count()) == [
        ("loaded", 5400),
        ("quarantined", 600),
    ]
    assert job.quarantine.read().columns == TOPIC_RECORDS.names


def test_topic_job_handles_empty_all_malformed_and_all_duplicate_batches(spark, feed):
    # The malformed payloads are synthetic.
    malformed = [(0, 0, None, None, None), (None, 0, None, b"", None)]
    valid = [(0, 1, None, MESSAGE_HEADER + b"{}", None)]
    job = jobs.PaymentTopicJob(spark, feed.locations)
    for batch, loaded_count, quarantined_count in [
        ([], 0, 0),
        (malformed, 0, 2),
        (2 * valid, 1, 2),
        (malformed + valid, 1, 2),
    ]:
        feed.deliver(payment_topic=make_arrow_table(TOPIC_RECORDS, batch))
        job.catch_up()
        assert (job.payments.read().count(), job.quarantine.read().count()) == (
            loaded_count,
            quarantined_count,
        )


def test_lookup_job_answers_each_request_exactly_once_from_upstream_ledger(
    spark, awkward, feed
):
    ledger_path = (
        jobs.UpsellLeadJob(spark, JobLocations.fresh(spark, awkward.path))
        .catch_up()
        .ledger.path
    )
    make_job = partial(jobs.LedgerLookupJob, spark, ledger=ledger_path)
    job = feed.replay(
        make_job, profile_changes=split_in_order(awkward.table("profile_changes"))
    )
    assert_same_rows(job.result(), awkward.sql(sql.LEDGER_LOOKUPS))
    assert collect_tuples(job.costs.read(), "batch_id") == [(0,), (1,), (2,)]


def test_point_lookups_scan_small_fraction_of_large_ledger(spark, feed, tmp_path):
    account_exprs = (
        "string(id) AS payer_account_no",
        "string(-id) AS payee_account_no",
    )
    payments_df = spark.range(1, 150_001).selectExpr(
        *account_exprs, "2.5D AS amount", "now() AS rowtime"
    )
    jobs.get_ledger_table(spark, str(tmp_path / "ledger")).put(
        newest_windows(compute_window_totals(payments_df))
    )
    request = {
        "msg_offset": 1,
        "after_row": {"associated_accounts": ["7", "-99999", "7", None, "7 "]},
    }
    feed.deliver(
        profile_changes=make_arrow_table(PROFILE_CHANGES, [request, {"msg_offset": 2}])
    )
    job = jobs.LedgerLookupJob(
        spark, feed.locations, str(tmp_path / "ledger")
    ).catch_up()
    actual = collect_tuples(
        job.result(), "account_no", "found", "net_amount_change_5min"
    )
    assert actual == [("-99999", True, 2.5), ("7", True, -2.5), ("7 ", False, None)]
    assert 2 <= job.costs.read().first()["rows_read"] < 3000
