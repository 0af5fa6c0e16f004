import pytest

from millrace.plans.payments import fraud, leads, ledger, queries, sql
from millrace.sources.schemas import PAYMENTS
from millrace.sources.tables import read_table
from tests.support.anomalies import assert_detection_quality, with_value_history
from tests.support.examples import payments
from tests.support.tables import (
    assert_same_rows,
    at,
    by_function_name,
    make_dataframe,
    records,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ledger_legs, sql.LEDGER_LEGS),
        (queries.account_ledger, sql.ACCOUNT_LEDGER),
        (queries.account_daily_balance, sql.DAILY_BALANCES),
        (queries.upsell_lead_history, sql.LEAD_HISTORY),
        (queries.impossible_travel_alerts, sql.TRAVEL_ALERTS),
        (queries.device_switch_alerts, sql.DEVICE_ALERTS),
        (queries.shared_device_rings, sql.DEVICE_RINGS),
    ],
    ids=by_function_name,
)
def test_query_matches_reference_sql(spark, inputs, query, statement):
    assert_same_rows(query(spark, inputs.path), inputs.sql(statement))


def test_window_end_is_exclusive_and_zero_amount_is_not_a_debit(spark):
    rows = payments(
        {"rowtime": at(299.999), "amount": 100.0}, {"rowtime": at(300), "amount": 0.0}
    )
    payer_ledger_df = ledger.account_ledger(
        make_dataframe(spark, PAYMENTS, rows)
    ).filter("account_no = 'payer'")
    assert collect_tuples(payer_ledger_df) == [
        ("payer", at(0), at(300), 0.0, 100.0, -100.0, 0, 1, 1),
        ("payer", at(300), at(600), 0.0, 0.0, 0.0, 0, 0, 1),
    ]


@pytest.mark.parametrize(
    ("amounts", "payee", "payer"),
    [
        (
            [1.0] * 10,
            ("HIGH_VELOCITY_MERCHANT", "MEDIUM", 10),
            ("HIGH_DEBIT_FREQUENCY", "MEDIUM", 0),
        ),
        (
            [4999.7, 0.1, 0.2],
            ("HIGH_CREDIT_VOLUME", "MEDIUM", 5000),
            ("HIGH_DEBIT_VOLUME", "MEDIUM", 5000),
        ),
        (
            [1000.0] * 10,
            ("HIGH_CREDIT_VOLUME", "HIGH", 10000),
            ("HIGH_DEBIT_VOLUME", "HIGH", 10000),
        ),
    ],
)
def test_first_matching_rule_determines_lead_type(spark, amounts, payee, payer):
    payments_df = make_dataframe(
        spark, PAYMENTS, payments(*({"amount": amount} for amount in amounts))
    )
    leads_df = leads.find_upsell_leads(ledger.account_ledger(payments_df))
    columns = ("account_no", "lead_type", "priority", "trigger_metric_value")
    assert collect_tuples(leads_df, *columns) == [("payee", *payee), ("payer", *payer)]


def test_travel_alerts_overlap_include_time_limit_and_reset_on_null_country(spark):
    locations = [
        (0, "A"),
        (600, "B"),
        (1199, "A"),
        (1799.001, "B"),
        (1800, None),
        (1801, "A"),
    ]
    rows = payments(
        *(
            {"rowtime": at(seconds), "address": {"country": country}}
            for seconds, country in locations
        )
    )
    assert collect_tuples(
        fraud.detect_impossible_travel(make_dataframe(spark, PAYMENTS, rows * 2)),
        "reason",
    ) == [
        ("User traveled from A to B in 10 minutes.",),
        ("User traveled from B to A in 9 minutes.",),
    ]


def test_one_payment_can_trigger_all_rules_and_constant_amounts_trigger_none(spark):
    anomalous_payment = {
        "rowtime": at(60),
        "amount": 2500.0,
        "device_id": "other",
        "address": {"country": "B"},
    }
    payments_df = make_dataframe(
        spark, PAYMENTS, payments(*[{"amount": 1200.1}] * 15, anomalous_payment)
    )
    assert collect_tuples(fraud.detect_fraud(payments_df), "alert_type", "reason") == [
        (
            "AMOUNT_ANOMALY",
            "Transaction amount of 2500.0 flagged as an anomaly with 95% confidence.",
        ),
        (
            "FREQUENT_DEVICE_SWITCH",
            "Payment initiated from device_id own and device_id other in 60 seconds interval.",
        ),
        ("IMPOSSIBLE_TRAVEL", "User traveled from A to B in 1 minutes."),
    ]


def test_amount_bounds_center_on_historical_mean_and_detect_outliers(spark, inputs):
    event_times = dict(
        collect_tuples(inputs.table("payments"), "transaction_id", "rowtime")
    )
    scored_rows = records(queries.amount_anomaly_scores(spark, inputs.path))
    timestamped_rows = [
        {**row, "rowtime": event_times[row["transaction_id"]]} for row in scored_rows
    ]
    rows_with_history = list(
        with_value_history(timestamped_rows, fraud.USER, fraud.PAYMENT_ORDER, "amount")
    )
    assert len(rows_with_history) == len(event_times)
    assert_detection_quality(
        rows_with_history, "amount", min_history=10, most_flagged=0.15, least_caught=0.9
    )
    for row, history in rows_with_history:
        assert len(history) < 10 or (
            row["lower_bound"] + row["upper_bound"]
        ) / 2 == pytest.approx(history.mean())


def test_later_payments_do_not_change_earlier_scores(spark, awkward, small_slices):
    payments_df = read_table(spark, awkward.path, "payments")
    early_scores = set(
        collect_tuples(
            fraud.score_amount_anomalies(
                payments_df.filter(payments_df.rowtime < at(100_000))
            )
        )
    )
    assert early_scores and early_scores < set(
        collect_tuples(fraud.score_amount_anomalies(payments_df))
    )
