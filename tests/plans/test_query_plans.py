"""Test physical plan properties that affect performance on a large cluster."""

import pytest

from millrace.plans.inventory import queries as inventory
from millrace.plans.manufacturing import queries as manufacturing
from millrace.plans.payments import queries as payments
from millrace.plans.transit import queries as transit


@pytest.fixture
def plan_of(spark, sample, capsys):
    def explain_query(query):
        query(spark, sample.path).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def test_ledger_uses_one_column_pruned_scan_and_one_shuffle(plan_of):
    plan = plan_of(payments.account_ledger)
    assert plan.count(") Scan parquet") == plan.count(") Exchange") == 1
    assert (
        "struct<payer_account_no:string,payee_account_no:string,amount:double,rowtime:timestamp>"
        in plan
    )


def test_fraud_alerts_deduplicate_and_sort_in_one_shuffle(plan_of):
    assert plan_of(payments.fraud_alerts).count(") Exchange") == 1


def test_filters_are_pushed_down_to_scan(plan_of):
    assert "EqualTo(source_table,products)" in plan_of(inventory.low_stock_alerts)
    assert "In(line_number, [BELT-1,BELT-2])" in plan_of(manufacturing.telemetry_trend)


def test_message_is_parsed_once_for_all_validation_rules(plan_of):
    assert plan_of(transit.train_departures).count('{"documents":[') == 1
