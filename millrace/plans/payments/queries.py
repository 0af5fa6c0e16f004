"""Payment queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.payments import fraud, jobs, leads, ledger
from millrace.sources.tables import read_table
from millrace.streaming.job import JobLocations
from millrace.workspace import unique_name


def ledger_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment as a credit to its payee and a debit to its payer."""
    return ledger.build_ledger_legs(read_table(spark, data_dir, "payments"))


def account_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credit and debit totals per account in five-minute tumbling windows."""
    return ledger.account_ledger(read_table(spark, data_dir, "payments"))


def account_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals and the running balance for each account."""
    return ledger.compute_daily_balances(read_table(spark, data_dir, "payments"))


def upsell_lead_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sales lead for every qualifying window in the full ledger history."""
    return leads.find_upsell_leads(account_ledger(spark, data_dir))


def impossible_travel_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments made from a different country within ten minutes of the user's previous payment."""
    return fraud.detect_impossible_travel(read_table(spark, data_dir, "payments"))


def device_switch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag payments made from a different device within one minute of the user's previous payment."""
    return fraud.detect_device_switches(read_table(spark, data_dir, "payments"))


def amount_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each amount against a 95% forecast interval computed from the user's earlier amounts."""
    return fraud.score_amount_anomalies(read_table(spark, data_dir, "payments"))


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for all three fraud rules, evaluated over the full history in a single pass."""
    return fraud.detect_fraud(read_table(spark, data_dir, "payments"))


def shared_device_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of users connected by shared payment devices."""
    return fraud.find_device_rings(read_table(spark, data_dir, "payments"))


def payment_ledger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the lake table with each account's latest ledger row."""
    locations = JobLocations.fresh(spark, data_dir)
    return (
        jobs.PaymentLedgerJob(spark, locations, unique_name("account_ledger"))
        .catch_up()
        .result()
    )


def upsell_lead_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the current sales leads."""
    return (
        jobs.UpsellLeadJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def fraud_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all payments and return the stored alerts."""
    return (
        jobs.FraudAlertJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )
