"""Fraud detection over each user's payment history.

Payments are deduplicated and ordered by event time, then by transaction id. All three rules read
the same `earlier` struct, so they can be evaluated in a single ordered pass.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    format_string,
    lit,
    struct,
    when,
)

from millrace.functions.forecasts import AnomalyDetector, level_forecast
from millrace.functions.numbers import plain_decimal, to_cents
from millrace.functions.times import to_micros, micros_between
from millrace.operators.graphs import connected_components
from millrace.operators.keyed import null_safe_join
from millrace.operators.ordering import Measures, Ordering, Sum
from millrace.operators.patterns import previous, previous_row_measure
from millrace.workspace import materialize

USER = ["user_id"]
PAYMENT_ORDER = ["rowtime", "transaction_id"]

# Format string for the `reason` column, by alert type.
REASON_TEMPLATES = {
    "IMPOSSIBLE_TRAVEL": "User traveled from %s to %s in %s minutes.",
    "FREQUENT_DEVICE_SWITCH": "Payment initiated from device_id %s and device_id %s in %s seconds interval.",
    "AMOUNT_ANOMALY": "Transaction amount of %s flagged as an anomaly with %s%% confidence.",
}


@dataclass(frozen=True)
class FraudRules:
    """Thresholds for the three fraud rules. The time limits are inclusive."""

    travel_within: timedelta = timedelta(minutes=10)
    device_switch_within: timedelta = timedelta(minutes=1)
    detector: AnomalyDetector = AnomalyDetector(
        confidence=0.95, min_history=10, resolution=0.01
    )
    alert_above: float = 1000


def select_rule_inputs(payments: DataFrame) -> DataFrame:
    """Select the columns required by the fraud rules."""
    return payments.select(
        *USER, *PAYMENT_ORDER, "address.country", "device_id", "amount"
    )


def user_state_measures() -> Measures:
    """Return the measures over a user's earlier payments that the rules need as state."""
    return {
        **previous_row_measure("rowtime", "country", "device_id"),
        **_amount_moments(),
    }


def with_user_state(
    rule_inputs: DataFrame, initial_state: DataFrame | None = None
) -> DataFrame:
    """Add the `earlier` struct to deduplicated rule inputs, optionally resuming from stored state."""
    return Ordering(rule_inputs, USER, PAYMENT_ORDER).with_earlier(
        rule_inputs, user_state_measures(), initial_state
    )


def evaluate_rules(history: DataFrame, rules: FraudRules = FraudRules()) -> DataFrame:
    """Return one alert per payment and triggered rule, given the output of `with_user_state`."""
    return _explode_alerts(
        _with_anomaly_scores(history, rules),
        _travel_alert(rules),
        _device_switch_alert(rules),
        _amount_anomaly_alert(rules),
    )


def detect_fraud(payments: DataFrame, rules: FraudRules = FraudRules()) -> DataFrame:
    """Return alerts for all three rules. A single payment can trigger all of them."""
    return evaluate_rules(
        _history(payments, user_state_measures(), "country", "device_id", "amount"),
        rules,
    )


def detect_impossible_travel(
    payments: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Flag rapid country changes between a user's consecutive payments. A null country never counts as a change."""
    return _explode_alerts(
        _history(payments, previous_row_measure("rowtime", "country"), "country"),
        _travel_alert(rules),
    )


def detect_device_switches(
    payments: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Flag rapid device changes between a user's consecutive payments."""
    history = _history(
        payments, previous_row_measure("rowtime", "device_id"), "device_id"
    )
    return _explode_alerts(history, _device_switch_alert(rules))


def score_amount_anomalies(
    payments: DataFrame, rules: FraudRules = FraudRules()
) -> DataFrame:
    """Score each payment against a forecast interval computed from the user's earlier amounts."""
    return _with_anomaly_scores(
        _history(payments, _amount_moments(), "amount"), rules
    ).select(
        "transaction_id",
        "user_id",
        "amount",
        "earlier_count",
        "lower_bound",
        "upper_bound",
        "is_anomaly",
        "is_alert",
    )


def find_device_rings(payments: DataFrame) -> DataFrame:
    """Group users into rings (connected components over shared devices), identified by their smallest user id."""
    user_devices = materialize(payments.select("user_id", "device_id").distinct())
    # Linking each device's users to one anchor user yields the same components as linking every pair.
    anchors = user_devices.groupBy("device_id").agg(F.min("user_id").alias("anchor"))
    edges = null_safe_join(user_devices, anchors, ["device_id"]).select(
        "user_id", "anchor"
    )
    components = connected_components(edges.toDF("a", "b"))
    device_counts = user_devices.select("user_id", lit(0).alias("devices")).union(
        anchors.select("anchor", lit(1))
    )
    members = (
        device_counts.groupBy("user_id")
        .agg(F.sum("devices").alias("devices"))
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .withColumn("ring_id", coalesce("component", "user_id"))
    )
    sizes = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_users"), F.sum("devices").alias("ring_devices")
    )
    return null_safe_join(members, sizes, ["ring_id"]).select(
        "user_id", "ring_id", "ring_users", "ring_devices"
    )


def _history(payments: DataFrame, measures: Measures, *columns: str) -> DataFrame:
    ordering = Ordering(payments, USER, PAYMENT_ORDER)
    rule_inputs = select_rule_inputs(payments).select(*USER, *PAYMENT_ORDER, *columns)
    return ordering.with_earlier(ordering.distinct(rule_inputs), measures)


def _amount_moments() -> Measures:
    """Return an exact running count, sum and sum of squares, so scores don't depend on partitioning or batching."""
    cents = to_cents(col("amount")).cast("decimal(38,0)")
    return {
        "count": Sum(lit(1).cast("long")),
        "cents": Sum(cents),
        "squared_cents": Sum(cents * cents),
    }


def _with_anomaly_scores(history: DataFrame, rules: FraudRules) -> DataFrame:
    amount = col("amount")
    count = col("earlier.count")
    sum_cents = col("earlier.cents").cast("double")
    sum_squares = col("earlier.squared_cents").cast("double")
    scored = rules.detector.score(
        history,
        amount,
        count,
        level_forecast(count, sum_cents / 100, sum_squares / 100**2),
    )
    is_alert = col("is_anomaly") & (amount > rules.alert_above)
    return scored.withColumn("is_alert", coalesce(is_alert, lit(False)))


def _travel_alert(rules: FraudRules) -> Column:
    return _rapid_change_alert(
        "IMPOSSIBLE_TRAVEL", "country", rules.travel_within, timedelta(minutes=1)
    )


def _device_switch_alert(rules: FraudRules) -> Column:
    return _rapid_change_alert(
        "FREQUENT_DEVICE_SWITCH",
        "device_id",
        rules.device_switch_within,
        timedelta(seconds=1),
    )


def _rapid_change_alert(
    alert_type: str, column: str, max_gap: timedelta, unit: timedelta
) -> Column:
    prev = previous(column)
    curr = col(column)
    gap = micros_between(previous("rowtime"), "rowtime")
    return _alert(
        alert_type,
        (curr != prev) & (gap <= to_micros(max_gap)),
        prev,
        curr,
        floor(gap / to_micros(unit)),
    )


def _amount_anomaly_alert(rules: FraudRules) -> Column:
    confidence = lit(f"{100 * rules.detector.confidence:g}")
    return _alert(
        "AMOUNT_ANOMALY", col("is_alert"), plain_decimal(col("amount")), confidence
    )


def _alert(alert_type: str, condition: Column, *reason_args: Column) -> Column:
    reason = format_string(REASON_TEMPLATES[alert_type], *reason_args)
    return when(
        condition, struct(lit(alert_type).alias("alert_type"), reason.alias("reason"))
    )


def _explode_alerts(history: DataFrame, *alerts: Column) -> DataFrame:
    return (
        history.select(
            "transaction_id",
            "user_id",
            "rowtime",
            explode(array(*alerts)).alias("alert"),
        )
        .filter(col("alert").isNotNull())
        .select(
            "transaction_id",
            "user_id",
            "alert.*",
            col("rowtime").alias("alert_timestamp"),
        )
    )
