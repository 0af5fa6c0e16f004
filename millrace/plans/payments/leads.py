"""Sales leads from high-activity ledger windows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, when

# Recommended product for each lead type.
PRODUCT_BY_LEAD_TYPE = {
    "HIGH_DEBIT_VOLUME": "Corporate Credit Card / Working Capital Line",
    "HIGH_DEBIT_FREQUENCY": "Automated Debit Accounts / Batch Payables API",
    "HIGH_CREDIT_VOLUME": "High-Yield Investment Product / Managed Portfolio",
    "HIGH_VELOCITY_MERCHANT": "Premium Merchant Services / POS Upgrade",
}


@dataclass(frozen=True)
class LeadThresholds:
    """Inclusive thresholds at which a window qualifies as a lead or a high-priority lead."""

    volume: float = 5000
    transactions: int = 10
    high_priority_volume: float = 10000


def find_upsell_leads(
    ledger: DataFrame, thresholds: LeadThresholds = LeadThresholds()
) -> DataFrame:
    """Return a lead for each ledger row that matches a rule, classified by the first match.

    The trigger value is the debited amount for a debit-volume lead and the received amount otherwise.
    """
    debited = col("total_debited_amount_5min")
    received = col("total_received_amount_5min")
    rules = {
        "HIGH_DEBIT_VOLUME": debited >= thresholds.volume,
        "HIGH_DEBIT_FREQUENCY": col("total_debit_transactions_5min")
        >= thresholds.transactions,
        "HIGH_CREDIT_VOLUME": received >= thresholds.volume,
        "HIGH_VELOCITY_MERCHANT": col("total_combined_transactions_5min")
        >= thresholds.transactions,
    }
    is_high_priority = greatest(debited, received) >= thresholds.high_priority_volume
    trigger_value = when(rules["HIGH_DEBIT_VOLUME"], debited).otherwise(received)
    return ledger.select(
        "account_no",
        "window_end",
        coalesce(
            *(when(condition, lead_type) for lead_type, condition in rules.items())
        ).alias("lead_type"),
        coalesce(
            *(
                when(condition, PRODUCT_BY_LEAD_TYPE[lead_type])
                for lead_type, condition in rules.items()
            )
        ).alias("recommended_product"),
        when(is_high_priority, "HIGH").otherwise("MEDIUM").alias("priority"),
        trigger_value.cast("decimal(18,2)").alias("trigger_metric_value"),
    ).filter(col("lead_type").isNotNull())
