"""Stock-level transformations over the inventory database's CDC log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from millrace.operators.ordering import NearestNonNull, Ordering
from millrace.sources.change_log import DELETE_OP, SourceTable

PRODUCTS = SourceTable(
    "products",
    {
        "product_id": "string",
        "product_name": "string",
        "quantity": "int",
        "warehouse": "string",
    },
)
CUSTOMERS = SourceTable(
    "customers",
    dict.fromkeys(
        ("customer_id", "first_name", "last_name", "id_type", "id_number"), "string"
    ),
)

LOW_STOCK_THRESHOLD = 50
LOW_STOCK_MESSAGE = "Low stock: Quantity below {}!"


def build_change_events(log: DataFrame) -> DataFrame:
    """Return one event per product or customer change, with before and after values."""
    products = _select_before_after(
        log, PRODUCTS, name="product_name", quantity="quantity"
    )
    customers = _select_before_after(
        log, CUSTOMERS, name="last_name", id_number="id_number"
    )
    return products.unionByName(customers, allowMissingColumns=True)


def build_low_stock_alerts(
    log: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Return an alert per change with a new quantity below `threshold`. Restocking does not retract alerts."""
    fields = ("product_id", "product_name", "quantity")
    message = lit(LOW_STOCK_MESSAGE.format(threshold)).alias("alert_message")
    return (
        PRODUCTS.only(*fields)
        .changes(log)
        .filter(col("quantity") < threshold)
        .select("log_pos", *fields, message)
    )


def find_low_stock_episodes(
    log: DataFrame, threshold: int = LOW_STOCK_THRESHOLD
) -> DataFrame:
    """Group each product's consecutive low-stock changes into episodes and report their outcomes."""
    changes = PRODUCTS.only("quantity").changes(log).distinct()
    is_low = coalesce(col("quantity") < threshold, lit(False))
    end_candidate = when(~is_low, struct("log_pos", "op", "quantity", "rowtime"))
    # The next change that is not low-stock identifies the episode, so use it as the grouping key.
    episodes = (
        Ordering(PRODUCTS.entries(log), ["row_key"], ["log_pos"])
        .with_later(changes, {"ending": NearestNonNull(end_candidate)})
        .filter(is_low)
        .groupBy("row_key", "later.ending")
        .agg(
            F.min("log_pos").alias("first_log_pos"),
            min_by("rowtime", "log_pos").alias("started_at"),
            count("*").alias("alert_count"),
            F.min("quantity").alias("lowest_quantity"),
        )
    )
    end_event = col("ending")
    outcome = (
        when(end_event.isNull(), "open")
        .when(end_event["op"] == DELETE_OP, "deleted")
        .when(end_event["quantity"] >= threshold, "restocked")
        .otherwise("unknown")
    )
    return episodes.select(
        col("row_key").alias("product_id"),
        "first_log_pos",
        "started_at",
        end_event["rowtime"].alias("ended_at"),
        "alert_count",
        "lowest_quantity",
        outcome.alias("outcome"),
    )


def _select_before_after(
    log: DataFrame, table: SourceTable, **field_by_alias: str
) -> DataFrame:
    table = table.only(*field_by_alias.values())
    decoded = table.decode(
        table.decode(table.entries(log), "before_json", "_before"),
        "after_json",
        "_after",
    )
    value_columns = (
        col(f"{field}_{suffix}").alias(f"{alias}_{suffix}")
        for alias, field in field_by_alias.items()
        for suffix in ("before", "after")
    )
    return decoded.select(
        "log_pos", "source_table", "row_key", "op", "rowtime", *value_columns
    )
