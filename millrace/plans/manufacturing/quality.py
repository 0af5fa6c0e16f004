"""Defect classification, yield and unit traceability. Duplicate events are counted once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from millrace.functions.numbers import percent

# The routing stages in process order.
STAGES = (
    "Material Receipt",
    "Pre-Processing",
    "Fabrication",
    "Assembly",
    "Quality Inspection",
    "Packing",
)
# Specification limits for sensor readings.
MAX_TEMPERATURE = 110
MIN_PRESSURE = 80
MAX_PRESSURE = 160


def classify_defects(events: DataFrame) -> DataFrame:
    """Flag events outside the fixed limits. Temperature takes precedence, and null readings are not violations."""
    is_overheated = col("temperature") > MAX_TEMPERATURE
    is_pressure_out_of_range = ~col("pressure").between(MIN_PRESSURE, MAX_PRESSURE)
    reason = when(is_overheated, "Thermal Issue").when(
        is_pressure_out_of_range, "Pressure Variance"
    )
    readings = events.select("event_id", "temperature", "pressure").distinct()
    return readings.withColumns(
        {"rule_defective": reason.isNotNull(), "rule_reason": reason}
    )


def compute_first_pass_yield(events: DataFrame) -> DataFrame:
    """Compute first-pass yield and reworked unit counts per work order and stage."""
    group_keys = ["workorder_id", "routing_stage"]
    units = (
        events.dropna(subset=[*group_keys, "item_id"])
        .groupBy(*group_keys, "item_id")
        .agg(
            min_by("is_defective", struct("rowtime", "event_id")).alias("failed_first"),
            (F.min("event_id") != F.max("event_id")).alias("reworked"),
        )
    )
    totals = units.groupBy(*group_keys).agg(
        count("*").alias("unit_count"),
        count_if(~col("failed_first")).alias("first_pass_units"),
        count_if("reworked").alias("reworked_units"),
    )
    return totals.withColumn(
        "first_pass_percent", percent(col("first_pass_units"), col("unit_count"))
    )


def build_unit_trace(events: DataFrame) -> DataFrame:
    """Return each unit's stage sequence, defect summary, and first and last event timestamps."""
    stage = col("routing_stage")
    is_defective = col("is_defective")
    sort_key = struct("rowtime", "event_id")
    steps = (
        events.select("item_id", "rowtime", "event_id", stage, is_defective)
        .dropna(subset=["item_id"])
        .distinct()
    )
    ordered_stages = sort_array(
        collect_list(when(stage.isNotNull(), struct("rowtime", "event_id", stage)))
    )
    return steps.groupBy("item_id").agg(
        ordered_stages["routing_stage"].alias("stage_path"),
        count("*").alias("event_count"),
        count_if(is_defective).alias("defect_count"),
        min_by(stage, when(is_defective, sort_key)).alias("first_defect_stage"),
        F.min("rowtime").alias("first_seen"),
        F.max("rowtime").alias("last_seen"),
        max_by(is_defective, sort_key).alias("last_defective"),
    )


def compare_plan_to_actual(events: DataFrame, work_orders: DataFrame) -> DataFrame:
    """Compare each work order's planned quantity with the number of units that passed the final stage."""
    is_finished = (col("routing_stage") == STAGES[-1]) & ~col("is_defective")
    progress = (
        events.dropna(subset=["workorder_id", "item_id"])
        .groupBy("workorder_id", "item_id")
        .agg(bool_or(is_finished).alias("finished"))
        .groupBy("workorder_id")
        .agg(
            count("*").alias("units_started"),
            count_if("finished").alias("actual_produced"),
        )
    )
    planned = col("planned_quantity")
    produced = col("actual_produced")
    return (
        work_orders.select("workorder_id", "product_category", planned)
        .join(progress, "workorder_id", "left")
        .fillna(0, ["units_started", "actual_produced"])
        .withColumns(
            {
                "remaining": planned - produced,
                "completion_percent": percent(produced, planned),
            }
        )
    )
