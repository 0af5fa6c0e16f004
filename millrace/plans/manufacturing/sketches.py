"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from millrace.functions.times import utc_date

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
QUANTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def build_unit_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of unit IDs per line and UTC day."""
    # HLL sketches ignore empty strings, so hash the IDs first.
    sketch = hll_sketch_agg(xxhash64("item_id"), HLL_LG_CONFIG_K).alias("units")
    valid_events = events.dropna(subset=["item_id", "line_number"])
    return valid_events.groupBy(
        "line_number", utc_date("rowtime").alias("event_date")
    ).agg(sketch)


def estimate_unit_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct units per line and day, per line, and overall."""
    grain = when(grouping("line_number") == 1, "all").when(
        grouping("event_date") == 1, "line"
    )
    merged = sketches.rollup("line_number", "event_date").agg(
        grain.otherwise("line_day").alias("grain"),
        hll_sketch_estimate(hll_union_agg("units")).alias("approx_units"),
    )
    return merged.select("grain", "line_number", "event_date", "approx_units")


def estimate_reading_quantiles(events: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th and 99th percentiles of temperature and pressure per line and stage."""
    group_keys = ["line_number", "routing_stage"]
    readings = events.unpivot(
        group_keys, ["temperature", "pressure"], "reading", "value"
    )
    estimates = percentile_approx("value", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        readings.filter(col("value").isNotNull())
        .groupBy(*group_keys, "reading")
        .agg(
            count("*").alias("value_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES))
        )
    )
