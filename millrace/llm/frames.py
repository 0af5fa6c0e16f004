"""Lookup joins that avoid shuffling documents when a broadcast is safe, and bounded-size sampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json

from millrace.workspace import unique_name

BROADCAST_ROWS_SETTING = "spark.millrace.llm.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 250_000
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame fits the row and byte limits. Larger ones use a shuffle join."""
    if df.count() > int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    ):
        return df
    estimated_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return broadcast(df) if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES else df


def join_lookup_table(
    df: DataFrame, lookup_df: DataFrame, keys: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join a materialized lookup table, matching each column in `keys` to its expression with null-safe equality.

    The lookup row is added as a single struct column with a unique name, so it cannot collide with the
    caller's columns. Returns the joined DataFrame and that column name.
    """
    struct_col = unique_name("side")
    struct_df = broadcast_if_small(lookup_df.select(struct("*").alias(struct_col)))
    return (
        df.join(
            struct_df,
            [expr.eqNullSafe(col(struct_col)[key]) for key, expr in keys.items()],
            "left",
        ),
        struct_col,
    )


def hash_sample(
    df: DataFrame, hash_col: Column, sample_size: int, total_rows: int
) -> DataFrame:
    """Sample up to `sample_size` of approximately `total_rows` rows by taking the smallest 64-bit hashes.

    A hash threshold prefilters to a few times the sample size, so the final step does not grow with partition count.
    """
    fraction = (4 * sample_size + 20) / max(total_rows, 1)
    return (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(sample_size)
    )
