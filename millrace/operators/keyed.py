"""Row selection, aggregation and joins by key. All functions treat null as a regular key value."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, row_number, struct


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the greatest `order_by` value for each key. Nulls sort lowest.

    Map-side aggregation means each task shuffles only one row per key, regardless of skew.
    """
    return _select_row_by_key(df, keys, order_by, max_by)


def earliest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the smallest `order_by` value for each key. Nulls sort lowest."""
    return _select_row_by_key(df, keys, order_by, min_by)


def sum_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial totals by summing every non-key column per key."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums).select(*df.columns)


def top_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` rows per key with a `rank` column. Spark applies the limit per task before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= count)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other.

    Also use this to join rows back to an aggregate on the same key. A regular join would reuse the
    aggregate's partitioning, which prevents Spark from splitting skewed partitions. This join allows it.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _select_row_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    aggregated_df = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("_chosen")
    )
    return aggregated_df.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
