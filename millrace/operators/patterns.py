"""Pattern matching over pairs of consecutive rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from millrace.operators.ordering import NearestNonNull, Ordering, Sum


def previous(name: str) -> Column:
    """Reference a column of the previous row, for use in a match condition or on the matched rows."""
    return col(f"earlier.previous.{name}")


def previous_row_measure(*columns: str) -> dict[str, NearestNonNull]:
    """Build the measure that makes the given columns available to `previous`."""
    return {"previous": NearestNonNull(struct(*columns))}


def match_consecutive_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    condition: Column,
    overlap: bool,
) -> DataFrame:
    """Return the rows that satisfy `condition` when paired with the previous row of the same key.

    With `overlap`, a row can end one match and start the next. Otherwise a match consumes both
    rows, so only the first, third, fifth, etc. match in each run of consecutive matches is kept.
    """
    ordering = Ordering(df, keys, order_by)
    lag_measure = previous_row_measure(
        *(name for name in df.columns if name not in keys)
    )
    if overlap:
        return ordering.with_earlier(df, lag_measure).filter(condition)

    pairs_df = ordering.with_earlier(
        df, {**lag_measure, "place": Sum(lit(1))}
    ).withColumns(
        {"_matches": coalesce(condition, lit(False)), "_pair": col("earlier")}
    )
    row_index = col("_pair.place")
    runs_df = ordering.with_earlier(
        pairs_df, {"run_start": NearestNonNull(when(~col("_matches"), row_index))}
    )
    is_odd_offset = (row_index - col("earlier.run_start")) % 2 == 1
    return runs_df.filter(col("_matches") & is_odd_offset).select(
        *df.columns, col("_pair").alias("earlier")
    )
