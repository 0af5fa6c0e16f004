"""Skew-resistant running aggregates and lag/lead lookups within a key.

A window partitioned by key sorts all of a key's rows in a single task. `Ordering` instead range-partitions
hot keys into slices of roughly equal size, using boundaries from a small sample. Each slice is
pre-aggregated before the shuffle, the partial aggregates are accumulated per key, and every row combines
the running aggregate within its slice with the carry-over from preceding slices. Rows are shuffled
once, and the result is identical to a regular window regardless of the boundaries chosen.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    get,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
)

from millrace.operators.keyed import null_safe_join
from millrace.session import get_shuffle_partitions

MIN_SLICE_ROWS_SETTING = "spark.millrace.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
SLICES_PER_TASK = 4
# Caps the size of the sample and both broadcast tables, regardless of input size.
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Sum:
    """Sum of a value over the preceding or following rows, or 0 if there are none."""

    value: Column

    def of_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        return F.sum(value)

    def over(self, value: Column, window: WindowSpec) -> Column:
        return coalesce(F.sum(value).over(window), lit(0))

    def combine(self, acc: Column, value: Column) -> Column:
        return coalesce(acc, lit(0)) + coalesce(value, lit(0))


@dataclass(frozen=True)
class NearestNonNull:
    """Nearest non-null value in the preceding or following rows, or null if there is none."""

    value: Column

    def of_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        return (min_by if backwards else max_by)(
            value, when(value.isNotNull(), sort_key)
        )

    def over(self, value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(window)

    def combine(self, acc: Column, value: Column) -> Column:
        return coalesce(value, acc)


@dataclass(frozen=True)
class RunningMax:
    """Maximum value over the preceding or following rows, or null if there are none."""

    value: Column

    def of_slice(self, value: Column, sort_key: Column, backwards: bool) -> Column:
        return F.max(value)

    def over(self, value: Column, window: WindowSpec) -> Column:
        return F.max(value).over(window)

    def combine(self, acc: Column, value: Column) -> Column:
        return greatest(acc, value)


Measures = Mapping[str, Sum | NearestNonNull | RunningMax]


def include_current_row(measures: Measures) -> Column:
    """Combine the `earlier` struct with the current row's values to get the state after that row."""
    earlier = col("earlier")
    return struct(
        *(m.combine(earlier[name], m.value).alias(name) for name, m in measures.items())
    )


class Ordering:
    """The sort order within each key, and the range boundaries used to split hot keys.

    Boundaries are sampled from `sample_df` on construction. They only affect load balancing, so any
    cheap DataFrame with a distribution similar to the real input works, such as the scan before an
    expensive parse or deduplication.
    """

    def __init__(
        self, sample_df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> None:
        self.keys, self.order = list(keys), list(order)
        self._cuts, self._most_cuts = self._sample_cuts(sample_df)

    def distinct(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows using the shuffle the next pass already needs, since duplicates share a slice."""
        if self._cuts is None:
            return df.repartition(*self.keys).distinct()
        return self._with_slices(df).repartition(*self.keys, "_slice").distinct()

    def with_earlier(
        self,
        df: DataFrame,
        measures: Measures,
        initial_state_df: DataFrame | None = None,
    ) -> DataFrame:
        """Add an `earlier` struct with each measure computed over the preceding rows of the same key.

        Pass `initial_state_df` to resume from stored state. It holds the keys and a `state` struct aggregating
        rows that precede all of `df`. In that case, the first order column of `df` must never be null.
        """
        df = df.withColumn("_own", _current_row_values(measures))
        if initial_state_df is None:
            return self._accumulate(df, measures, "earlier", backwards=False)
        seed_df = initial_state_df.select(
            *self.keys, col("state").alias("_own"), lit(True).alias("_seed")
        )
        combined_df = df.unionByName(seed_df, allowMissingColumns=True)
        accumulated_df = self._accumulate(
            combined_df, measures, "earlier", backwards=False
        )
        return accumulated_df.filter(col("_seed").isNull()).drop("_seed")

    def with_later(self, df: DataFrame, measures: Measures) -> DataFrame:
        """Add a `later` struct with each measure computed over the following rows of the same key."""
        df = df.withColumn("_own", _current_row_values(measures))
        return self._accumulate(df, measures, "later", backwards=True)

    def _accumulate(
        self, df: DataFrame, measures: Measures, output_column: str, backwards: bool
    ) -> DataFrame:
        """Compute the running measures, retaining any slice columns so that a second pass needs no shuffle."""
        row_values = col("_own")
        if self._cuts is None:
            window = _build_exclusive_window(self.keys, self.order, backwards)
            state_fields = [
                m.over(row_values[name], window).alias(name)
                for name, m in measures.items()
            ]
            return df.withColumn(output_column, struct(*state_fields)).drop("_own")

        partition_keys = [*self.keys, "_slice"]
        sliced_df = df if "_slice" in df.columns else self._with_slices(df)
        sort_key = struct(*self.order)
        cross_slice_window = _build_exclusive_window(self.keys, ["_slice"], backwards)
        carryover = struct(
            *(
                m.over(col(name), cross_slice_window).alias(name)
                for name, m in measures.items()
            )
        )
        carryover_df = (
            sliced_df.filter("_is_cut")
            .groupBy(*partition_keys)
            .agg(
                *(
                    m.of_slice(row_values[name], sort_key, backwards).alias(name)
                    for name, m in measures.items()
                )
            )
            .select(*partition_keys, carryover.alias("_carried"))
        )
        window = _build_exclusive_window(partition_keys, self.order, backwards)
        state_fields = [
            m.combine(col("_carried")[name], m.over(row_values[name], window)).alias(
                name
            )
            for name, m in measures.items()
        ]
        # Without the repartition, Spark would accept input that is partitioned by the key alone.
        joined_df = null_safe_join(
            sliced_df.repartition(*partition_keys),
            broadcast(carryover_df),
            partition_keys,
            "left",
        )
        return joined_df.withColumn(output_column, struct(*state_fields)).drop(
            "_own", "_carried"
        )

    def _with_slices(self, df: DataFrame) -> DataFrame:
        """Assign each row a slice index by binary search over its key's boundaries, or null if the key is not split."""
        is_split = col("_cuts").isNotNull()
        df = null_safe_join(df, broadcast(self._cuts), self.keys, "left").withColumns(
            {
                "_is_cut": is_split,
                "_place": when(is_split, struct(*self.order)),
                "_slice": when(is_split, 0),
            }
        )
        for bit in reversed(range(self._most_cuts.bit_length())):
            candidate_slice = col("_slice") + 2**bit
            meets_lower_bound = get("_cuts", candidate_slice - 1) <= col("_place")
            df = df.withColumn(
                "_slice",
                when(meets_lower_bound, candidate_slice).otherwise(col("_slice")),
            )
        # The single-element explode stops the optimizer from inlining the steps, which would triple the expression size per step.
        return df.withColumn("_slice", explode(array("_slice"))).drop("_cuts", "_place")

    def _sample_cuts(self, df: DataFrame) -> tuple[DataFrame | None, int]:
        spark = df.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        row_count = df.count()
        num_slices = min(
            MAX_SLICES,
            SLICES_PER_TASK * get_shuffle_partitions(spark),
            row_count // min_slice_rows,
        )
        if num_slices < 2:
            return None, 0
        samples_per_slice = min(SAMPLES_PER_SLICE, row_count // num_slices)
        boundaries_df = (
            df.select(*self.keys, struct(*self.order).alias("_place"))
            .sample(fraction=num_slices * samples_per_slice / row_count, seed=0)
            .limit(2 * num_slices * samples_per_slice)
            .withColumn(
                "_rank",
                row_number().over(Window.partitionBy(*self.keys).orderBy("_place")),
            )
            .filter(col("_rank") % samples_per_slice == 0)
            .groupBy(*self.keys)
            .agg(sort_array(collect_set("_place")).alias("_cuts"))
        )
        arrow_table = boundaries_df.toArrow()
        if arrow_table.num_rows == 0:
            return None, 0
        return spark.createDataFrame(arrow_table, boundaries_df.schema), max(
            len(boundaries) for boundaries in arrow_table["_cuts"]
        )


def _current_row_values(measures: Measures) -> Column:
    return struct(*(measure.value.alias(name) for name, measure in measures.items()))


def _build_exclusive_window(
    keys: Sequence[str], order: Sequence[str], backwards: bool
) -> WindowSpec:
    direction = desc if backwards else asc
    window = Window.partitionBy(*keys).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)
