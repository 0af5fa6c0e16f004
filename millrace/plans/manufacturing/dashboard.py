"""The figures behind the shop-floor dashboard."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    asc_nulls_last,
    bround,
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    nullif,
    sort_array,
    struct,
    try_divide,
    when,
)

from millrace.operators.ordering import Ordering, Sum
from millrace.plans.manufacturing.production import (
    RUN_KEYS,
    production_history,
    recent_history,
)
from millrace.plans.manufacturing.quality import STAGES
from millrace.session import run_concurrently
from millrace.sinks.folder_table import publish
from millrace.workspace import Scratch, materialize

WARNING_TEMPERATURE = 110
CRITICAL_TEMPERATURE = 125
FILTER_COLUMNS = ("line_number", "routing_stage", "workorder_id")
METRIC_COLUMNS = ("figure", "label", "figure_value", "status")
REFRESH_INTERVAL = timedelta(seconds=15)

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Filters:
    """The values to show. An empty filter shows everything, nulls included."""

    lines: Sequence[str] = ()
    stages: Sequence[str] = ()
    work_orders: Sequence[str] = ()

    def as_dict(self) -> dict[str, list[str]]:
        return dict(
            zip(
                FILTER_COLUMNS, map(sorted, (self.lines, self.stages, self.work_orders))
            )
        )

    def condition(self) -> Column:
        shown = lit(True)
        for column, allowed in self.as_dict().items():
            if allowed:
                shown &= col(column).isin(*allowed)
        return shown


class Dashboard:
    """The panels over rows of the production history.

    Only the headline and the yield series read running counts, so the others also work on plain
    events that have an `event_ts`. The two series name each event by its `identity` columns.
    """

    def __init__(
        self,
        history: DataFrame,
        filters: Filters = Filters(),
        identity: Sequence[str] = ("event_id",),
    ) -> None:
        self._history, self._identity = history, identity
        self._shown = history.filter(filters.condition())

    @classmethod
    def of_events(
        cls,
        events: DataFrame,
        work_orders: DataFrame,
        filters: Filters = Filters(),
        newest: int | None = None,
    ) -> Dashboard:
        """Build the history once. `newest` shows only that many of its latest rows, chosen before any filter."""
        build = (
            production_history
            if newest is None
            else partial(recent_history, count=newest)
        )
        return cls(materialize(build(events, work_orders)), filters)

    def refresh(self, output: str) -> dict[str, DataFrame]:
        """Replace every panel's table below `output`, and return the tables read back."""
        spark, stored = self._history.sparkSession, {}

        def store(panel: Callable[..., DataFrame], *arguments: Materializer) -> None:
            stored[panel.__name__] = publish(
                panel(*arguments), f"{output}/{panel.__name__}"
            )

        def store_small_panels(keep: Materializer) -> None:
            units = self.units(keep)
            panels = (
                units.headline,
                units.line_temperatures,
                units.rejects_by_stage,
                units.defect_causes,
            )
            run_concurrently(spark, *(partial(store, panel) for panel in panels))

        with Scratch(spark) as scratch:
            run_concurrently(
                spark,
                partial(store_small_panels, scratch.keep),
                partial(store, self.filter_options, scratch.keep),
                partial(store, self.yield_trend),
                partial(store, self.telemetry_trend),
            )
        return stored

    def units(self, keep: Materializer = lambda rows: rows) -> UnitSummary:
        """The one aggregate that all small panels are taken from."""
        temperature = col("temperature")
        reason = col("defect_reason")
        rates = [
            name
            for name in ("yield_percent", "defect_rate")
            if name in self._history.columns
        ]
        defect_stage = when(reason.isNotNull(), col("routing_stage")).alias(
            "routing_stage"
        )
        summary = self._shown.groupBy(
            "item_id", "line_number", defect_stage, reason
        ).agg(
            F.max(temperature).alias("hottest"),
            F.sum(temperature).alias("degrees"),
            count(temperature).alias("readings"),
            F.min(when(temperature > CRITICAL_TEMPERATURE, col("event_ts"))).alias(
                "first_breach"
            ),
            F.max(struct("event_ts", "event_id", *rates)).alias("newest"),
        )
        return UnitSummary(keep(summary))

    def yield_trend(self, stable_above: int = 50) -> DataFrame:
        """The running yield of each order and line, once enough events are counted for it to be stable."""
        stable = self._shown.filter(col("total_count") > stable_above)
        return stable.select(
            *self._identity, *RUN_KEYS, "event_ts", "total_count", "yield_percent"
        )

    def telemetry_trend(self) -> DataFrame:
        """Every shown temperature and pressure reading."""
        return self._shown.select(
            *self._identity, *FILTER_COLUMNS, "event_ts", "temperature", "pressure"
        )

    def filter_options(self, keep: Materializer = materialize) -> DataFrame:
        """The numbered choices of each filter. They come from all events, so choosing one hides no other."""
        return numbered(keep(get_filter_values(self._history)))


class UnitSummary:
    """The small panels, from one row for each unit and line, and one for each defect that it had there."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows

    def headline(self) -> DataFrame:
        """One row of headline figures, or none if no event is shown."""
        units = self._rows.groupBy("item_id").agg(
            *(F.max(name).alias(name) for name in ("hottest", "newest")),
            *(F.sum(name).alias(name) for name in ("degrees", "readings")),
        )
        totals = units.agg(
            count("item_id").alias("total_items"),
            F.max("newest")["yield_percent"].alias("current_yield"),
            F.max("newest")["defect_rate"].alias("current_defect_rate"),
            mean_temperature(F.sum("degrees"), F.sum("readings")),
            count(when(col("hottest") > WARNING_TEMPERATURE, col("item_id"))).alias(
                "warning_items"
            ),
        )
        shown = totals.filter(col("current_yield").isNotNull())
        return shown.withColumn("critical_lines", critical_lines(self._rows).scalar())

    def line_temperatures(self) -> DataFrame:
        return line_temperatures(self._rows)

    def rejects_by_stage(self) -> DataFrame:
        """The distinct units with a defect reason at each stage, in process order."""
        stages = self._rows.dropna(subset=["defect_reason", "routing_stage"]).groupBy(
            "routing_stage"
        )
        return with_stage_order(
            stages.agg(count_distinct("item_id").alias("rejected_items"))
        )

    def defect_causes(self) -> DataFrame:
        """The distinct units behind each defect reason, and its share of all reasons' counts."""
        reasons = self._rows.dropna(subset=["defect_reason"]).groupBy("defect_reason")
        return with_defect_shares(
            reasons.agg(count_distinct("item_id").alias("item_count"))
        )


def recompute_panels(
    history: DataFrame, output: str, filters: Filters = Filters()
) -> dict[str, DataFrame]:
    """Refresh all panels from a table that cannot tell what is new. It is copied first, so all see the same rows."""
    with Scratch(history.sparkSession) as scratch:
        return Dashboard(scratch.keep(history), filters).refresh(output)


def mean_temperature(degrees: Column, readings: Column) -> Column:
    """The mean of some readings from their sum and number; null without any."""
    return try_divide(degrees, readings).alias("avg_temperature")


def line_temperatures(sums: DataFrame) -> DataFrame:
    """Each line's mean temperature, and its status by that mean as displayed, to one decimal."""
    displayed = bround("avg_temperature", 1)
    status = when(displayed > CRITICAL_TEMPERATURE, "red").when(
        displayed > WARNING_TEMPERATURE, "orange"
    )
    lines = sums.dropna(subset=["line_number"]).groupBy("line_number")
    means = lines.agg(mean_temperature(F.sum("degrees"), F.sum("readings")))
    return means.withColumn("status", status.otherwise("green"))


def critical_lines(breaches: DataFrame) -> DataFrame:
    """The lines that have been critically hot, as text, in the order in which they first were."""
    critical = breaches.dropna(subset=["line_number", "first_breach"])
    firsts = critical.groupBy("line_number").agg(
        F.min("first_breach").alias("first_breach")
    )
    lines = sort_array(collect_list(struct("first_breach", "line_number")))[
        "line_number"
    ]
    return firsts.agg(when(count("*") > 0, array_join(lines, ", ")).otherwise("None"))


def with_stage_order(rejects: DataFrame) -> DataFrame:
    """Each stage's rejected units with its place in the process. Unknown stages have none and come last."""
    position = nullif(array_position(lit(list(STAGES)), col("routing_stage")), lit(0))
    placed = rejects.select(
        "routing_stage", position.cast("int").alias("stage_position"), "rejected_items"
    )
    return placed.orderBy(asc_nulls_last("stage_position"))


def with_defect_shares(causes: DataFrame) -> DataFrame:
    """Each defect reason's units with their share of all reasons' counts."""
    share = try_divide("item_count", causes.agg(F.sum("item_count")).scalar())
    return causes.select("defect_reason", "item_count", share.alias("share"))


def get_filter_values(history: DataFrame) -> DataFrame:
    """The distinct values that each filter can offer."""
    return (
        history.unpivot([], list(FILTER_COLUMNS), "filter_name", "option_value")
        .dropna()
        .distinct()
    )


def numbered(options: DataFrame) -> DataFrame:
    """Add to materialized `option_values` each one's position among those of its filter."""
    counted = Ordering(options, ["filter_name"], ["option_value"]).with_earlier(
        options, {"options": Sum(lit(1))}
    )
    return counted.select(
        *options.columns, (col("earlier.options") + 1).alias("option_position")
    )


def flatten_panel_metrics(panels: dict[str, DataFrame]) -> DataFrame:
    """The small panels of a refresh as one list of `(figure, label, figure_value, status)`."""

    def row(
        figure: str, label: Column, value: Column, status: Column = lit(None)
    ) -> Column:
        fields = lit(figure), label, value.cast("double"), status.cast("string")
        return struct(
            *(field.alias(name) for field, name in zip(fields, METRIC_COLUMNS))
        )

    numbers = [name for name in panels["headline"].columns if name != "critical_lines"]
    listed = {
        "headline": [
            *(row(name, lit(""), col(name)) for name in numbers),
            row("critical_lines", col("critical_lines"), lit(None)),
        ],
        "line_temperatures": [
            row(
                "line_temperature",
                col("line_number"),
                col("avg_temperature"),
                col("status"),
            )
        ],
        "rejects_by_stage": [
            row("stage_rejects", col("routing_stage"), col("rejected_items"))
        ],
        "defect_causes": [row("defect_cause", col("defect_reason"), col("item_count"))],
    }
    return reduce(
        DataFrame.union,
        (panels[name].select(inline(array(*rows))) for name, rows in listed.items()),
    )
