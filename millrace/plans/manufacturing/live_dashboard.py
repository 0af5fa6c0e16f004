"""A dashboard refreshed incrementally from new batches of the production history."""

from collections.abc import Iterator, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct, when

from millrace.operators.keyed import null_safe_join
from millrace.plans.manufacturing import dashboard
from millrace.plans.manufacturing.dashboard import (
    CRITICAL_TEMPERATURE,
    WARNING_TEMPERATURE,
    Dashboard,
    Filters,
)
from millrace.session import run_concurrently
from millrace.sinks.database import ROW_KEY, DatabaseTable
from millrace.sinks.folder_table import FolderTable, publish
from millrace.sinks.keyed_table import KeyedTable
from millrace.storage import CommitLog
from millrace.streaming.schedule import run_periodically
from millrace.workspace import Scratch

GROUP_KEYS = ["kind", "label"]
# Functions that merge a group's partial aggregates, by column.
MERGE_FUNCTIONS = {
    "items": F.sum,
    "degrees": F.sum,
    "readings": F.sum,
    "first_breach": F.min,
    "newest": F.max,
}
SUMMARY_PANELS = ("headline", "line_temperatures", "rejects_by_stage", "defect_causes")
TREND_PANELS = ("yield_trend", "telemetry_trend")

HistoryTable = FolderTable | KeyedTable | DatabaseTable


class LiveDashboard:
    """Maintain the `Dashboard` panels incrementally from history batches written since the last refresh.

    Every metric is a mergeable aggregate over a group of events, such as a line or a defect reason.
    For exact distinct counts, a keyed state table tracks the groups in which each unit has been
    counted. Only new or updated rows are written to the two time series.

    A keyed history may update rows, which changes their running counts without double-counting readings,
    but must not delete them. A database history must be keyed and have change tracking; its time series include
    row hashes to distinguish duplicate events. Each `output` directory is tied to one history and filter set.
    """

    def __init__(
        self, history: HistoryTable, output: str, filters: Filters = Filters()
    ) -> None:
        self._history = history
        self._output = output
        self._filters = filters
        self._spark = history.spark
        state_dir = f"{output}/state"
        self._keys = _identity(history)
        self._news = FolderTable(self._spark, f"{state_dir}/news", old_versions=0)
        self._tallies = FolderTable(self._spark, f"{state_dir}/tallies", old_versions=1)
        self._counted = KeyedTable(
            self._spark, f"{state_dir}/counted_units", ["item_id", *GROUP_KEYS]
        )
        self._options = KeyedTable(
            self._spark, f"{state_dir}/options", ["option_value", "filter_name"]
        )
        self._completed = CommitLog(self._spark, f"{state_dir}/completed")
        table_factory = (
            partial(KeyedTable, keys=self._keys, time_column="event_ts")
            if self._keys
            else FolderTable
        )
        self._series = {
            name: table_factory(self._spark, f"{output}/{name}")
            for name in TREND_PANELS
        }

    def refresh(self) -> dict[str, DataFrame]:
        """Update all panels to the same history batch and return their tables."""
        if self._completed.last_entry() not in (None, self._filters.as_dict()):
            raise ValueError(
                f"{self._output} was built with other filters; take a new folder for these"
            )
        self._apply_news()
        staged_id = self._news.last_batch()
        latest_id = self._history.last_batch()
        if latest_id > staged_id:
            self._news.replace(
                self._with_novelty(self._history.stored_between(staged_id, latest_id)),
                latest_id,
            )
            self._apply_news()
        panel_names = (*SUMMARY_PANELS, "filter_options")
        published = {
            name: FolderTable(self._spark, f"{self._output}/{name}")
            for name in panel_names
        }
        return {
            name: table.read() for name, table in (published | self._series).items()
        }

    def refreshes(
        self, interval: timedelta = dashboard.REFRESH_INTERVAL
    ) -> Iterator[dict[str, DataFrame]]:
        """Refresh indefinitely at the given interval, yielding the tables after each refresh."""
        return run_periodically(self.refresh, interval)

    def _with_novelty(self, changes: DataFrame) -> DataFrame:
        """Add `is_revised`: true for updates to already published events, null otherwise."""
        telemetry_table = self._series["telemetry_trend"]
        if not self._keys or not telemetry_table.exists():
            return changes.withColumn("is_revised", lit(None).cast("boolean"))
        existing_keys = telemetry_table.lookup(changes).select(
            *self._keys, lit(True).alias("is_revised")
        )
        return null_safe_join(changes, existing_keys, self._keys, "left")

    def _apply_news(self) -> None:
        """Apply the staged batch unless already committed. Table writes are idempotent, so retries are safe."""
        batch_id = self._news.last_batch()
        if batch_id > self._completed.last_number():
            changes = self._news.read()
            with Scratch(self._spark) as scratch:
                run_concurrently(
                    self._spark,
                    partial(
                        self._update_small_panels,
                        changes.filter(self._filters.condition()),
                        batch_id,
                    ),
                    partial(
                        self._update_options,
                        dashboard.get_filter_values(changes),
                        batch_id,
                        scratch,
                    ),
                    *(
                        partial(self._extend_series, name, changes, batch_id)
                        for name in TREND_PANELS
                    ),
                )
            self._completed.add(batch_id, self._filters.as_dict())

    def _extend_series(
        self, panel_name: str, changes: DataFrame, batch_id: int
    ) -> None:
        table = self._series[panel_name]
        panel_df = getattr(
            Dashboard(changes, self._filters, identity=self._keys or ["event_id"]),
            panel_name,
        )()
        (table.put if self._keys else table.append)(panel_df, batch_id)

    def _update_options(
        self, options: DataFrame, batch_id: int, scratch: Scratch
    ) -> None:
        self._options.insert_absent(
            scratch.keep(options.withColumn("since", lit(batch_id))),
            ["since"],
            batch_id,
        )
        if (
            not self._options.exists(batch_id)
            or not self._options.written_by(batch_id).isEmpty()
        ):
            all_options = scratch.keep(self._options.read().drop("since"))
            publish(dashboard.numbered(all_options), f"{self._output}/filter_options")

    def _update_small_panels(self, filtered_events: DataFrame, batch_id: int) -> None:
        exploded = filtered_events.select("*", inline(_event_groups()))
        units = exploded.dropna(subset=["item_id"]).select(
            "item_id", *GROUP_KEYS, lit(1).alias("items")
        )
        self._counted.insert_absent(units, ["items"], batch_id)

        partials = exploded.select(*GROUP_KEYS, *_event_metrics())
        partials = partials.unionByName(
            self._counted.written_by(batch_id).drop("item_id"), allowMissingColumns=True
        )
        if self._tallies.exists(batch_id):
            partials = partials.unionByName(self._tallies.read(batch_id))
        merged = partials.groupBy(*GROUP_KEYS).agg(
            *(fn(name).alias(name) for name, fn in MERGE_FUNCTIONS.items())
        )
        self._tallies.replace(merged.fillna({"items": 0}), batch_id)
        panels = zip(SUMMARY_PANELS, _build_summary_panels(self._tallies.read()))
        run_concurrently(
            self._spark,
            *(partial(publish, df, f"{self._output}/{name}") for name, df in panels),
        )


def _identity(history: HistoryTable) -> Sequence[str]:
    """Return the key columns used to match updated rows, or an empty tuple for an append-only history."""
    if isinstance(history, DatabaseTable):
        return ["event_id", ROW_KEY]
    return history.keys if isinstance(history, KeyedTable) else ()


def _event_groups() -> Column:
    """Return an array of `(kind, label)` structs, one per aggregation group the event belongs to."""
    reason = col("defect_reason")
    labels = {
        "all": lit(""),
        "warning": when(col("temperature") > WARNING_TEMPERATURE, ""),
        "line_number": col("line_number"),
        "routing_stage": when(reason.isNotNull(), col("routing_stage")),
        "defect_reason": reason,
    }
    groups = (
        struct(lit(kind).alias("kind"), label.alias("label"))
        for kind, label in labels.items()
    )
    return F.filter(array(*groups), lambda group: group["label"].isNotNull())


def _event_metrics() -> list[Column]:
    temperature = when(col("is_revised").isNull(), col("temperature"))
    return [
        temperature.alias("degrees"),
        temperature.isNotNull().cast("long").alias("readings"),
        when(temperature > CRITICAL_TEMPERATURE, col("event_ts")).alias("first_breach"),
        # An updated row has a higher `total_count`, which breaks the tie with its previous version.
        struct(
            "event_ts", "event_id", "total_count", "yield_percent", "defect_rate"
        ).alias("newest"),
    ]


def _build_summary_panels(aggregates: DataFrame) -> list[DataFrame]:
    def filter_by_kind(kind: str, count_alias: str = "items") -> DataFrame:
        return aggregates.filter(col("kind") == kind).withColumnsRenamed(
            {"label": kind, "items": count_alias}
        )

    headline = filter_by_kind("all", "total_items").select(
        "total_items",
        col("newest.yield_percent").alias("current_yield"),
        col("newest.defect_rate").alias("current_defect_rate"),
        dashboard.mean_temperature(col("degrees"), col("readings")),
        coalesce(filter_by_kind("warning").select("items").scalar(), lit(0)).alias(
            "warning_items"
        ),
        dashboard.critical_lines(filter_by_kind("line_number"))
        .scalar()
        .alias("critical_lines"),
    )
    return [
        headline,
        dashboard.line_temperatures(filter_by_kind("line_number")),
        dashboard.with_stage_order(filter_by_kind("routing_stage", "rejected_items")),
        dashboard.with_defect_shares(filter_by_kind("defect_reason", "item_count")),
    ]
