"""Manufacturing queries over an input data directory."""

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.manufacturing import defect_risk, quality, sketches
from millrace.plans.manufacturing.dashboard import Dashboard, Filters
from millrace.sinks.folder_table import publish
from millrace.sources.tables import read_table
from millrace.streaming.job import JobLocations
from millrace.workspace import new_temp_path, unique_name

MAIN_LINE_BUILD_FILTERS = Filters(
    lines=("BELT-1", "BELT-2"), stages=("Fabrication", "Assembly")
)


def classify_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each reading against the fixed temperature and pressure limits."""
    return quality.classify_defects(_read_events(spark, data_dir))


def first_pass_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of units that pass on the first attempt, per work order and stage."""
    return quality.compute_first_pass_yield(_read_events(spark, data_dir))


def unit_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each unit through the routing stages."""
    return quality.build_unit_trace(_read_events(spark, data_dir))


def plan_versus_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare finished units with the planned quantity for each work order."""
    return quality.compare_plan_to_actual(
        _read_events(spark, data_dir), _read_work_orders(spark, data_dir)
    )


def approx_unit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct unit counts at three grains from persisted daily sketches."""
    published = publish(
        sketches.build_unit_sketches(_read_events(spark, data_dir)),
        new_temp_path(spark, "unit_sketches"),
    )
    return sketches.estimate_unit_counts(published)


def approx_reading_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and pressure quantiles per line and stage."""
    return sketches.estimate_reading_quantiles(_read_events(spark, data_dir))


def defect_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a defect risk model, then score every event."""
    return defect_risk.train_and_score(
        _read_events(spark, data_dir), new_temp_path(spark, "defect_model")
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines, stages and work orders available in the dashboard filters."""
    return _build_dashboard_without_counts(spark, data_dir).filter_options()


def telemetry_trend(
    spark: SparkSession, data_dir: str, filters: Filters = MAIN_LINE_BUILD_FILTERS
) -> DataFrame:
    """Return the temperature and pressure time series for the given filters."""
    return _build_dashboard_without_counts(spark, data_dir, filters).telemetry_trend()


def line_temperature_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's mean temperature and its green, orange or red status."""
    return _build_dashboard_without_counts(spark, data_dir).units().line_temperatures()


def rejects_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected units at each stage."""
    return _build_dashboard_without_counts(spark, data_dir).units().rejects_by_stage()


def defect_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct units per defect reason."""
    return _build_dashboard_without_counts(spark, data_dir).units().defect_causes()


def shopfloor_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard panels and return the published headline metrics."""
    dashboard = Dashboard.of_events(
        _read_events(spark, data_dir), _read_work_orders(spark, data_dir)
    )
    return dashboard.refresh(new_temp_path(spark, "dashboard"))["headline"]


def _build_dashboard_without_counts(
    spark: SparkSession, data_dir: str, filters: Filters = Filters()
) -> Dashboard:
    """Build a dashboard from events with a matching work order, for a single panel that needs no running counts."""
    matched_events = _read_events(spark, data_dir).join(
        _read_work_orders(spark, data_dir), "workorder_id", "semi"
    )
    return Dashboard(matched_events.withColumnRenamed("rowtime", "event_ts"), filters)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_events")


def _read_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "work_orders")
