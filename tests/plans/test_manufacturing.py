from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    count_distinct,
    date_from_unix_date,
    expr,
    timestamp_seconds,
    when,
)

from millrace.plans.manufacturing import defect_risk, quality, queries, sketches, sql
from millrace.plans.manufacturing.dashboard import Dashboard, Filters
from millrace.sources.schemas import SENSOR_EVENTS, WORK_ORDERS
from millrace.sources.tables import read_table
from tests.support.examples import sensor_events
from tests.support.tables import at, make_dataframe, records, collect_tuples


@pytest.fixture
def work_orders(spark):
    return make_dataframe(spark, WORK_ORDERS, [{"workorder_id": "WO"}])


def test_boundary_readings_pass_and_thermal_defects_take_precedence(spark):
    readings = [
        (110, 160),
        (110, 80),
        (110.1, 170),
        (None, 170),
        (90, 79.9),
        (None, None),
    ]
    rows = sensor_events(
        *(
            {"temperature": temperature, "pressure": pressure}
            for temperature, pressure in readings
        )
    )
    reasons = [
        row[-1]
        for row in collect_tuples(
            quality.classify_defects(make_dataframe(spark, SENSOR_EVENTS, rows))
        )
    ]
    assert reasons == [
        None,
        None,
        "Thermal Issue",
        "Pressure Variance",
        "Pressure Variance",
        None,
    ]


def test_filters_apply_to_all_panels_and_refresh_overwrites_output(
    spark, work_orders, tmp_path
):
    rows = sensor_events(
        {
            "routing_stage": "Fabrication",
            "is_defective": True,
            "defect_reason": "Crack",
            "temperature": 130.0,
        },
        {"routing_stage": "Assembly", "temperature": 110.04, "rowtime": at(1)},
        {"routing_stage": "Packing", "rowtime": at(2)},
    )

    def refresh_dashboard(filters):
        return Dashboard.of_events(
            make_dataframe(spark, SENSOR_EVENTS, rows), work_orders, filters
        ).refresh(str(tmp_path))

    panels = refresh_dashboard(Filters(stages=["Assembly"]))
    assert collect_tuples(panels["headline"]) == [(1, 50.0, 50.0, 110.04, 1, "None")]
    assert collect_tuples(panels["line_temperatures"]) == [("L", 110.04, "green")]
    assert panels["defect_causes"].isEmpty() and panels["rejects_by_stage"].isEmpty()
    panels = refresh_dashboard(Filters(lines=["elsewhere"]))
    assert [name for name, panel in panels.items() if not panel.isEmpty()] == [
        "filter_options"
    ]


def test_dashboard_limited_to_latest_events_includes_older_events_in_totals(
    spark, work_orders
):
    rows = sensor_events(
        {"item_id": "old", "is_defective": True, "temperature": 130.0},
        {"temperature": 80.0},
    )
    dashboard = Dashboard.of_events(
        make_dataframe(spark, SENSOR_EVENTS, rows), work_orders, newest=1
    )
    assert collect_tuples(dashboard.units().headline()) == [
        (1, 50.0, 50.0, 80.0, 0, "None")
    ]
    assert collect_tuples(
        dashboard.yield_trend(stable_above=0), "event_id", "total_count"
    ) == [(1, 2)]


def test_risk_model_distinguishes_readings_that_round_to_same_value(spark):
    overrides = (
        {"temperature": temperature, "is_defective": temperature > 110}
        for temperature in [109.6, 110.4] * 50
    )
    events_df = make_dataframe(spark, SENSOR_EVENTS, sensor_events(*overrides))
    risks = dict(
        collect_tuples(
            defect_risk.with_risk(events_df, defect_risk.fit_risk_model(events_df)),
            "temperature",
            "risk",
        )
    )
    assert risks[109.6] < 0.2 and risks[110.4] > 0.8


def test_unit_estimates_are_within_five_percent_at_every_grain(spark):
    events_df = spark.range(300_000).select(
        when(col("id") > 0, (col("id") % 70_000).cast("string"))
        .otherwise("")
        .alias("item_id"),
        expr(
            "CASE WHEN id = 0 THEN 'idle' WHEN id % 11 > 0 THEN string(id % 3) END"
        ).alias("line_number"),
        timestamp_seconds("id").alias("rowtime"),
    )
    event_date = date_from_unix_date(
        expr("unix_seconds(rowtime) div 86400").cast("int")
    )
    exact = collect_tuples(
        events_df.dropna()
        .rollup("line_number", event_date)
        .agg(count_distinct("item_id"))
    )
    estimated = collect_tuples(
        sketches.estimate_unit_counts(sketches.build_unit_sketches(events_df)).drop(
            "grain"
        )
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, awkward):
    values_by_group = defaultdict(list)
    for event in records(awkward.table("sensor_events")):
        for metric in ("temperature", "pressure"):
            if event[metric] is not None:
                values_by_group[
                    event["line_number"], event["routing_stage"], metric
                ].append(event[metric])
    for row in records(queries.approx_reading_quantiles(spark, awkward.path)):
        values = sorted(
            values_by_group.pop(
                (row["line_number"], row["routing_stage"], row["reading"])
            )
        )
        assert row["value_count"] == len(values)
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(values, row[name]) + 1, bisect_right(values, row[name]) + 1
            )
            assert any(
                abs(rank - quantile * len(values)) <= 0.005 * len(values) + 1
                for rank in ranks
            )
    assert not values_by_group


def area_under_roc(scores, labels):
    return (1 + np.sign(np.subtract.outer(scores[labels], scores[~labels])).mean()) / 2


def test_defect_risk_is_calibrated_and_outperforms_rules_on_held_out_events(
    spark, sample
):
    scored_df = queries.defect_risk_model(spark, sample.path)
    rows = records(
        scored_df.join(queries.classify_defects(spark, sample.path), "event_id")
    )
    assert all(0 <= row["risk"] <= 1 for row in rows)
    held_out = [row for row in rows if row["data_role"] == "test"]
    columns = ("risk", "rule_defective", "is_defective")
    risks, rule_predictions, labels = (
        np.array([row[name] for row in held_out]) for name in columns
    )
    assert abs(risks.mean() - labels.mean()) < 0.04
    assert area_under_roc(risks, labels) > max(
        0.6, area_under_roc(rule_predictions.astype(float), labels)
    )


def test_held_out_labels_do_not_leak_and_saved_model_scores_unseen_events(
    spark, sample, tmp_path
):
    events_df = read_table(spark, sample.path, "sensor_events")
    flipped_labels_df = events_df.withColumn(
        "is_defective", events_df.is_defective != (events_df.event_id % 5 == 0)
    )
    baseline_scores = collect_tuples(
        defect_risk.train_and_score(events_df, str(tmp_path / "first")),
        "event_id",
        "risk",
    )
    assert baseline_scores == collect_tuples(
        defect_risk.train_and_score(flipped_labels_df, str(tmp_path / "second")),
        "event_id",
        "risk",
    )
    unseen_df = make_dataframe(
        spark,
        SENSOR_EVENTS,
        [{"event_id": -1, "line_number": "new", "pressure": float("nan")}],
    )
    rescored_df = defect_risk.score_with_stored_model(
        events_df.distinct().union(unseen_df), str(tmp_path / "first")
    )
    (_, unseen_risk), *known_event_scores = collect_tuples(
        rescored_df, "event_id", "risk"
    )
    assert known_event_scores == baseline_scores and 0 < unseen_risk < 1
