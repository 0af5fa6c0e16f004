"""Small test cases with hand-computed expected results. All rows are synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from millrace.plans.inventory import audit
from millrace.plans.inventory import queries as inventory
from millrace.plans.manufacturing import queries as manufacturing
from millrace.plans.payments import queries as payment_queries
from millrace.plans.profiles import queries as profiles
from millrace.plans.retail import queries as retail
from millrace.plans.trading import queries as trading
from millrace.plans.transit import queries as transit
from millrace.sources.schemas import SCHEMAS, SHOP_CHANGES
from tests.support.examples import (
    MESSAGE_HEADER,
    make_camera_body,
    make_change_event,
    payments,
    sensor_events,
    trades,
)
from tests.support.tables import make_arrow_table, at, make_dataframe, collect_tuples

DAY = 86_400
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
# The hops take 100 and 300 seconds. Quay and Park are 0.1 degrees (11.1 km) apart, but the track distance is 1 km.
RED_LINE = {
    "route_stops": [
        (n, "Red", n, *stop, 400)
        for n, stop in enumerate([("Quay", 0), ("Park", 1), ("Zoo", 4)])
    ],
    "station_points": [
        {
            "row_no": n,
            "kind": "override",
            "station_name": name,
            "latitude": latitude,
            "longitude": 5.0,
        }
        for n, (name, latitude) in enumerate(
            [("Quay", 0.0), ("Park", 0.1), ("Zoo", 0.15)]
        )
    ],
}
UNIT_EVENTS = sensor_events(
    {"item_id": "a", "routing_stage": "Assembly", "is_defective": True},
    {"item_id": "a", "routing_stage": "Assembly", "rowtime": at(1)},
    {"item_id": "a", "routing_stage": "Packing", "rowtime": at(2)},
    {"item_id": "b", "routing_stage": "Assembly"},
    {"item_id": "b", "routing_stage": "Packing", "is_defective": None},
    {"item_id": None, "routing_stage": "Packing"},
)


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, **tables):
        for name, rows in tables.items():
            pq.write_table(
                make_arrow_table(SCHEMAS[name], rows), tmp_path / f"{name}.parquet"
            )
        return collect_tuples(query(spark, str(tmp_path)))

    return run_query


def make_interaction_events(*specs):
    def make_document(seconds, attributes):
        fields = {"timestamp": f"{at(seconds).timestamp():.0f}", **attributes}
        return json.dumps({name: {"S": value} for name, value in fields.items()})

    return [(offset, make_document(*spec), at(0)) for offset, spec in enumerate(specs)]


def make_departure_messages(*specs):
    """Build camera messages from `(seconds, train, line, station, next_station, headcount)` tuples."""

    def make_payload(seconds, train, line, station, next_station, headcount):
        metadata = {
            "metro_line": line,
            "train_id": train,
            "direction": "UP",
            "coach_number": "C1",
        }
        location = {"current_station": station, "next_station": next_station}
        return MESSAGE_HEADER + make_camera_body(
            seconds, headcount, metadata=metadata, location=location
        )

    return [
        (offset, spec[1], make_payload(*spec), at(spec[0]))
        for offset, spec in enumerate(specs)
    ]


FLEET_DEPARTURES = make_departure_messages(
    (0, "quiet", "Red", "Quay", "Park", 99),
    (1950, "one", "Red", "Quay", "Park", 10),
    (1950, "one", "Red", "Quay", "Park", 5),
    (1000, "two", "Red", "Quay", "Park", 7),
    (2000, "stray", "Blue", "Quay", "Moon", 3),
)


def test_daily_balances_carry_over_to_next_day(answer):
    rows = payments(
        {"amount": 10.0},
        {"amount": 2.5, "rowtime": at(300)},
        {"amount": -1.0, "rowtime": at(DAY)},
    )
    assert answer(payment_queries.account_daily_balance, payments=rows) == [
        ("payee", MONDAY, 12.5, 0, 12.5, 12.5, 2, 2),
        ("payee", TUESDAY, -1, 0, -1, 11.5, 1, 1),
        ("payer", MONDAY, 0, 12.5, -12.5, -12.5, 2, 2),
        ("payer", TUESDAY, 0, -1, 1, -11.5, 1, 1),
    ]


def test_payment_is_checked_against_profile_as_of_event_time(answer):
    profile = {
        "home_country": "B",
        "device_id": "own",
        "associated_accounts": [None, "payer"],
    }
    changes = [
        {
            "msg_offset": 0,
            "user_id": "user",
            "op": "c",
            "after_row": profile,
            "rowtime": at(10),
        },
        {"msg_offset": 1, "user_id": "user", "op": "d", "rowtime": at(30)},
    ]
    suspicious_payment = {
        "rowtime": at(20),
        "address": {},
        "device_id": "other",
        "payer_account_no": "theirs",
    }
    rows = payments(
        {"rowtime": at(9)}, {"rowtime": at(10)}, suspicious_payment, {"rowtime": at(30)}
    )
    results = answer(
        profiles.payments_against_profile, payments=rows * 2, profile_changes=changes
    )
    assert [row[2:] for row in results] == [
        (False, None, None, None),
        (True, True, False, False),
        (True, None, True, True),
        (False, None, None, None),
    ]


def test_regional_volume_uses_region_as_of_trade_time(answer):
    versions = [
        (0, "trader", 0, "old", "", at(10)),
        (1, "trader", 0, "new", "", at(10)),
    ]
    trade_specs = (
        {"rowtime": at(seconds), "quantity": 2, "price": 5}
        for seconds in (9, 10, 599, 600)
    )
    rows = trades(*trade_specs, {"rowtime": at(20), "side": "SHORT"})
    assert answer(
        trading.regional_trade_volume, trades=rows, trader_versions=versions
    ) == [
        (None, at(0), 1, 1, 2, 5),
        ("new", at(0), 2, 1, 4, 10),
        ("new", at(600), 1, 1, 2, 5),
    ]


def test_change_log_shows_before_and_after_images_for_products_and_customers_only(
    answer,
):
    product = (
        1,
        "products",
        "p",
        "u",
        '{"product_name":"nut","quantity":9}',
        '{"quantity":8}',
        at(1),
    )
    customer = (
        2,
        "customers",
        "c",
        "d",
        '{"last_name":"Doe","id_number":"7"}',
        None,
        at(2),
    )
    assert answer(
        inventory.stock_change_log,
        shop_changes=[product, product, customer, make_change_event(3, "users", 1, {})],
    ) == [
        *[(1, "products", "p", "u", at(1), "nut", None, 9, 8, None, None)] * 2,
        (2, "customers", "c", "d", at(2), "Doe", None, None, None, "7", None),
    ]


def test_first_pass_yield_requires_explicit_pass_on_first_inspection(answer):
    assert answer(manufacturing.first_pass_yield, sensor_events=UNIT_EVENTS * 2) == [
        ("WO", "Assembly", 2, 1, 1, 50),
        ("WO", "Packing", 2, 1, 0, 50),
    ]


def test_unit_trace_keeps_repeated_stages_and_deduplicates_events(answer):
    assert sorted(answer(manufacturing.unit_trace, sensor_events=UNIT_EVENTS * 2)) == [
        (
            "a",
            ["Assembly", "Assembly", "Packing"],
            3,
            1,
            "Assembly",
            at(0),
            at(2),
            False,
        ),
        ("b", ["Assembly", "Packing"], 2, 0, None, at(0), at(0), None),
    ]


def test_only_packed_good_units_count_toward_plan(answer):
    orders = [
        {"workorder_id": "WO", "planned_quantity": 4},
        {"workorder_id": "idle", "planned_quantity": 0},
    ]
    assert answer(
        manufacturing.plan_versus_actual, sensor_events=UNIT_EVENTS, work_orders=orders
    ) == [
        ("WO", None, 4, 2, 1, 3, 25),
        ("idle", None, 0, 0, 0, 0, None),
    ]


def test_funnel_steps_count_only_in_order(answer):
    sessions = {
        "at once": [(0, "purchase"), (0, "click"), (0, "view")],
        "bought too early": [
            (0, "click"),
            (1, "view"),
            (2, "purchase"),
            (DAY, "click"),
        ],
        "never viewed": [(0, "click"), (1, "purchase")],
    }
    steps = (
        (seconds, {"session_id": name, "action_type": action})
        for name in sessions
        for seconds, action in sessions[name]
    )
    assert answer(
        retail.session_funnel_job, interaction_docs=make_interaction_events(*steps)
    ) == [(MONDAY, None, 3, 9, 2, 2, 1, 3, 0.5)]


def test_audit_reports_content_differences_and_repair_resolves_them(spark, tmp_path):
    old_events = [
        make_change_event(1, "t", "gone", {}),
        make_change_event(2, "t", "same", {"n": 1}),
        make_change_event(3, "t", "changed", {"n": 1, "m": 1}),
    ]
    new_events = [
        make_change_event(4, "t", "gone", None),
        make_change_event(5, "t", "same", {"n": 1.0, "m": None}),
    ]
    new_events += [
        make_change_event(6, "t", "changed", {"n": "1"}),
        make_change_event(7, "other", "same", {}),
    ]
    changes_df = make_dataframe(spark, SHOP_CHANGES, old_events + new_events)
    mirror_path = str(tmp_path / "mirror")
    report_path = str(tmp_path / "report")
    audit.get_mirror_table(spark, mirror_path).put(
        audit.get_current_images(make_dataframe(spark, SHOP_CHANGES, old_events))
    )
    assert collect_tuples(
        audit.audit_mirror(changes_df, mirror_path, report_path, repair=True)
    ) == [
        ("other", "same", "missing", [], 7, None),
        ("t", "changed", "different", ["m", "n"], 6, 3),
        ("t", "gone", "extra", [], None, 1),
    ]
    assert audit.audit_mirror(changes_df, mirror_path, report_path).isEmpty()


def test_surge_stays_active_for_six_minutes_after_window_end(answer):
    headcounts = [
        (0, "Quay", 10),
        (300, "Quay", 25),
        (960, "Quay", 1),
        (-300, "Park", 10),
        (0, "Park", 90),
    ]
    messages = make_departure_messages(
        *(
            (seconds, station, "Red", station, "Zoo", count)
            for seconds, station, count in headcounts
        )
    )
    assert answer(transit.active_surges, camera_messages=messages, **RED_LINE) == [
        ("Red", "UP", "Quay", at(600), 25, 1, 10, 2.5, 0, 5)
    ]


def test_segment_load_aggregates_active_trains(answer):
    assert answer(transit.segment_load, camera_messages=FLEET_DEPARTURES) == [
        ("Blue", "UP", "Quay", "Moon", 3, 1, False),
        ("Red", "UP", "Quay", "Park", 22, 2, True),
    ]


def test_network_load_excludes_unknown_lines(answer):
    assert answer(
        transit.network_load, camera_messages=FLEET_DEPARTURES, **RED_LINE
    ) == [(None, 2, 22), ("Red", 2, 22)]


def test_train_position_is_interpolated_by_mean_hop_time_and_capped_at_next_station(
    answer,
):
    assert answer(
        transit.train_positions, camera_messages=FLEET_DEPARTURES, **RED_LINE
    ) == [
        ("one", "Red", "UP", "Quay", "Park", 15, 200, 0.25, 0.025, 5),
        ("two", "Red", "UP", "Quay", "Park", 7, 200, 1, 0.1, 5),
    ]


def test_hop_delays_count_delays_over_one_minute_and_exclude_skipped_stations(answer):
    arrivals = [(160, "a", "Park"), (161, "b", "Park"), (500, "c", "Zoo")]
    messages = make_departure_messages(
        *((0, train, "Red", "Quay", "Park", 1) for train in "abc"),
        *(
            (seconds, train, "Red", station, "Zoo", 1)
            for seconds, train, station in arrivals
        ),
    )
    assert answer(transit.hop_delays, camera_messages=messages, **RED_LINE) == [
        ("Red", "UP", 0, "Quay", "Park", 100, 2, 160.5, 161, 1)
    ]


def test_suspicious_gap_must_exceed_both_thresholds(answer):
    assert answer(transit.suspicious_gaps, **RED_LINE) == [
        ("Red", 0, "Quay", "Park", 1.0, 11.1)
    ]
