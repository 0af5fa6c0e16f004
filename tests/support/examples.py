"""Factories for synthetic input rows, with defaults so tests specify only the relevant fields."""

import json

from tests.support.tables import at

MESSAGE_HEADER = b"\x00\x00\x00\x00\x07"


def payments(*overrides: dict) -> list[dict]:
    defaults = {
        "user_id": "user",
        "device_id": "own",
        "payer_account_no": "payer",
        "payee_account_no": "payee",
        "amount": 1.0,
        "address": {"country": "A"},
        "rowtime": at(0),
    }
    return [
        {"transaction_id": f"t{index:03d}", **defaults, **row}
        for index, row in enumerate(overrides)
    ]


def trades(*overrides: dict) -> list[dict]:
    defaults = {
        "side": "BUY",
        "quantity": 1,
        "symbol": "S",
        "price": 1,
        "userid": "trader",
        "rowtime": at(0),
    }
    return [
        {"msg_offset": index, **defaults, **row} for index, row in enumerate(overrides)
    ]


def sensor_events(*overrides: dict) -> list[dict]:
    defaults = {
        "workorder_id": "WO",
        "line_number": "L",
        "item_id": "unit",
        "is_defective": False,
        "rowtime": at(0),
    }
    return [
        {"event_id": index, **defaults, **row} for index, row in enumerate(overrides)
    ]


def make_camera_body(
    seconds: float = 0, headcount: object = 10, train: str = "T", **overrides: object
) -> bytes:
    body = {
        "event_type": "COACH_COUNT",
        "timestamp": at(seconds).isoformat(),
        "metadata": {
            "metro_line": "Red",
            "train_id": train,
            "direction": "UP",
            "coach_number": "C1",
        },
        "location": {"current_station": "Quay", "next_station": "Park"},
        "telemetry": {"headcount": headcount, "doors_locked": True, "speed_kmh": 9},
    }
    return json.dumps(body | overrides).encode()


def make_camera_message(
    offset: int, seconds: float, headcount: int, train: str = "T"
) -> tuple:
    return (
        offset,
        train,
        MESSAGE_HEADER + make_camera_body(seconds, headcount, train),
        at(seconds),
    )


def make_change_event(
    log_pos: int, table: str, key: object, after_image: dict | None
) -> tuple:
    op, after_json = (
        ("d", None) if after_image is None else ("u", json.dumps(after_image))
    )
    return log_pos, table, str(key), op, None, after_json, at(log_pos)
