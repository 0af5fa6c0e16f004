"""Explicit schemas for the thirteen inputs. Schemas are never inferred from the data.

`rowtime` is the message timestamp, and `msg_offset` is its offset in the feed, increasing in arrival order.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from millrace.operators.encryption import PII_TAG

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PAYMENTS = _record(
    transaction_id=TEXT,
    user_id=TEXT,
    user_name=TEXT,
    device_id=TEXT,
    payer_account_no=TEXT,
    payee_account_no=TEXT,
    category=TEXT,
    payment_method=TEXT,
    amount=DOUBLE,
    currency=TEXT,
    timestamp_ms=LONG,
    address=_record(city=TEXT, state=TEXT, country=TEXT),
    rowtime=TIME,
)

PROFILE_IMAGE = (
    _record(
        user_id=TEXT,
        full_name=TEXT,
        device_id=TEXT,
        home_region=TEXT,
        home_city=TEXT,
        home_state=TEXT,
        home_country=TEXT,
        associated_accounts=ArrayType(TEXT),
        credit_cards=ArrayType(TEXT),
        email=TEXT,
        phone_number=TEXT,
    )
    .add("ssn_or_tax_id", TEXT, metadata={"tags": [PII_TAG]})
    .add("date_of_birth", INT)
    .add("created_at", TEXT)
)

PROFILE_CHANGES = _record(
    msg_offset=LONG,
    user_id=TEXT,
    op=TEXT,
    before_row=PROFILE_IMAGE,
    after_row=PROFILE_IMAGE,
    source_info=_record(
        connector_version=TEXT,
        connector=TEXT,
        server_name=TEXT,
        ts_ms=LONG,
        snapshot_flag=TEXT,
        db=TEXT,
        lsn_range=TEXT,
        schema_name=TEXT,
        table_name=TEXT,
        tx_id=LONG,
        lsn=LONG,
        xmin=LONG,
    ),
    ts_ms=LONG,
    txn_info=_record(id=TEXT, total_order=LONG, data_collection_order=LONG),
    rowtime=TIME,
)

TRADES = _record(
    msg_offset=LONG,
    msg_key=BinaryType(),
    side=TEXT,
    quantity=INT,
    symbol=TEXT,
    price=INT,
    account=TEXT,
    userid=TEXT,
    rowtime=TIME,
)

TRADER_VERSIONS = _record(
    msg_offset=LONG,
    userid=TEXT,
    registertime=LONG,
    regionid=TEXT,
    gender=TEXT,
    rowtime=TIME,
)

CARD_TRANSACTIONS = _record(
    msg_offset=LONG,
    transaction_id=LONG,
    card_id=LONG,
    user_id=TEXT,
    purchase_id=LONG,
    store_id=LONG,
    rowtime=TIME,
)

INTERACTION_DOCS = _record(msg_offset=LONG, document_json=TEXT, rowtime=TIME)

SHOP_CHANGES = _record(
    log_pos=LONG,
    source_table=TEXT,
    row_key=TEXT,
    op=TEXT,
    before_json=TEXT,
    after_json=TEXT,
    rowtime=TIME,
)

WORK_ORDERS = _record(
    workorder_id=TEXT,
    product_category=TEXT,
    product_code=TEXT,
    planned_quantity=INT,
    start_date=TIME,
    end_date=TIME,
)

SENSOR_EVENTS = _record(
    event_id=LONG,
    workorder_id=TEXT,
    item_id=TEXT,
    batch_number=TEXT,
    line_number=TEXT,
    routing_stage=TEXT,
    temperature=DOUBLE,
    pressure=DOUBLE,
    is_defective=BooleanType(),
    defect_reason=TEXT,
    operator_id=TEXT,
    sensor_timestamp=TIME,
    rowtime=TIME,
)

SENSOR_FEED = StructType([StructField("msg_offset", LONG), *SENSOR_EVENTS])

CAMERA_MESSAGES = _record(
    msg_offset=LONG, msg_key=TEXT, payload=BinaryType(), rowtime=TIME
)

ROUTE_STOPS = _record(
    stop_id=LONG,
    metro_line=TEXT,
    stop_seq=INT,
    station=TEXT,
    dist_km=DOUBLE,
    run_seconds=INT,
)

STATION_POINTS = _record(
    row_no=LONG,
    kind=TEXT,
    station_name=TEXT,
    new_name=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

SCHEMAS = {
    "payments": PAYMENTS,
    "profile_changes": PROFILE_CHANGES,
    "trades": TRADES,
    "trader_versions": TRADER_VERSIONS,
    "card_transactions": CARD_TRANSACTIONS,
    "interaction_docs": INTERACTION_DOCS,
    "shop_changes": SHOP_CHANGES,
    "work_orders": WORK_ORDERS,
    "sensor_events": SENSOR_EVENTS,
    "sensor_feed": SENSOR_FEED,
    "camera_messages": CAMERA_MESSAGES,
    "route_stops": ROUTE_STOPS,
    "station_points": STATION_POINTS,
}

# Raw messages from a partitioned topic. Offsets are unique only within a partition.
TOPIC_RECORDS = _record(
    topic_partition=INT,
    msg_offset=LONG,
    msg_key=BinaryType(),
    payload=BinaryType(),
    rowtime=TIME,
)

# Jobs can also consume the surge detection output and versioned work orders.
FEED_SCHEMAS = {
    **SCHEMAS,
    "surges": _record(msg_offset=LONG, msg_key=TEXT, payload=BinaryType()),
    "work_order_changes": StructType([*WORK_ORDERS, StructField("version", LONG)]),
}


def get_feed_schema(name: str) -> StructType:
    """Return the declared schema for an input. Unknown names are treated as topics and get the raw message schema."""
    return FEED_SCHEMAS.get(name, TOPIC_RECORDS)
