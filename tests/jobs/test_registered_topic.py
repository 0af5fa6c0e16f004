import json
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from millrace import cli
from millrace.plans.trading.volume_jobs import SymbolTotalsJob
from millrace.sinks.folder_table import FolderTable
from millrace.sources.avro import to_avro_schema, to_spark_schema
from millrace.sources.feeds import ArchivedTopics
from millrace.sources.registry import RegisteredSchemas
from millrace.sources.schemas import PROFILE_CHANGES, TOPIC_RECORDS
from millrace.streaming.topic_load import RegisteredTopicJob
from tests.support.tables import make_arrow_table, at, records, collect_tuples


def record(*fields, name="order"):
    return {"type": "record", "name": name, "fields": list(fields)}


def field(name, avro_type, **attributes):
    return {"name": name, "type": avro_type, **attributes}


def schemas(reader, *writers):
    return RegisteredSchemas(
        {schema_id: json.dumps(writer) for schema_id, writer in enumerate(writers, 1)},
        json.dumps(reader),
    )


def make_payload(schema_id, **fields):
    return b"\x00" + schema_id.to_bytes(4, "big") + json.dumps(fields).encode()


def topic(payloads):
    return make_arrow_table(
        TOPIC_RECORDS,
        [(0, offset, None, payload, at(0)) for offset, payload in enumerate(payloads)],
    )


QUANTITY = field("quantity", "long")
TEXT_OR_NULL = ["null", "string"]
READER_SCHEMA = record(
    field("symbol", "string", aliases=["ticker"]),
    QUANTITY,
    field("side", "string", default="?"),
)
WRITER_SCHEMAS = (
    record(field("ticker", "string"), field("quantity", "int")),
    record(
        field("venue", "string"),
        field("side", TEXT_OR_NULL),
        QUANTITY,
        field("symbol", "string"),
    ),
)


def test_messages_are_decoded_with_writer_schema_or_quarantined_exactly_once(
    spark, feed
):
    loaded = {
        make_payload(1, ticker="A", quantity=1, side="not in its schema"): (
            1,
            "loaded",
            "A",
            1,
            "?",
        ),
        make_payload(2, venue="v", side=None, quantity=2**40, symbol="B"): (
            2,
            "loaded",
            "B",
            2**40,
            None,
        ),
    }
    # These payloads are deliberately invalid.
    quarantined = {
        make_payload(3, ticker="A", quantity=1): (3, "unknown_schema"),
        make_payload(2, ticker="A", quantity=1): (2, "undecodable"),
        make_payload(1, ticker="A", quantity=2**40): (1, "undecodable"),
        make_payload(1, ticker="A", quantity=1)[:-1]: (1, "undecodable"),
        make_payload(1, ticker="A", quantity=1)[5:]: (None, "undecodable"),
        b"\x00\x00": (None, "undecodable"),
        None: (None, "undecodable"),
    }
    messages = topic([*loaded, *quarantined])
    make_job = partial(
        RegisteredTopicJob,
        spark,
        schemas=schemas(READER_SCHEMA, *WRITER_SCHEMAS),
        topic="orders",
    )
    job = feed.replay(make_job, orders=[messages[:3], messages[1:6], messages[4:]])
    expected = [
        *loaded.values(),
        *((*outcome, None, None, None) for outcome in quarantined.values()),
    ]
    actual = collect_tuples(
        job.result(), "msg_offset", "schema_id", "status", "symbol", "quantity", "side"
    )
    assert [row[1:] for row in actual] == expected
    assert [
        payload
        for _, payload in collect_tuples(job.quarantine.read(), "msg_offset", "payload")
    ] == list(quarantined)


def test_schema_resolution_applies_to_nested_records(spark):
    def make_order_schema(line_schema, *extra_fields):
        return record(
            field("first", line_schema),
            field("others", {"type": "array", "items": "line"}),
            *extra_fields,
        )

    reader_line_schema = record(
        field("count", "double", aliases=["n"]),
        field("note", TEXT_OR_NULL, default=None),
        name="line",
    )
    tags = field("tags", {"type": "map", "values": "int"}, default={"new": 1})
    registry = schemas(
        make_order_schema(reader_line_schema, tags),
        make_order_schema(record(field("n", "int"), name="line")),
    )
    payloads = [
        make_payload(1, first={"n": 1}, others=[{"n": 2}]),
        make_payload(1, first={"n": 1}, others=[{}]),
    ]
    decoded = spark.range(1).select(
        *(
            registry.decode(lit(payload)).alias(str(i))
            for i, payload in enumerate(payloads)
        )
    )
    expected = {
        "first": {"count": 1.0, "note": None},
        "others": [{"count": 2.0, "note": None}],
        "tags": [("new", 1)],
    }
    assert records(decoded) == [{"0": expected, "1": None}]


@pytest.mark.parametrize(
    "wanted",
    [field("quantity", "int"), field("ticker", "string"), field("quantity", "string")],
)
def test_incompatible_writer_schema_fails_fast(spark, wanted):
    with pytest.raises(TypeError, match="schema [12] cannot be read"):
        schemas(record(wanted), *WRITER_SCHEMAS).decode(col("payload"))


def test_spark_schema_round_trips_through_avro(spark):
    assert (
        to_spark_schema(to_avro_schema(PROFILE_CHANGES, "change")).simpleString()
        == PROFILE_CHANGES.simpleString()
    )


def test_any_job_can_decode_topic_by_schema_id(spark, feed):
    optional_fields = (
        field(name, ["null", avro_type], default=None)
        for name, avro_type in [("price", "int"), ("account", "string")]
    )
    reader = record(
        *READER_SCHEMA["fields"],
        *optional_fields,
        field("userid", "string", default=""),
    )
    payloads = [
        make_payload(1, ticker="A", quantity=1),
        make_payload(2, venue="v", quantity=2, symbol="A"),
        make_payload(9, symbol="A"),
    ]
    feed.deliver(trades=topic(payloads))
    topics = ArchivedTopics(
        feed.locations.feeds(), schemas={"trades": schemas(reader, *WRITER_SCHEMAS)}
    )
    job = SymbolTotalsJob(spark, replace(feed.locations, input=topics)).catch_up()
    assert collect_tuples(job.result(), "symbol", "total_quantity") == [("A", 3)]
    assert collect_tuples(
        spark.read.parquet(job.path("undecodable/trades")), "payload"
    ) == [(payloads[2],)]


def test_cli_loads_schemas_from_directory(spark, feed, tmp_path):
    schema_dir = tmp_path / "schemas" / "orders"
    locations = feed.locations
    schema_dir.mkdir(parents=True)
    for name, schema in {"reader": READER_SCHEMA, "70000": WRITER_SCHEMAS[0]}.items():
        (schema_dir / f"{name}.avsc").write_text(json.dumps(schema))
    feed.deliver(orders=topic([make_payload(70_000, ticker="A", quantity=1)]))
    location_args = [
        "--input",
        locations.input,
        "--output",
        locations.output,
        "--progress",
        locations.progress,
    ]
    cli.main(
        [
            "registered-topic",
            *location_args,
            "--topic",
            "orders",
            "--schemas",
            str(schema_dir.parent),
        ],
        spark,
    )
    assert collect_tuples(
        FolderTable(spark, f"{locations.output}/rows").read(), "schema_id", "symbol"
    ) == [(70_000, "A")]
