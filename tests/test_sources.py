from pyspark.sql.functions import array, col, lit
from pyspark.sql.types import StructType

from millrace.sinks.messages import MessageFormat, Topic, diff_messages
from millrace.sources import framed_json
from millrace.sources.avro import to_avro_schema, read_avro, write_avro
from millrace.sources.change_log import SourceTable
from millrace.sources.feeds import KafkaFeeds
from millrace.sources.schemas import (
    PROFILE_CHANGES,
    SCHEMAS,
    SHOP_CHANGES,
    TOPIC_RECORDS,
)
from millrace.sources.tables import read_table
from tests.support.tables import assert_same_rows, at, make_dataframe, collect_tuples


def test_declared_schemas_match_sample_files(spark, sample):
    for name, schema in SCHEMAS.items():
        assert (
            spark.read.parquet(f"{sample.path}/{name}.parquet").schema.simpleString()
            == schema.simpleString()
        )


def test_avro_round_trip_is_lossless(spark, awkward, tmp_path):
    card_lists = [None, [], [None], ["ü ", None]]
    edge_cases_df = make_dataframe(
        spark,
        PROFILE_CHANGES,
        [{"after_row": {"credit_cards": cards}} for cards in card_lists],
    )
    changes_df = read_table(spark, awkward.path, "profile_changes").union(edge_cases_df)
    path = str(tmp_path / "avro")
    schema = to_avro_schema(PROFILE_CHANGES, "change")
    write_avro(changes_df, path, schema)
    assert_same_rows(read_avro(spark, path, schema), changes_df)


def test_avro_schema_evolution_reads_added_column_as_null(spark, tmp_path):
    path = str(tmp_path / "avro")
    old_df = make_dataframe(spark, "id long", [(1,)])
    write_avro(old_df, path, to_avro_schema(old_df.schema, "row"))
    assert collect_tuples(
        read_avro(
            spark,
            path,
            to_avro_schema(StructType.fromDDL("id long, note string"), "row"),
        )
    ) == [(1, None)]


def test_header_encodes_signed_schema_id(spark):
    schema_ids = [0, 100_007, 2**31 - 1, -1, -(2**31)]
    decoded_ids = [
        framed_json.schema_id(framed_json.encode_payload(["id"], schema_id))
        for schema_id in schema_ids
    ]
    assert spark.range(1).select(array(*decoded_ids)).first()[0] == schema_ids


def test_topic_records_decode_to_declared_schema(spark, sample):
    trades_df = read_table(spark, sample.path, "trades")
    feeds = KafkaFeeds("broker.example:9092")
    payload = framed_json.encode_payload(
        ["side", "quantity", "symbol", "price", "account", "userid"], 1
    )
    records_df = trades_df.select(
        lit(3), "msg_offset", "msg_key", payload, "rowtime"
    ).toDF(*TOPIC_RECORDS.names)
    tombstone_df = make_dataframe(spark, TOPIC_RECORDS, [(0, 0, b"k", None, at(0))])
    expected_df = trades_df.withColumn("msg_offset", col("msg_offset") * 2**16 + 3)
    assert_same_rows(
        feeds.decode(records_df.union(tombstone_df), "trades"), expected_df
    )
    assert collect_tuples(feeds.decode(tombstone_df, "camera_messages")) == [
        (0, "k", None, at(0))
    ]
    assert_same_rows(feeds.decode(records_df, "payment_topic"), records_df)


def test_current_rows_uses_latest_change_regardless_of_row_order(spark):
    changes = [
        (4, "back", "c", '{"n":4}'),
        (3, "back", "d", None),
        (1, "back", "c", '{"n":1}'),
        (5, "deleted", "c", '{"n":5}'),
        (6, "deleted", "d", '{"n":6}'),
        (7, "broken", "c", '{"n":7}'),
        (8, "broken", "u", '{"n":'),
    ]
    change_log_df = make_dataframe(
        spark,
        SHOP_CHANGES,
        [(pos, "t", key, op, None, image, at(0)) for pos, key, op, image in changes],
    )
    assert collect_tuples(
        SourceTable("t", {"n": "int"}).current_rows(change_log_df), "row_key", "n"
    ) == [("back", 4)]


def test_topic_receives_only_changes_and_applies_tombstones(spark, tmp_path):
    message_format = MessageFormat({"time": "timestamp", "n": "int"}, ["time"], 5)
    topic = Topic(spark, str(tmp_path))
    initial_messages_df = message_format.encode(
        make_dataframe(
            spark, "time timestamp, n int", [(at(0), 1), (at(1), 1), (at(2), 1)]
        )
    )
    expected_df = make_dataframe(
        spark, "time timestamp, n int", [(at(0), 1), (at(1), None), (at(1.000001), 1)]
    )
    topic.publish(initial_messages_df, 0)
    topic.publish(
        diff_messages(initial_messages_df, message_format.encode(expected_df)), 1
    )
    assert topic.log.read().count() == 6
    assert_same_rows(message_format.decode(topic.current()), expected_df)
