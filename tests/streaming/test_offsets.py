import random

from millrace.sinks.meter import MetricsCollector
from millrace.streaming.offsets import OffsetTracker
from tests.support.feeds import make_micro_batch
from tests.support.tables import at, make_dataframe, collect_tuples

MESSAGE_SCHEMA = "topic_partition int, msg_offset long, rowtime timestamp"


def deduplicate_batch(tracker, messages_df, batch_id):
    batch = make_micro_batch(messages_df, batch_id)
    unseen_df = batch.keep(tracker.unseen(messages_df, batch))
    tracker.record(unseen_df, batch)
    return unseen_df


def test_deduplicates_offsets_with_gaps_across_batches_and_retries(spark, tmp_path):
    tracker = OffsetTracker(spark, str(tmp_path))
    rng = random.Random(0)
    seen_keys = set()
    for batch_id in range(3):
        keys = [
            (rng.randrange(2), rng.choice([1000, 2**40 - 30]) + rng.randrange(60))
            for _ in range(150)
        ]
        messages_df = make_dataframe(
            spark, MESSAGE_SCHEMA, [(*key, at(rng.random())) for key in keys]
        )
        for _ in range(1 + batch_id % 2):
            assert collect_tuples(
                deduplicate_batch(tracker, messages_df, batch_id).drop("rowtime")
            ) == sorted(set(keys) - seen_keys)
        seen_keys.update(keys)
    recorded_keys = [
        (partition, offset)
        for partition, first, last in collect_tuples(tracker.ranges())
        for offset in range(first, last + 1)
    ]
    assert recorded_keys == sorted(seen_keys)


def test_unseen_and_record_share_one_key_scan_and_handle_nulls_duplicates_and_empty_batches(
    spark, tmp_path
):
    tracker = OffsetTracker(spark, str(tmp_path))
    edge_case_keys = [(None, None), (None, 5), (0, None), (0, -1)]
    steps = [
        ([], []),
        (
            2 * [*edge_case_keys, (0, 0), (0, 2), (0, 1023)],
            [*edge_case_keys, (0, 0), (0, 2), (0, 1023)],
        ),
        (
            [*edge_case_keys, (0, 0), (0, 1), (0, 1), (0, 1024)],
            [(None, None), (0, None), (0, 1), (0, 1024)],
        ),
        ([], []),
    ]
    for batch_id, (keys, expected) in enumerate(steps):
        messages_df = make_dataframe(
            spark, MESSAGE_SCHEMA, [(*key, None) for key in keys]
        )
        batch = make_micro_batch(messages_df, batch_id)
        batch_offsets = tracker.touched_by(messages_df, batch)
        unseen_df = tracker.unseen(messages_df, batch, batch_offsets)
        assert collect_tuples(unseen_df.drop("rowtime")) == expected
        tracker.record(
            unseen_df.filter("raise_error('read again') IS NULL"), batch, batch_offsets
        )
    assert collect_tuples(tracker.ranges()) == [
        (None, 5, 5),
        (0, -1, -1),
        (0, 0, 2),
        (0, 1023, 1023),
        (0, 1024, 1024),
    ]


def test_adjacent_ranges_merge_so_redelivery_reads_few_state_rows(spark, tmp_path):
    def make_messages(start, end):
        return spark.range(start, end).selectExpr(
            "0 AS topic_partition", "id AS msg_offset", "now() AS rowtime"
        )

    tracker = OffsetTracker(spark, str(tmp_path))
    deduplicate_batch(tracker, make_messages(0, 102_000), 0)
    with MetricsCollector(str(tmp_path)) as metrics:
        assert (
            deduplicate_batch(tracker, make_messages(50_000, 102_400), 1).count() == 400
        )
    assert metrics.rows_read <= 200 and metrics.rows_written == 1
    assert collect_tuples(tracker.ranges()) == [
        (0, start, start + 1023) for start in range(0, 102_400, 1024)
    ]
