import time
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql.functions import col, lit

from millrace.plans.transit import jobs, queries, sql
from millrace.sinks.messages import Topic
from millrace.sources.schemas import CAMERA_MESSAGES
from millrace.streaming.job import JobLocations
from millrace.streaming.retries import Backoff, PendingRetriesError
from tests.support.examples import make_camera_message
from tests.support.feeds import crashing, split_with_late_rows, split_randomly
from tests.support.tables import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_dataframe,
    records,
    collect_tuples,
)

LONG_BACKOFF = Backoff(first=timedelta(minutes=10), longest=timedelta(hours=1))


def make_surge_messages(spark, count):
    message_format = jobs.surge_format()
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in message_format.fields.items()
    )
    rows = [("Red", "UP", f"Stop {n}", at(0), 9, 1, 3.0, None) for n in range(count)]
    return message_format.encode(make_dataframe(spark, schema, rows))


def make_model_with_outage(recovery_marker):
    def model(prompts, max_tokens):
        # Simulate an outage until the marker file exists, then return a stub response.
        if not recovery_marker.exists():
            raise TimeoutError
        return ["Wait."] * len(prompts)

    return model


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)


def test_streaming_surges_match_batch_results(spark, awkward, feed):
    batches = split_with_late_rows(awkward.table("camera_messages"))
    job = feed.replay(partial(jobs.SurgeDetectionJob, spark), camera_messages=batches)
    assert_same_rows(job.result(), queries.station_surges(spark, awkward.path))
    assert_same_rows(job.departures.read(), awkward.sql(sql.TRAIN_DEPARTURES))
    assert_same_rows(job.headcounts.read(), awkward.sql(sql.STATION_HEADCOUNTS))
    assert_same_rows(job.quarantine.read(), awkward.sql(sql.REJECTS))
    expected_scores = queries.station_anomaly_scores(spark, awkward.path)
    assert_same_rows(
        job.scores.read().select(*expected_scores.columns), expected_scores
    )


def test_advice_is_requested_once_and_retracted_with_its_surge(spark, feed, tmp_path):
    call_log = tmp_path / "calls.txt"

    def model(prompts, max_tokens):
        with call_log.open("a") as log:
            log.write("?" * len(prompts))
        # Return a stub response.
        return [f"{len(prompt)} characters, {max_tokens} tokens" for prompt in prompts]

    messages = [
        make_camera_message(window, 300 * window, count)
        for window, count in enumerate([10, 10, 10, 11, 30])
    ]
    feed.deliver(camera_messages=make_arrow_table(CAMERA_MESSAGES, messages))
    detection_job = jobs.SurgeDetectionJob(
        spark, feed.locations, schema_id=258
    ).catch_up()
    assert collect_tuples(detection_job.topic.log.read(), "payload")[0][0].startswith(
        b"\x00\x00\x00\x01\x02{"
    )
    advice_job = jobs.SurgeAdviceJob(
        spark,
        JobLocations.fresh(spark, detection_job.locations.output),
        model,
        max_tokens=50,
    )
    with crashing(advice_job, after_commits=1):
        advice_job.catch_up()
    (advice,) = records(advice_job.catch_up().result())
    assert all(
        substring in advice["prompt"]
        for substring in ("Quay", "Red", "UP", ": 30\n", ": 10.3\n", ": 1\n")
    )
    assert advice["recommendation"] == f"{len(advice['prompt'])} characters, 50 tokens"

    feed.deliver(
        camera_messages=make_arrow_table(
            CAMERA_MESSAGES, [make_camera_message(9, 0, 100)]
        )
    )
    assert (
        detection_job.catch_up().result().isEmpty()
        and advice_job.catch_up().result().isEmpty()
    )
    assert call_log.read_text() == "?"


def test_failed_prompt_is_isolated_and_retried_on_next_run(spark, feed, tmp_path):
    call_log = tmp_path / "calls.txt"
    recovery_marker = tmp_path / "mended"

    def model(prompts, max_tokens):
        with call_log.open("a") as log:
            log.write("?" * len(prompts))
        # Return stub responses and simulate a failure for one prompt.
        responses = [
            "" if "Stop 7\n" in prompt and not recovery_marker.exists() else "Wait."
            for prompt in prompts
        ]
        if responses == [""]:
            raise TimeoutError
        return responses

    topic = Topic(spark, f"{feed.locations.input}/surges")
    surges = make_surge_messages(spark, 70)
    topic.publish(surges, 0)
    job = jobs.SurgeAdviceJob(spark, feed.locations, model).catch_up()
    assert (job.result().count(), len(call_log.read_text())) == (69, 71)
    assert collect_tuples(job.unanswered(), "current_station", "failure") == [
        ("Stop 7", "TimeoutError()")
    ]
    recovery_marker.touch()
    topic.publish(surges.limit(1), 1)
    assert (job.catch_up().result().count(), len(call_log.read_text())) == (70, 72)
    assert job.unanswered().isEmpty()


def test_finish_raises_on_pending_retries_and_restart_completes_them_without_new_input(
    spark, feed, tmp_path
):
    topic = Topic(spark, f"{feed.locations.input}/surges")
    surges = make_surge_messages(spark, 5)
    make_job = partial(
        jobs.SurgeAdviceJob,
        spark,
        feed.locations,
        make_model_with_outage(tmp_path / "mended"),
    )
    topic.publish(surges, 0)
    make_job().catch_up()
    retracted_df = surges.filter(col("msg_key").contains("Stop 0"))
    topic.publish(retracted_df.withColumn("payload", lit(None).cast("binary")), 1)
    with pytest.raises(PendingRetriesError, match="4 rows.*TimeoutError"):
        make_job().finish()
    assert collect_tuples(make_job().unanswered(), "attempts") == [(2,)] * 4

    (tmp_path / "mended").touch()
    with crashing(job := make_job(), after_commits=3):
        job.catch_up()
    job = make_job().finish()
    assert collect_tuples(job.result(), "current_station") == [
        (f"Stop {n}",) for n in range(1, 5)
    ]
    assert job.topic.log.read().filter("payload IS NOT NULL").count() == 4


def test_running_job_retries_on_timer_until_outage_ends(spark, feed, tmp_path):
    Topic(spark, f"{feed.locations.input}/surges").publish(
        make_surge_messages(spark, 5), 0
    )
    model = make_model_with_outage(tmp_path / "mended")
    backoff = Backoff(timedelta(milliseconds=200))
    job = jobs.SurgeAdviceJob(spark, feed.locations, model, backoff=backoff)
    with job.follow(timedelta(milliseconds=100)):
        wait_until(lambda: job.topic.log.last_batch() >= 1)
        assert job.result().isEmpty()
        (tmp_path / "mended").touch()
        wait_until(lambda: job.result().count() == 5)
    assert job.unanswered().isEmpty()


def test_new_surge_does_not_shorten_backoff_of_pending_retries(spark, feed, tmp_path):
    topic = Topic(spark, f"{feed.locations.input}/surges")
    surges = make_surge_messages(spark, 2)
    job = jobs.SurgeAdviceJob(
        spark,
        feed.locations,
        make_model_with_outage(tmp_path / "never"),
        backoff=LONG_BACKOFF,
    )
    with job.follow(timedelta(milliseconds=100)) as running_job:
        for batch_id in range(2):
            topic.publish(
                surges.filter(col("msg_key").contains(f"Stop {batch_id}")), batch_id
            )
            running_job.drain()
    assert collect_tuples(job.unanswered(), "attempts") == [(1,), (1,)]


def test_backoff_doubles_up_to_max_delay(spark):
    delay_minutes = [
        LONG_BACKOFF.wait(lit(attempts)) / 60e6 for attempts in (1, 2, 3, 4, 5000)
    ]
    assert list(spark.range(1).select(*delay_minutes).first()) == [10, 20, 40, 60, 60]


def test_offline_advisor_returns_recommendation_for_every_surge(spark, sample):
    advice_df = queries.surge_advice_job(spark, sample.path)
    assert_same_rows(
        advice_df.filter("recommendation <> ''").drop("prompt", "recommendation"),
        sample.sql(sql.SURGES),
    )


def test_live_fleet_handles_out_of_order_data_and_crashes(spark, awkward, feed):
    job = feed.replay(
        partial(jobs.LiveFleetJob, spark),
        camera_messages=split_randomly(awkward.table("camera_messages")),
    )
    assert_same_rows(job.result(), awkward.sql(sql.LIVE_TRAINS))


def test_train_expires_after_twenty_idle_minutes_and_stale_messages_are_ignored(
    spark, feed
):
    job = jobs.LiveFleetJob(spark, feed.locations)
    steps = [
        (
            [
                make_camera_message(0, 0, 5, "quiet"),
                make_camera_message(1, 1200, 7, "busy"),
            ],
            [("busy", 7), ("quiet", 5)],
        ),
        ([make_camera_message(2, 1200.001, 20, "busy")], [("busy", 20)]),
        (
            [
                make_camera_message(3, 0, 5, "quiet"),
                make_camera_message(4, 1200, 7, "busy"),
            ],
            [("busy", 20)],
        ),
    ]
    for messages, expected_trains in steps:
        feed.deliver(camera_messages=make_arrow_table(CAMERA_MESSAGES, messages))
        assert (
            collect_tuples(job.catch_up().result(), "train_id", "headcount")
            == expected_trains
        )
