"""Streaming jobs for the camera feed. Invalid messages are quarantined, and valid ones are never dropped as late."""

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.times import get_max_epoch_micros, shift_timestamp, window_start
from millrace.operators.inference import (
    PROMPTS_PER_CALL,
    TextModel,
    run_inference,
    seconds_per_prompt,
)
from millrace.operators.keyed import null_safe_join
from millrace.plans.transit import advice, cameras, crowding, fleet
from millrace.plans.transit.crowding import SERIES_KEYS
from millrace.session import run_concurrently
from millrace.sinks.connectors import Connector
from millrace.sinks.folder_table import FolderTable
from millrace.sinks.keyed_table import KeyedTable
from millrace.sinks.messages import (
    MessageFormat,
    Topic,
    get_latest_messages,
    diff_messages,
)
from millrace.storage import CommitLog
from millrace.streaming.history import RunningHistory
from millrace.streaming.job import JobLocations, MicroBatch, MicroBatchJob, OpenStream
from millrace.streaming.retries import Backoff, RetryingJob
from millrace.streaming.revisions import Revisions

SURGE_KEYS = [*SERIES_KEYS, "agg_window_end"]
SURGE_FIELDS = {
    **dict.fromkeys(SERIES_KEYS, "string"),
    "agg_window_end": "timestamp",
    "total_headcount": "bigint",
    "active_trains": "bigint",
    "baseline_avg": "double",
}


def surge_format(schema_id: int = 1) -> MessageFormat:
    """Return the message format for surge alerts."""
    return MessageFormat(
        {**SURGE_FIELDS, "model_flagged": "boolean"}, SURGE_KEYS, schema_id
    )


def advice_format(schema_id: int = 2) -> MessageFormat:
    """Return the message format for surge advice, which uses the same key as the surge alert."""
    return MessageFormat(
        {**SURGE_FIELDS, "prompt": "string", "recommendation": "string"},
        SURGE_KEYS,
        schema_id,
    )


class _CameraFeedJob(MicroBatchJob):
    def __init__(self, spark: SparkSession, locations: JobLocations) -> None:
        super().__init__(spark, locations)
        self.quarantine = FolderTable(spark, self.path("quarantine"))

    def plan(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("camera_messages")

    def process(self, batch: MicroBatch) -> None:
        decoded = batch.keep(cameras.decode(batch.rows))
        run_concurrently(
            self.spark,
            lambda: self.quarantine.append(cameras.rejects(decoded), batch.id),
            lambda: self.process_readings(
                cameras.select_valid_readings(decoded), batch
            ),
        )

    @abstractmethod
    def process_readings(self, readings: DataFrame, batch: MicroBatch) -> None:
        """Process the valid readings in a micro-batch."""


class SurgeDetectionJob(_CameraFeedJob):
    """Incrementally update train and station headcounts and anomaly scores, and publish surge alerts.

    A surge is published as soon as it is detected. If late data changes its values, it is republished
    under the same key. If it no longer qualifies as a surge, a tombstone (null payload) retracts it.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        schema_id: int = 1,
        forward_to: Connector | None = None,
    ) -> None:
        super().__init__(spark, locations)
        departure_keys = [
            *crowding.DEPARTURE_KEYS,
            "departure_window_start",
            "departure_window_end",
        ]
        self.departures = KeyedTable(
            spark, self.path("departures"), departure_keys, "departure_window_start"
        )
        self.headcounts = KeyedTable(
            spark, self.path("headcounts"), SURGE_KEYS, "agg_window_end"
        )
        self.scores = KeyedTable(
            spark, self.path("scores"), SURGE_KEYS, "agg_window_end"
        )
        self.history = RunningHistory(
            spark,
            self.path("history"),
            SERIES_KEYS,
            ["agg_window_end"],
            crowding.score_headcounts,
            crowding.state_after_row(),
        )
        self.topic = Topic(spark, self.path("surges"), forward_to)
        self._format = surge_format(schema_id)

    def process_readings(self, readings: DataFrame, batch: MicroBatch) -> None:
        departures = batch.keep(crowding.aggregate_train_departures(readings))
        self.departures.add(departures, batch.id)
        headcounts = batch.keep(
            crowding.aggregate_station_headcounts(self._in_same_windows(departures))
        )
        to_score = headcounts.select(*crowding.SCORED_COLUMNS)
        run_concurrently(
            self.spark,
            lambda: self.headcounts.put(headcounts, batch.id),
            lambda: self.history.advance(
                to_score, batch, lambda scores: self._publish(scores, batch)
            ),
        )

    def result(self) -> DataFrame:
        """Return the latest version of each published surge, decoded, excluding retracted surges."""
        return self._format.decode(self.topic.current())

    def _in_same_windows(self, updated_departures: DataFrame) -> DataFrame:
        """Return all stored departures in the station windows affected by `updated_departures`."""
        window = window_start("departure_window_start", crowding.STATION_WINDOW)
        windows = updated_departures.select(
            *SERIES_KEYS, window.alias("station_window")
        ).distinct()
        start = col("station_window")
        candidates = self.departures.lookup_between(
            windows, start, shift_timestamp(start, crowding.STATION_WINDOW)
        )
        return null_safe_join(
            candidates.withColumn("station_window", window),
            windows,
            windows.columns,
            "semi",
        )

    def _publish(self, scores: DataFrame, batch: MicroBatch) -> None:
        revisions = Revisions.of_replacement(
            self.scores, scores, scores.drop("earlier"), batch
        )
        messages = diff_messages(
            *(self._format.encode(crowding.detect_surges(df)) for df in revisions)
        )
        run_concurrently(
            self.spark,
            lambda: self.scores.swap(*revisions, batch.id),
            lambda: self.topic.publish(messages, batch.id),
        )


class SurgeAdviceJob(RetryingJob):
    """Generate advice for each published surge with a text model, and publish the responses.

    Consumes the output of a `SurgeDetectionJob`. Responses are cached by prompt before publishing,
    so a restart does not repeat inference. A failed prompt is retried once in a single-prompt call.
    If that also fails, the surge is queued and retried according to `backoff`, even if no new surges arrive.
    While the model is unavailable, each attempt aborts after a few calls. `prompts_per_second` rate-limits
    the `concurrency` tasks to the model's quota, including while they process a backlog.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        model: TextModel | None = None,
        max_tokens: int = advice.MAX_ADVICE_TOKENS,
        concurrency: int | None = None,
        schema_id: int = 2,
        forward_to: Connector | None = None,
        backoff: Backoff = Backoff(),
        prompts_per_second: float | None = None,
    ) -> None:
        # Fail fast on an invalid rate limit instead of waiting for the first batch.
        seconds_per_prompt(concurrency, prompts_per_second)
        super().__init__(spark, locations, ["msg_key"], backoff)
        self.model = model or advice.create_offline_advisor()
        self.max_tokens = max_tokens
        self.concurrency = concurrency
        self.prompts_per_second = prompts_per_second
        self.answers = KeyedTable(spark, self.path("answers"), ["prompt"])
        self.topic = Topic(spark, self.path("advice"), forward_to)
        self._format = advice_format(schema_id)

    def arrivals(self, open_stream: OpenStream) -> DataFrame:
        return open_stream("surges")

    def newest(self, messages: DataFrame) -> DataFrame:
        return get_latest_messages(messages)

    def attempt(self, messages: DataFrame, batch: MicroBatch) -> DataFrame:
        surges = _with_prompts(messages)
        cache_misses = (
            surges.join(self.answers.lookup(surges), "prompt", "anti")
            if self.answers.exists()
            else surges
        )
        failures = self._ask(cache_misses, PROMPTS_PER_CALL, batch)
        if not failures.isEmpty():
            failures = self._ask(failures, 1, batch)
        return surges.join(failures, "prompt").select("msg_key", "failure")

    def settle(self, completed: DataFrame, batch: MicroBatch) -> None:
        surges = _with_prompts(completed)
        recommendations = surges.join(
            self.answers.lookup(surges).withColumnRenamed("answer", "recommendation"),
            "prompt",
        )
        tombstones = completed.filter(col("payload").isNull()).select(
            "msg_key", "payload"
        )
        self.topic.publish(
            self._format.encode(recommendations).unionByName(tombstones), batch.id
        )

    def result(self) -> DataFrame:
        return self._format.decode(self.topic.current())

    def unanswered(self) -> DataFrame:
        """Return the surges pending retry, with their last `failure`, `attempts` and `retry_at`."""
        return surge_format().decode(
            self.waiting.read(), "failure", "attempts", "retry_at"
        )

    def _ask(
        self, prompts: DataFrame, prompts_per_call: int, batch: MicroBatch
    ) -> DataFrame:
        """Run inference, cache successful responses, and return `(prompt, failure)` for failed prompts."""
        limits = (
            self.max_tokens,
            self.concurrency,
            prompts_per_call,
            self.prompts_per_second,
        )
        results = batch.keep(run_inference(prompts, self.model, *limits))
        self.answers.put(results.select("prompt", "answer").dropna())
        return results.select("prompt", "failure").dropna()


class LiveFleetJob(_CameraFeedJob):
    """Maintain a snapshot of each train's latest departure and load, evicting inactive trains.

    The snapshot is also the job's state. `as_of` never decreases, so expired rows are never needed again.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: JobLocations,
        inactivity_timeout: timedelta = fleet.INACTIVITY_TIMEOUT,
    ) -> None:
        super().__init__(spark, locations)
        self.quiet_after = inactivity_timeout
        self.trains = FolderTable(spark, self.path("trains"))
        self._clock = CommitLog(spark, self.path("clock"))

    def process_readings(self, readings: DataFrame, batch: MicroBatch) -> None:
        if batch.id <= self._clock.last_number():
            return
        departures = fleet.departures(readings)
        if self.trains.exists(batch.id):
            departures = fleet.merge_departures(
                departures.unionByName(self.trains.read(batch.id).drop("as_of"))
            )
        last_commit = self._clock.last_entry() or {"as_of": None}
        as_of = get_max_epoch_micros(readings, "rowtime", at_least=last_commit["as_of"])
        self.trains.replace(
            fleet.get_live_departures(departures, as_of, self.quiet_after), batch.id
        )
        self._clock.add(batch.id, {"as_of": as_of})

    def result(self) -> DataFrame:
        return fleet.to_live_trains(self.trains.read())


def _with_prompts(messages: DataFrame) -> DataFrame:
    return (
        surge_format()
        .decode(messages, "msg_key")
        .withColumn("prompt", advice.build_surge_prompt())
    )
