"""Train positions, passenger loads and travel times between stations, based on camera event time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    rint,
    struct,
)

from millrace.functions.geo import interpolate_position
from millrace.functions.times import (
    timestamp_literal,
    get_max_epoch_micros,
    to_micros,
    micros_between,
    seconds_between,
    shift_timestamp,
)
from millrace.operators.keyed import latest_by_key
from millrace.operators.ordering import Ordering
from millrace.operators.patterns import previous, previous_row_measure
from millrace.plans.transit.stations import with_positions

SEGMENT_KEYS = ["metro_line", "direction", "current_station", "next_station"]
INACTIVITY_TIMEOUT = timedelta(minutes=20)
DEFAULT_HOP_SECONDS = 130
DELAY_THRESHOLD = timedelta(seconds=60)


def departures(readings: DataFrame) -> DataFrame:
    """Aggregate readings by train and event time (including null), taking the segment from the first message."""
    return merge_departures(
        readings.select(
            "train_id",
            col("event_time").alias("departure_time"),
            *SEGMENT_KEYS,
            "headcount",
            lit(1).alias("coach_count"),
            col("msg_offset").alias("first_offset"),
            col("rowtime").alias("last_message"),
        )
    )


def merge_departures(partial_departures: DataFrame) -> DataFrame:
    """Merge partial aggregates for departures whose messages span multiple batches."""
    merged = partial_departures.groupBy("train_id", "departure_time").agg(
        min_by(struct(*SEGMENT_KEYS), "first_offset").alias("stretch"),
        F.sum("headcount").alias("headcount"),
        F.sum("coach_count").alias("coach_count"),
        F.min("first_offset").alias("first_offset"),
        F.max("last_message").alias("last_message"),
    )
    return merged.select(
        *(
            f"stretch.{name}" if name in SEGMENT_KEYS else name
            for name in partial_departures.columns
        )
    )


def get_live_departures(
    all_departures: DataFrame,
    as_of: int | None,
    inactivity_timeout: timedelta = INACTIVITY_TIMEOUT,
) -> DataFrame:
    """Return each train's latest departure, unless it is more than `inactivity_timeout` before `as_of`."""
    recent_departures = all_departures.filter(
        col("departure_time")
        >= shift_timestamp(timestamp_literal(as_of), -inactivity_timeout)
    )
    return latest_by_key(
        recent_departures, ["train_id"], ["departure_time"]
    ).withColumn("as_of", timestamp_literal(as_of))


def to_live_trains(live_departures: DataFrame) -> DataFrame:
    """Return live departures without the columns used only for merging batches."""
    return live_departures.select(
        "train_id", *SEGMENT_KEYS, "departure_time", "headcount", "coach_count", "as_of"
    )


def get_live_trains(
    all_departures: DataFrame, inactivity_timeout: timedelta = INACTIVITY_TIMEOUT
) -> DataFrame:
    """Return the live trains as of the latest message. Expects materialized `departures` output."""
    return to_live_trains(
        get_live_departures(
            all_departures,
            get_max_epoch_micros(all_departures, "last_message"),
            inactivity_timeout,
        )
    )


def compute_segment_load(trains: DataFrame) -> DataFrame:
    """Count passengers and live trains on each segment between two stations."""
    segment_load = trains.groupBy(*SEGMENT_KEYS).agg(
        F.sum("headcount").alias("headcount"), count("*").alias("trains_counted")
    )
    return segment_load.withColumn("is_shared", col("trains_counted") > 1)


def compute_network_load(trains: DataFrame, lines: DataFrame) -> DataFrame:
    """Count live trains and passengers per selected line, plus a grand total row with a null `metro_line`."""
    selected_trains = trains.join(
        lines.select("metro_line").distinct(), "metro_line", "semi"
    )
    aggregates = count("*").alias("active_trains"), coalesce(
        F.sum("headcount"), lit(0)
    ).alias("total_onboard")
    return (
        selected_trains.groupBy("metro_line")
        .agg(*aggregates)
        .unionByName(selected_trains.agg(*aggregates), allowMissingColumns=True)
    )


def interpolate_train_positions(
    trains: DataFrame, stations: DataFrame, legs: DataFrame
) -> DataFrame:
    """Interpolate each live train's position between stations from the elapsed fraction of its line's mean hop time."""
    mean_hop_seconds = rint(avg("travel_seconds")).cast("int").alias("hop_seconds")
    line_hop_times = (
        legs.filter(col("direction") == "UP")
        .groupBy("metro_line")
        .agg(mean_hop_seconds)
    )
    elapsed_fraction = seconds_between("departure_time", "as_of") / col("hop_seconds")
    return (
        with_positions(
            trains, stations, current_station="origin", next_station="destination"
        )
        .join(line_hop_times, "metro_line", "left")
        .fillna({"hop_seconds": DEFAULT_HOP_SECONDS})
        .withColumn("fraction", least(greatest(elapsed_fraction, lit(0.0)), lit(1.0)))
        .withColumn(
            "position",
            interpolate_position(col("origin"), col("destination"), col("fraction")),
        )
        .select(
            "train_id",
            *SEGMENT_KEYS,
            "headcount",
            "hop_seconds",
            "fraction",
            "position.*",
        )
    )


def compute_hop_delays(
    all_departures: DataFrame,
    legs: DataFrame,
    delay_threshold: timedelta = DELAY_THRESHOLD,
) -> DataFrame:
    """Compare observed and planned travel times for each leg. Expects materialized `departures` output.

    A hop spans two consecutive departures of a train, provided the second is from the first one's `next_station`.
    """
    timestamped_departures = all_departures.filter(col("departure_time").isNotNull())
    leg_keys = ["metro_line", "direction", "station", "next_station"]
    hops = (
        Ordering(timestamped_departures, ["train_id"], ["departure_time"])
        .with_earlier(
            timestamped_departures,
            previous_row_measure("departure_time", *SEGMENT_KEYS),
        )
        .filter(previous("next_station") == col("current_station"))
        .select(
            *map(previous, SEGMENT_KEYS),
            micros_between(previous("departure_time"), "departure_time"),
        )
        .toDF(*leg_keys, "micros")
    )
    is_late = col("micros") > col("travel_seconds") * 10**6 + to_micros(delay_threshold)
    return (
        hops.join(legs, leg_keys)
        .groupBy(
            "metro_line",
            "direction",
            "leg_index",
            "station",
            "next_station",
            "travel_seconds",
        )
        .agg(
            count("*").alias("hop_count"),
            (avg("micros") / 1e6).alias("mean_seconds"),
            (F.max("micros") / 1e6).alias("max_seconds"),
            count_if(is_late).alias("late_hops"),
        )
        .withColumnRenamed("travel_seconds", "planned_seconds")
    )
