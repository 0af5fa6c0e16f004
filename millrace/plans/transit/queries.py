"""Transit queries that run against an input data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.plans.transit import cameras, crowding, fleet, jobs, routes, stations
from millrace.sinks.folder_table import publish
from millrace.sources.tables import read_table
from millrace.streaming.job import JobLocations
from millrace.workspace import materialize, new_temp_path


def camera_message_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest camera messages and return the table of valid ones. Invalid messages are quarantined."""
    return cameras.ingest(
        read_table(spark, data_dir, "camera_messages"), new_temp_path(spark, "cameras")
    ).accepted


def camera_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the invalid camera messages with their failed validation rules."""
    return publish(
        cameras.rejects(_read_decoded_messages(spark, data_dir)),
        new_temp_path(spark, "quarantine"),
    )


def train_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger counts per train departure and one-minute window."""
    return crowding.aggregate_train_departures(_read_valid_readings(spark, data_dir))


def station_headcounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger and train counts per station, direction and five-minute window."""
    return crowding.aggregate_station_headcounts(train_departures(spark, data_dir))


def station_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each station headcount against a 90% interval derived from earlier values in its series."""
    return crowding.score_headcounts(station_headcounts(spark, data_dir)).drop(
        "earlier", "baseline_avg"
    )


def station_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station headcounts that are at least twice their baseline, across the full history."""
    return crowding.detect_surges(
        crowding.score_headcounts(station_headcounts(spark, data_dir))
    )


def active_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surges active as of the latest message, with station coordinates."""
    last_message = F.max("rowtime").alias("last_message")
    departures = materialize(
        crowding.aggregate_train_departures(
            _read_valid_readings(spark, data_dir), last_message
        )
    )
    scores = crowding.score_headcounts(
        crowding.aggregate_station_headcounts(departures)
    )
    as_of = departures.agg(F.max("last_message")).scalar()
    return crowding.get_active_surges(
        crowding.detect_surges(scores), _build_station_directory(spark, data_dir), as_of
    )


def live_train_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest departure of each train that is live as of the latest message."""
    return fleet.get_live_trains(_build_departures(spark, data_dir))


def segment_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current passenger and train counts per track segment."""
    return fleet.compute_segment_load(live_train_state(spark, data_dir))


def network_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current train and passenger counts per known line, plus a grand total."""
    return fleet.compute_network_load(
        live_train_state(spark, data_dir), _read_stops(spark, data_dir)
    )


def train_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimated position of each live train."""
    trains = live_train_state(spark, data_dir)
    return fleet.interpolate_train_positions(
        trains,
        materialize(_build_station_directory(spark, data_dir)),
        route_legs(spark, data_dir),
    )


def hop_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and planned travel times for each leg."""
    return fleet.compute_hop_delays(
        _build_departures(spark, data_dir), route_legs(spark, data_dir)
    )


def clean_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned station name for each surveyed point."""
    cleaned = stations.clean_names(read_table(spark, data_dir, "station_points"))
    return cleaned.select(
        "row_no", col("station_name").alias("raw_name"), "clean_name", "renamed"
    )


def stop_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stop's coordinates and their source."""
    return stations.interpolate_stop_coordinates(
        _read_stops(spark, data_dir), read_table(spark, data_dir, "station_points")
    )


def suspicious_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacent stops whose coordinates are implausibly far apart given their track distance."""
    return stations.suspicious_gaps(
        _read_stops(spark, data_dir),
        materialize(_build_station_directory(spark, data_dir)),
    )


def route_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's legs in both directions, with planned travel times."""
    return routes.build_route_legs(_read_stops(spark, data_dir))


def station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest planned travel time for each pair of connected stations."""
    return routes.compute_station_travel_times(_read_stops(spark, data_dir))


def station_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the station directory."""
    points = read_table(spark, data_dir, "station_points")
    return stations.publish_directory(
        _read_stops(spark, data_dir), points, new_temp_path(spark, "stations")
    )


def live_fleet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the snapshot of live trains."""
    return (
        jobs.LiveFleetJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def surge_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the published surges."""
    return (
        jobs.SurgeDetectionJob(spark, JobLocations.fresh(spark, data_dir))
        .catch_up()
        .result()
    )


def surge_advice_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages and return the offline advisor's published recommendation for each surge."""
    detection_job = jobs.SurgeDetectionJob(
        spark, JobLocations.fresh(spark, data_dir)
    ).catch_up()
    return (
        jobs.SurgeAdviceJob(
            spark, JobLocations.fresh(spark, detection_job.locations.output)
        )
        .catch_up()
        .result()
    )


def _read_decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return cameras.decode(read_table(spark, data_dir, "camera_messages"))


def _read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cameras.select_valid_readings(_read_decoded_messages(spark, data_dir))


def _build_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(fleet.departures(_read_valid_readings(spark, data_dir)))


def _read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "route_stops")


def _build_station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return stations.build_station_directory(stop_coordinates(spark, data_dir))
