"""Build the station directory from surveyed coordinates, manual corrections and route data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    last,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    trim,
    try_divide,
    when,
)

from millrace.functions.geo import great_circle_km, interpolate_position, position
from millrace.operators.keyed import latest_by_key
from millrace.plans.transit.routes import stop_order_window, build_segments
from millrace.session import run_concurrently
from millrace.sinks.folder_table import publish
from millrace.workspace import Scratch

# Annotations to strip from surveyed station names, applied in this order.
NAME_ANNOTATION_PATTERNS = (
    r"\[Conn:[^\]]*\]",
    r"Conn:[\p{L}\p{N}_]+",
    r"(?i)\((First|Last)[^)]*\)",
)
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
# Flag adjacent stops whose great-circle distance exceeds both the km threshold and this multiple of track distance.
SUSPICIOUS_KM = 3.0
SUSPICIOUS_TRACK_MULTIPLE = 2.5


def clean_names(points: DataFrame) -> DataFrame:
    """Return surveyed points with a `clean_name` stripped of annotations and extra whitespace.

    Known misspellings are corrected and flagged as `renamed`.
    """
    name = col("station_name")
    for pattern in NAME_ANNOTATION_PATTERNS:
        name = regexp_replace(name, pattern, "")
    corrections = (
        _filter_by_kind(points, "rename")
        .dropna(subset=["new_name"])
        .select("station_name", "new_name", "row_no")
    )
    renames = (
        latest_by_key(corrections, ["station_name"], ["row_no"])
        .drop("row_no")
        .toDF("tidied", "corrected")
    )
    return (
        _filter_by_kind(points, "survey")
        .withColumn("tidied", trim(regexp_replace(name, WHITESPACE_PATTERN, " ")))
        .join(renames, "tidied", "left")
        .select(
            *points.columns,
            coalesce("corrected", "tidied").alias("clean_name"),
            col("corrected").isNotNull().alias("renamed"),
        )
    )


def get_known_positions(points: DataFrame) -> DataFrame:
    """Return each station's latest override, falling back to its latest surveyed position unless discarded."""
    position_columns = (
        "kind",
        "row_no",
        position(col("latitude"), col("longitude")).alias("position"),
    )
    discarded = _filter_by_kind(points, "discard").select(
        col("station_name").alias("station")
    )
    surveyed = clean_names(points).select(
        col("clean_name").alias("station"), *position_columns
    )
    overrides = _filter_by_kind(points, "override").select(
        col("station_name").alias("station"), *position_columns
    )
    candidates = overrides.unionByName(
        surveyed.join(discarded, "station", "anti")
    ).filter(col("position").isNotNull())
    deduplicated = latest_by_key(
        candidates, ["station"], [col("kind") == "override", "row_no"]
    )
    return deduplicated.select("station", "position", col("kind").alias("origin"))


def interpolate_stop_coordinates(stops: DataFrame, points: DataFrame) -> DataFrame:
    """Return each stop's coordinates, interpolating missing ones evenly between the nearest known stops."""

    def get_last_known_stop(sort_order: Column) -> Column:
        line_window = Window.partitionBy("metro_line").orderBy(sort_order)
        known_stop = when(col("position").isNotNull(), struct("place", "position"))
        return last(known_stop, ignorenulls=True).over(line_window)

    prev_known = col("behind")
    next_known = col("ahead")
    fraction = try_divide(
        col("place") - prev_known["place"], next_known["place"] - prev_known["place"]
    )
    fallback_origin = when(col("position").isNotNull(), "interpolated").otherwise(
        "missing"
    )
    return (
        stops.join(get_known_positions(points), "station", "left")
        .withColumn("place", row_number().over(stop_order_window()))
        .withColumns(
            {
                "behind": get_last_known_stop(asc("stop_seq")),
                "ahead": get_last_known_stop(desc("stop_seq")),
            }
        )
        .withColumn(
            "position",
            coalesce(
                "position",
                interpolate_position(
                    prev_known["position"], next_known["position"], fraction
                ),
            ),
        )
        .select(
            "stop_id",
            "metro_line",
            "station",
            "position.*",
            coalesce("origin", fallback_origin).alias("origin"),
        )
    )


def build_station_directory(coordinates: DataFrame) -> DataFrame:
    """Aggregate the output of `interpolate_stop_coordinates` to one row per station.

    Each row holds the station's first non-null position and its lines, both in `stop_id` order.
    """
    stop_position = when(
        col("latitude").isNotNull(), struct("stop_id", "latitude", "longitude")
    )
    lines = sort_array(collect_list(struct("stop_id", "metro_line")))["metro_line"]
    return (
        coordinates.groupBy("station", "metro_line")
        .agg(F.min("stop_id").alias("stop_id"), F.min(stop_position).alias("located"))
        .groupBy("station")
        .agg(
            *(
                F.round(F.min("located")[axis], 6).alias(axis)
                for axis in ("latitude", "longitude")
            ),
            lines.alias("metro_lines"),
            (count("*") > 1).alias("is_interchange"),
        )
    )


def with_positions(
    df: DataFrame, directory: DataFrame, **column_mapping: str
) -> DataFrame:
    """Join station positions for each `station_column=position_column` pair, dropping rows with no position."""
    positions = directory.filter(col("latitude").isNotNull()).select(
        "station", struct("latitude", "longitude")
    )
    for station_column, position_column in column_mapping.items():
        df = df.join(positions.toDF(station_column, position_column), station_column)
    return df


def suspicious_gaps(stops: DataFrame, directory: DataFrame) -> DataFrame:
    """Find adjacent stops that are implausibly far apart given their track distance, indicating bad coordinates."""
    track_km = col("track_km")
    straight_km = great_circle_km(col("start"), col("end"))
    return (
        with_positions(
            build_segments(stops), directory, station="start", next_station="end"
        )
        .filter(
            (straight_km > SUSPICIOUS_KM)
            & (straight_km > SUSPICIOUS_TRACK_MULTIPLE * track_km)
        )
        .select(
            "metro_line",
            "stop_seq",
            col("station").alias("from_station"),
            col("next_station").alias("to_station"),
            bround(track_km, 1).alias("track_km"),
            bround(straight_km, 1).alias("straight_km"),
        )
    )


def publish_directory(
    stops: DataFrame, points: DataFrame, output_path: str
) -> DataFrame:
    """Write the station directory under `output_path` and return it.

    Also writes reports of stops with missing coordinates and of suspicious gaps.
    """
    with Scratch(stops.sparkSession) as scratch:
        coordinates = scratch.keep(interpolate_stop_coordinates(stops, points))
        directory = publish(
            build_station_directory(coordinates), f"{output_path}/directory"
        )
        run_concurrently(
            stops.sparkSession,
            lambda: publish(
                coordinates.filter(col("origin") == "missing"),
                f"{output_path}/unplaced_stops",
            ),
            lambda: publish(
                suspicious_gaps(stops, directory), f"{output_path}/suspicious_gaps"
            ),
        )
    return directory


def _filter_by_kind(points: DataFrame, kind: str) -> DataFrame:
    return points.filter(col("kind") == kind)
