"""Planned route legs and travel times. Each line has only tens of stops, so per-line window partitions are small."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    last,
    lead,
    lit,
    pmod,
    rint,
    row_number,
    struct,
)

from millrace.operators.graphs import (
    select_cheapest_paths,
    extend_paths,
    shortest_paths,
)
from millrace.workspace import materialize

ROUTE_KEYS = ["metro_line", "direction"]
MIN_LEG_SECONDS = 60


def stop_order_window() -> WindowSpec:
    """Return a window partitioned by line, with stops ordered in the `UP` direction."""
    return Window.partitionBy("metro_line").orderBy("stop_seq")


def build_segments(stops: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive stops, with `next_station`, `track_km` and the line's `terminus`."""
    line_window = stop_order_window()
    full_line_window = line_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return stops.select(
        "metro_line",
        "stop_seq",
        "station",
        lead("station").over(line_window).alias("next_station"),
        (lead("dist_km").over(line_window) - col("dist_km")).alias("track_km"),
        last(struct("dist_km", "run_seconds")).over(full_line_window).alias("terminus"),
    ).filter(col("next_station").isNotNull())


def compute_segment_times(stops: DataFrame) -> DataFrame:
    """Prorate each line's run time across its segments by distance, in whole seconds and at least `MIN_LEG_SECONDS`."""
    line_km = col("terminus.dist_km")
    prorated_seconds = rint(
        col("track_km") / line_km * col("terminus.run_seconds")
    ).cast("long")
    return (
        build_segments(stops)
        .filter(line_km > 0)
        .withColumn("travel_seconds", greatest(prorated_seconds, lit(MIN_LEG_SECONDS)))
    )


def build_route_legs(stops: DataFrame) -> DataFrame:
    """Build each line's legs in the `UP` and reverse `DOWN` directions, with start offsets in seconds."""

    def build_leg(
        direction: str, sort_key: Column, from_column: str, to_column: str
    ) -> Column:
        endpoints = col(from_column).alias("station"), col(to_column).alias(
            "next_station"
        )
        return struct(
            lit(direction).alias("direction"), sort_key.alias("place"), *endpoints
        )

    stop_seq = col("stop_seq").cast("long")
    directed_legs = array(
        build_leg("UP", stop_seq, "station", "next_station"),
        build_leg("DOWN", -stop_seq, "next_station", "station"),
    )
    route_window = Window.partitionBy(*ROUTE_KEYS).orderBy("place")
    return (
        compute_segment_times(stops)
        .select("metro_line", inline(directed_legs), "travel_seconds")
        .select(
            *ROUTE_KEYS,
            (row_number().over(route_window) - 1).alias("leg_index"),
            "station",
            "next_station",
            "travel_seconds",
            (F.sum("travel_seconds").over(route_window) - col("travel_seconds")).alias(
                "start_offset"
            ),
        )
    )


def locate_on_route(probes: DataFrame, legs: DataFrame) -> DataFrame:
    """Find the leg reached after `offset_seconds` on each probe's line and direction, wrapping around at the end."""
    legs_with_duration = legs.withColumn(
        "route_seconds", F.sum("travel_seconds").over(Window.partitionBy(*ROUTE_KEYS))
    )
    offset = pmod("offset_seconds", "route_seconds")
    start = col("start_offset")
    matched = probes.join(legs_with_duration, ROUTE_KEYS).filter(
        (start <= offset) & (offset < start + col("travel_seconds"))
    )
    return matched.select(
        *probes.columns,
        offset.alias("route_offset"),
        "leg_index",
        "station",
        "next_station",
    )


def compute_station_travel_times(stops: DataFrame) -> DataFrame:
    """Compute the fastest planned journey for each pair of connected stations, breaking ties by fewest legs.

    A journey is a sequence of single-line rides, and transfers are only possible at interchanges.
    The shortest-path search therefore covers only interchanges, and paths are then extended by a ride at each end.
    """
    stop_counts = stops.groupBy("station").count()
    interchanges = stop_counts.filter(col("count") > 1).select("station")

    def filter_to_interchanges(paths: DataFrame, endpoint_column: str) -> DataFrame:
        return paths.join(interchanges.toDF(endpoint_column), endpoint_column, "semi")

    rides = materialize(_build_ride_edges(build_route_legs(stops)))
    transfer_rides = filter_to_interchanges(rides, "origin")
    interchange_paths = extend_paths(
        shortest_paths(filter_to_interchanges(transfer_rides, "target")), transfer_rides
    )
    journeys = extend_paths(
        rides, select_cheapest_paths(interchange_paths.unionByName(transfer_rides))
    )
    return journeys.toDF("from_station", "to_station", "travel_seconds", "leg_count")


def _build_ride_edges(legs: DataFrame) -> DataFrame:
    board = legs.alias("board")
    alight = legs.alias("alight")
    rides = board.join(alight, ROUTE_KEYS).filter("board.leg_index <= alight.leg_index")
    return rides.selectExpr(
        "board.station AS origin",
        "alight.next_station AS target",
        "alight.start_offset + alight.travel_seconds - board.start_offset AS cost",
        "alight.leg_index - board.leg_index + 1 AS steps",
    )
