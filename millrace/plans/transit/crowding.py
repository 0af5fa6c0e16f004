"""Aggregate coach headcounts by train and station, and detect anomalies and surges.

Time windows use the message timestamp. A station's time series has one row per five minutes regardless
of the number of trains, so its partitions stay small enough for ordinary window functions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    first,
    lag,
    lit,
    reverse,
    struct,
    try_divide,
    try_element_at,
    when,
)

from millrace.functions.forecasts import AnomalyDetector, autoregressive_forecast
from millrace.functions.times import shift_timestamp, tumbling_window, window_bounds
from millrace.operators.keyed import latest_by_key

SERIES_KEYS = ["metro_line", "direction", "current_station"]
DEPARTURE_KEYS = [
    "metro_line",
    "direction",
    "train_id",
    "current_station",
    "next_station",
]
SCORED_COLUMNS = [*SERIES_KEYS, "agg_window_end", "total_headcount", "active_trains"]
DEPARTURE_WINDOW = timedelta(minutes=1)
STATION_WINDOW = timedelta(minutes=5)
HEADCOUNT_DETECTOR = AnomalyDetector(confidence=0.90, min_history=5, resolution=1)
BASELINE_WINDOWS = 12
SURGE_RATIO = 2.0
SURGE_DISPLAY_DURATION = timedelta(minutes=6)

SERIES_STATE_SCHEMA = "struct<count: bigint, total: double, squares: double, lag_products: double, first: bigint, recent: array<bigint>>"


def aggregate_train_departures(
    readings: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Sum headcounts and count coach messages per departure and one-minute window."""
    totals = readings.groupBy(
        tumbling_window("rowtime", DEPARTURE_WINDOW), *DEPARTURE_KEYS
    ).agg(
        F.sum("headcount").alias("train_headcount"),
        count("*").alias("coach_count"),
        *extra_aggregates
    )
    return totals.select(*window_bounds("departure_window"), "*").drop("window")


def aggregate_station_headcounts(departures: DataFrame) -> DataFrame:
    """Sum headcounts and count distinct trains per line, direction, station and five-minute window."""
    totals = departures.groupBy(
        tumbling_window("departure_window_start", STATION_WINDOW), *SERIES_KEYS
    ).agg(
        F.sum("train_headcount").alias("total_headcount"),
        count_distinct("train_id").alias("active_trains"),
    )
    return totals.select(
        *window_bounds("agg_window"), *SERIES_KEYS, "total_headcount", "active_trains"
    )


def score_headcounts(
    headcounts: DataFrame,
    initial_states: DataFrame | None = None,
    detector: AnomalyDetector = HEADCOUNT_DETECTOR,
) -> DataFrame:
    """Score each headcount against its series' history and add the trailing mean `baseline_avg`.

    The `earlier` column holds the series state before each row. `initial_states` provides a `state` to resume from.
    """
    prior_state = col("earlier")
    stats = (
        prior_state[name]
        for name in ("count", "total", "squares", "lag_products", "first")
    )
    forecast = autoregressive_forecast(*stats, _last_headcount(prior_state))
    recent_total = aggregate(
        prior_state["recent"], lit(0).cast("long"), lambda acc, x: acc + x
    )
    headcounts_with_state = _with_series_state(
        headcounts.select(*SCORED_COLUMNS), initial_states
    )
    scored = detector.score(
        headcounts_with_state, col("total_headcount"), prior_state["count"], forecast
    )
    return scored.withColumn(
        "baseline_avg", try_divide(recent_total, array_size(prior_state["recent"]))
    )


def state_after_row() -> Column:
    """Return the `earlier` state struct updated with the current row's headcount."""
    prior_state = col("earlier")
    headcount = col("total_headcount")
    return _state(
        prior_state,
        _state_increments(headcount, _last_headcount(prior_state)),
        headcount,
        array(headcount),
    )


def detect_surges(scores: DataFrame, ratio: float = SURGE_RATIO) -> DataFrame:
    """Return headcounts of at least `ratio` times their baseline. The model's anomaly flag is informational only."""
    surges = scores.filter(col("total_headcount") >= ratio * col("baseline_avg"))
    return surges.select(
        *SCORED_COLUMNS, "baseline_avg", col("is_anomaly").alias("model_flagged")
    )


def get_active_surges(
    all_surges: DataFrame,
    stations: DataFrame,
    as_of: Column,
    display_duration: timedelta = SURGE_DISPLAY_DURATION,
) -> DataFrame:
    """Return each series' latest surge if no older than `display_duration`, skipping stations without coordinates."""
    recent_surges = all_surges.drop("model_flagged").filter(
        col("agg_window_end") >= shift_timestamp(as_of, -display_duration)
    )
    baseline = col("baseline_avg")
    positions = stations.select(
        col("station").alias("current_station"), "latitude", "longitude"
    )
    return (
        latest_by_key(recent_surges, SERIES_KEYS, ["agg_window_end"])
        .withColumn(
            "surge_ratio", when(baseline > 0, col("total_headcount") / baseline)
        )
        .join(positions.filter(col("latitude").isNotNull()), "current_station")
        .select(*recent_surges.columns, "surge_ratio", "latitude", "longitude")
    )


def _with_series_state(
    headcounts: DataFrame, initial_states: DataFrame | None
) -> DataFrame:
    headcounts_with_state = (
        headcounts.withColumn("state", lit(None).cast(SERIES_STATE_SCHEMA))
        if initial_states is None
        else headcounts.join(initial_states, SERIES_KEYS, "left")
    )
    initial_state = col("state")
    headcount = col("total_headcount")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("agg_window_end")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    sums = {
        name: F.sum(term).over(history_window)
        for name, term in _state_increments(headcount, col("_previous")).items()
    }
    recent_values = collect_list(headcount).over(
        series_window.rowsBetween(-BASELINE_WINDOWS, -1)
    )
    return headcounts_with_state.withColumn(
        "_previous",
        coalesce(lag(headcount).over(series_window), _last_headcount(initial_state)),
    ).select(
        *headcounts.columns,
        _state(
            initial_state, sums, first(headcount).over(history_window), recent_values
        ).alias("earlier")
    )


def _state_increments(
    headcount: Column, previous_headcount: Column
) -> dict[str, Column]:
    """Return one row's contribution to each running sum in the state."""
    value = headcount.cast("double")
    return {
        "count": lit(1),
        "total": value,
        "squares": value * value,
        "lag_products": value * previous_headcount,
    }


def _state(
    prior_state: Column,
    increments: dict[str, Column],
    first_value: Column,
    recent_values: Column,
) -> Column:
    zero = lit(0)
    sums = (
        (coalesce(prior_state[name], zero) + coalesce(term, zero)).alias(name)
        for name, term in increments.items()
    )
    values = concat(coalesce(prior_state["recent"], array()), recent_values)
    baseline_values = reverse(F.slice(reverse(values), 1, BASELINE_WINDOWS))
    return struct(
        *sums,
        coalesce(prior_state["first"], first_value).alias("first"),
        baseline_values.alias("recent")
    )


def _last_headcount(state: Column) -> Column:
    return try_element_at(state["recent"], lit(-1))
