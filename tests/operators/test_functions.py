from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from millrace.functions import forecasts, geo, numbers, times
from tests.support.tables import at, make_dataframe, collect_tuples


def evaluate_function(spark, sql_type, values, column_fn):
    df = make_dataframe(spark, f"place int, value {sql_type}", enumerate(values))
    return [
        result
        for _, result in collect_tuples(
            df.select("place", column_fn(col("value")).alias("result"))
        )
    ]


def test_parse_instant_requires_iso_timestamp_with_timezone(spark):
    valid = [
        "2025-03-03T00:00:00Z",
        "2025-03-03T02:00:00.000+02:00",
        "2025-03-02T21:00:00-0300",
        "2025-03-03T00:00Z",
    ]
    invalid = [
        "2025-03-03T00:00:00",
        "2025-03-03",
        "2025-02-30T00:00:00Z",
        "2025-03-03T00:00:00Z\n",
        "now",
        None,
    ]
    assert (
        evaluate_function(spark, "string", valid + invalid, times.parse_instant)
        == [at(0)] * 4 + [None] * 6
    )


def test_dates_and_windows_align_to_utc_including_before_epoch(spark):
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC)
    timestamps = [at(0), at(-0.001), before_epoch]
    dates = evaluate_function(spark, "timestamp", timestamps, times.utc_date)
    assert dates == [date(2025, 3, 3), date(2025, 3, 2), date(1969, 12, 31)]
    window_starts = evaluate_function(
        spark,
        "timestamp",
        timestamps,
        lambda ts: times.window_start(ts, timedelta(minutes=10)),
    )
    assert window_starts == [
        at(0),
        at(-600),
        datetime(1969, 12, 31, 23, 50, tzinfo=UTC),
    ]


def test_plain_decimal_avoids_scientific_notation(spark):
    formatted = evaluate_function(
        spark, "double", [2500.0, 1200.25, 1000.1, 12345678901.5], numbers.plain_decimal
    )
    assert formatted == ["2500.0", "1200.25", "1000.1", "12345678901.5"]


def test_parse_digits_accepts_only_ascii_digits_up_to_max_length(spark):
    texts = ["007", "12345", "123456", "-1", " 1", "1\n", "1.0", "١", ""]
    assert (
        evaluate_function(
            spark, "string", texts, lambda text: numbers.parse_digits(text, 5)
        )
        == [7, 12345] + [None] * 7
    )


def test_great_circle_distances_along_equator(spark):
    def distance_from_origin(longitude):
        return geo.great_circle_km(
            geo.position(lit(0.0), lit(0.0)), geo.position(lit(0.0), longitude)
        )

    distances = evaluate_function(
        spark, "double", [0.0, 1.0, 180.0], distance_from_origin
    )
    assert distances == pytest.approx([0, 111.195, 20015.087], abs=1e-3)


def test_student_quantiles_match_t_table(spark):
    quantiles = evaluate_function(
        spark,
        "long",
        [4, 9, 30, 10**6],
        lambda dof: forecasts.student_quantile(0.975, dof),
    )
    assert quantiles == pytest.approx([2.776, 2.262, 2.042, 1.960], rel=1e-3)
