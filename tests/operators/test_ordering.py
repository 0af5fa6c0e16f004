import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from millrace.operators.as_of import as_of_join
from millrace.operators.keyed import earliest_by_key, null_safe_join, latest_by_key
from millrace.operators.ordering import (
    NearestNonNull,
    Ordering,
    Sum,
    include_current_row,
)
from millrace.operators.patterns import match_consecutive_rows, previous
from tests.support.tables import at, make_dataframe, sort_rows, collect_tuples

SCHEMA = "key string, time int, id int, value int"


def generate_skewed_rows(count=300):
    rng = random.Random(1)
    keys = ["hot"] * 4 + [None] * 3 + list("abcde")
    values = [None, None, 1, 2, 3, 4, 5]
    return [
        (rng.choice(keys), rng.randrange(12), row_id, rng.choice(values))
        for row_id in range(count)
    ]


def make_measures():
    return {"total": Sum(col("value")), "nearest": NearestNonNull(col("value"))}


def reference_running_aggregates(rows, backwards=False):
    for _, group in groupby(sort_rows(rows), key=lambda row: row[0]):
        total, nearest = 0, None
        for _, _, row_id, value in list(group)[:: -1 if backwards else 1]:
            yield row_id, total, nearest
            total = total + (value or 0)
            nearest = value or nearest


@pytest.fixture(params=["whole keys", "sliced keys"])
def any_slicing(request):
    if request.param == "sliced keys":
        request.getfixturevalue("small_slices")


def test_running_aggregates_match_reference_in_both_directions(spark, any_slicing):
    df = make_dataframe(spark, SCHEMA, generate_skewed_rows())
    ordering = Ordering(df, ["key"], ["time", "id"])
    result_df = ordering.with_later(
        ordering.with_earlier(df, make_measures()), make_measures()
    )
    assert collect_tuples(result_df.select("id", "earlier.*")) == sorted(
        reference_running_aggregates(generate_skewed_rows())
    )
    assert collect_tuples(result_df.select("id", "later.*")) == sorted(
        reference_running_aggregates(generate_skewed_rows(), backwards=True)
    )


def test_duplicates_count_once_within_and_across_slices(spark, any_slicing):
    df = make_dataframe(
        spark, SCHEMA, generate_skewed_rows() + generate_skewed_rows()[::3]
    )
    ordering = Ordering(df, ["key"], ["time", "id"])
    deduplicated_df = ordering.with_earlier(ordering.distinct(df), make_measures())
    assert collect_tuples(deduplicated_df.select("id", "earlier.*")) == sorted(
        reference_running_aggregates(generate_skewed_rows())
    )


def test_running_aggregates_resume_from_previous_batch_state(spark, any_slicing):
    df = make_dataframe(spark, SCHEMA, generate_skewed_rows())
    ordering = Ordering(df, ["key"], ["time", "id"])
    first_batch_df = ordering.with_earlier(df.filter("time < 6"), make_measures())
    state_df = latest_by_key(
        first_batch_df.withColumn("state", include_current_row(make_measures())),
        ["key"],
        ["time", "id"],
    )
    second_batch_df = ordering.with_earlier(
        df.filter("time >= 6"), make_measures(), state_df
    )
    assert collect_tuples(
        first_batch_df.unionByName(second_batch_df).select("id", "earlier.*")
    ) == sorted(reference_running_aggregates(generate_skewed_rows()))


def test_slice_boundaries_from_biased_sample_give_exact_results(spark, small_slices):
    df = make_dataframe(spark, SCHEMA, generate_skewed_rows())
    ordering = Ordering(df.filter("time = 3"), ["key"], ["time", "id"])
    assert collect_tuples(
        ordering.with_earlier(df, make_measures()).select("id", "earlier.*")
    ) == sorted(reference_running_aggregates(generate_skewed_rows()))


def test_splits_hot_key_with_identical_timestamps(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(600_000).select("id", key.alias("key"), lit(0).alias("time"))
    numbered_df = Ordering(df, ["key"], ["time", "id"]).with_earlier(
        df, {"rows": Sum(lit(1))}
    )
    assert (
        numbered_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 80_000
    )
    assert numbered_df.filter("key = -1 AND earlier.rows * 3 <> id").isEmpty()


def test_matching_scales_to_thousands_of_slices(spark, small_slices, monkeypatch):
    monkeypatch.setattr("millrace.operators.ordering.SLICES_PER_TASK", 2000)
    df = spark.range(100_000).select("id", (col("id") * 0).alias("key"))
    matches_df = match_consecutive_rows(
        df, ["key"], ["id"], col("id") > previous("id"), overlap=False
    )
    assert collect_tuples(matches_df.groupBy(col("id") % 2).count()) == [(1, 50_000)]


@pytest.mark.parametrize("overlap", [True, False])
def test_consecutive_pairs_match_reference(spark, any_slicing, overlap):
    expected = []
    for _, group in groupby(sort_rows(generate_skewed_rows()), key=lambda row: row[0]):
        prev_row = None
        for _, _, row_id, value in group:
            is_match = (
                prev_row is not None
                and None not in (value, prev_row[1])
                and value + 2 > prev_row[1]
            )
            if is_match:
                expected.append((prev_row[0], row_id))
            prev_row = None if is_match and not overlap else (row_id, value)
    df = make_dataframe(spark, SCHEMA, generate_skewed_rows())
    matches_df = match_consecutive_rows(
        df, ["key"], ["time", "id"], col("value") + 2 > previous("value"), overlap
    )
    assert collect_tuples(
        matches_df.select(previous("id").alias("first"), "id")
    ) == sorted(expected)


def test_non_overlapping_matches_alternate_across_slices(spark, small_slices):
    df = make_dataframe(
        spark, SCHEMA, [("k", 0, row_id, row_id) for row_id in range(101)]
    )
    matches_df = match_consecutive_rows(
        df, ["key"], ["time", "id"], col("value") > previous("value"), overlap=False
    )
    assert collect_tuples(matches_df, "id") == [
        (row_id,) for row_id in range(1, 101, 2)
    ]


def test_as_of_join_returns_effective_version_including_nulls(spark, any_slicing):
    versions = [
        ("u", at(10), 1, "first"),
        ("u", at(20), 3, None),
        ("u", at(20), 2, "overwritten"),
    ]
    events = [
        ("u", at(9)),
        ("u", at(10)),
        ("u", at(19)),
        ("u", at(19)),
        ("u", at(20)),
        ("stranger", at(30)),
    ]
    joined_df = as_of_join(
        make_dataframe(spark, "user string, time timestamp", events),
        make_dataframe(
            spark, "user string, time timestamp, sequence long, region string", versions
        ),
        "user",
        "time",
        "sequence",
    )
    first_version = {"region": "first"}
    null_region_version = {"region": None}
    assert [row[2] for row in collect_tuples(joined_df)] == [
        None,
        None,
        first_version,
        first_version,
        first_version,
        null_region_version,
    ]


def test_keyed_operators_select_whole_rows_and_support_null_keys(spark):
    df = make_dataframe(
        spark,
        "key string, position int, value string",
        [(None, 1, "a"), (None, 2, None), (None, None, "b")],
    )
    assert collect_tuples(latest_by_key(df, ["key"], ["position"])) == [(None, 2, None)]
    assert collect_tuples(earliest_by_key(df, ["key"], ["position"])) == [
        (None, None, "b")
    ]
    assert null_safe_join(df, df.select("key").distinct(), ["key"], "semi").count() == 3


def test_join_to_own_aggregate_uses_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 999) AS key"
    )
    joined_df = null_safe_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
