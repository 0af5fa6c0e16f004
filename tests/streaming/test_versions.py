from pyspark.sql.functions import lit

from millrace.streaming.versions import MAX_VALID_TO, VersionedTable
from tests.support.feeds import make_micro_batch
from tests.support.tables import at, make_dataframe, stored_rows, collect_tuples


def test_add_splits_validity_intervals_and_returns_only_new_or_updated_versions(
    spark, tmp_path, always_probe
):
    table = VersionedTable(spark, str(tmp_path), "key", "time", "sequence")
    steps = [
        ([(10, 1), (30, 3), (30, 2)], [(at(10), at(30)), (at(30), MAX_VALID_TO)]),
        ([(20, 4), (5, 5)], [(at(5), at(10)), (at(20), at(30))]),
        ([(10, 6), (30, 2), (20, 4)], [(at(10), at(20))]),
    ]
    for batch_id, (versions, expected_intervals) in [*enumerate(steps), (2, steps[2])]:
        df = make_dataframe(
            spark,
            "key string, time timestamp, sequence long",
            [("a", at(seconds), seq) for seconds, seq in versions],
        )
        assert (
            collect_tuples(
                table.add(df, make_micro_batch(df, batch_id)), "time", "valid_to"
            )
            == expected_intervals
        )
    assert collect_tuples(table.read(), "time", "valid_to", "sequence") == [
        (at(5), at(10), 5),
        (at(10), at(20), 6),
        (at(20), at(30), 4),
        (at(30), MAX_VALID_TO, 3),
    ]
    assert stored_rows(tmp_path) == 2 + 3 + 1
    assert collect_tuples(
        table.in_force_since(spark.range(1), lit("a"), lit(at(25))), "sequence"
    ) == [(3,), (4,)]
