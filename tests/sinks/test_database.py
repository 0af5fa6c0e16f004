from decimal import Decimal

import pytest

from millrace.sinks.database import Database, DatabaseTable
from millrace.workspace import unique_name
from tests.support.tables import at, make_dataframe, collect_tuples


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    return Database.embedded(spark, str(tmp_path_factory.mktemp("derby") / "database"))


def test_append_creates_table_evolves_schema_and_is_idempotent(spark, database):
    table = DatabaseTable(spark, database, unique_name("log"))
    long_text = "é😀 " * 20_000
    table.append(make_dataframe(spark, "id long", [(1,), (1,)]), 0)
    evolved_schema = (
        "id long, note string, amount decimal(6,2), seen timestamp, fine boolean"
    )
    for _ in range(2):
        table.append(
            make_dataframe(
                spark,
                evolved_schema,
                [(2, long_text, Decimal("1.25"), at(0.001), True)],
            ),
            1,
        )
    assert collect_tuples(table.read()) == [(1, *[None] * 4)] * 2 + [
        (2, long_text, Decimal("1.25"), at(0.001), True)
    ]


def test_upsert_matches_keys_exactly_and_deletes_within_scope(spark, database):
    table = DatabaseTable(spark, database, unique_name("keyed"), ["a", "b"])
    schema = "a string, b string, n int"
    table.upsert(
        make_dataframe(
            spark,
            schema,
            [
                ("x", None, 1),
                (None, "x", 1),
                ("x ", None, 1),
                ("X", None, 1),
                ("x", "", 1),
            ],
        )
    )
    table.upsert(
        make_dataframe(spark, schema, [("x", None, 2)]),
        scope=make_dataframe(spark, "a string, b string", [("X", None)] * 2),
    )
    assert collect_tuples(table.read()) == [
        (None, "x", 1),
        ("x", None, 2),
        ("x", "", 1),
        ("x ", None, 1),
    ]


def test_task_retry_does_not_duplicate_rows(spark, database, monkeypatch):
    table = DatabaseTable(spark, database, unique_name("retried"))
    original_load = table._load
    duplicate_counts = iter([2, 0])
    monkeypatch.setattr(
        table,
        "_load",
        lambda df, name: original_load(
            df.union(df.limit(next(duplicate_counts))), name
        ),
    )
    table.append(spark.range(3), 0)
    assert collect_tuples(table.read()) == [(0,), (1,), (2,)]


def test_failed_batch_is_rolled_back_and_can_be_retried(spark, database):
    table = DatabaseTable(spark, database, unique_name("atomic"), ["key"])
    schema = "key string, n int"
    table.upsert(make_dataframe(spark, schema, [("a", 1)]), 0)
    with pytest.raises(Exception, match="duplicate key"):
        table.upsert(make_dataframe(spark, schema, [("a", 2), ("a", 3)]), 1)
    assert collect_tuples(table.read()) == [("a", 1)]
    table.upsert(make_dataframe(spark, schema, [("a", 2)]), 1)
    assert collect_tuples(table.read()) == [("a", 2)]


def test_parallel_connections_write_and_read_all_rows(spark, database):
    table = DatabaseTable(
        spark, Database(database.url, connections=3), unique_name("parallel")
    )
    table.append(spark.range(500))
    assert table.read().rdd.getNumPartitions() == 3
    assert collect_tuples(table.read()) == [(row_id,) for row_id in range(500)]


def test_enabling_tracking_allows_incremental_reads_with_predicate_pushdown(
    spark, database, capsys
):
    def make_df(*rows):
        return make_dataframe(spark, "key long, value long", rows)

    table_name = unique_name("totals")
    plain_table, tracked_table = (
        DatabaseTable(spark, database, table_name, ["key"], tracked=flag)
        for flag in (False, True)
    )
    assert plain_table.last_batch() == -1
    plain_table.upsert(make_df((1, 1), (2, 1)), 0)
    assert not plain_table.is_tracked()
    for batch_id, row in ((1, (2, 2)), (2, (3, 3)), (2, (4, 4))):
        tracked_table.upsert(make_df(row), batch_id)
    assert plain_table.is_tracked() and plain_table.last_batch() == 2
    assert (
        collect_tuples(plain_table.read())
        == collect_tuples(plain_table.stored_between(-1, 2), "key", "value")
        == [(1, 1), (2, 2), (3, 3)]
    )
    assert collect_tuples(plain_table.stored_between(0, 1), "key", "value") == [(2, 2)]
    plain_table.stored_between(0, 1).explain("formatted")
    assert "*GreaterThanOrEqual(row_batch,1)" in capsys.readouterr().out
    with pytest.raises(ValueError, match="needs a batch id"):
        tracked_table.upsert(make_df((5, 5)))
