import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col, xxhash64

from millrace.sinks import lake
from millrace.sinks.folder_table import FolderTable, publish
from millrace.workspace import unique_name
from tests.support.tables import make_dataframe, stored_rows, collect_tuples


@pytest.fixture
def table(spark, tmp_path):
    return lake.LakeTable(spark, str(tmp_path / "it's a lake"), unique_name("lake"))


def test_append_is_atomic_and_idempotent(spark, table):
    table.append(spark.range(2), 0)
    table.append(spark.range(2, 4), 1)
    table.append(spark.range(2, 4), 1)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(4, 100, numPartitions=4).filter(
                assert_true(col("id") < 99).isNull()
            ),
            2,
        )
    spark.catalog.refreshTable(table.name)
    assert collect_tuples(spark.table(table.name)) == [(0,), (1,), (2,), (3,)]


def test_new_columns_are_added_and_survive_dropped_catalog_entry(spark, table):
    table.append(make_dataframe(spark, "id long", [(1,)]))
    table.append(make_dataframe(spark, "id long, place string", [(2, "hall")]))
    table.append(make_dataframe(spark, "id long", [(3,)]))
    expected = [(1, None), (2, "hall"), (3, None)]
    assert collect_tuples(spark.table(table.name)) == expected
    spark.sql(f"DROP TABLE {table.name}")
    assert collect_tuples(table.by_name()) == expected


def test_preview_returns_first_rows_and_total_count(spark, table):
    table.append(spark.range(50, 0, -1))
    assert collect_tuples(lake.preview_table(spark, table.name, ["id"], count=2)) == [
        (1, 50),
        (2, 50),
    ]


def test_append_rejects_type_change_and_table_name_conflict(spark, table, tmp_path):
    table.append(make_dataframe(spark, "id long", [(1,)]))
    with pytest.raises(TypeError, match="bigint"):
        table.append(make_dataframe(spark, "id string", [("x",)]))
    with pytest.raises(ValueError, match="belongs to another table"):
        lake.LakeTable(spark, str(tmp_path / "other"), table.name).append(
            spark.range(5)
        )
    assert collect_tuples(table.by_name()) == [(1,)]


def test_compaction_preserves_rows_and_committed_batch_ids(spark, table):
    for batch_id in range(3):
        table.append(
            spark.range(10 * batch_id, 10 * batch_id + 10, numPartitions=2), batch_id
        )
    table.compact()
    assert len(table.by_name().inputFiles()) == 1
    table.append(spark.range(10), 1)
    table.append(spark.range(30, 31), 3)
    assert collect_tuples(table.by_name()) == [(row_id,) for row_id in range(31)]


def test_single_batch_can_be_compacted(spark, table):
    table.append(spark.range(10, numPartitions=3), 0)
    table.compact()
    assert len(table.by_name().inputFiles()) == 1
    assert table.by_name().count() == 10


def test_keyed_view_returns_latest_rows_and_purges_superseded_rows(spark, tmp_path):
    view = lake.KeyedLakeView(spark, str(tmp_path), unique_name("keyed"), ["key"])
    view.upsert(
        make_dataframe(spark, "key string, n int", [("steady", 0), (None, 0)]), 0
    )
    for batch_id in (1, 2, 2, 3, 4, 1):
        view.upsert(
            make_dataframe(spark, "key string, n int", [(None, batch_id)]), batch_id
        )
    assert collect_tuples(spark.table(view.name)) == [(None, 4), ("steady", 0)]
    assert view.changes.by_name().count() <= 3


def test_replace_switches_readers_to_new_snapshot(spark, tmp_path):
    snapshot = FolderTable(spark, str(tmp_path))
    snapshot.replace(spark.range(3))
    snapshot.replace(spark.range(0))
    assert snapshot.read().isEmpty()
    assert snapshot.read(before=1).count() == 3


def test_compaction_handles_special_partition_values_and_preserves_data_on_failure(
    spark, tmp_path, monkeypatch
):
    table_name = unique_name("parts")
    df = make_dataframe(
        spark,
        "id int, part string",
        [(row_id, [None, "a/b=c", "it's"][row_id % 3]) for row_id in range(60)],
    )
    lake.create_table(df.repartition(4), table_name, str(tmp_path / "small"), ["part"])
    with monkeypatch.context() as patcher, pytest.raises(TypeError):
        patcher.setattr(DataFrameWriter, "parquet", None)
        lake.compact_partitions(spark, table_name, str(tmp_path / "large"))
    lake.compact_partitions(spark, table_name, str(tmp_path / "large"), target_bytes=1)
    assert len(spark.table(table_name).inputFiles()) == 12
    for _ in range(2):
        lake.compact_partitions(spark, table_name, str(tmp_path / "large"))
        assert len(spark.table(table_name).inputFiles()) == 3
        assert collect_tuples(spark.table(table_name)) == collect_tuples(df)


def test_compaction_job_count_does_not_grow_with_partition_count(spark, tmp_path):
    def count_compaction_jobs(num_partitions):
        table_name = unique_name("parts")
        df = spark.range(200, numPartitions=2).withColumn(
            "part", col("id") % num_partitions
        )
        lake.create_table(df, table_name, str(tmp_path / table_name), ["part"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", table_name)
        lake.compact_partitions(spark, table_name, str(tmp_path / "large"))
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert len(spark.table(table_name).inputFiles()) == num_partitions
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(table_name))

    assert count_compaction_jobs(20) <= count_compaction_jobs(2) + 1


@pytest.mark.parametrize("files_each", [1, 3])
def test_compaction_uses_one_task_per_output_file(spark, tmp_path, files_each):
    table_name = unique_name("parts")
    df = spark.range(6000, numPartitions=5).select(
        xxhash64("id").alias("value"), (col("id") % 6).alias("part")
    )
    lake.create_table(df, table_name, str(tmp_path / "small"), ["part"])
    partition_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "small" / "part=0").glob("*.parquet")
    )
    lake.compact_partitions(
        spark,
        table_name,
        str(tmp_path / "large"),
        int(1.2 * partition_bytes / files_each),
    )
    task_ids = [
        int(file.rpartition("/")[2].split("-")[1])
        for file in spark.table(table_name).inputFiles()
    ]
    assert sorted(task_ids) == list(range(6 * files_each))
    assert collect_tuples(spark.table(table_name)) == collect_tuples(df)


def test_repeated_publish_retains_only_recent_versions_and_versions_from_other_runs(
    spark, tmp_path, new_run
):
    publish(spark.range(100), str(tmp_path))
    new_run()
    for version in range(30):
        latest_df = publish(
            spark.range(version, version + 1, numPartitions=1), str(tmp_path)
        )
    assert collect_tuples(latest_df) == [(29,)] and stored_rows(tmp_path) == 100 + 3


def test_bucketed_table_is_grouped_without_shuffle(spark, tmp_path, capsys):
    bucketed_df = lake.create_table(
        spark.range(100), unique_name("buckets"), str(tmp_path / "t"), buckets=("id", 3)
    )
    bucketed_df.groupBy("id").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert len(bucketed_df.inputFiles()) == 3
