import os
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, when, xxhash64

from millrace.sinks.maintained_table import MERGE_RATIO, MaintainedTable
from millrace.sinks.upkeep import TableMaintenance
from millrace.workspace import unique_name
from tests.support.tables import stored_rows, collect_tuples

LARGE_TARGET_BYTES = 1 << 27


@pytest.fixture
def table(spark, tmp_path):
    """Return a factory for new instances of the same table, so that only persisted state is shared."""
    table_name = unique_name("maintained")
    return lambda: MaintainedTable(spark, str(tmp_path / "it's a lake"), table_name)


@pytest.fixture
def upkeep(spark, tmp_path):
    return lambda *tables, target_bytes=LARGE_TARGET_BYTES: TableMaintenance(
        spark, str(tmp_path / "report"), target_bytes
    ).run(tables)


def load(table, batch_id):
    df = table.spark.range(1000 * batch_id, 1000 * batch_id + 1000, numPartitions=2)
    table.append(df.withColumn("noise", xxhash64("id")), batch_id)


def assert_loaded_ids(df, num_batches):
    assert collect_tuples(df, "id") == [
        (row_id,) for row_id in range(1000 * num_batches)
    ]


def test_readers_see_each_batch_once_and_large_files_are_not_rewritten(spark, table):
    for batch_id in range(4):
        load(table(), batch_id)
    table().compact(target_bytes=30_000)
    large_files = set(spark.table(table().name).inputFiles())
    for batch_id in (3, 4, 5, 1):
        load(table(), batch_id)
    table().compact(target_bytes=30_000)
    assert (
        len(large_files) == 2
        and len(set(spark.table(table().name).inputFiles()) - large_files) == 1
    )
    assert large_files < set(spark.table(table().name).inputFiles())
    assert_loaded_ids(spark.table(table().name), 6)


def test_append_and_read_during_compaction_lose_no_rows(spark, table):
    original_switch_to = MaintainedTable._switch_to
    reader_dfs = []

    def load_before_switch(self, *args):
        load(table(), 1)
        reader_dfs.append(spark.table(self.name))
        original_switch_to(self, *args)

    load(table(), 0)
    with patch.object(MaintainedTable, "_switch_to", load_before_switch):
        table().compact(LARGE_TARGET_BYTES)
    assert len(spark.table(table().name).inputFiles()) == 3
    for df in (*reader_dfs, spark.table(table().name)):
        assert_loaded_ids(df, 2)


def test_repeated_compaction_failures_do_not_block_appends_or_other_tables(
    spark, table, upkeep, tmp_path
):
    healthy_table = MaintainedTable(
        spark, str(tmp_path / "other"), unique_name("other")
    )
    for batch_id in range(2):
        failing_table = table()
        for target_table in (failing_table, healthy_table):
            load(target_table, batch_id)
        with patch.object(
            failing_table, "_switch_to", side_effect=OSError("disk full")
        ):
            upkeep(failing_table, healthy_table)
        assert_loaded_ids(spark.table(failing_table.name), batch_id + 1)
    for _ in range(2):
        upkeep(table())
    report_df = TableMaintenance(spark, str(tmp_path / "report")).report.read()
    assert collect_tuples(
        report_df,
        "run_no",
        "status",
        "failure",
        "files_before",
        "files_after",
        "folders_deleted",
    ) == [
        (1, "done", None, 2, 1, 0),
        (1, "failed", "OSError('disk full')", 2, None, 0),
        (2, "done", None, 3, 1, 1),
        (2, "failed", "OSError('disk full')", 4, None, 0),
        (3, "done", None, 4, 1, 0),
        (4, "done", None, 1, 1, 2),
    ]
    assert stored_rows(tmp_path / "it's a lake") == 2000


def test_backlog_compaction_resumes_from_last_committed_step_after_failure(table):
    for batch_id in range(6):
        load(table(), batch_id)
    original_switch_to = MaintainedTable._switch_to
    target_bytes = int(2.9 * table().stock()[0].size)

    def fail_after_first_step(self, staged_output, folders):
        if folders[0].first:
            raise OSError("disk full")
        original_switch_to(self, staged_output, folders)

    with patch.object(
        MaintainedTable, "_switch_to", fail_after_first_step
    ), pytest.raises(OSError):
        table().compact(target_bytes, files_per_step=1)
    assert [stats.folder for stats in table().stock()] == [
        (0, 2, 1),
        (3, 3, 0),
        (4, 4, 0),
        (5, 5, 0),
    ]
    assert_loaded_ids(table().by_name(), 6)
    table().compact(target_bytes, files_per_step=1)
    assert all(stats.folder.rewrite for stats in table().stock())
    assert_loaded_ids(table().by_name(), 6)


def test_corrupt_folder_is_retained_while_other_folders_are_compacted(
    table, upkeep, tmp_path, skipping_corrupt_files
):
    for batch_id in range(5):
        load(table(), batch_id)
    file = next(tmp_path.glob("*/rows-*2-*2-*/*.parquet"))
    original_content = file.read_bytes()
    file.write_bytes(b"damaged for the test".ljust(len(original_content)))
    for _ in range(2):
        (result,) = upkeep(table())
        assert (
            result.failure.startswith("DamagedFolders")
            and file.parent.name in result.failure
        )
        assert [stats[:2] for stats in table().stock()] == [
            ((0, 1, 1), 1),
            ((2, 2, 0), 2),
            ((3, 4, 1), 1),
        ]
    file.write_bytes(original_content)
    assert upkeep(table())[0].files_after == 1
    assert_loaded_ids(table().by_name(), 5)


def test_missing_or_stale_catalog_entries_are_repaired(spark, table):
    load(table(), 0)
    with patch.object(
        MaintainedTable, "_add_partitions", side_effect=[None, OSError]
    ), pytest.raises(OSError):
        table().compact(LARGE_TARGET_BYTES)
    assert_loaded_ids(spark.table(table().name), 1)
    assert table().reclaim() == 1
    assert_loaded_ids(spark.table(table().name), 1)
    spark.sql(f"DROP VIEW {table().name}")
    spark.sql(f"DROP TABLE {table().name}_files")
    load(table(), 1)
    assert_loaded_ids(spark.table(table().name), 2)


def test_orphaned_folders_from_other_runs_are_reported_but_not_deleted(
    table, upkeep, new_run, tmp_path
):
    load(table(), 0)
    abandoned_dir, in_progress_dir, unrelated_dir = (
        tmp_path / "it's a lake" / name for name in ("_draft-1", "_draft-2", "notes")
    )
    for folder in (abandoned_dir, in_progress_dir, unrelated_dir):
        folder.mkdir()
    os.utime(abandoned_dir, (0, 0))
    paths_before = set(tmp_path.rglob("*"))
    new_run()
    upkeep(table())
    (result,) = upkeep(table())
    assert [Path(path).name[:8] for path in result.leftovers] == [
        "_draft-1",
        "rows-000",
    ]
    assert paths_before < set(tmp_path.rglob("*")) and result.folders_deleted == 0
    assert_loaded_ids(table().by_name(), 1)


def test_compacted_file_is_not_rewritten_until_enough_new_rows_arrive(table):
    for batch_id in range(2 * MERGE_RATIO):
        load(table(), batch_id)
    table().compact(LARGE_TARGET_BYTES)
    compacted_files = set(table().by_name().inputFiles())
    load(table(), 2 * MERGE_RATIO)
    table().compact(LARGE_TARGET_BYTES)
    assert (
        compacted_files < set(table().by_name().inputFiles())
        and len(table().by_name().inputFiles()) == 2
    )


def test_delete_rewrites_only_affected_folders(table, tmp_path):
    for batch_id in range(3):
        load(table(), batch_id)
    files_before = set(table().by_name().inputFiles())
    table().delete_where(when(col("id") < 1500, True))
    table().reclaim()
    assert collect_tuples(table().by_name(), "id") == [
        (row_id,) for row_id in range(1500, 3000)
    ]
    assert (
        len(files_before & set(table().by_name().inputFiles())) == 2
        and stored_rows(tmp_path) == 1500
    )


def test_append_rejects_schema_mismatch_and_table_name_conflict(spark, table, tmp_path):
    load(table(), 0)
    with pytest.raises(TypeError, match="noise"):
        table().append(spark.range(1))
    with pytest.raises(ValueError, match="belongs to another table"):
        MaintainedTable(spark, str(tmp_path / "other"), table().name).append(
            spark.range(1)
        )
    assert_loaded_ids(table().by_name(), 1)
