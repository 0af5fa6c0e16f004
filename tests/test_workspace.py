from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from millrace.session import run_concurrently
from millrace.workspace import OPEN_FILES_SETTING, Scratch, get_shared_folder
from tests.support.costs import costs_of
from tests.support.tables import collect_tuples


def test_scratch_files_are_written_under_checkpoint_dir_and_deleted_on_exit(spark):
    with Scratch(spark) as scratch:
        (scratch_file,) = (
            Path(urlparse(uri).path)
            for uri in scratch.keep(spark.range(1).coalesce(1)).inputFiles()
        )
        assert (
            scratch_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and scratch_file.exists()
        )
    assert not scratch_file.exists()


def test_keep_split_preserves_all_rows_and_enables_partition_pruning(spark):
    df = spark.range(100).selectExpr("id", "if(id = 0, NULL, id < 10) AS is_low")
    original_setting = spark.conf.get(OPEN_FILES_SETTING)
    with Scratch(spark) as scratch:
        partitioned_df = scratch.keep_split(df, "is_low")
        assert collect_tuples(partitioned_df) == collect_tuples(df)
        with costs_of(spark) as metrics:
            assert len(partitioned_df.filter("is_low").collect()) == 9
    assert (
        metrics.rows_scanned == 9
        and spark.conf.get(OPEN_FILES_SETTING) == original_setting
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    row_counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: row_counts.append(spark.range(5).count())
        )
    assert row_counts == [5]
