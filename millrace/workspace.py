"""Materialize intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from millrace.storage import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Spark falls back to sorting on reaching the limit, so it must exceed a flag's three values (true, false, null).
OPEN_FILES_FOR_FLAG = 4


def is_single_process(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid4().hex[:16]}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/millrace/{unique_name(prefix)}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and truncate lineage by writing to the shared directory. Files are deleted on exit."""
    path = new_temp_path(rows.sparkSession, "rows")
    materialized = _materialize_to_parquet(rows, path)
    StoragePath(rows.sparkSession, path).delete_on_exit()
    return materialized


class Scratch:
    """A temporary directory for intermediate results, deleted when its `with` block exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_temp_path(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *failure: object) -> None:
        StoragePath(self._spark, self._folder).delete()

    def keep(self, rows: DataFrame) -> DataFrame:
        """Like `materialize`, but the result is valid only until the `with` block exits."""
        return _materialize_to_parquet(rows, self.path("rows"), self._spark)

    def keep_split(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Like `keep`, but partition by the boolean `flag_col`, which comes last, to enable partition pruning."""
        path = self.path("rows")
        conf = rows.sparkSession.conf
        # Allow one concurrent writer per flag value so that tasks do not sort by the partition column.
        previous_limit = conf.get(OPEN_FILES_SETTING)
        conf.set(OPEN_FILES_SETTING, OPEN_FILES_FOR_FLAG)
        try:
            rows.write.partitionBy(flag_col).parquet(path)
        finally:
            conf.set(OPEN_FILES_SETTING, previous_limit)
        return self._spark.read.schema(rows.schema).parquet(path)

    def path(self, prefix: str) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{unique_name(prefix)}"


def _materialize_to_parquet(
    rows: DataFrame, path: str, read_session: SparkSession | None = None
) -> DataFrame:
    rows.write.parquet(path)
    return (read_session or rows.sparkSession).read.schema(rows.schema).parquet(path)
