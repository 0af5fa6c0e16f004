"""Parquet tables registered in the session catalog so analysts can query them by name."""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    get,
    lit,
    pmod,
    size,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from millrace.operators.keyed import null_safe_join, latest_by_key
from millrace.sinks.catalog import is_registered, build_ownership_clause, quoted
from millrace.sinks.folder_table import FolderTable, with_bucket
from millrace.storage import StoragePath
from millrace.workspace import Scratch

TARGET_FILE_BYTES = 512 * 2**20


class LakeTable(FolderTable):
    """A `FolderTable` that stays registered in the catalog and evolves its schema as batches add columns.

    Appends use only catalog metadata, so they do not slow down as the file count grows.
    """

    def __init__(self, spark: SparkSession, path: str, name: str) -> None:
        super().__init__(spark, path)
        self.name = name
        self._registered_location: str | None = None

    def by_name(self) -> DataFrame:
        """Read the table through the catalog, registering it again if the entry is missing."""
        self._register()
        return self.spark.table(self.name)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._check_types(rows.schema)
        super().append(rows, batch_id)
        self._update_catalog(rows.schema)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        self._check_types(rows.schema)
        super().replace(rows, batch_id)
        self._update_catalog(rows.schema)

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> None:
        """Compact all batches into a single table version with large files. Call only between batches."""
        df = self.by_name()
        if plan := _find_compactable_partitions(df, [], target_bytes).first():
            self.rewrite(df.repartition(plan["_files"]))

    def rewrite(self, rows: DataFrame) -> None:
        super().rewrite(rows)
        self._update_catalog(rows.schema)

    def _check_types(self, schema: StructType) -> None:
        stored_types = self._column_types() if self.exists() else {}
        for field in schema:
            batch_type = field.dataType.simpleString()
            if stored_types.get(field.name, batch_type) != batch_type:
                raise TypeError(
                    f"{self.name}.{field.name} is {stored_types[field.name]}, but the batch has {batch_type}"
                )

    def _column_types(self) -> dict[str, str]:
        self._register()
        return {
            row["col_name"]: row["data_type"]
            for row in self.spark.sql(f"DESCRIBE {self.name}").collect()
        }

    def _register(self) -> None:
        """Ensure the table is registered in the catalog and points to its latest version."""
        location = self.location()
        if not is_registered(self.spark, self.name, str(self._root)):
            stored_df = self.spark.read.parquet(
                location, recursiveFileLookup=True, mergeSchema=True
            )
            self.spark.sql(
                f"CREATE TABLE {self.name} ({stored_df.schema.toDDL()}) USING parquet "
                f"OPTIONS (recursiveFileLookup true) LOCATION {quoted(location)} {build_ownership_clause(str(self._root))}"
            )
        elif location != self._registered_location:
            self.spark.sql(f"ALTER TABLE {self.name} SET LOCATION {quoted(location)}")
        self._registered_location = location

    def _update_catalog(self, schema: StructType) -> None:
        existing_columns = self._column_types()
        new_columns = StructType(
            [field for field in schema if field.name not in existing_columns]
        ).toNullable()
        if new_columns:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({new_columns.toDDL()})"
            )
        # Unlike REFRESH TABLE, this invalidates the session's cached file listing without rebuilding it.
        session_state = self.spark._jsparkSession.sessionState()
        session_state.catalog().refreshTable(
            session_state.sqlParser().parseTableIdentifier(self.name)
        )


class KeyedLakeView:
    """Mirrors a keyed table to the lake at a per-batch cost that is independent of table size.

    Changed rows are appended to the lake table `<name>_changes`, and the catalog view `name` returns
    the latest row per key. Superseded rows are dropped whenever the changes table doubles in size.
    """

    def __init__(
        self, spark: SparkSession, path: str, name: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.name = name
        self.keys = list(keys)
        self._path = path.rstrip("/")
        self.changes = LakeTable(spark, path, f"{name}_changes")

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a batch by appending it to the changes table. It must have at most one row per key."""
        self.changes.append(
            rows.withColumn("batch_id", lit(batch_id).cast("long")), batch_id
        )
        if self.changes.growth() > 2:
            self.changes.rewrite(
                latest_by_key(self.changes.by_name(), self.keys, ["batch_id"])
            )
        self._create_view()

    def by_name(self) -> DataFrame:
        self._create_view()
        return self.spark.table(self.name)

    def _create_view(self) -> None:
        if not is_registered(self.spark, self.name, self._path):
            columns = ", ".join(
                name for name in self.changes.by_name().columns if name != "batch_id"
            )
            self.spark.sql(
                f"CREATE VIEW {self.name} {build_ownership_clause(self._path)} AS SELECT newest.* FROM ("
                f"SELECT max_by(struct({columns}), batch_id) AS newest "
                f"FROM {self.changes.name} GROUP BY {', '.join(self.keys)})"
            )


def create_table(
    rows: DataFrame,
    name: str,
    path: str,
    partition_by: Sequence[str] = (),
    buckets: tuple[str, int] | None = None,
) -> DataFrame:
    """Save a DataFrame as a new catalog table and read it back by name.

    `buckets` is a (column, bucket count) pair. Joins and aggregations on that column then avoid a shuffle.
    """
    if buckets is None:
        writer = rows.write
    else:
        bucket_column, num_buckets = buckets
        writer = (
            with_bucket(rows, bucket_column, num_buckets)
            .drop("bucket")
            .write.bucketBy(num_buckets, bucket_column)
        )
    writer.partitionBy(*partition_by).saveAsTable(name, format="parquet", path=path)
    return rows.sparkSession.table(name)


def preview_table(
    spark: SparkSession, name: str, columns: Sequence[str], count: int = 10
) -> DataFrame:
    """Return a catalog table's first rows sorted by the selected columns, with its total row count in `table_rows`."""
    table_df = spark.table(name)
    preview_df = table_df.select(*columns).orderBy(*columns).limit(count)
    return preview_df.withColumn("table_rows", table_df.agg(F.count("*")).scalar())


def compact_partitions(
    spark: SparkSession, name: str, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact each partition of a catalog table into as few files as the target size allows.

    A single job writes the new files for all partitions under `path` before any partition location
    is updated. The old files are left in place for in-flight readers.
    Each output file has its own task, so the target size also bounds how much a task reads.
    """
    columns = spark.catalog.listColumns(name)
    partition_keys = [column.name for column in columns if column.isPartition]
    if not partition_keys or any(column.isBucket for column in columns):
        raise ValueError(f"{name} must be partitioned and must not be bucketed")
    table_df = spark.table(name)
    output_dir = StoragePath(spark, f"{path}/compacted-{uuid4().hex}")
    with Scratch(spark) as scratch:
        first_task = F.sum("_files").over(Window.orderBy(*partition_keys)) - col(
            "_files"
        )
        plan_df = scratch.keep(
            _find_compactable_partitions(
                table_df, partition_keys, target_bytes
            ).withColumn("_first_task", first_task)
        )
        num_files = plan_df.agg(F.sum("_files")).first()[0]
        if not num_files:
            return
        position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
            "_place"
        )
        compactable_df = null_safe_join(
            table_df.select("*", position_hash), plan_df, partition_keys
        )
        task_id = (col("_first_task") + pmod("_place", col("_files"))).cast("int")
        repartitioned_df = compactable_df.select(
            *table_df.columns, task_id.alias("_task")
        ).repartitionById(num_files, "_task")
        repartitioned_df.select(*table_df.columns).write.partitionBy(
            *partition_keys
        ).parquet(str(output_dir))
    for (partition,) in spark.sql(f"SHOW PARTITIONS {name}").collect():
        if (output_dir / partition).exists():
            spec = ", ".join(
                f"`{key}` = {_to_partition_literal(segment)}"
                for key, segment in zip(partition_keys, partition.split("/"))
            )
            spark.sql(
                f"ALTER TABLE {name} PARTITION ({spec}) SET LOCATION {quoted(str(output_dir / partition))}"
            )
    spark.catalog.refreshTable(name)


def _find_compactable_partitions(
    scan_df: DataFrame, keys: Sequence[str], target_bytes: int
) -> DataFrame:
    """Return the partitions that would fit in fewer files of the target size, with the new file count in `_files`."""
    files_df = scan_df.filter(col("_metadata.row_index") == 0).select(
        *keys, col("_metadata.file_size").alias("_size")
    )
    sorted_sizes = sort_array(collect_list("_size"))
    sizes_df = files_df.groupBy(*keys).agg(
        sorted_sizes.alias("_sizes"), F.sum("_size").alias("_bytes")
    )
    current_files = size("_sizes")
    min_files = ceil(col("_bytes") / target_bytes)
    target_files = when(min_files < current_files, min_files).when(
        get("_sizes", 0) + get("_sizes", 1) <= target_bytes, current_files - 1
    )
    return sizes_df.select(*keys, target_files.alias("_files")).filter(
        col("_files").isNotNull()
    )


def _to_partition_literal(segment: str) -> str:
    """Return the SQL literal for the value in one `key=value` segment of a partition name."""
    value = unquote(segment.partition("=")[2])
    return "null" if value == "__HIVE_DEFAULT_PARTITION__" else quoted(value)
