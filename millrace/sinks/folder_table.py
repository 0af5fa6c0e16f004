"""A table stored as a plain directory of files, readable by any engine."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from millrace.storage import RETAINED_COMMITS, StoragePath


class _Version(NamedTuple):
    number: int
    batch_id: int

    @property
    def name(self) -> str:
        return f"version-{self.number:08d}-{self.batch_id:012d}"


class FolderTable:
    """A versioned table with batches stored in `<path>/version-<n>/batch-<m>`. The latest version is current.

    A batch is staged and then renamed into place, so readers never see a partial write. A version
    covers all batches up to the one that created it, whose id is part of the version name.
    `buckets` is a (column, bucket count) pair used to hash-partition each batch into directories.
    The last `old_versions` superseded versions are retained for readers; older ones from this run are deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: tuple[str, int] | None = None,
        old_versions: int = RETAINED_COMMITS,
    ) -> None:
        self.spark = spark
        self._root = StoragePath(spark, path)
        self._buckets = buckets
        self._old_versions = old_versions

    def exists(self, before: int | None = None) -> bool:
        return self._version(before) is not None

    def location(self, before: int | None = None) -> str:
        """Return the directory that contains the table's data."""
        version = self._version(before)
        if version is None:
            raise FileNotFoundError(f"nothing has been committed to {self._root}")
        return str(self._root / version.name)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current version, or the latest version created prior to batch `before`."""
        return self.spark.read.parquet(self.location(before), recursiveFileLookup=True)

    def holds(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        version = self._version()
        return version is not None and (
            batch_id <= version.batch_id or self._batch_folder(batch_id).exists()
        )

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        return (
            max(StoragePath(self.spark, self.location()).numbered("batch"))[0]
            if self.exists()
            else -1
        )

    def stored_between(self, after: int, last: int) -> DataFrame:
        """Return the rows written by batches in (`after`, `last`], without scanning other batches."""
        if 0 <= after < self._version().batch_id:
            raise ValueError(
                f"{self._root} was rewritten after batch {after}, so its new rows cannot be told apart"
            )
        batch_ids = (
            batch_id
            for (batch_id,) in StoragePath(self.spark, self.location()).numbered(
                "batch"
            )
        )
        paths = (
            str(self._batch_folder(batch_id))
            for batch_id in batch_ids
            if after < batch_id <= last
        )
        return self.spark.read.parquet(*paths, recursiveFileLookup=True)

    def growth(self) -> float:
        """Return the ratio of the table's size to the initial size of the current version."""
        first_batch_dir = self._batch_folder(self._version().batch_id)
        return StoragePath(self.spark, self.location()).size() / max(
            first_batch_dir.size(), 1
        )

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows atomically. Readers see none of them until the write completes."""
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        if not self.exists():
            self._begin_version(rows, batch_id)
        elif not self.holds(batch_id):
            with self._root.drafting() as staging_dir:
                self._write(rows, staging_dir)
                staging_dir.publish_as(self._batch_folder(batch_id))

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the table with `rows` atomically. Readers see the old data until the write completes."""
        batch_id = self.last_batch() + 1 if batch_id is None else batch_id
        if not self.holds(batch_id):
            self._begin_version(rows, batch_id)

    def rewrite(self, rows: DataFrame) -> None:
        """Replace all committed batches with `rows`, without consuming a new batch id."""
        self._begin_version(rows, self.last_batch())

    def discard_old_versions(self) -> list[str]:
        """Delete superseded versions immediately. Return the paths skipped because another run wrote them."""
        return [
            str(version_dir)
            for version_dir in self._superseded()
            if not version_dir.discard()
        ]

    def _begin_version(self, rows: DataFrame, batch_id: int) -> None:
        previous = self._version()
        with self._root.drafting() as staging_dir:
            self._write(rows, staging_dir / _format_batch_name(batch_id))
            staging_dir.publish_as(
                self._root
                / _Version(previous.number + 1 if previous else 0, batch_id).name
            )
        superseded = self._superseded()
        for version_dir in superseded[self._old_versions :]:
            version_dir.discard()
        # Keep the latest superseded version on exit, because a retry after a restart reads it.
        for version_dir in superseded[1 : self._old_versions]:
            version_dir.discard_on_exit()

    def _superseded(self) -> list[StoragePath]:
        """Return the directories of superseded versions, newest first."""
        versions = sorted(self._root.numbered("version"), reverse=True)
        return [self._root / _Version(*numbers).name for numbers in versions[1:]]

    def _write(self, rows: DataFrame, output_dir: StoragePath) -> None:
        if self._buckets is None:
            rows.write.parquet(str(output_dir))
        else:
            with_bucket(rows, *self._buckets).write.partitionBy("bucket").parquet(
                str(output_dir)
            )

    def _version(self, before: int | None = None) -> _Version | None:
        versions = (_Version(*numbers) for numbers in self._root.numbered("version"))
        return max(
            (
                version
                for version in versions
                if before is None or version.batch_id < before
            ),
            default=None,
        )

    def _batch_folder(self, batch_id: int) -> StoragePath:
        return StoragePath(
            self.spark, f"{self.location()}/{_format_batch_name(batch_id)}"
        )


def publish(rows: DataFrame, path: str, old_versions: int = 2) -> DataFrame:
    """Overwrite the `FolderTable` at `path` with `rows` and return a DataFrame that reads the new version."""
    table = FolderTable(rows.sparkSession, path, old_versions=old_versions)
    table.replace(rows)
    return rows.sparkSession.read.schema(rows.schema).parquet(
        table.location(), recursiveFileLookup=True
    )


def with_bucket(rows: DataFrame, column: str, buckets: int) -> DataFrame:
    """Add a `bucket` column from the hash of `column` and rebalance by it, splitting skewed partitions."""
    return rows.withColumn("bucket", pmod(F.hash(column), buckets)).hint(
        "rebalance", "bucket"
    )


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"
