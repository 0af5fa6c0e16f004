"""A lake table whose loads and maintenance never block each other and can run in separate applications."""

from __future__ import annotations

import json
import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from datetime import timedelta
from functools import reduce
from itertools import accumulate, groupby
from time import time
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from millrace.sinks.catalog import is_registered, build_ownership_clause, quoted
from millrace.storage import STRICT_READ_OPTIONS, StoragePath

PARTITION_COLUMNS = ("_first_batch", "_last_batch", "_rewrite")
# A compacted file is compacted again once it is at most this many times the size of the data appended after it.
MERGE_RATIO = 4
# Compaction commits after roughly this many output files, which limits the work lost on failure.
FILES_PER_STEP = 4096
# A staging path left unmodified for this long is assumed to have no active writer.
ABANDONED_AFTER = timedelta(days=1)


class BatchFolder(NamedTuple):
    """A folder holding a range of batches. `rewrite` is 0 for the original load, otherwise the rewrite number."""

    first: int
    last: int
    rewrite: int = 0


class FolderStats(NamedTuple):
    """A folder's data file count and total size in bytes."""

    folder: BatchFolder
    files: int
    size: int


class DamagedFolders(OSError):
    """Raised when compaction completed except for unreadable folders. The only argument lists their paths."""


class MaintainedTable:
    """A table stored as `rows-<first>-<last>-<rewrite>` folders, each live until a later rewrite supersedes it.

    A load only adds a folder for its batch, and maintenance only adds folders that supersede older ones.
    Each is staged and then renamed into place, so the directory listing alone defines the table's contents,
    and a failure at any point leaves it consistent. At most one loader and one maintenance job may run at a time.

    In the catalog, every folder is a partition of `<name>_files`, and readers query the view `name`.
    The view hides a rewrite's folders until all are registered, then hides the folders they supersede.
    A query that started before a rewrite must finish before the next `reclaim`.
    """

    def __init__(self, spark: SparkSession, path: str, name: str) -> None:
        self.spark, self.name = spark, name
        self.files_appended = 0
        self._root = StoragePath(spark, path)
        self._files = f"{name}_files"

    def exists(self) -> bool:
        return bool(self._stored())

    def by_name(self) -> DataFrame:
        """Sync the catalog with the folders in storage, then read the table by name."""
        self._synchronize()
        return self.spark.table(self.name)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch unless it was already written, and add its file count to `files_appended`."""
        next_batch_id = max((folder.last for folder in self._stored()), default=-1) + 1
        batch_id = next_batch_id if batch_id is None else batch_id
        if batch_id >= next_batch_id:
            folder = BatchFolder(batch_id, batch_id)
            with self._root.drafting() as staging_path:
                self._fitting(df).write.parquet(str(staging_path))
                staging_path.publish_as(self._path(folder))
            self.files_appended += len(self._path(folder).children())
            if is_registered(self.spark, self.name, str(self._root)):
                self._add_partitions([folder])
                return
        self._synchronize()

    def stock(self) -> list[FolderStats]:
        """Return stats for the live folders, oldest first."""
        paths = {
            folder: self._path(folder) for folder in _find_live_folders(self._stored())
        }
        return [
            FolderStats(folder, len(path.children()), path.size())
            for folder, path in paths.items()
        ]

    def compact(self, target_bytes: int, files_per_step: int = FILES_PER_STEP) -> None:
        """Compact small files without a shuffle, oldest first. Folders of large files are never read.

        A backlog is processed in steps, each a single job with its own commit, so the next call resumes
        where a failed one stopped. Unreadable folders are skipped without blocking the rest, and are
        reported by raising `DamagedFolders` at the end.
        """
        corrupt_folders: list[BatchFolder] = []
        for step_stats in _steps(self.stock(), target_bytes, files_per_step):
            plan = dict(_plan_compactions(step_stats, target_bytes))
            try:
                self._merge(plan)
            except (PySparkException, Py4JJavaError):
                source_folders = [
                    source
                    for source, _, _ in step_stats
                    if any(
                        target.first <= source.first <= target.last for target in plan
                    )
                ]
                if not (unreadable := self._unreadable(source_folders)):
                    raise
                corrupt_folders += unreadable
                self._merge(
                    dict(_plan_compactions(step_stats, target_bytes, set(unreadable)))
                )
        if corrupt_folders:
            raise DamagedFolders(
                [str(self._path(folder)) for folder in corrupt_folders]
            )

    def delete_where(self, condition: Column) -> None:
        """Delete matching rows by rewriting the folders that contain them. Rows where the condition is null are kept."""
        df = self._placed_rows()
        if folders := [
            BatchFolder(*partition)
            for partition in df.filter(condition)
            .select(*PARTITION_COLUMNS)
            .distinct()
            .collect()
        ]:
            affected_df = df.filter(
                col(PARTITION_COLUMNS[0]).isin([folder.first for folder in folders])
            )
            self._rewrite(affected_df.filter(~condition.eqNullSafe(True)), folders)

    def reclaim(self) -> int:
        """Drop superseded folders from the catalog, delete those this run wrote, and return the number deleted."""
        superseded = self._replaced()
        if stale_partitions := self._synchronize().intersection(superseded):
            self.spark.sql(
                f"ALTER TABLE {self._files} DROP IF EXISTS {', '.join(map(_build_partition_spec, stale_partitions))}"
            )
        return sum(self._path(folder).discard() for folder in superseded)

    def leftovers(self) -> list[str]:
        """List orphaned paths from other runs: superseded folders and abandoned staging paths.

        The library only deletes what it wrote in the current run, so their owner must remove these.
        """
        superseded = (self._path(folder) for folder in self._replaced())
        cutoff = time() - ABANDONED_AFTER.total_seconds()
        abandoned = (
            staging_path
            for staging_path in self._root.drafts()
            if staging_path.modified_at() < cutoff
        )
        return sorted(
            str(path) for path in (*superseded, *abandoned) if not path.is_own()
        )

    def _merge(self, plan: dict[BatchFolder, int]) -> None:
        """Rewrite each batch range as one folder with the planned file count, all in a single job."""
        if plan:
            df = self._placed_rows()
            first_batch = col(PARTITION_COLUMNS[0])
            coalesced_dfs = (
                df.filter(first_batch.between(target.first, target.last))
                .withColumn(PARTITION_COLUMNS[0], lit(target.first))
                .coalesce(num_files)
                for target, num_files in plan.items()
            )
            self._rewrite(reduce(DataFrame.union, coalesced_dfs), list(plan))

    def _unreadable(self, folders: list[BatchFolder]) -> list[BatchFolder]:
        """Bisect `folders` to find those that fail a full scan."""
        paths = [str(self._path(folder)) for folder in folders]
        try:
            self.spark.read.load(
                paths, "parquet", self._schema(), **STRICT_READ_OPTIONS
            ).write.save(None, "noop", "append")
        except (PySparkException, Py4JJavaError):
            mid = len(folders) // 2
            return (
                self._unreadable(folders[:mid]) + self._unreadable(folders[mid:])
                if mid
                else folders
            )
        return []

    def _rewrite(self, df: DataFrame, folders: Sequence[BatchFolder]) -> None:
        """Replace the batch ranges of `folders` with `df`. Each row's `_first_batch` identifies its target folder."""
        rewrite_number = max(folder.rewrite for folder in self._stored()) + 1
        with self._root.drafting() as staging_path:
            df.drop(*PARTITION_COLUMNS[1:]).write.partitionBy(
                PARTITION_COLUMNS[0]
            ).parquet(str(staging_path))
            self._switch_to(
                staging_path,
                [folder._replace(rewrite=rewrite_number) for folder in folders],
            )
        for folder in self._replaced():
            self._path(folder).discard_on_exit()

    def _switch_to(
        self, staging_path: StoragePath, folders: Sequence[BatchFolder]
    ) -> None:
        for folder in folders:
            partition_path = staging_path / f"{PARTITION_COLUMNS[0]}={folder.first}"
            # Writing the marker file also creates the folder if the partition has no rows left.
            (partition_path / "_SUCCESS").create("")
            partition_path.publish_as(self._path(folder))
        self._synchronize()

    def _synchronize(self) -> set[BatchFolder]:
        """Update the catalog to expose the live folders, and return all registered folders."""
        root = str(self._root)
        live = _find_live_folders(self._stored())
        if not is_registered(self.spark, self._files, root):
            self.spark.sql(
                f"CREATE TABLE {self._files} ({self._schema().toDDL()}) USING parquet PARTITIONED BY "
                f"({', '.join(f'{name} long' for name in PARTITION_COLUMNS)}) LOCATION {quoted(root)} {build_ownership_clause(root)}"
            )
        partitions = self.spark.sql(f"SHOW PARTITIONS {self._files}").collect()
        registered = {
            BatchFolder(*map(int, re.findall(r"=(\d+)", partition)))
            for (partition,) in partitions
        }
        self._add_partitions(set(live) - registered)
        registered.update(live)
        query = f"SELECT * EXCEPT ({', '.join(PARTITION_COLUMNS)}) FROM {self._files} WHERE {_build_live_predicate(registered)}"
        is_new = not is_registered(self.spark, self.name, root)
        view_ddl = (
            f"CREATE VIEW {self.name} {build_ownership_clause(root)}"
            if is_new
            else f"ALTER VIEW {self.name}"
        )
        self.spark.sql(f"{view_ddl} AS {query}")
        return registered

    def _placed_rows(self) -> DataFrame:
        registered = self._synchronize()
        return (
            self.spark.read.options(**STRICT_READ_OPTIONS)
            .table(self._files)
            .filter(_build_live_predicate(registered))
        )

    def _add_partitions(self, folders: Iterable[BatchFolder]) -> None:
        if partition_clauses := " ".join(
            f"{_build_partition_spec(folder)} LOCATION {quoted(str(self._path(folder)))}"
            for folder in folders
        ):
            self.spark.sql(
                f"ALTER TABLE {self._files} ADD IF NOT EXISTS {partition_clauses}"
            )

    def _fitting(self, df: DataFrame) -> DataFrame:
        """Validate `df` against the table schema and return it. The first batch defines the schema."""
        if not (self._root / "_schema.json").exists():
            with self._root.drafting() as staging_path:
                staging_path.create(df.schema.toNullable().json())
                staging_path.publish_as(self._root / "_schema.json")
        if (stored_schema := self._schema().simpleString()) != df.schema.simpleString():
            raise TypeError(
                f"{self.name} holds {stored_schema}, but the batch has {df.schema.simpleString()}"
            )
        return df

    def _schema(self) -> StructType:
        return StructType.fromJson(
            json.loads((self._root / "_schema.json").read_text())
        )

    def _stored(self) -> list[BatchFolder]:
        return [BatchFolder(*numbers) for numbers in self._root.numbered("rows")]

    def _replaced(self) -> set[BatchFolder]:
        stored = self._stored()
        return set(stored).difference(_find_live_folders(stored))

    def _path(self, folder: BatchFolder) -> StoragePath:
        return self._root / "rows-{:012d}-{:012d}-{:08d}".format(*folder)


def _find_live_folders(
    folders: Iterable[BatchFolder],
) -> dict[BatchFolder, list[BatchFolder]]:
    """Map each live folder, oldest first, to the folders it supersedes."""
    live: dict[BatchFolder, list[BatchFolder]] = {}
    current_live = BatchFolder(-1, -1)
    for folder in sorted(folders, key=lambda folder: (folder.first, -folder.rewrite)):
        if folder.first > current_live.last:
            current_live, live[folder] = folder, []
        else:
            live[current_live].append(folder)
    return live


def _build_live_predicate(registered: Iterable[BatchFolder]) -> str:
    """Build a SQL predicate that matches the live registered partitions and any future loads."""
    live, (first_batch_col, _, rewrite_col) = (
        _find_live_folders(registered),
        PARTITION_COLUMNS,
    )
    superseding = (folder for folder, superseded in live.items() if superseded)
    exclusions = (
        f" AND NOT ({first_batch_col} BETWEEN {first} AND {last} AND {rewrite_col} < {rewrite})"
        for first, last, rewrite in superseding
    )
    return f"{rewrite_col} <= {max(folder.rewrite for folder in live)}{''.join(exclusions)}"


def _build_partition_spec(folder: BatchFolder) -> str:
    return f"PARTITION ({', '.join(f'{name} = {value}' for name, value in zip(PARTITION_COLUMNS, folder))})"


def _has_small_files(stats: FolderStats, target_bytes: int) -> bool:
    return 2 * stats.size < max(stats.files, 1) * target_bytes


def _steps(
    folder_stats: Sequence[FolderStats], target_bytes: int, files_per_step: int
) -> Iterator[list[FolderStats]]:
    """Group consecutive folders into steps of roughly `files_per_step` output files, never splitting a folder."""
    byte_offsets = accumulate(
        (stats.size * _has_small_files(stats, target_bytes) for stats in folder_stats),
        initial=0,
    )
    for _, step in groupby(
        zip(folder_stats, byte_offsets),
        lambda pair: pair[1] // (files_per_step * target_bytes),
    ):
        yield [stats for stats, _ in step]


def _plan_compactions(
    folder_stats: Sequence[FolderStats],
    target_bytes: int,
    excluded: Collection[BatchFolder] = (),
) -> Iterator[tuple[BatchFolder, int]]:
    """Yield the batch range and output file count for each run of small-file folders that fits in fewer files."""

    def is_compactable(stats: FolderStats) -> bool:
        return _has_small_files(stats, target_bytes) and stats.folder not in excluded

    for compactable, group in groupby(folder_stats, is_compactable):
        candidates = list(group)
        total_bytes = sum(stats.size for stats in candidates)
        while (
            candidates[1:]
            and candidates[0].files == 1
            and candidates[0].size > MERGE_RATIO * (total_bytes - candidates[0].size)
        ):
            total_bytes -= candidates.pop(0).size
        num_files = max(1, -(-total_bytes // target_bytes))
        if compactable and num_files < sum(stats.files for stats in candidates):
            yield BatchFolder(
                candidates[0].folder.first, candidates[-1].folder.last
            ), num_files
