"""Incremental exact deduplication of a corpus using stateful streaming.

Spark keeps one state row per text digest in RocksDB. There is no watermark, so state never expires.
Each row holds the retained document's id, the copy count and the locator of the first occurrence.
When a digest repeats, the texts are fetched by locator and compared byte for byte, so a hash collision
never merges different texts. Texts are never stored in state, and only rows with repeated digests are reread.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.times import to_interval_string
from millrace.llm.frames import broadcast_if_small, join_lookup_table
from millrace.operators.keyed import null_safe_join, latest_by_key
from millrace.sinks.folder_table import FolderTable
from millrace.sources.feeds import UNLIMITED_FILE_AGE
from millrace.storage import StoragePath
from millrace.workspace import Scratch, materialize, new_temp_path

INPUT_SCHEMA = "doc_id long, text string"
LOCATOR_COLUMNS = ["file", "row"]
# Caps the file IN list in a fetch's query plan. Above this limit, all files are scanned with the same result.
MAX_LISTED_FILES = 20_000
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # All partitions on an executor share one memory budget; the remaining state stays on local disk.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    # Avoid preallocating megabytes of disk for every partition, even empty ones.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Catch-up runs have few batches, so unload each state store when its task ends to free memory for later work.
CATCH_UP_SETTINGS = {
    **STATE_SETTINGS,
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


class StreamingDeduplicator:
    """Deduplicates `(doc_id, text, ...)` rows from Parquet files as they arrive at `source`.

    State, checkpoints and results are stored in `folder`; reuse the same folder to resume. Files must
    not be modified or moved after they are read. A shorter digest reduces state size at the cost of more
    byte comparisons, but never changes the result.

    Texts are compared byte for byte, with null treated as empty. Among duplicates, the row with the
    largest `doc_id` is retained (null ids sort lowest). On a tie, exactly one row is retained.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest_bytes: int = 16,
        batch_bytes: int = 1 << 40,
    ) -> None:
        parent, _, name = source.rstrip("/").rpartition("/")
        self._spark = spark
        # Use a glob pattern so the source can be either a single file or a directory.
        self._source = f"{parent or '.'}/{{{name}}}"
        self._progress = f"{folder}/progress"
        self._log = FolderTable(spark, f"{folder}/log")
        self._collisions = FolderTable(spark, f"{folder}/collisions")
        self._digest_bytes = digest_bytes
        self._batch_bytes = batch_bytes

    def catch_up(self) -> Self:
        """Process all currently available files, then stop."""
        self._start(CATCH_UP_SETTINGS, availableNow=True).awaitTermination()
        return self

    def follow(self, interval: timedelta = timedelta(minutes=1)) -> StreamingQuery:
        """Keep processing new files until the returned query is stopped."""
        return self._start(STATE_SETTINGS, processingTime=to_interval_string(interval))

    def decisions(self) -> DataFrame:
        """Return `(doc_id, keep_id, group_size, kept, sha256, file, row)` for all processed rows, even dropped ones."""
        log = (
            self._log.read()
            if self._log.exists()
            else self._entries(self._documents().limit(0))
        )
        arrivals, summaries = _split_arrivals_and_summaries(log)
        grouped = null_safe_join(
            arrivals,
            latest_by_key(summaries.drop("first"), ["digest"], ["copies"]),
            ["digest"],
        )
        if self._collisions.exists():
            collisions = self._collisions.read()
            regrouped = self._grouped_by_text(
                arrivals.join(collisions, "digest", "left_semi")
            )
            grouped = grouped.join(collisions, "digest", "left_anti").unionByName(
                regrouped
            )
        return grouped.select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            col("copies").alias("group_size"),
            (
                (col("keeper.file") == col("file")) & (col("keeper.row") == col("row"))
            ).alias("kept"),
            "sha256",
            *LOCATOR_COLUMNS,
        )

    def survivors(self, schema: StructType | str) -> DataFrame:
        """Read the source with `schema`, excluding the rows identified as duplicates."""
        duplicates = materialize(
            self.decisions().filter(~col("kept")).select(*LOCATOR_COLUMNS)
        )
        docs = self._documents(schema)
        joined, match_col = join_lookup_table(
            docs, duplicates, dict(zip(LOCATOR_COLUMNS, _locator_columns(docs)))
        )
        return joined.filter(col(match_col).isNull()).drop(match_col)

    def _start(
        self, settings: Mapping[str, str], **trigger: bool | str
    ) -> StreamingQuery:
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxBytesPerTrigger": self._batch_bytes,
        }
        stream = (
            self._spark.readStream.schema(INPUT_SCHEMA)
            .options(**options)
            .parquet(self._source)
        )
        writer = (
            self._entries(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._record)
        )
        with _override_spark_conf(self._spark, settings):
            return writer.trigger(**trigger).start(checkpointLocation=self._progress)

    def _documents(self, schema: StructType | str = INPUT_SCHEMA) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            self._source, recursiveFileLookup=True
        )

    def _located(self, docs: DataFrame) -> DataFrame:
        text = coalesce("text", lit(""))
        hashed_docs = docs.select(
            "doc_id",
            text.alias("text"),
            unhex(sha2(text, 256)).alias("sha256"),
            *_locator_columns(docs),
        )
        return hashed_docs.withColumn(
            "digest", substring("sha256", 1, self._digest_bytes)
        )

    def _entries(self, docs: DataFrame) -> DataFrame:
        """Build log entries: one per input row, plus one summary per digest with its updated state."""
        arrivals = self._located(docs).drop("text")
        # The timestamp is fixed when a micro-batch is planned, so the first occurrence never changes.
        timestamped = arrivals.withColumn("batch_time", current_timestamp())
        summaries = timestamped.groupBy("digest").agg(
            *_dedup_aggregates(),
            F.min(struct("batch_time", *LOCATOR_COLUMNS)).alias("first"),
        )
        return arrivals.unionByName(summaries, allowMissingColumns=True)

    def _record(self, entries: DataFrame, batch_id: int) -> None:
        """Verify each candidate duplicate against the first occurrence of its digest, then commit the batch."""
        with Scratch(self._spark) as scratch:
            entries = scratch.keep(entries)
            arrivals, summaries = _split_arrivals_and_summaries(entries)
            repeated_digests = summaries.filter(col("copies") > 1)
            first_locators = repeated_digests.select("first.*").select(*LOCATOR_COLUMNS)
            candidates = scratch.keep(
                null_safe_join(arrivals, repeated_digests, ["digest"])
                .select(*LOCATOR_COLUMNS)
                .union(first_locators)
                .distinct()
            )
            # With partial aggregation, each task shuffles one row per distinct text regardless of the copy count.
            variants = (
                self._fetch(candidates)
                .groupBy("digest", "text")
                .count()
                .groupBy("digest")
            )
            digest_stats = scratch.keep(
                variants.agg(count("*").alias("texts"), F.sum("count").alias("fetched"))
            )
            fetched_count, max_distinct_texts = digest_stats.agg(
                F.sum("fetched"), F.max("texts")
            ).first()
            if (fetched_count or 0) != candidates.count():
                raise RuntimeError(
                    "source files have changed since they were read, so copies cannot be verified"
                )
            if (max_distinct_texts or 0) > 1:
                self._collisions.append(
                    digest_stats.filter(col("texts") > 1).select("digest"), batch_id
                )
            self._log.append(entries, batch_id)

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch rows by materialized locators, pruning other files unless more than `MAX_LISTED_FILES` match."""
        file_hashes = [
            file_hash
            for (file_hash,) in locators.select("file")
            .distinct()
            .take(MAX_LISTED_FILES + 1)
        ]
        docs = self._located(self._documents())
        if len(file_hashes) <= MAX_LISTED_FILES:
            docs = docs.filter(
                f"file IN ({', '.join(map(str, file_hashes))})"
                if file_hashes
                else "false"
            )
        return docs.join(broadcast_if_small(locators), LOCATOR_COLUMNS, "left_semi")

    def _grouped_by_text(self, arrivals: DataFrame) -> DataFrame:
        docs = self._fetch(materialize(arrivals.select(*LOCATOR_COLUMNS)))
        return null_safe_join(
            docs, docs.groupBy("text").agg(*_dedup_aggregates()), ["text"]
        ).drop("text")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` with `StreamingDeduplicator`, preserving all columns regardless of their names.

    The stream needs a file source, so rows are first staged in shared storage; use the class directly
    to read a corpus in place. Texts of any length are compared in full. Empty input gives empty output.
    """
    temp_dir = new_temp_path(docs.sparkSession, "dedup")
    docs.write.parquet(f"{temp_dir}/inbox")
    StoragePath(docs.sparkSession, temp_dir).delete_on_exit()
    return (
        StreamingDeduplicator(docs.sparkSession, f"{temp_dir}/inbox", temp_dir)
        .catch_up()
        .survivors(docs.schema)
    )


def _locator_columns(source_df: DataFrame) -> list[Column]:
    """Return the columns that locate a row: its file path hash and its row index within that file."""
    metadata = source_df.metadataColumn("_metadata")
    path = regexp_replace(metadata["file_path"], ":/+", ":/")
    return [xxhash64(path).alias("file"), metadata["row_index"].alias("row")]


def _dedup_aggregates() -> list[Column]:
    return [
        F.max(struct("doc_id", *LOCATOR_COLUMNS)).alias("keeper"),
        count("*").alias("copies"),
    ]


def _split_arrivals_and_summaries(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_arrival = col("copies").isNull()
    arrivals = entries.filter(is_arrival).select(
        "digest", "doc_id", "sha256", *LOCATOR_COLUMNS
    )
    return arrivals, entries.filter(~is_arrival).select(
        "digest", "keeper", "copies", "first"
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streams started inside the context retain the overrides."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
