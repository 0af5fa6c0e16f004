"""File and topic input feeds for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    pmod,
    shiftleft,
)
from pyspark.sql.types import StructType

from millrace.sources.framed_json import try_decode_payload
from millrace.sources.registry import RegisteredSchemas
from millrace.sources.schemas import TOPIC_RECORDS, get_feed_schema
from millrace.storage import StoragePath

StartPosition = Literal["earliest", "latest"]

# Maps topic record columns to their names in the Kafka source.
KAFKA_COLUMNS = {
    "topic_partition": "partition",
    "msg_offset": "offset",
    "msg_key": "key",
    "payload": "value",
    "rowtime": "timestamp",
}
PARTITION_BITS = 16
# By default, Spark ignores files that are more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


class Feeds(Protocol):
    """A set of named input feeds."""

    def stream(
        self, spark: SparkSession, name: str, skip_backlog: bool = False
    ) -> DataFrame:
        """Read a feed as a stream. With `skip_backlog`, existing data is skipped without being read."""

    def rejects(
        self, spark: SparkSession, name: str, skip_backlog: bool = False
    ) -> DataFrame | None:
        """Stream the raw messages that `stream` drops as undecodable, or return None if the feed cannot have any."""

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a feed's current contents as a batch DataFrame."""

    def partition_of(self, name: str) -> Column:
        """Return a column with each row's source partition. Offsets only order rows within a partition."""


@dataclass(frozen=True)
class FileFeeds:
    """Feeds backed by Parquet files, read oldest first.

    A feed is the file or folder `<data_dir>/<name>.parquet`. It may also be the table `<name>`
    that another job appends to, so one job's output folder can be the next job's input.
    """

    data_dir: str
    max_files_per_batch: int | None = None

    def stream(
        self,
        spark: SparkSession,
        name: str,
        skip_backlog: bool = False,
        schema: StructType | None = None,
    ) -> DataFrame:
        reader = spark.readStream.schema(schema or get_feed_schema(name))
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        if self.max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        df = reader.parquet(f"{self.data_dir}/{{{name}.parquet,{name}}}")
        # File metadata filters are applied during listing, so the files are marked as seen without being opened.
        return df.filter(col("_metadata.file_size") < 0) if skip_backlog else df

    def rejects(
        self, spark: SparkSession, name: str, skip_backlog: bool = False
    ) -> None:
        return None

    def table(
        self, spark: SparkSession, name: str, schema: StructType | None = None
    ) -> DataFrame:
        candidate_paths = (
            StoragePath(spark, f"{self.data_dir}/{name}{suffix}")
            for suffix in (".parquet", "")
        )
        existing_paths = (str(path) for path in candidate_paths if path.exists())
        return spark.read.schema(schema or get_feed_schema(name)).parquet(
            *existing_paths, recursiveFileLookup=True
        )

    def partition_of(self, name: str) -> Column:
        return (
            col("topic_partition")
            if "topic_partition" in get_feed_schema(name).names
            else lit(0)
        )


@dataclass(frozen=True)
class TopicFeeds(ABC):
    """Feeds backed by partitioned topics of the same name.

    Values are framed JSON. A topic listed in `schemas` is instead decoded using the schema ID in each header.
    Offsets are not unique across partitions, so the partition is packed into the low bits of `msg_offset`
    unless the feed has a `topic_partition` column. `msg_offset` only orders messages within a partition,
    so a topic must be keyed by the entity that needs last-write-wins semantics.
    """

    schemas: Mapping[str, RegisteredSchemas] = field(default_factory=dict, kw_only=True)

    @abstractmethod
    def records(
        self, spark: SparkSession, name: str, start: StartPosition | None
    ) -> DataFrame:
        """Read a topic's raw records as a stream from `start`, or as a batch if `start` is None."""

    def stream(
        self, spark: SparkSession, name: str, skip_backlog: bool = False
    ) -> DataFrame:
        return self.decode(
            self.records(spark, name, "latest" if skip_backlog else "earliest"), name
        )

    def rejects(
        self, spark: SparkSession, name: str, skip_backlog: bool = False
    ) -> DataFrame | None:
        if not _get_value_schema(name):
            return None
        records = self.records(spark, name, "latest" if skip_backlog else "earliest")
        # A null value is a tombstone for log compaction, not a decoding error.
        return records.filter(col("payload").isNotNull() & self._value(name).isNull())

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return self.decode(self.records(spark, name, None), name)

    def partition_of(self, name: str) -> Column:
        has_partition_column = "topic_partition" in get_feed_schema(name).names
        return (
            col("topic_partition")
            if has_partition_column
            else pmod("msg_offset", lit(1 << PARTITION_BITS)).cast("int")
        )

    def decode(self, records: DataFrame, name: str) -> DataFrame:
        """Decode records into the feed's declared schema, dropping any that cannot be decoded."""
        schema = get_feed_schema(name)
        if "topic_partition" not in schema.names:
            packed_offset = shiftleft("msg_offset", PARTITION_BITS) + col(
                "topic_partition"
            )
            records = records.withColumn("msg_offset", packed_offset)
        if _get_value_schema(name):
            records = records.select(
                "*", inline(array_compact(array(self._value(name))))
            )
        return records.select(
            *(col(column.name).cast(column.dataType) for column in schema)
        )

    def _value(self, name: str) -> Column:
        if name in self.schemas:
            return self.schemas[name].decode(col("payload"))
        return try_decode_payload(col("payload"), _get_value_schema(name))


@dataclass(frozen=True)
class KafkaFeeds(TopicFeeds):
    """Feeds backed by Kafka topics. Requires Spark's Kafka connector package."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def records(
        self, spark: SparkSession, name: str, start: StartPosition | None
    ) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": name,
            **self.options,
        }
        reader = (
            spark.readStream.option("startingOffsets", start) if start else spark.read
        )
        return (
            reader.load(format="kafka", **options)
            .select(*KAFKA_COLUMNS.values())
            .toDF(*KAFKA_COLUMNS)
        )


@dataclass(frozen=True)
class ArchivedTopics(TopicFeeds):
    """Feeds backed by raw topic records archived as Parquet files, for replay without a broker."""

    files: FileFeeds

    def records(
        self, spark: SparkSession, name: str, start: StartPosition | None
    ) -> DataFrame:
        if start:
            return self.files.stream(spark, name, start == "latest", TOPIC_RECORDS)
        return self.files.table(spark, name, TOPIC_RECORDS)


def _get_value_schema(name: str) -> StructType:
    return StructType(
        [
            column
            for column in get_feed_schema(name)
            if column.name not in TOPIC_RECORDS.names
        ]
    )
