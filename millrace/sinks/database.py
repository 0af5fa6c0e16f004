"""Relational database tables with exactly-once writes over JDBC.

Tasks load a batch into a staging table in parallel. A single transaction then merges it into the
target and records the batch id, so executor failures and replayed batches cannot duplicate rows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from millrace.functions.records import key_digest
from millrace.workspace import is_single_process, unique_name

# Metadata columns added to every table: a key digest and a shard number for parallel reads.
ROW_KEY, SHARD = "row_digest", "row_shard"
# Id of the batch that wrote the row (tracked tables only).
ROW_BATCH = "row_batch"
IS_DELETION = "is_deletion"
SHARDS = 1024
ROWS_PER_STATEMENT = 3000
STAGING_ATTEMPTS = 3
URL_SETTING = "spark.millrace.database.url"
CONNECTIONS_SETTING = "spark.millrace.database.connections"
CREDENTIAL_ENV_VARS = {"user": "MILLRACE_DB_USER", "password": "MILLRACE_DB_PASSWORD"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings: URL, credentials, and the maximum connections per read or write."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def at(cls, url: str, max_connections: int) -> Database:
        """Return settings for a database server, using credentials from environment variables."""
        credentials = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return cls(url, credentials, max_connections)

    @classmethod
    def of_session(cls, spark: SparkSession, path: str) -> Database:
        """Return the database set in the Spark config, falling back to an embedded one at `path`."""
        url = spark.conf.get(URL_SETTING, None)
        max_connections = int(spark.conf.get(CONNECTIONS_SETTING, str(cls.connections)))
        return (
            cls.at(url, max_connections)
            if url
            else replace(cls.embedded(spark, path), connections=max_connections)
        )

    @classmethod
    def embedded(cls, spark: SparkSession, path: str) -> Database:
        """Return settings for Spark's bundled Derby database, for use in local mode.

        It is only accessible to the process that opens it, so a cluster needs a database server instead.
        """
        uri = urlparse(path)
        if not is_single_process(spark) or uri.scheme not in ("", "file"):
            raise ValueError(
                f"the embedded database needs a local session and folder; name a server in {URL_SETTING}"
            )
        system = spark._jvm.java.lang.System
        if system.getProperty("derby.stream.error.file") is None:
            system.setProperty(
                "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
            )
        return cls(f"jdbc:derby:{uri.path};create=true")


class DatabaseTable:
    """A JDBC table that is created on first write and whose schema evolves to include new columns.

    With `keys`, rows are matched on a digest of the key values. Matching is therefore null-safe and
    exact, regardless of how the database collation treats case and trailing spaces. `sequence_columns`
    are extra key columns that only distinguish duplicate rows and are not stored.

    A `tracked` writer records each row's batch id in an indexed column to support incremental reads.
    Every write must then provide a batch id, in increasing order.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        keys: Sequence[str] = (),
        sequence_columns: Sequence[str] = (),
        tracked: bool = False,
    ) -> None:
        self.spark = spark
        self.name = name
        self.keys = [*keys, *sequence_columns]
        self._serials = sequence_columns
        self._tracked = tracked
        self._database = database
        self._ledger = f"{name}_batches"

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append rows without deduplicating them."""
        self._commit(df.withColumn(IS_DELETION, lit(0)), batch_id)

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, scope: DataFrame | None = None
    ) -> None:
        """Upsert one row per key. Keys in `scope` that are missing from `df` are deleted."""
        staged_df = df.withColumns(
            {IS_DELETION: lit(0), ROW_KEY: key_digest(self.keys)}
        )
        if scope is not None:
            tombstones_df = scope.select(
                lit(1).alias(IS_DELETION), key_digest(self.keys).alias(ROW_KEY)
            )
            deletes_df = tombstones_df.distinct().join(staged_df, ROW_KEY, "anti")
            staged_df = staged_df.unionByName(deletes_df, allowMissingColumns=True)
        # Sort by key so that the database's index updates hit adjacent pages.
        self._commit(staged_df.sortWithinPartitions(ROW_KEY), batch_id)

    def add(self, increments_df: DataFrame, batch_id: int | None = None) -> None:
        """Increment the stored totals, given one row per key. Non-key columns must be numeric and non-null."""
        staged_df = increments_df.withColumns(
            {IS_DELETION: lit(0), ROW_KEY: key_digest(self.keys)}
        )
        sum_columns = [name for name in increments_df.columns if name not in self.keys]
        self._commit(staged_df.sortWithinPartitions(ROW_KEY), batch_id, sum_columns)

    def read(self) -> DataFrame:
        """Read the table in parallel over all configured connections."""
        return self._scan().drop(ROW_KEY, SHARD, ROW_BATCH)

    def is_tracked(self) -> bool:
        """Return whether the stored table records the batch id of each row."""
        return ROW_BATCH in self._scan().columns

    def last_batch(self) -> int:
        """Return the latest committed batch id, or -1 if there is none."""
        with _connect(self.spark, self._database) as session:
            query = f"SELECT COALESCE(MAX(batch_id), -1) FROM {self._ledger}"
            return session.value(query) if session.has_table(self._ledger) else -1

    def stored_between(self, after: int, last: int) -> DataFrame:
        """Return the rows inserted or updated by batches in (`after`, `last`], including `ROW_KEY` if present.

        The query uses the batch index. A row that has since been updated belongs to the later batch
        instead, and rows written before tracking was enabled count as part of the first batch.
        """
        is_new = col(ROW_BATCH).between(after + 1, last)
        return (
            self._scan()
            .filter(is_new if after >= 0 else is_new | col(ROW_BATCH).isNull())
            .drop(SHARD, ROW_BATCH)
        )

    def _scan(self) -> DataFrame:
        database = self._database
        properties = {"fetchsize": str(ROWS_PER_STATEMENT), **database.properties}
        partition_options = {"column": SHARD, "lowerBound": 0, "upperBound": SHARDS}
        return self.spark.read.jdbc(
            database.url,
            self.name,
            **partition_options,
            numPartitions=database.connections,
            properties=properties,
        )

    def _commit(
        self,
        staged_df: DataFrame,
        batch_id: int | None,
        sum_columns: Sequence[str] = (),
    ) -> None:
        if self._tracked:
            if batch_id is None:
                raise ValueError(
                    f"{self.name} is tracked, so every write needs a batch id"
                )
            staged_df = staged_df.withColumn(ROW_BATCH, lit(batch_id).cast("long"))
        staged_df = staged_df.drop(*self._serials)
        staged_df = staged_df.withColumn(
            SHARD, pmod(F.hash(*staged_df.columns), SHARDS)
        ).persist()
        try:
            expected_count = staged_df.count()
            for _ in range(STAGING_ATTEMPTS):
                if self._try_commit(staged_df, expected_count, batch_id, sum_columns):
                    return
            raise RuntimeError(
                f"staging for {self.name} kept receiving rows from repeated tasks"
            )
        finally:
            staged_df.unpersist()

    def _try_commit(
        self,
        df: DataFrame,
        expected_count: int,
        batch_id: int | None,
        sum_columns: Sequence[str],
    ) -> bool:
        staging = unique_name("millrace_staging")
        try:
            self._load(df, staging)
            with _connect(self.spark, self._database) as session:
                # A task that is retried after committing leaves duplicate rows in the staging table.
                if session.value(f"SELECT COUNT(*) FROM {staging}") != expected_count:
                    return False
                self._move(
                    session,
                    staging,
                    self._prepare_tables(session, staging),
                    batch_id,
                    sum_columns,
                )
                return True
        finally:
            with _connect(self.spark, self._database) as session:
                if session.has_table(staging):
                    session.execute(f"DROP TABLE {staging}")

    def _load(self, df: DataFrame, staging: str) -> None:
        database = self._database
        writer = df.write.options(
            batchsize=ROWS_PER_STATEMENT, numPartitions=database.connections
        )
        if ROW_KEY in df.columns:
            writer = writer.option("createTableColumnTypes", f"{ROW_KEY} VARCHAR(40)")
        writer.jdbc(database.url, staging, properties=dict(database.properties))

    def _prepare_tables(self, session: _JdbcSession, staging: str) -> list[str]:
        """Create the target or add missing columns, and return the columns to copy. Every step is idempotent."""
        columns = session.columns(staging)
        del columns[IS_DELETION]
        if ROW_KEY in columns:
            columns[ROW_KEY] += " NOT NULL PRIMARY KEY"
        if not session.has_table(self.name):
            session.execute(f"CREATE TABLE {self.name} ({', '.join(columns.values())})")
        existing_columns = session.columns(self.name)
        for definition in (
            columns[name] for name in columns if name not in existing_columns
        ):
            session.execute(f"ALTER TABLE {self.name} ADD COLUMN {definition}")
        if self._tracked and not session.has_index(self.name, ROW_BATCH):
            session.execute(
                f"CREATE INDEX {self.name}_by_batch ON {self.name} ({session.quoted(ROW_BATCH)})"
            )
        if not session.has_table(self._ledger):
            session.execute(
                f"CREATE TABLE {self._ledger} (batch_id BIGINT NOT NULL PRIMARY KEY)"
            )
        return list(columns)

    def _claim(self, session: _JdbcSession, batch_id: int) -> bool:
        """Record the batch id in the commit log. Return False if it is already recorded."""
        if session.value(
            f"SELECT COUNT(*) FROM {self._ledger} WHERE batch_id = {batch_id}"
        ):
            return False
        session.execute(f"INSERT INTO {self._ledger} VALUES ({batch_id})")
        return True

    def _move(
        self,
        session: _JdbcSession,
        staging: str,
        columns: list[str],
        batch_id: int | None,
        sum_columns: Sequence[str],
    ) -> None:
        key = session.quoted(ROW_KEY)
        column_list = ", ".join(map(session.quoted, columns))
        may_replace_rows = ROW_KEY in columns and session.has_rows(self.name)
        if may_replace_rows:
            session.execute(f"CREATE UNIQUE INDEX {staging}_key ON {staging} ({key})")
        with session.transaction():
            if batch_id is not None and not self._claim(session, batch_id):
                return
            if may_replace_rows:
                for column in map(session.quoted, sum_columns):
                    current_total_query = f"SELECT {column} FROM {self.name} WHERE {self.name}.{key} = {staging}.{key}"
                    session.execute(
                        f"UPDATE {staging} SET {column} = {column} + COALESCE(({current_total_query}), 0)"
                    )
                session.execute(
                    f"DELETE FROM {self.name} WHERE {key} IN (SELECT {key} FROM {staging})"
                )
            not_deleted = f"{session.quoted(IS_DELETION)} = 0"
            session.execute(
                f"INSERT INTO {self.name} ({column_list}) SELECT {column_list} FROM {staging} WHERE {not_deleted}"
            )


class _JdbcSession:
    """A minimal wrapper around a JDBC connection."""

    def __init__(self, connection: Any) -> None:
        self._connection = connection
        self._statement = connection.createStatement()
        self._catalog = connection.getMetaData()
        self._home = connection.getCatalog(), connection.getSchema()
        self._quote = self._catalog.getIdentifierQuoteString()

    @contextmanager
    def transaction(self) -> Iterator[None]:
        self._connection.setAutoCommit(False)
        try:
            yield
            self._connection.commit()
        finally:
            self._connection.rollback()
            self._connection.setAutoCommit(True)

    def quoted(self, name: str) -> str:
        return self._quote + name.replace(self._quote, 2 * self._quote) + self._quote

    def execute(self, sql: str) -> None:
        self._statement.executeUpdate(sql)

    def value(self, sql: str) -> int:
        result_set = self._statement.executeQuery(sql)
        result_set.next()
        return result_set.getLong(1)

    def has_rows(self, table: str) -> bool:
        statement = self._connection.createStatement()
        try:
            statement.setMaxRows(1)
            return statement.executeQuery(f"SELECT 1 FROM {table}").next()
        finally:
            statement.close()

    def has_table(self, name: str) -> bool:
        result_set = self._catalog.getTables(*self._home, self._stored_name(name), None)
        try:
            return result_set.next()
        finally:
            result_set.close()

    def has_index(self, table: str, column: str) -> bool:
        result_set = self._catalog.getIndexInfo(
            *self._home, self._stored_name(table), False, True
        )
        try:
            return any(
                result_set.getString("COLUMN_NAME") == column
                for _ in iter(result_set.next, False)
            )
        finally:
            result_set.close()

    def columns(self, table: str) -> dict[str, str]:
        """Map each column name to its DDL definition in the database's SQL dialect."""
        metadata = self._statement.executeQuery(
            f"SELECT * FROM {table} WHERE 1 = 0"
        ).getMetaData()
        definitions = {}
        for index in range(1, metadata.getColumnCount() + 1):
            name = metadata.getColumnName(index)
            sql_type = metadata.getColumnTypeName(index).upper()
            if sql_type in ("DECIMAL", "NUMERIC"):
                sql_type += (
                    f"({metadata.getPrecision(index)}, {metadata.getScale(index)})"
                )
            elif sql_type == "VARCHAR":
                sql_type += f"({metadata.getPrecision(index)})"
            definitions[name] = f"{self.quoted(name)} {sql_type}"
        return definitions

    def _stored_name(self, name: str) -> str:
        return (
            name.upper() if self._catalog.storesUpperCaseIdentifiers() else name.lower()
        )


@contextmanager
def _connect(spark: SparkSession, database: Database) -> Iterator[_JdbcSession]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        yield _JdbcSession(connection)
    finally:
        connection.close()
