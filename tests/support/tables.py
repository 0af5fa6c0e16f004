"""Helpers for building small test tables and comparing results."""

import math
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.sources.schemas import SCHEMAS

MIDNIGHT = datetime(2025, 3, 3, tzinfo=UTC)


class Inputs:
    """A directory of the thirteen input tables, each registered as a DuckDB view of the same name."""

    def __init__(self, folder: Path):
        self.path = str(folder)
        self._database = duckdb.connect()
        self._database.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'"
            )

    def sql(self, statement: str) -> pa.Table:
        return self._database.sql(statement).to_arrow_table()

    def table(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.path}/{name}.parquet")


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType | str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(spark_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema))


def make_dataframe(spark, schema: StructType | str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def stored_rows(folder) -> int:
    """Count rows in all Parquet files under a directory, including files no longer referenced by a table."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("*.parquet")
    )


def records(table: DataFrame | pa.Table) -> list[dict]:
    return (table.toArrow() if isinstance(table, DataFrame) else table).to_pylist()


def collect_tuples(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sort_rows(
        tuple(row[name] for name in columns or row) for row in records(table)
    )


def sort_rows(rows) -> list[tuple]:
    """Sort rows of arbitrary values, nulls first. Floats come last in the sort key because of rounding error."""

    def to_comparable(value):
        if isinstance(value, (list, dict)):
            return True, repr(value)
        return (False, 0) if value is None else (True, value)

    def sort_key(row):
        non_float_key = [
            to_comparable(None if isinstance(value, float) else value) for value in row
        ]
        return non_float_key, [to_comparable(value) for value in row]

    return sorted(rows, key=sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, allow_empty: bool = False
):
    """Assert that columns and rows match, ignoring row order but counting duplicates.

    Empty results would pass vacuously, so they fail unless `allow_empty` is set.
    """
    assert actual.columns == list(expected.schema.names)
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    assert allow_empty or expected_rows
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def by_function_name(value) -> str:
    """Return the pytest parameter ID for a query function or its reference SQL."""
    return getattr(value, "__name__", "sql")
