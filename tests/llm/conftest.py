import duckdb
import pytest

from millrace.llm.frames import BROADCAST_ROWS_SETTING


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcast joins for the duration of the test."""
    settings = {
        BROADCAST_ROWS_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def corpus_sql(sample):
    """Return a function that runs DuckDB SQL against the sample documents."""
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{sample.path}/documents.parquet'"
    )
    return lambda statement: connection.sql(statement).to_arrow_table()
