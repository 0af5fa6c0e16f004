"""Helpers for locating and reading corpus tables."""

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. Each table has at least the following columns.

    - `documents`: `doc_id` long, `text` string, `source` string
    - `labels`: `doc_id` long, `toxic` 0 or 1, for a subset of the documents
    - `embeddings`: `vec_id` long, `embedding` array of float or double
    - `pages`: `page_id` long, `url` string, `html` string
    """
    return spark.read.parquet(table_path(data_dir, name))
