"""Batch reader for input tables."""

from pyspark.sql import DataFrame, SparkSession

from millrace.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which is a single Parquet file or a directory of them."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet", recursiveFileLookup=True
    )
