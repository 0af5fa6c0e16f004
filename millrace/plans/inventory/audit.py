"""Reconciliation of a full database's data lake mirror against its change log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, size, when

from millrace.operators.json_fields import diff_json_fields, is_json_object
from millrace.operators.keyed import latest_by_key
from millrace.sinks.folder_table import publish
from millrace.sinks.keyed_table import KeyedTable
from millrace.sources.change_log import DELETE_OP
from millrace.workspace import Scratch

ROW_KEYS = ["source_table", "row_key"]


def get_mirror_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the output of `get_current_images`."""
    return KeyedTable(spark, path, ["row_key", "source_table"])


def get_current_images(change_log_df: DataFrame) -> DataFrame:
    """Return each row's latest after-image as `(source_table, row_key, log_pos, after_json)`, unless deleted or malformed."""
    latest_df = latest_by_key(
        change_log_df.select(*ROW_KEYS, "log_pos", "op", "after_json"),
        ROW_KEYS,
        ["log_pos"],
    )
    return latest_df.filter(
        (col("op") != DELETE_OP) & is_json_object(col("after_json"))
    ).drop("op")


def find_mismatches(source: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return rows that are `missing`, `extra` or `different` in the mirror. JSON is parsed only if the raw strings differ."""
    join_inputs = (
        df.withColumnsRenamed({"log_pos": f"{side}_log_pos", "after_json": side})
        for side, df in (("source", source), ("mirror", mirror))
    )
    source, mirror = col("source"), col("mirror")
    mismatch_type = (
        when(mirror.isNull(), "missing")
        .when(source.isNull(), "extra")
        .otherwise("different")
    )
    differing_fields = coalesce(diff_json_fields(source, mirror), array()).alias(
        "differing_fields"
    )
    candidates_df = DataFrame.join(*join_inputs, ROW_KEYS, "full").filter(
        ~source.eqNullSafe(mirror)
    )
    diff_df = candidates_df.select(
        *ROW_KEYS,
        mismatch_type.alias("finding"),
        differing_fields,
        "source_log_pos",
        "mirror_log_pos",
    )
    return diff_df.filter(
        (col("finding") != "different") | (size("differing_fields") > 0)
    )


def audit_mirror(
    change_log_df: DataFrame, mirror_path: str, report_path: str, repair: bool = False
) -> DataFrame:
    """Overwrite and return the report of mismatches between mirror and change log. `repair` rewrites only those rows."""
    mirror_table = get_mirror_table(change_log_df.sparkSession, mirror_path)
    with Scratch(change_log_df.sparkSession) as scratch:
        source_df = scratch.keep(get_current_images(change_log_df))
        report_df = publish(
            find_mismatches(
                source_df,
                mirror_table.read() if mirror_table.exists() else source_df.limit(0),
            ),
            report_path,
        )
        if repair:
            mirror_table.replace(report_df, source_df.join(report_df, ROW_KEYS, "semi"))
    return report_df
