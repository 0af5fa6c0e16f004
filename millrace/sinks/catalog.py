"""Track which root path owns each catalog entry, so unrelated tables and views are never overwritten."""

from hashlib import sha256

from pyspark.sql import SparkSession

ROOT_PROPERTY = "millrace.root"


def build_ownership_clause(root: str) -> str:
    """Build the TBLPROPERTIES clause that associates a new table or view with `root`."""
    return f"TBLPROPERTIES ({quoted(ROOT_PROPERTY)} = {quoted(_hash_path(root))})"


def is_registered(spark: SparkSession, table_name: str, root: str) -> bool:
    """Return whether `table_name` is registered for `root`. Raise ValueError if it belongs to another table."""
    if not spark.catalog.tableExists(table_name):
        return False
    if spark.sql(f"SHOW TBLPROPERTIES {table_name} ({quoted(ROOT_PROPERTY)})").first()[
        "value"
    ] != _hash_path(root):
        raise ValueError(f"the catalog name {table_name} belongs to another table")
    return True


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _hash_path(root: str) -> str:
    """Hash a path for use in a table property, since Spark might redact the raw path."""
    return sha256(root.encode()).hexdigest()
