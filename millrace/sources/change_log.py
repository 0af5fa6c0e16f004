"""Change data capture (CDC) logs with JSON row images.

A log has the columns `log_pos`, `source_table`, `row_key`, `op`, `before_json`, `after_json` and
`rowtime`. It may contain changes from multiple tables, duplicates and out-of-order events.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from millrace.operators.json_fields import with_json_fields
from millrace.operators.keyed import latest_by_key

DELETE_OP = "d"


@dataclass(frozen=True)
class SourceTable:
    """A database table in a change log, with the SQL types of its fields."""

    name: str
    fields: Mapping[str, str]

    def only(self, *field_names: str) -> "SourceTable":
        """Return a copy with only the given fields, so the others are neither decoded nor shuffled."""
        return SourceTable(self.name, {name: self.fields[name] for name in field_names})

    def entries(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(col("source_table") == self.name)

    def decode(
        self, entries_df: DataFrame, image_column: str = "after_json", suffix: str = ""
    ) -> DataFrame:
        """Parse one row image into columns named with `suffix`, and add a `well_formed` flag."""
        fields = {
            name + suffix: (name, sql_type) for name, sql_type in self.fields.items()
        }
        return with_json_fields(
            entries_df.drop("well_formed"), col(image_column), fields
        )

    def changes(self, log_df: DataFrame) -> DataFrame:
        """Return every change with its after-image fields. `present` is false for deletes and malformed images."""
        is_present = (col("op") != DELETE_OP) & col("well_formed")
        envelope_columns = ("row_key", "log_pos", "op", "rowtime")
        return self.decode(self.entries(log_df)).select(
            *envelope_columns, is_present.alias("present"), *self.fields
        )

    def current_rows(self, log_df: DataFrame) -> DataFrame:
        """Return a snapshot of the table after applying all changes in the log."""
        return (
            latest_by_key(self.changes(log_df), ["row_key"], ["log_pos"])
            .filter("present")
            .drop("present")
        )
