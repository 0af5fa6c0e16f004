"""DuckDB SQL fragments shared by the domain-specific `sql` modules."""

from collections.abc import Mapping

# JSON types accepted for each SQL type.
JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INTEGER": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
    "DECIMAL(3,2)": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def tumbling_window(time_col: str, minutes: int, prefix: str = "window") -> str:
    """Return SQL for the start and end columns of a tumbling window."""
    size_micros = minutes * 60_000_000
    start_expr = f"epoch_us({time_col}) - (epoch_us({time_col}) % {size_micros} + {size_micros}) % {size_micros}"
    return f"make_timestamptz({start_expr}) AS {prefix}_start, make_timestamptz({start_expr} + {size_micros}) AS {prefix}_end"


def json_object(text_expr: str) -> str:
    """Return SQL that evaluates to `text_expr` if it is a well-formed JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN {text_expr} END"


def json_field(json_expr: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts a field from well-formed JSON, or null if its type is incompatible with `sql_type`."""
    return (
        f"CASE WHEN json_type({json_expr}, '$.{path}') IN ({JSON_TYPES[sql_type]}) "
        f"THEN try_cast(json_extract_string({json_expr}, '$.{path}') AS {sql_type}) END"
    )


def changes(table: str, fields: Mapping[str, str]) -> str:
    """Return a subquery for one table's entries in the shop's change log, with fields parsed from the after-images."""
    columns = ", ".join(
        f"{json_field('image', name, sql_type)} AS {name}"
        for name, sql_type in fields.items()
    )
    return f"""(
        SELECT *, {columns}
        FROM (SELECT *, {json_object("after_json")} AS image FROM shop_changes WHERE source_table = '{table}')
    )"""


def current_rows(table: str, fields: Mapping[str, str]) -> str:
    """Return a subquery for a table's current state after applying the shop's full change log."""
    return f"""(
        SELECT * FROM {changes(table, fields)}
        QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY log_pos DESC) = 1
            AND op <> 'd' AND image IS NOT NULL
    )"""
