"""DuckDB SQL equivalents of the inventory queries."""

from millrace.plans.sql import changes, current_rows, json_field, json_object

_FIELDS = {
    "product_id": "VARCHAR",
    "product_name": "VARCHAR",
    "quantity": "INTEGER",
    "warehouse": "VARCHAR",
}
_CHANGES = changes("products", _FIELDS)


def _before_after_columns(alias: str, sql_type: str, **field_by_table: str) -> str:
    def build_case_expr(image: str) -> str:
        cases = (
            f"WHEN '{t}' THEN {json_field(image, field, sql_type)}"
            for t, field in field_by_table.items()
        )
        return f"CASE source_table {' '.join(cases)} END"

    return f"{build_case_expr('old_image')} AS {alias}_before, {build_case_expr('new_image')} AS {alias}_after"


CHANGE_EVENTS = f"""
    SELECT log_pos, source_table, row_key, op, rowtime,
        {_before_after_columns("name", "VARCHAR", products="product_name", customers="last_name")},
        {_before_after_columns("quantity", "INTEGER", products="quantity")},
        {_before_after_columns("id_number", "VARCHAR", customers="id_number")}
    FROM (
        SELECT *, {json_object("before_json")} AS old_image, {json_object("after_json")} AS new_image
        FROM shop_changes
        WHERE source_table IN ('products', 'customers')
    )
"""

LOW_STOCK_ALERTS = f"""
    SELECT log_pos, product_id, product_name, quantity, 'Low stock: Quantity below 50!' AS alert_message
    FROM {_CHANGES}
    WHERE quantity < 50
"""

LOW_STOCK_EPISODES = f"""
    WITH numbered AS (
        SELECT *, count(*) FILTER ((quantity < 50) IS NOT TRUE) OVER turn AS run,
            lead(struct_pack(op, quantity, rowtime)) OVER turn AS next
        FROM (SELECT DISTINCT * FROM {_CHANGES})
        WINDOW turn AS (PARTITION BY row_key ORDER BY log_pos)
    ),
    runs AS (
        SELECT row_key, min(log_pos) AS first_log_pos, first(rowtime ORDER BY log_pos) AS started_at,
            count(*) AS alert_count, min(quantity) AS lowest_quantity, last(next ORDER BY log_pos) AS ending
        FROM numbered
        WHERE quantity < 50
        GROUP BY row_key, run
    )
    SELECT row_key AS product_id, first_log_pos, started_at, ending.rowtime AS ended_at,
        alert_count, lowest_quantity,
        CASE WHEN ending IS NULL THEN 'open' WHEN ending.op = 'd' THEN 'deleted'
            WHEN ending.quantity >= 50 THEN 'restocked' ELSE 'unknown' END AS outcome
    FROM runs
"""

PRODUCT_IMAGES = f"SELECT DISTINCT log_pos, op, {', '.join(_FIELDS)} FROM {_CHANGES} WHERE image IS NOT NULL"

CURRENT_PRODUCTS = f"""
    SELECT row_key AS product_id, product_name, quantity, warehouse, log_pos, rowtime AS updated_at
    FROM {current_rows("products", _FIELDS)}
"""
