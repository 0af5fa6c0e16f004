"""An edge-case variant of the sample inputs. All data corruption is synthetic and for testing only."""

from pathlib import Path

import pyarrow.parquet as pq

from millrace.sources.schemas import SCHEMAS
from tests.support.tables import Inputs


def _replace_in_sample(
    key_column: str, one_in: int, column: str, replacement: str = "NULL"
) -> str:
    """Build SQL that replaces a column in a sample of rows. Sampling by key hash keeps duplicates identical."""
    return f"if(md5_number({key_column} || '{column}') % {one_in} = 0, {replacement}, {column}) AS {column}"


def _build_mutation_query(table: str, key_column: str, *mutations: tuple) -> str:
    return f"SELECT * REPLACE ({', '.join(_replace_in_sample(key_column, *mutation) for mutation in mutations)}) FROM {table}"


def _with_duplicates(query: str, key_column: str) -> str:
    """Wrap a query to duplicate about 5% of its rows once and a single row 300 times."""
    return f"""
        WITH base AS ({query})
        FROM base
        UNION ALL FROM base WHERE md5_number({key_column} || 'again') % 20 = 0
        UNION ALL SELECT one.* FROM (FROM base ORDER BY md5({key_column} || '') LIMIT 1) one, range(300)
    """


_TRUNCATE_TO_MINUTE = (2, "rowtime", "date_trunc('minute', rowtime)")
_MALFORMED_IMAGE = """[
    NULL, left(after_json, 30), after_json || '}', '[' || after_json || ']',
    regexp_replace(after_json, '"(quantity|rating_score|brand_id)":([0-9]+)', '"\\1":"\\2"'),
    regexp_replace(after_json, '"(product_name|username|image_url)":"[^"\\\\]*"', '"\\1":7')
][1 + (md5_number(log_pos || '') % 6)::INTEGER]"""
_SKEWED_OR_MALFORMED_DOCUMENT = """[
    regexp_replace(document_json, '"item_id":\\{"S":"[^"]*"', '"item_id":{"S":"1"'),
    regexp_replace(document_json, '"item_id":\\{"S":"[^"]*"', '"item_id":{"S":"1"'),
    regexp_replace(document_json, '"user_id":\\{"S":"[^"]*"', '"user_id":{"S":"1"'),
    regexp_replace(document_json, '"user_id":\\{"S":"([0-9]*)"', '"user_id":{"S":1\\1'),
    document_json || ' trailing'
][1 + (md5_number(msg_offset || '') % 5)::INTEGER]"""

_EDGE_CASE_QUERIES = {
    "payments": _with_duplicates(
        _build_mutation_query(
            "payments",
            "transaction_id",
            (3, "user_id", "'payer_1'"),
            (3, "payee_account_no", "'AC-hot'"),
            (15, "address", "{'city': NULL, 'state': NULL, 'country': NULL}"),
            _TRUNCATE_TO_MINUTE,
        ),
        "transaction_id",
    ),
    "profile_changes": _build_mutation_query(
        "profile_changes",
        "msg_offset",
        (3, "user_id", "'payer_1'"),
        (15, "after_row"),
        _TRUNCATE_TO_MINUTE,
    ),
    "trades": _build_mutation_query(
        "trades",
        "msg_offset",
        (3, "symbol", "'HOT'"),
        (3, "userid", "'Trader_1'"),
        _TRUNCATE_TO_MINUTE,
    ),
    "trader_versions": _build_mutation_query(
        "trader_versions",
        "msg_offset",
        (12, "userid", "'Trader_1'"),
        _TRUNCATE_TO_MINUTE,
    ),
    "card_transactions": _build_mutation_query(
        "card_transactions",
        "msg_offset",
        (3, "user_id", "'Trader_1'"),
        (5, "transaction_id", "7"),
        _TRUNCATE_TO_MINUTE,
    ),
    "interaction_docs": _build_mutation_query(
        "interaction_docs",
        "msg_offset",
        (2, "document_json", _SKEWED_OR_MALFORMED_DOCUMENT),
    ),
    "shop_changes": _with_duplicates(
        _build_mutation_query(
            "shop_changes", "log_pos", (10, "after_json", _MALFORMED_IMAGE)
        ),
        "log_pos",
    ),
    "work_orders": _build_mutation_query(
        "work_orders", "workorder_id", (5, "product_category"), (5, "planned_quantity")
    ),
    "sensor_events": _with_duplicates(
        _build_mutation_query(
            "sensor_events",
            "event_id",
            (3, "workorder_id", "'WO-1'"),
            (10, "batch_number", "batch_number || ' '"),
            *(
                (10, column)
                for column in (
                    "line_number",
                    "routing_stage",
                    "item_id",
                    "temperature",
                    "is_defective",
                )
            ),
            _TRUNCATE_TO_MINUTE,
        ),
        "event_id",
    ),
    "camera_messages": _build_mutation_query(
        "camera_messages", "msg_offset", (25, "payload", "payload || 'x'::BLOB")
    ),
    "station_points": _build_mutation_query(
        "station_points", "row_no", (12, "latitude"), (12, "new_name")
    ),
}


def write_edge_case_dataset(source: Inputs, output_dir: Path) -> Path:
    for name in SCHEMAS:
        pq.write_table(
            source.sql(_EDGE_CASE_QUERIES.get(name, f"FROM {name}")),
            output_dir / f"{name}.parquet",
        )
    return output_dir
