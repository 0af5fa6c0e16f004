"""Reference implementations of the trading queries in DuckDB SQL."""

from millrace.plans.sql import tumbling_window

CLEAN_TRADES = (
    "SELECT * FROM trades WHERE least(quantity, price) > 0 AND side IN ('BUY', 'SELL')"
)

_VOLUME = "sum(quantity)::BIGINT AS total_number_of_shares, sum(price)::BIGINT AS total_amount_traded"
_EFFECTIVE_TRADER_VERSIONS = """
    SELECT * FROM trader_versions QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY userid, rowtime)
"""

TRADER_VOLUMES = f"SELECT userid, {tumbling_window('rowtime', 10)}, {_VOLUME} FROM ({CLEAN_TRADES}) GROUP BY ALL"

MINUTE_REVENUE = f"""
    SELECT {tumbling_window("rowtime", 1)}, sum(price)::BIGINT AS total_revenue, count(*) AS cnt FROM trades GROUP BY ALL
"""

REGIONAL_VOLUMES = f"""
    SELECT regionid, window_start, count(*) AS trade_count, count(DISTINCT t.userid) AS trader_count, {_VOLUME}
    FROM (SELECT *, {tumbling_window("rowtime", 10)} FROM ({CLEAN_TRADES})) t
    ASOF LEFT JOIN ({_EFFECTIVE_TRADER_VERSIONS}) v ON t.userid = v.userid AND t.rowtime >= v.rowtime
    GROUP BY ALL
"""

WATERMARKED_WINDOWS = f"""
    SELECT window_start, window_end,
        count(*) FILTER (NOT late) AS on_time_count, sum(if(late, 0, quantity))::BIGINT AS on_time_shares,
        count(*) FILTER (late) AS late_count, sum(if(late, quantity, 0))::BIGINT AS late_shares
    FROM (
        SELECT *, (window_end <= max(rowtime) OVER earlier) IS TRUE AS late
        FROM (SELECT *, {tumbling_window("rowtime", 10)} FROM trades)
        WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    GROUP BY ALL
"""

LATEST_TRADER_RECORDS = """
    SELECT userid, registertime, regionid, gender, rowtime, msg_offset FROM trader_versions
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY userid)
"""

_PAIRS = """
    SELECT t.msg_offset AS trade_offset, v.msg_offset AS version_offset,
        t.rowtime AS trade_time, v.rowtime AS version_time,
        t.* EXCLUDE (msg_offset, msg_key, rowtime), v.* EXCLUDE (msg_offset, userid, rowtime)
    FROM trades t JOIN trader_versions v ON t.userid = v.userid
"""
TRADES_WITH_TRADERS = f"SELECT * EXCLUDE (trade_time, version_time) FROM ({_PAIRS})"
TRADES_WITH_RECENT_TRADERS = f"""
    {_PAIRS} WHERE t.rowtime BETWEEN v.rowtime - INTERVAL 6 HOURS AND v.rowtime + INTERVAL 2 HOURS
"""

ENRICHED_TRANSACTIONS = f"""
    SELECT transaction_id, user_id, purchase_id, t.rowtime AS transaction_event_time,
        regionid AS user_region_at_transaction_time, gender AS user_gender_at_transaction_time
    FROM (FROM card_transactions QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY transaction_id)) t
    ASOF JOIN ({_EFFECTIVE_TRADER_VERSIONS}) v ON t.user_id = v.userid AND t.rowtime >= v.rowtime
"""


def _match_pairs_sql(
    partition_key: str, condition: str, within_seconds: int, overlap: bool
) -> str:
    """Build a recursive CTE that pairs consecutive trades `a` and `b` per key, tracking if `a` is already matched."""
    return f"""(
        WITH RECURSIVE numbered AS (
            SELECT {partition_key} AS k, row_number() OVER (PARTITION BY {partition_key} ORDER BY rowtime, msg_offset) AS n,
                lag(trades) OVER (PARTITION BY {partition_key} ORDER BY rowtime, msg_offset) AS a, trades AS b
            FROM trades
        ),
        tested AS (
            SELECT *, ({condition} AND b.rowtime < a.rowtime + INTERVAL {within_seconds} SECONDS) IS TRUE AS fits
            FROM numbered
        ),
        walk AS (
            SELECT k, n, a, b, false AS matched FROM tested WHERE NOT fits
            UNION ALL
            SELECT t.k, t.n, t.a, t.b, {overlap} OR NOT walk.matched
            FROM walk JOIN tested t ON t.k = walk.k AND t.n = walk.n + 1 AND t.fits
        )
        SELECT a, b FROM walk WHERE matched
    )"""


_PRICE_INCREASE_SELECT = """
    SELECT b.symbol, a.msg_offset AS initial_offset, a.price AS initial_price, a.rowtime AS initial_time,
        b.msg_offset AS higher_offset, b.price AS higher_price, b.rowtime AS higher_time
"""
PRICE_INCREASES = f"{_PRICE_INCREASE_SELECT} FROM {_match_pairs_sql('symbol', 'b.price > a.price', 30, overlap=False)}"
OVERLAPPING_PRICE_INCREASES = f"{_PRICE_INCREASE_SELECT} FROM {_match_pairs_sql('symbol', 'b.price > a.price', 30, overlap=True)}"

SAME_SIDE_TRADES = f"""
    SELECT b.userid,
        a.msg_offset AS offset1, a.symbol AS symbol1, a.side AS side1, a.quantity AS qty1, a.rowtime AS time1,
        b.msg_offset AS offset2, b.symbol AS symbol2, b.side AS side2, b.quantity AS qty2, b.rowtime AS time2
    FROM {_match_pairs_sql("userid", "b.side = a.side", 60, overlap=False)}
"""
