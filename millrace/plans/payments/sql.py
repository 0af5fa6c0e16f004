"""DuckDB SQL reference queries for the payment results."""

from millrace.plans.sql import tumbling_window

LEDGER_LEGS = """
    SELECT payee_account_no AS account_no, amount AS received_amount, 0::DOUBLE AS debited_amount, rowtime
    FROM payments
    UNION ALL
    SELECT payer_account_no, 0, amount, rowtime FROM payments
"""

ACCOUNT_LEDGER = f"""
    SELECT account_no, {tumbling_window("rowtime", 5)},
        round(sum(received_amount), 2) AS total_received_amount_5min,
        round(sum(debited_amount), 2) AS total_debited_amount_5min,
        round(sum(received_amount) - sum(debited_amount), 2) AS net_amount_change_5min,
        count(*) FILTER (received_amount > 0) AS total_credit_transactions_5min,
        count(*) FILTER (debited_amount > 0) AS total_debit_transactions_5min,
        count(*) AS total_combined_transactions_5min
    FROM ({LEDGER_LEGS})
    GROUP BY ALL
"""

LATEST_LEDGER_ROWS = f"""
    SELECT * FROM ({ACCOUNT_LEDGER}) QUALIFY window_start = max(window_start) OVER (PARTITION BY account_no)
"""

DAILY_BALANCES = f"""
    SELECT account_no, ledger_date,
        round(sum(received_amount), 2) AS received,
        round(sum(debited_amount), 2) AS debited,
        round(sum(received_amount - debited_amount), 2) AS net_change,
        round(sum(sum(received_amount - debited_amount)) OVER so_far, 2) AS closing_balance,
        count(*) AS leg_count,
        count(DISTINCT window_start) AS active_windows
    FROM (SELECT *, timezone('UTC', rowtime)::DATE AS ledger_date, {tumbling_window("rowtime", 5)} FROM ({LEDGER_LEGS}))
    GROUP BY account_no, ledger_date
    WINDOW so_far AS (PARTITION BY account_no ORDER BY ledger_date)
"""

_LEADS_FROM_LEDGER = """
    SELECT account_no, window_end,
        ['HIGH_DEBIT_VOLUME', 'HIGH_DEBIT_FREQUENCY', 'HIGH_CREDIT_VOLUME', 'HIGH_VELOCITY_MERCHANT'][rule]
            AS lead_type,
        ['Corporate Credit Card / Working Capital Line',
         'Automated Debit Accounts / Batch Payables API',
         'High-Yield Investment Product / Managed Portfolio',
         'Premium Merchant Services / POS Upgrade'][rule] AS recommended_product,
        if(greatest(debited, received) >= 10000, 'HIGH', 'MEDIUM') AS priority,
        if(rule = 1, debited, received)::DECIMAL(18,2) AS trigger_metric_value
    FROM (
        SELECT *, list_position([debited >= 5000, debits >= 10, received >= 5000, legs >= 10], true) AS rule
        FROM ledger AS l(account_no, window_start, window_end, received, debited, net, credits, debits, legs)
    )
    WHERE rule > 0
"""
LEAD_HISTORY = f"WITH ledger AS ({ACCOUNT_LEDGER}) {_LEADS_FROM_LEDGER}"
CURRENT_LEADS = f"WITH ledger AS ({LATEST_LEDGER_ROWS}) {_LEADS_FROM_LEDGER}"

_PAYMENTS_WITH_PREVIOUS = """
    SELECT *, lag(address.country) OVER turn AS last_country, lag(device_id) OVER turn AS last_device,
        epoch_us(rowtime) - epoch_us(lag(rowtime) OVER turn) AS gap
    FROM (SELECT DISTINCT * FROM payments)
    WINDOW turn AS (PARTITION BY user_id ORDER BY rowtime, transaction_id)
"""

TRAVEL_ALERTS = f"""
    SELECT transaction_id, user_id, 'IMPOSSIBLE_TRAVEL' AS alert_type,
        printf('User traveled from %s to %s in %d minutes.', last_country, address.country, gap // 60000000)
            AS reason,
        rowtime AS alert_timestamp
    FROM ({_PAYMENTS_WITH_PREVIOUS})
    WHERE last_country <> address.country AND gap <= 600000000
"""

DEVICE_ALERTS = f"""
    SELECT transaction_id, user_id, 'FREQUENT_DEVICE_SWITCH' AS alert_type,
        printf('Payment initiated from device_id %s and device_id %s in %d seconds interval.',
            last_device, device_id, gap // 1000000) AS reason,
        rowtime AS alert_timestamp
    FROM ({_PAYMENTS_WITH_PREVIOUS})
    WHERE last_device <> device_id AND gap <= 60000000
"""

DEVICE_RINGS = """
    WITH RECURSIVE uses AS (SELECT DISTINCT user_id, device_id FROM payments),
    reach(user_id, other) AS (
        SELECT user_id, user_id FROM uses
        UNION
        SELECT reach.user_id, b.user_id
        FROM reach JOIN uses a ON a.user_id = reach.other JOIN uses b ON b.device_id = a.device_id
    ),
    members AS (SELECT user_id, min(other) AS ring_id FROM reach GROUP BY user_id),
    rings AS (
        SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT device_id) AS ring_devices
        FROM members JOIN uses USING (user_id)
        GROUP BY ring_id
    )
    SELECT user_id, ring_id, ring_users, ring_devices FROM members JOIN rings USING (ring_id)
"""

LEDGER_LOOKUPS = f"""
    SELECT request_id, account_no, window_start IS NOT NULL AS found, ledger.* EXCLUDE (account_no)
    FROM (
        SELECT msg_offset AS request_id, unnest(list_distinct(after_row.associated_accounts)) AS account_no
        FROM profile_changes
    )
    LEFT JOIN ({LATEST_LEDGER_ROWS}) ledger USING (account_no)
"""
