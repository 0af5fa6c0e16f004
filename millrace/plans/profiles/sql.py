"""DuckDB SQL equivalents of the profile queries."""

AFTER_IMAGES = r"""
    SELECT * REPLACE (
        DATE '1970-01-01' + date_of_birth AS date_of_birth,
        CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN try_cast(created_at AS TIMESTAMPTZ) END AS created_at
    )
    FROM (SELECT msg_offset, after_row.* FROM profile_changes WHERE op <> 'd' AND after_row IS NOT NULL)
"""

CURRENT_PROFILES = """
    SELECT user_id, source_info.lsn AS lsn, after_row.full_name, after_row.device_id, after_row.home_region,
        after_row.home_city, after_row.home_country, after_row.associated_accounts, after_row.credit_cards,
        after_row.email, after_row.phone_number, DATE '1970-01-01' + after_row.date_of_birth AS date_of_birth
    FROM profile_changes
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY lsn DESC NULLS LAST, msg_offset DESC) = 1
        AND op <> 'd' AND after_row IS NOT NULL
"""

PROFILE_VERSIONS = """
    WITH once AS (
        SELECT *, source_info.lsn AS lsn FROM profile_changes
        QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY user_id, lsn)
    ),
    spans AS (
        SELECT *, lead(rowtime) OVER (PARTITION BY user_id ORDER BY lsn NULLS FIRST) AS valid_to FROM once
    )
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY lsn NULLS FIRST))::INTEGER AS version_no,
        rowtime AS valid_from, valid_to, valid_to IS NULL AS is_current,
        after_row.device_id, after_row.home_country, after_row.associated_accounts
    FROM spans
    WHERE op <> 'd' AND after_row IS NOT NULL
"""

REGISTRATIONS = """
    SELECT user_id, msg_offset, after_row.full_name, after_row.email, after_row.home_country,
        op = 'r' AS from_snapshot
    FROM profile_changes
    WHERE after_row IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY from_snapshot DESC, msg_offset) = 1
"""

CHECKED_PAYMENTS = """
    WITH in_force AS (
        SELECT user_id, rowtime, if(op <> 'd', after_row, NULL) AS profile FROM profile_changes
        QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY user_id, rowtime)
    )
    SELECT transaction_id, p.user_id, profile IS NOT NULL AS has_profile,
        address.country <> profile.home_country AS abroad,
        device_id <> profile.device_id AS other_device,
        if(has_profile, list_contains(profile.associated_accounts, payer_account_no) IS NOT TRUE, NULL)
            AS unlisted_account
    FROM (SELECT DISTINCT * FROM payments) p
    ASOF LEFT JOIN in_force f ON p.user_id = f.user_id AND p.rowtime >= f.rowtime
"""
