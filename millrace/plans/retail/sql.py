"""DuckDB SQL equivalents of the retail queries. Pair counts use self-joins on the unaggregated events."""

from millrace.plans.sql import (
    changes,
    current_rows,
    json_field,
    json_object,
    tumbling_window,
)

_ATTRIBUTES = "current_page_url action_type item_id user_id browser_type session_id device_type referrer_url"
_REVIEW_FIELDS = {
    "review_id": "BIGINT",
    "user_id": "BIGINT",
    "item_id": "BIGINT",
    "rating_score": "INTEGER",
    "review_text": "VARCHAR",
    "review_date": "BIGINT",
}
_ITEM_FIELDS = {
    "item_id": "BIGINT",
    "item_name": "VARCHAR",
    "category_id": "BIGINT",
    "availability_status": "VARCHAR",
    "image_url": "VARCHAR",
    "brand_id": "BIGINT",
    "average_rating": "DECIMAL(3,2)",
    "number_of_ratings": "INTEGER",
}
_REVIEWS = current_rows("reviews", _REVIEW_FIELDS)
_ITEMS = current_rows("items", _ITEM_FIELDS)
_USERS = current_rows(
    "users",
    {
        "user_id": "BIGINT",
        "username": "VARCHAR",
        "location": "VARCHAR",
        "gender": "VARCHAR",
    },
)
_CATEGORIES = current_rows(
    "categories",
    {
        "category_id": "BIGINT",
        "category_name": "VARCHAR",
        "parent_category_id": "BIGINT",
    },
)
_DOCUMENTS = f"""
    WITH texts AS (
        SELECT msg_offset,
            if(try(json_type(document_json)) = 'VARCHAR', try(document_json ->> '$'), document_json) AS body
        FROM interaction_docs
    ),
    documents AS (SELECT msg_offset, {json_object("body")} AS doc FROM texts)
"""

DOCUMENT_EXPIRY = f"""
    {_DOCUMENTS},
    lives AS (SELECT msg_offset, {json_field("doc", "ttl.N", "VARCHAR")} AS ttl FROM documents)
    SELECT msg_offset,
        CASE WHEN regexp_full_match(ttl, '[0-9]{{1,11}}') THEN to_timestamp(ttl::BIGINT) END AS expires_at
    FROM lives
"""

INTERACTIONS = f"""
    {_DOCUMENTS}
    SELECT msg_offset,
        {", ".join(f"{json_field('doc', f'{name}.S', 'VARCHAR')} AS {name}" for name in _ATTRIBUTES.split())},
        CASE WHEN regexp_full_match(seconds, '[0-9]{{1,11}}') THEN make_timestamptz(seconds::BIGINT * 1000000) END
            AS event_time_ltz
    FROM (SELECT *, {json_field("doc", "timestamp.S", "VARCHAR")} AS seconds FROM documents)
"""
_WITH_EVENTS = f"""
    WITH clicks AS ({INTERACTIONS}),
    purchases AS (SELECT * FROM clicks WHERE action_type = 'purchase')
"""

REPEAT_PURCHASES = f"""
    {_WITH_EVENTS}
    SELECT user_id, item_id, {tumbling_window("event_time_ltz", 30)}, count(*) AS purchase_count
    FROM purchases
    WHERE event_time_ltz IS NOT NULL
    GROUP BY ALL
    HAVING purchase_count >= 2
"""

USER_PURCHASE_TOTALS = f"""
    {_WITH_EVENTS}
    SELECT u.user_id, ifnull(username, 'unknown') AS username, ifnull(location, 'unknown') AS location,
        ifnull(gender, 'unknown') AS gender, count(*) FILTER (action_type = 'purchase') AS total_purchases
    FROM {_USERS} u
    JOIN clicks c ON u.user_id = try_cast(c.user_id AS BIGINT) AND regexp_full_match(c.user_id, '[0-9]{{1,18}}')
    GROUP BY ALL
"""

CO_PURCHASE_COUNTS = f"""
    {_WITH_EVENTS}
    SELECT a.item_id AS item_id_a, b.item_id AS item_id_b, count(*) AS co_purchase_count
    FROM purchases a JOIN purchases b USING (user_id)
    WHERE a.item_id <> b.item_id
    GROUP BY ALL
"""

_USER_PAIRS = f"""
    {_WITH_EVENTS}
    SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_item_count,
        count(DISTINCT item_id) AS distinct_items
    FROM clicks a JOIN clicks b USING (item_id)
    WHERE a.user_id <> b.user_id
    GROUP BY ALL
"""
SHARED_ITEM_COUNTS = f"SELECT user_a, user_b, shared_item_count FROM ({_USER_PAIRS})"

NEAREST_USERS = f"""
    SELECT user_a AS user_id,
        (row_number() OVER (PARTITION BY user_a ORDER BY shared_item_count DESC, user_b))::INTEGER
            AS neighbour_rank,
        user_b AS neighbour_id, shared_item_count, distinct_items
    FROM ({_USER_PAIRS})
    QUALIFY neighbour_rank <= 10
"""

SIMILAR_USERS = f"""
    {_WITH_EVENTS},
    sizes AS (SELECT user_id, count(DISTINCT item_id) AS n FROM clicks GROUP BY user_id HAVING n >= 3)
    SELECT user_a, user_b, distinct_items AS common_items,
        distinct_items / (a.n + b.n - distinct_items) AS similarity
    FROM ({_USER_PAIRS}) JOIN sizes a ON a.user_id = user_a JOIN sizes b ON b.user_id = user_b
    WHERE user_a < user_b AND similarity >= 0.4
"""

ITEM_RECOMMENDATIONS = f"""
    {_WITH_EVENTS},
    bought AS (SELECT DISTINCT user_id, item_id FROM purchases WHERE user_id IS NOT NULL),
    scores AS (
        SELECT user_id, item_id_b AS item_id, sum(co_purchase_count)::BIGINT AS score
        FROM bought JOIN ({CO_PURCHASE_COUNTS}) ON item_id = item_id_a
        GROUP BY ALL
    )
    SELECT user_id, (row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id))::INTEGER AS item_rank,
        item_id, score
    FROM scores ANTI JOIN bought USING (user_id, item_id)
    QUALIFY item_rank <= 5
"""

HIGHLY_RATED_ITEM_DETAILS = f"""
    SELECT review_id, user_id, rating_score, item_id, image_url, brand_id, category_name
    FROM {_REVIEWS} JOIN {_ITEMS} USING (item_id) JOIN {_CATEGORIES} USING (category_id)
    WHERE rating_score >= 4 AND availability_status = 'in_stock'
"""

CATEGORY_PATHS = f"""
    WITH RECURSIVE nodes AS {_CATEGORIES},
    climb AS (
        SELECT category_id, category_id AS top, parent_category_id AS parent, [category_id] AS seen,
            [category_name] AS labels
        FROM nodes
        UNION ALL
        SELECT climb.category_id, n.category_id, n.parent_category_id, seen || [n.category_id],
            [n.category_name] || labels
        FROM climb JOIN nodes n ON n.category_id = climb.parent AND NOT list_contains(seen, n.category_id)
    )
    SELECT category_id,
        CASE WHEN parent IS NULL THEN 'rooted' WHEN list_contains(seen, parent) THEN 'cycle' ELSE 'orphan' END
            AS status,
        if(parent IS NULL, top, NULL) AS root_id,
        if(parent IS NULL, len(seen) - 1, NULL)::INTEGER AS depth,
        if(parent IS NULL, labels, NULL) AS name_path
    FROM climb
    QUALIFY len(seen) = max(len(seen)) OVER (PARTITION BY category_id)
"""

STORED_REVIEWS = f"""
    SELECT user_id, item_id, first(review_id ORDER BY log_pos) AS review_id,
        last(rating_score ORDER BY log_pos) AS rating_score, last(review_text ORDER BY log_pos) AS review_text,
        make_timestamptz(last(review_date ORDER BY log_pos) * 1000) AS review_date
    FROM {changes("reviews", _REVIEW_FIELDS)} r
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND r.review_date IS NOT NULL
        AND r.rating_score BETWEEN 1 AND 5
    GROUP BY user_id, item_id
"""

REFRESHED_ITEM_RATINGS = f"""
    SELECT item_id, item_name,
        ifnull((floor(100 * stars / n + 0.5) / 100)::DECIMAL(3,2), average_rating) AS average_rating,
        ifnull(n, number_of_ratings)::INTEGER AS number_of_ratings, n IS NOT NULL AS refreshed
    FROM {_ITEMS}
    LEFT JOIN (
        SELECT item_id, sum(rating_score) AS stars, count(*) AS n FROM {_REVIEWS}
        WHERE rating_score BETWEEN 1 AND 5
        GROUP BY item_id
    ) USING (item_id)
"""

VALID_RATINGS = f"""
    SELECT review_id, user_id, item_id, rating_score FROM {_REVIEWS}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating_score BETWEEN 1 AND 5
"""

REPORTS = {
    "interaction_data": (INTERACTIONS, "(action_type = 'purchase')::INTEGER"),
    "co_purchase_counts": (CO_PURCHASE_COUNTS, "co_purchase_count"),
    "user_purchase_totals": (USER_PURCHASE_TOTALS, "total_purchases"),
    "highly_rated_item_details": (HIGHLY_RATED_ITEM_DETAILS, "rating_score"),
    "item_shared_by_user_pair": (SHARED_ITEM_COUNTS, "shared_item_count"),
    "purchase_windowed_counts": (REPEAT_PURCHASES, "purchase_count"),
}
REPORT_SUMMARY = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, count(*) AS row_count, ifnull(sum({measure}), 0)::BIGINT AS measure_total
    FROM ({query})
    """ for name, (query, measure) in REPORTS.items())

SESSION_FUNNEL = f"""
    WITH events AS (
        SELECT *, event_time_ltz AS t FROM ({INTERACTIONS}) WHERE session_id IS NOT NULL AND event_time_ltz IS NOT NULL
    ), clicks AS (
        SELECT later.* FROM events later SEMI JOIN events e
            ON e.session_id = later.session_id AND e.action_type = 'view' AND e.t <= later.t
        WHERE later.action_type = 'click'
    ), conversions AS (
        SELECT later.* FROM events later SEMI JOIN clicks e ON e.session_id = later.session_id AND e.t <= later.t
        WHERE later.action_type = 'purchase'
    ), sessions AS (
        SELECT session_id, (min(t) AT TIME ZONE 'UTC')::DATE AS session_date, count(*) AS n,
            first(device_type ORDER BY t, msg_offset) AS device_type,
            bool_or(action_type = 'view') AS viewed, bool_or(action_type = 'purchase') AS purchasing
        FROM events
        GROUP BY session_id
    )
    SELECT session_date, device_type, count(*) AS session_count, sum(n)::BIGINT AS event_count,
        count(*) FILTER (viewed) AS viewed_sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM clicks)) AS clicked_sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM conversions)) AS converted_sessions,
        count(*) FILTER (purchasing) AS purchasing_sessions,
        count(*) FILTER (session_id IN (SELECT session_id FROM conversions)) / nullif(viewed_sessions, 0)
            AS conversion_rate
    FROM sessions
    GROUP BY session_date, device_type
"""
