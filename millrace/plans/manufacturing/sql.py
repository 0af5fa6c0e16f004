"""DuckDB SQL reference queries for the manufacturing results."""

_MATCHED_EVENTS = "(SELECT e.*, product_category FROM sensor_events e JOIN work_orders USING (workorder_id))"
_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM sensor_events)"
_RATES_AND_COUNTS = """
    100 * ok_count / total_count AS yield_percent, 100 * defect_count / total_count AS defect_rate,
    ok_count, defect_count, total_count
"""

PRODUCTION_METRICS = f"""
    SELECT workorder_id, product_category, line_number, routing_stage, batch_number, {_RATES_AND_COUNTS},
        avg_temperature, avg_pressure
    FROM (
        SELECT workorder_id, product_category, line_number, routing_stage, batch_number,
            count(*) FILTER (NOT is_defective) AS ok_count, count(*) FILTER (is_defective) AS defect_count,
            count(*) AS total_count, avg(temperature) AS avg_temperature, avg(pressure) AS avg_pressure
        FROM {_MATCHED_EVENTS}
        GROUP BY ALL
    )
"""

PRODUCTION_HISTORY = f"""
    SELECT event_id, workorder_id, product_category, line_number, routing_stage, {_RATES_AND_COUNTS},
        temperature, pressure, defect_reason, item_id, rowtime AS event_ts
    FROM (
        SELECT *, count(*) FILTER (NOT is_defective) OVER so_far AS ok_count,
            count(*) FILTER (is_defective) OVER so_far AS defect_count, count(*) OVER so_far AS total_count
        FROM {_MATCHED_EVENTS}
        WINDOW so_far AS (PARTITION BY workorder_id, line_number ORDER BY rowtime)
    )
"""

RECENT_HISTORY = f"""
    SELECT (row_number() OVER (ORDER BY event_ts, event_id))::INTEGER AS row_position, *
    FROM ({PRODUCTION_HISTORY} ORDER BY event_ts DESC, event_id DESC LIMIT 5000)
"""

YIELD_TREND = f"""
    SELECT event_id, workorder_id, line_number, event_ts, total_count, yield_percent
    FROM ({PRODUCTION_HISTORY})
    WHERE total_count > 50
"""

TELEMETRY_TREND = f"""
    SELECT event_id, line_number, routing_stage, workorder_id, rowtime AS event_ts, temperature, pressure
    FROM {_MATCHED_EVENTS}
    WHERE line_number IN ('BELT-1', 'BELT-2') AND routing_stage IN ('Fabrication', 'Assembly')
"""

HEADLINE = f"""
    WITH history AS ({PRODUCTION_HISTORY}),
    breaches AS (
        SELECT line_number, min(event_ts) AS since FROM history WHERE temperature > 125 GROUP BY line_number
    )
    SELECT count(DISTINCT item_id) AS total_items,
        last(yield_percent ORDER BY event_ts, event_id) AS current_yield,
        last(defect_rate ORDER BY event_ts, event_id) AS current_defect_rate,
        avg(temperature) AS avg_temperature,
        count(DISTINCT item_id) FILTER (temperature > 110) AS warning_items,
        (SELECT ifnull(string_agg(line_number, ', ' ORDER BY since, line_number), 'None') FROM breaches)
            AS critical_lines
    FROM history
    HAVING count(*) > 0
"""

FILTER_OPTIONS = f"""
    SELECT *, row_number() OVER (PARTITION BY filter_name ORDER BY option_value) AS option_position
    FROM (
        SELECT DISTINCT filter_name, option_value
        FROM {_MATCHED_EVENTS} UNPIVOT (option_value FOR filter_name IN (line_number, routing_stage, workorder_id))
    )
"""

LINE_TEMPERATURES = f"""
    SELECT line_number, avg(temperature) AS avg_temperature,
        CASE WHEN round_even(avg_temperature, 1) > 125 THEN 'red'
            WHEN round_even(avg_temperature, 1) > 110 THEN 'orange' ELSE 'green' END AS status
    FROM {_MATCHED_EVENTS}
    WHERE line_number IS NOT NULL
    GROUP BY line_number
"""

REJECTS_BY_STAGE = f"""
    SELECT routing_stage,
        list_position(
            ['Material Receipt', 'Pre-Processing', 'Fabrication', 'Assembly', 'Quality Inspection', 'Packing'],
            routing_stage
        ) AS stage_position,
        count(DISTINCT item_id) AS rejected_items
    FROM {_MATCHED_EVENTS}
    WHERE routing_stage IS NOT NULL AND defect_reason IS NOT NULL
    GROUP BY routing_stage
"""

DEFECT_CAUSES = f"""
    SELECT *, item_count / nullif(sum(item_count) OVER (), 0) AS share
    FROM (SELECT defect_reason, count(DISTINCT item_id) AS item_count FROM {_MATCHED_EVENTS} GROUP BY defect_reason)
    WHERE defect_reason IS NOT NULL
"""

CLASSIFIED_READINGS = f"""
    SELECT event_id, temperature, pressure, reason IS NOT NULL AS rule_defective, reason AS rule_reason
    FROM (
        SELECT *, CASE WHEN temperature > 110 THEN 'Thermal Issue'
            WHEN pressure NOT BETWEEN 80 AND 160 THEN 'Pressure Variance' END AS reason
        FROM {_DISTINCT_EVENTS}
    )
"""

FIRST_PASS_YIELD = f"""
    SELECT workorder_id, routing_stage, count(*) AS unit_count, count(*) FILTER (NOT failed) AS first_pass_units,
        count(*) FILTER (attempts > 1) AS reworked_units, 100 * first_pass_units / unit_count AS first_pass_percent
    FROM (
        SELECT workorder_id, routing_stage, item_id, count(*) AS attempts,
            first(is_defective ORDER BY rowtime, event_id) AS failed
        FROM {_DISTINCT_EVENTS}
        WHERE workorder_id IS NOT NULL AND routing_stage IS NOT NULL AND item_id IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY workorder_id, routing_stage
"""

UNIT_TRACE = f"""
    SELECT item_id,
        ifnull(list(routing_stage ORDER BY rowtime, event_id) FILTER (routing_stage IS NOT NULL), []) AS stage_path,
        count(*) AS event_count, count(*) FILTER (is_defective) AS defect_count,
        first(routing_stage ORDER BY rowtime, event_id) FILTER (is_defective) AS first_defect_stage,
        min(rowtime) AS first_seen, max(rowtime) AS last_seen,
        last(is_defective ORDER BY rowtime, event_id) AS last_defective
    FROM {_DISTINCT_EVENTS}
    WHERE item_id IS NOT NULL
    GROUP BY item_id
"""

PLAN_VERSUS_ACTUAL = """
    SELECT workorder_id, product_category, planned_quantity, count(DISTINCT item_id) AS units_started,
        count(DISTINCT item_id) FILTER (routing_stage = 'Packing' AND NOT is_defective) AS actual_produced,
        planned_quantity - actual_produced AS remaining,
        if(planned_quantity > 0, 100 * actual_produced / planned_quantity, NULL) AS completion_percent
    FROM work_orders LEFT JOIN sensor_events USING (workorder_id)
    GROUP BY workorder_id, product_category, planned_quantity
"""

LATE_EVENTS = """
    SELECT *, (epoch_us(watermark_ts) - epoch_us(rowtime)) // 1000 AS late_by_ms
    FROM (
        SELECT *, max(rowtime) OVER earlier - INTERVAL 5 SECONDS AS watermark_ts
        FROM sensor_feed
        WINDOW earlier AS (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
    WHERE rowtime <= watermark_ts
"""
