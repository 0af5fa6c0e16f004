"""DuckDB SQL equivalents of the transit queries."""

from millrace.plans.sql import json_field, json_object, tumbling_window

_REQUIRED_FIELDS = {
    "event_type": "VARCHAR",
    "timestamp": "VARCHAR",
    "metadata.metro_line": "VARCHAR",
    "metadata.train_id": "VARCHAR",
    "metadata.direction": "VARCHAR",
    "metadata.coach_number": "VARCHAR",
    "location.current_station": "VARCHAR",
    "location.next_station": "VARCHAR",
    "telemetry.headcount": "BIGINT",
    "telemetry.doors_locked": "BOOLEAN",
    "telemetry.speed_kmh": "DOUBLE",
}
_COLUMNS = {path: '"' + path.rpartition(".")[2] + '"' for path in _REQUIRED_FIELDS}
_FIELDS = ", ".join(
    f"{json_field('doc', path, sql_type)} AS {_COLUMNS[path]}"
    for path, sql_type in _REQUIRED_FIELDS.items()
)
_FAILED_RULES = " || ".join(
    f"if({_COLUMNS[path]} IS NULL, ['{path}'], [])" for path in sorted(_REQUIRED_FIELDS)
)
_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)"
_SERIES_KEYS = "metro_line, direction, current_station"
_SEGMENT_KEYS = f"{_SERIES_KEYS}, next_station"

_DECODED = f"""
    SELECT *, if(doc IS NULL, ['json'], {_FAILED_RULES}) AS failed_rules
    FROM (
        SELECT *, {_FIELDS}
        FROM (SELECT *, {json_object("try(decode(payload[6:]))")} AS doc FROM camera_messages)
    )
"""

REJECTS = f"SELECT msg_offset, msg_key, payload, failed_rules FROM ({_DECODED}) WHERE failed_rules <> []"

READINGS = f"""
    SELECT msg_offset, payload[2:5]::BITSTRING::INTEGER AS schema_id, rowtime,
        if(regexp_full_match("timestamp", '{_ISO_TIMESTAMP_PATTERN}'), try_cast("timestamp" AS TIMESTAMPTZ), NULL)
            AS event_time,
        event_type, metro_line, train_id, direction, coach_number, current_station, next_station,
        headcount, doors_locked, speed_kmh
    FROM ({_DECODED})
    WHERE failed_rules = []
"""
_LATEST_ROWTIME = f"(SELECT max(rowtime) FROM ({READINGS}))"

TRAIN_DEPARTURES = f"""
    SELECT {tumbling_window("rowtime", 1, "departure_window")}, metro_line, direction, train_id, current_station,
        next_station, sum(headcount)::BIGINT AS train_headcount, count(*) AS coach_count
    FROM ({READINGS})
    GROUP BY ALL
"""

STATION_HEADCOUNTS = f"""
    SELECT {tumbling_window("rowtime", 5, "agg_window")}, {_SERIES_KEYS},
        sum(headcount)::BIGINT AS total_headcount, count(DISTINCT train_id) AS active_trains
    FROM ({READINGS})
    GROUP BY ALL
"""

SURGES = f"""
    SELECT {_SERIES_KEYS}, agg_window_end, total_headcount, active_trains,
        avg(total_headcount) OVER recent AS baseline_avg
    FROM ({STATION_HEADCOUNTS})
    WINDOW recent AS (PARTITION BY {_SERIES_KEYS} ORDER BY agg_window_end ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)
    QUALIFY total_headcount >= 2 * baseline_avg
"""

CLEAN_NAMES = r"""
    WITH tidied AS (
        SELECT row_no, station_name,
            station_name.regexp_replace('\[Conn:[^\]]*\]', '', 'g')
                .regexp_replace('Conn:[\pL\pN_]+', '', 'g')
                .regexp_replace('\((First|Last)[^)]*\)', '', 'gi')
                .regexp_replace('[\s\v\x85\pZ]+', ' ', 'g')
                .trim(' ') AS plain
        FROM station_points
        WHERE kind = 'survey'
    ),
    renames AS (
        SELECT station_name AS plain, arg_max(new_name, row_no) AS new_name FROM station_points
        WHERE kind = 'rename'
        GROUP BY station_name
    )
    SELECT row_no, station_name AS raw_name, ifnull(new_name, plain) AS clean_name, new_name IS NOT NULL AS renamed
    FROM tidied LEFT JOIN renames USING (plain)
"""

STOP_COORDINATES = f"""
    WITH known AS (
        SELECT ifnull(clean_name, station_name) AS station, latitude, longitude, kind
        FROM station_points LEFT JOIN ({CLEAN_NAMES}) USING (row_no)
        WHERE latitude + longitude IS NOT NULL AND (kind = 'override' OR kind = 'survey'
            AND clean_name NOT IN (SELECT station_name FROM station_points WHERE kind = 'discard'))
        QUALIFY row_number() OVER (PARTITION BY station ORDER BY kind, row_no DESC) = 1
    ),
    stops AS (
        SELECT *, row_number() OVER (PARTITION BY metro_line ORDER BY stop_seq) AS n
        FROM route_stops LEFT JOIN known USING (station)
    ),
    anchors AS (SELECT * FROM stops WHERE kind IS NOT NULL)
    SELECT s.stop_id, s.metro_line, s.station,
        ifnull(s.latitude, a.latitude + (s.n - a.n) / (b.n - a.n) * (b.latitude - a.latitude)) AS latitude,
        ifnull(s.longitude, a.longitude + (s.n - a.n) / (b.n - a.n) * (b.longitude - a.longitude)) AS longitude,
        ifnull(s.kind, if(a.n + b.n IS NULL, 'missing', 'interpolated')) AS origin
    FROM stops s
    ASOF LEFT JOIN anchors a ON a.metro_line = s.metro_line AND s.n > a.n
    ASOF LEFT JOIN anchors b ON b.metro_line = s.metro_line AND s.n < b.n
"""

STATION_DIRECTORY = f"""
    SELECT station, round(arg_min(latitude, stop_id), 6) AS latitude,
        round(arg_min(longitude, stop_id), 6) AS longitude,
        list(metro_line ORDER BY stop_id) FILTER (stop_id = first_call) AS metro_lines,
        len(metro_lines) > 1 AS is_interchange
    FROM (SELECT *, min(stop_id) OVER (PARTITION BY station, metro_line) AS first_call FROM ({STOP_COORDINATES}))
    GROUP BY station
"""
_STATION_LOCATIONS_CTE = (
    f"WITH places AS (SELECT * FROM ({STATION_DIRECTORY}) WHERE latitude IS NOT NULL)"
)

_SEGMENTS = """
    SELECT metro_line, stop_seq, station, lead(station) OVER line AS next_station,
        lead(dist_km) OVER line - dist_km AS track,
        arg_max(dist_km, stop_seq) OVER whole AS line_km, arg_max(run_seconds, stop_seq) OVER whole AS line_seconds
    FROM route_stops
    WINDOW whole AS (PARTITION BY metro_line), line AS (PARTITION BY metro_line ORDER BY stop_seq)
    QUALIFY stop_seq < max(stop_seq) OVER whole
"""

SUSPICIOUS_GAPS = f"""
    {_STATION_LOCATIONS_CTE}
    SELECT metro_line, stop_seq, station AS from_station, next_station AS to_station,
        round_even(track, 1) AS track_km, round_even(straight, 1) AS straight_km
    FROM (
        SELECT s.*, 6371 * acos(least(1, greatest(-1,
            sin(radians(a.latitude)) * sin(radians(b.latitude))
            + cos(radians(a.latitude)) * cos(radians(b.latitude)) * cos(radians(b.longitude - a.longitude))
        ))) AS straight
        FROM ({_SEGMENTS}) s JOIN places a ON a.station = s.station JOIN places b ON b.station = s.next_station
    )
    WHERE straight > greatest(3, 2.5 * track)
"""

ROUTE_LEGS = f"""
    WITH timed AS (
        SELECT *, greatest(60, round_even(track / line_km * line_seconds, 0))::BIGINT AS travel_seconds
        FROM ({_SEGMENTS})
        WHERE line_km > 0
    ),
    directed AS (
        SELECT metro_line, 'UP' AS direction, stop_seq AS place, station, next_station, travel_seconds FROM timed
        UNION ALL
        SELECT metro_line, 'DOWN', -stop_seq, next_station, station, travel_seconds FROM timed
    )
    SELECT metro_line, direction, (row_number() OVER route - 1)::INTEGER AS leg_index, station, next_station,
        travel_seconds, (sum(travel_seconds) OVER route - travel_seconds)::BIGINT AS start_offset
    FROM directed
    WINDOW route AS (PARTITION BY metro_line, direction ORDER BY place)
"""

_DEPARTURES = f"""
    SELECT train_id, {_SEGMENT_KEYS}, event_time AS departure_time,
        (sum(headcount) OVER leaving)::BIGINT AS headcount, count(*) OVER leaving AS coach_count
    FROM ({READINGS})
    WHERE event_time IS NOT NULL
    WINDOW leaving AS (PARTITION BY train_id, event_time)
    QUALIFY msg_offset = min(msg_offset) OVER leaving
"""

LIVE_TRAINS = f"""
    SELECT * FROM (SELECT *, {_LATEST_ROWTIME} AS as_of FROM ({_DEPARTURES}))
    QUALIFY departure_time = max(departure_time) OVER (PARTITION BY train_id)
        AND departure_time >= as_of - INTERVAL 20 MINUTES
"""

SEGMENT_LOAD = f"""
    SELECT {_SEGMENT_KEYS}, sum(headcount)::BIGINT AS headcount, count(*) AS trains_counted, count(*) > 1 AS is_shared
    FROM ({LIVE_TRAINS})
    GROUP BY ALL
"""

NETWORK_LOAD = f"""
    SELECT metro_line, count(*) AS active_trains, ifnull(sum(headcount), 0)::BIGINT AS total_onboard
    FROM ({LIVE_TRAINS})
    WHERE metro_line IN (SELECT metro_line FROM route_stops)
    GROUP BY ROLLUP (metro_line)
"""

TRAIN_POSITIONS = f"""
    {_STATION_LOCATIONS_CTE},
    hops AS (
        SELECT metro_line, round_even(avg(travel_seconds), 0) AS mean_hop FROM ({ROUTE_LEGS})
        WHERE direction = 'UP'
        GROUP BY metro_line
    )
    SELECT train_id, {_SEGMENT_KEYS}, headcount, ifnull(mean_hop, 130)::INTEGER AS hop_seconds,
        least(1, greatest(0, (epoch_us(as_of) - epoch_us(departure_time)) / 1e6 / hop_seconds)) AS fraction,
        a.latitude + fraction * (b.latitude - a.latitude) AS latitude,
        a.longitude + fraction * (b.longitude - a.longitude) AS longitude
    FROM ({LIVE_TRAINS}) LEFT JOIN hops USING (metro_line)
    JOIN places a ON a.station = current_station JOIN places b ON b.station = next_station
"""

ACTIVE_SURGES = f"""
    {_STATION_LOCATIONS_CTE}
    SELECT s.*, if(baseline_avg > 0, total_headcount / baseline_avg, NULL) AS surge_ratio, latitude, longitude
    FROM ({SURGES}) s JOIN places ON station = current_station
    QUALIFY agg_window_end = max(agg_window_end) OVER (PARTITION BY {_SERIES_KEYS})
        AND agg_window_end >= {_LATEST_ROWTIME} - INTERVAL 6 MINUTES
"""

HOP_DELAYS = f"""
    WITH hops AS (
        SELECT metro_line, direction, current_station AS station, next_station,
            (epoch_us(lead(departure_time) OVER run) - epoch_us(departure_time)) / 1e6 AS seconds
        FROM ({_DEPARTURES})
        WINDOW run AS (PARTITION BY train_id ORDER BY departure_time)
        QUALIFY lead(current_station) OVER run = next_station
    )
    SELECT metro_line, direction, leg_index, station, next_station, travel_seconds AS planned_seconds,
        count(*) AS hop_count, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds,
        count(*) FILTER (seconds > travel_seconds + 60) AS late_hops
    FROM hops JOIN ({ROUTE_LEGS}) USING (metro_line, direction, station, next_station)
    GROUP BY ALL
"""
