"""SQL fragments shared by the DuckDB reference queries."""

from airledger.schemas import NUMERIC_FIELDS, SNAPSHOT_FIELDS, TEXT_FIELDS

NOW = "TIMESTAMPTZ '2026-03-14 18:00:00+00'"
NEWEST_FIRST = "captured_at DESC, snapshot_id DESC"

_WHITESPACE_PATTERN = r"[\p{Z}\t-\r\x{1c}-\x{1f}\x{85}]"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def clean_description(text: str) -> str:
    """Return SQL that normalizes an aircraft type description for export."""
    trimmed = strip_whitespace(text)
    array_body = f"({trimmed})[2:-2]"
    after_quote = f"({trimmed})[3:-2]"
    return f"""nullif(CASE
        WHEN {trimmed} NOT LIKE '{{%}}' THEN {trimmed}
        WHEN {array_body} NOT LIKE '"%' THEN {strip_whitespace(f"split_part({array_body}, ',', 1)")}
        WHEN contains({after_quote}, '"') THEN split_part({after_quote}, '"', 1)
        ELSE left({after_quote}, -1) END, '')"""


def utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def micros(start: str, end: str) -> str:
    """Return SQL for the number of microseconds between two timestamps."""
    return f"(epoch_us({end}) - epoch_us({start}))"


def epoch_seconds(timestamp: str) -> str:
    """Return SQL that converts a timestamp to fractional epoch seconds."""
    return f"(epoch_us({timestamp}) / 1e6)"


def seen(as_of: str) -> str:
    """Return SQL for a snapshot's age in seconds at ``as_of``, using printf to round the double's exact value."""
    age_seconds = f"greatest({micros('captured_at', as_of)}, 0) / 1e6"
    return f"CASE WHEN captured_at IS NOT NULL THEN printf('%.1f', {age_seconds})::DOUBLE END"


def session_covers(timestamp: str, end: str = "ended_at") -> str:
    """Return a predicate that checks whether a timestamp falls within a session."""
    return f"{timestamp} >= started_at AND {timestamp} < coalesce({end}, 'infinity')"


def file_name(prefix: str = "aircraft", zone: str = "'UTC'") -> str:
    """Return SQL for a document's file name; only the queries' default time zones are supported."""
    local_start = f"timezone({zone}, started_at)"
    zone_label = f"""CASE datediff('minute', {utc("started_at")}, {local_start})
        WHEN 0 THEN 'UTC' WHEN -300 THEN 'EST' WHEN -240 THEN 'EDT' WHEN -180 THEN '-03' WHEN 345 THEN '+0545' END"""
    return f"'{prefix}_' || strftime({local_start}, '%Y%m%d_%H%M%S') || {zone_label} || '.json'"


def is_number(document: str, key: str) -> str:
    """Return a predicate that checks whether the JSON value at ``key`` is a number."""
    return f"coalesce(json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)"


def json_number(field: str) -> str:
    """Return SQL that extracts a number or numeric string from the snapshot JSON as a double."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"CASE WHEN regexp_full_match(doc ->> '$.{field}', '{pattern}') THEN try_cast(doc ->> '$.{field}' AS DOUBLE) END"


def json_field(field: str) -> str:
    """Return SQL that extracts a field from the snapshot JSON, cast to its column's type."""
    if field in ("altitude", "vertical_rate"):
        return f"try_cast(trunc({json_number(field)}) AS INTEGER)"
    if field in NUMERIC_FIELDS:
        return json_number(field)
    text = f"(doc ->> '$.{field}')"
    return f"""CASE WHEN json_type(doc, '$.{field}') = 'VARCHAR' THEN nullif({text}, '')
        WHEN {text} NOT IN ('false', '[]', '{{}}') AND try_cast({text} AS DOUBLE) IS DISTINCT FROM 0 THEN {text} END"""


def column_field(field: str) -> str:
    """Return SQL that reads a field from its column, treating empty strings as null."""
    return f"nullif({field}, '')" if field in TEXT_FIELDS else field


def filled(*fields: str) -> str:
    """Return a select list that reads each field from its column, falling back to the JSON."""
    return ", ".join(
        f"coalesce({column_field(field)}, {json_field(field)}) AS {field}"
        for field in fields
    )


PARSED_SNAPSHOTS = """(SELECT *, CASE WHEN json_type(try_cast(snapshot AS JSON)) = 'OBJECT' THEN snapshot::JSON END AS doc
    FROM adsb_snapshots)"""

RECORDS = f"""(
    SELECT snapshot_id, captured_at, stored_at, raw_icao, lower(coalesce(icao, '')) AS hex, 'adsb_icao' AS type,
        nullif({strip_whitespace("callsign")}, '') AS flight, registration AS r, type_code AS t,
        {clean_description("type_desc")} AS "desc",
        altitude AS alt_baro, speed AS gs, heading AS track, vertical_rate AS baro_rate, squawk,
        CASE WHEN lon IS NOT NULL THEN lat END AS lat, CASE WHEN lat IS NOT NULL THEN lon END AS lon
    FROM (SELECT snapshot_id, captured_at, stored_at, icao AS raw_icao, {filled(*SNAPSHOT_FIELDS)} FROM {PARSED_SNAPSHOTS}))"""

SIGHTINGS = "(SELECT *, lower(icao) AS hex FROM adsb_snapshots WHERE icao <> '' AND captured_at IS NOT NULL)"
MESSAGE_SIGHTINGS = "(SELECT *, lower(icao) AS hex FROM adsb_messages WHERE icao <> '' AND received_at IS NOT NULL)"
FIXES = f"(SELECT * FROM {SIGHTINGS} WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)"
DISTINCT_FIXES = f"(SELECT * FROM {FIXES} QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY hex, captured_at))"

ENDED_WINDOWS = """(SELECT id AS session_id, started_at, started_at AS window_start, ended_at AS window_end
    FROM adsb_sessions WHERE started_at IS NOT NULL AND ended_at IS NOT NULL)"""
WINDOWS_UNTIL_NOW = f"""(SELECT id AS session_id, started_at AS window_start, coalesce(ended_at, {NOW}) AS window_end
    FROM adsb_sessions WHERE started_at IS NOT NULL)"""

POLLS = f"""(
    SELECT *, lag(session_id) OVER in_order AS previous_session_id, lag(started_at) OVER in_order AS previous_started_at
    FROM (SELECT tick_id, polled_at, id AS session_id, started_at
        FROM poll_ticks LEFT JOIN adsb_sessions ON {session_covers("polled_at")}
        QUALIFY row_number() OVER (PARTITION BY tick_id ORDER BY started_at DESC, id DESC) = 1)
    WINDOW in_order AS (ORDER BY polled_at, tick_id))"""

FINALIZATIONS = f"""(
    SELECT tick_id, previous_session_id AS session_id, previous_started_at AS window_start, polled_at AS window_end
    FROM {POLLS} WHERE previous_session_id IS NOT NULL AND previous_session_id IS DISTINCT FROM session_id)"""


def in_window(timestamp: str) -> str:
    """Return a predicate that checks whether a timestamp falls in ``[window_start, window_end)``."""
    return f"{timestamp} >= window_start AND {timestamp} < window_end"


MESSAGES_IN_WINDOW = (
    f"(SELECT count(*) FROM adsb_messages WHERE {in_window('received_at')})"
)


def entries(windows: str, partition_keys: str, join_filter: str = "true") -> str:
    """Return a subquery of each window's numbered document entries, including the window columns."""
    return f"""(
        SELECT *, row_number() OVER (PARTITION BY {partition_keys} ORDER BY {NEWEST_FIRST}) AS entry_no
        FROM (SELECT * FROM {windows} JOIN {RECORDS} ON {in_window("captured_at")} AND {join_filter}
            QUALIFY row_number() OVER (PARTITION BY {partition_keys}, raw_icao ORDER BY {NEWEST_FIRST}) = 1)
        WHERE hex <> '')"""


ROLLING_ENTRIES = entries(
    f"(SELECT {NOW} - INTERVAL 60 SECOND AS window_start, 'infinity'::TIMESTAMPTZ AS window_end)",
    "window_start",
)


def days(first_day: str, last_day: str, zones: str = "'America/New_York'") -> str:
    """Return a subquery of local days with their start and end timestamps."""
    return f"""(
        SELECT time_zone, midnight::DATE AS local_day, timezone(time_zone, midnight) AS day_start,
            least(timezone(time_zone, midnight + INTERVAL 1 DAY), {NOW}) AS day_end
        FROM (SELECT unnest([{zones}]) AS time_zone, generate_series AS midnight
            FROM generate_series(TIMESTAMP '{first_day}', TIMESTAMP '{last_day}', INTERVAL 1 DAY)))"""


def session_days(days_relation: str) -> str:
    """Return a subquery that joins sessions to the days they overlap, using each intersection as the window."""
    return f"""(
        SELECT * RENAME (id AS session_id), greatest(started_at, day_start) AS window_start,
            least(ended_at, day_end) AS window_end
        FROM {days_relation} JOIN adsb_sessions ON started_at < day_end AND coalesce(ended_at, 'infinity') > day_start)"""


PERIOD_DAYS = days("2026-03-01", "2026-03-14")
PERIOD_WINDOWS = session_days(PERIOD_DAYS)

VALIDATED_REQUESTS = """(
    SELECT request_id, status,
        CASE WHEN status = 'done' THEN zone END AS time_zone,
        CASE WHEN status = 'done' THEN timezone(zone, day::TIMESTAMP) END AS day_start,
        CASE WHEN status = 'done' THEN least(timezone(zone, (day + 1)::TIMESTAMP), requested_at) END AS day_end
    FROM (SELECT *, coalesce(time_zone, 'UTC') AS zone, try_cast(day_text AS DATE) AS day,
        CASE WHEN coalesce(time_zone, 'UTC') NOT IN (SELECT name FROM pg_timezone_names()) THEN 'bad_zone'
            WHEN strftime(day, '%Y-%m-%d') IS DISTINCT FROM coalesce(day_text, '') THEN 'bad_date'
            ELSE 'done' END AS status
        FROM replay_requests))"""


def haversine(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Return SQL for the great-circle distance between two points in kilometres."""
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""
