"""Queries on the history of each aircraft."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import aircraft
from airledger.functions.times import SECOND
from airledger.operators.matching import join_messages_to_states
from airledger.plans import sql
from airledger.settings import DEFAULT_MAX_AGE_SECONDS
from airledger.sources.tables import ParquetFolderSource

_CALLSIGN_SIGHTINGS = f"""(SELECT * FROM (SELECT * REPLACE ({sql.strip_whitespace("callsign")} AS callsign) FROM {sql.SIGHTINGS})
    WHERE callsign <> '')"""
_AIRCRAFT_WINDOW_SPEC = "(PARTITION BY hex ORDER BY captured_at, snapshot_id)"


def aircraft_logbook(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize each aircraft's history: first and last seen times, sighting counts and most frequent callsign."""
    source = ParquetFolderSource(spark, tables)
    return aircraft.summarize_aircraft(source.snapshots(), source.sessions())


AIRCRAFT_LOGBOOK_SQL = f"""
SELECT hex, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(DISTINCT snapshot_id) AS snapshots,
    count(DISTINCT {sql.utc("captured_at")}::DATE) AS days_seen, count(DISTINCT id) AS sessions,
    max(altitude) AS max_altitude, usual_callsign
FROM {sql.SIGHTINGS}
LEFT JOIN adsb_sessions ON {sql.session_covers("captured_at")}
LEFT JOIN (SELECT hex, callsign AS usual_callsign FROM {_CALLSIGN_SIGHTINGS} GROUP BY hex, callsign
    QUALIFY row_number() OVER (PARTITION BY hex ORDER BY count(*) DESC, callsign) = 1) USING (hex)
GROUP BY ALL
"""


def new_aircraft_per_session(spark: SparkSession, tables: str) -> DataFrame:
    """Count the aircraft first seen in each session, and those retained or lost since the previous session."""
    source = ParquetFolderSource(spark, tables)
    return aircraft.new_aircraft_per_session(source.snapshots(), source.sessions())


NEW_AIRCRAFT_PER_SESSION_SQL = f"""
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY started_at, id) AS place FROM adsb_sessions WHERE started_at IS NOT NULL),
held AS (SELECT DISTINCT place, hex FROM ordered JOIN {sql.SIGHTINGS} ON {sql.session_covers("captured_at")}),
counts AS (
    SELECT id, place, count(hex) AS aircraft, count(debut.hex) AS new_aircraft, count(earlier.hex) AS kept_aircraft
    FROM ordered LEFT JOIN held USING (place)
    LEFT JOIN (SELECT min(place) AS place, hex FROM held GROUP BY hex) debut USING (place, hex)
    LEFT JOIN (SELECT place + 1 AS place, hex FROM held) earlier USING (place, hex)
    GROUP BY ALL)
SELECT id AS session_id, aircraft, new_aircraft, kept_aircraft,
    lag(aircraft, 1, 0) OVER (ORDER BY place) - kept_aircraft AS gone_aircraft,
    sum(new_aircraft) OVER (ORDER BY place)::BIGINT AS total_so_far
FROM counts
"""


def last_known_fields(spark: SparkSession, tables: str) -> DataFrame:
    """Return the last known callsign, squawk, altitude and position per session and aircraft."""
    source = ParquetFolderSource(spark, tables)
    return aircraft.last_known_fields(source.snapshots(), source.sessions())


def _latest_value(expr: str, condition: str) -> str:
    return f"first({expr} ORDER BY {sql.NEWEST_FIRST}) FILTER (WHERE {condition})"


_HAS_POSITION = "lat IS NOT NULL AND lon IS NOT NULL"
LAST_KNOWN_FIELDS_SQL = f"""
SELECT session_id, hex, max(captured_at) AS last_seen,
    {_latest_value(sql.strip_whitespace("callsign"), sql.strip_whitespace("callsign") + " <> ''")} AS callsign,
    {_latest_value("squawk", "squawk <> ''")} AS squawk, {_latest_value("altitude", "altitude IS NOT NULL")} AS altitude,
    {_latest_value("lat", _HAS_POSITION)} AS lat, {_latest_value("lon", _HAS_POSITION)} AS lon,
    {_latest_value(sql.micros("captured_at", "window_end"), _HAS_POSITION)} AS position_age_micros
FROM {sql.ENDED_WINDOWS} JOIN {sql.SIGHTINGS} ON {sql.in_window("captured_at")} GROUP BY session_id, hex
"""


def aircraft_visits(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize each aircraft's snapshots into visits, splitting on gaps longer than 15 minutes."""
    return aircraft.visits(ParquetFolderSource(spark, tables).snapshots())


AIRCRAFT_VISITS_SQL = f"""
SELECT hex, visit_no, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS snapshots,
    min(altitude) AS min_altitude, max(altitude) AS max_altitude,
    max(pause) FILTER (WHERE pause > 900000000) AS away_micros
FROM (SELECT *, 1 + count(*) FILTER (WHERE pause > 900000000) OVER {_AIRCRAFT_WINDOW_SPEC} AS visit_no
    FROM (SELECT *, {sql.micros(f"lag(captured_at) OVER {_AIRCRAFT_WINDOW_SPEC}", "captured_at")} AS pause FROM {sql.SIGHTINGS}))
GROUP BY ALL
"""


def callsign_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each aircraft's callsign history as validity intervals (SCD Type 2)."""
    return aircraft.callsign_history(ParquetFolderSource(spark, tables).snapshots())


CALLSIGN_HISTORY_SQL = f"""
SELECT hex, version_no, callsign, min(captured_at) AS valid_from,
    lead(min(captured_at)) OVER (PARTITION BY hex ORDER BY version_no) AS valid_to, count(*) AS snapshots
FROM (SELECT *, count(*) FILTER (WHERE changes) OVER {_AIRCRAFT_WINDOW_SPEC} AS version_no
    FROM (SELECT *, callsign IS DISTINCT FROM lag(callsign) OVER {_AIRCRAFT_WINDOW_SPEC} AS changes FROM {_CALLSIGN_SIGHTINGS}))
GROUP BY hex, version_no, callsign
"""


def emergency_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Find episodes in which an aircraft sent an emergency squawk, which its latest state usually does not show."""
    return aircraft.emergency_episodes(ParquetFolderSource(spark, tables).snapshots())


EMERGENCY_EPISODES_SQL = f"""
WITH steps AS (
    SELECT *,
        (squawk = lag(squawk) OVER in_order AND captured_at <= lag(captured_at) OVER in_order + INTERVAL 900 SECOND)
            IS NOT TRUE AS starts,
        CASE WHEN lead(captured_at) OVER in_order <= captured_at + INTERVAL 900 SECOND
            THEN lead(squawk) OVER in_order END AS following_squawk
    FROM {sql.SIGHTINGS} WHERE squawk <> '' WINDOW in_order AS {_AIRCRAFT_WINDOW_SPEC})
SELECT min(snapshot_id) FILTER (WHERE starts) AS first_snapshot_id, hex, squawk, min(captured_at) AS first_seen,
    max(captured_at) AS last_seen, count(*) AS snapshots,
    first(following_squawk ORDER BY {sql.NEWEST_FIRST}) AS next_squawk
FROM (SELECT *, count(*) FILTER (WHERE starts) OVER {_AIRCRAFT_WINDOW_SPEC} AS run_no FROM steps)
WHERE squawk IN ('7500', '7600', '7700') GROUP BY hex, run_no, squawk
"""


def message_state_lookup(
    spark: SparkSession, tables: str, *, max_age_seconds: int = DEFAULT_MAX_AGE_SECONDS
) -> DataFrame:
    """As-of join raw messages to their aircraft's latest state, if it is at most ``max_age_seconds`` old."""
    source = ParquetFolderSource(spark, tables)
    return join_messages_to_states(
        source.messages(), source.snapshots(), max_age_seconds * SECOND
    )


MESSAGE_STATE_LOOKUP_SQL = f"""
SELECT hex, received_at, messages, CASE WHEN age <= 60000000 THEN snapshot_id END AS snapshot_id,
    CASE WHEN age <= 60000000 THEN altitude END AS altitude, CASE WHEN age <= 60000000 THEN age END AS age_micros
FROM (SELECT bursts.*, snapshot_id, altitude, {sql.micros("captured_at", "received_at")} AS age
    FROM (SELECT hex, received_at, count(*) AS messages FROM {sql.MESSAGE_SIGHTINGS} GROUP BY ALL) bursts
    ASOF LEFT JOIN (SELECT * FROM {sql.SIGHTINGS}
        QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY hex, captured_at)) states
    ON bursts.hex = states.hex AND received_at >= captured_at)
"""


def linked_addresses(spark: SparkSession, tables: str) -> DataFrame:
    """Group ICAO addresses into connected components linked by shared registrations."""
    return aircraft.group_addresses_by_registration(
        ParquetFolderSource(spark, tables).snapshots()
    )


LINKED_ADDRESSES_SQL = f"""
WITH RECURSIVE held AS (
    SELECT DISTINCT lower(icao) AS hex,
        nullif(nullif(upper({sql.strip_whitespace("registration")}), ''), 'UNKNOWN') AS registration
    FROM adsb_snapshots WHERE icao <> ''),
reachable(hex, other) AS (
    SELECT hex, hex FROM held
    UNION SELECT reachable.hex, b.hex FROM reachable JOIN held a ON a.hex = other JOIN held b USING (registration)),
members AS (SELECT hex, min(other) AS group_hex FROM reachable GROUP BY hex)
SELECT hex, group_hex, group_size, registrations
FROM members NATURAL JOIN (
    SELECT group_hex, count(DISTINCT hex) AS group_size, count(DISTINCT registration) AS registrations
    FROM members NATURAL JOIN held GROUP BY group_hex)
"""
