"""Queries on aircraft flight tracks."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import proximity, tracks
from airledger.analytics.simplification import simplify_tracks
from airledger.plans import sql
from airledger.plans.defaults import resolve_output_folder
from airledger.sources.tables import ParquetFolderSource

_LEG_KM = sql.haversine(
    "lag(lat) OVER in_order", "lag(lon) OVER in_order", "lat", "lon"
)


def position_jumps(spark: SparkSession, tables: str) -> DataFrame:
    """Detect impossible jumps between consecutive fixes, which suggest decoding errors or a shared ICAO address."""
    return tracks.position_jumps(ParquetFolderSource(spark, tables).snapshots())


POSITION_JUMPS_SQL = f"""
SELECT snapshot_id, hex, lag(snapshot_id) OVER in_order AS previous_snapshot_id, {_LEG_KM} AS distance_km,
    distance_km / ({sql.micros("lag(captured_at) OVER in_order", "captured_at")} / 3.6e9) AS speed_kmh
FROM {sql.DISTINCT_FIXES} WINDOW in_order AS (PARTITION BY hex ORDER BY captured_at)
QUALIFY distance_km > 10 AND speed_kmh > 2000
"""


def track_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """Resample positions to a common 10-second grid for smooth playback and comparison across aircraft."""
    return tracks.resample_tracks(ParquetFolderSource(spark, tables).snapshots())


TRACK_RESAMPLING_SQL = f"""
WITH points AS (SELECT hex, epoch_us(captured_at) AS micros, lat, lon, altitude::DOUBLE AS altitude
    FROM {sql.DISTINCT_FIXES}),
legs AS (SELECT *, lead(points) OVER (PARTITION BY hex ORDER BY micros) AS goal FROM points),
ticks AS (
    SELECT *, unnest(range(micros // 10000000, goal.micros // 10000000 + 1)) * 10000000 AS tick
    FROM legs WHERE goal.micros - micros <= 60000000),
inside AS (
    SELECT *, (tick - micros) / (goal.micros - micros) AS share,
        lon + share * (goal.lon - lon - if(abs(goal.lon - lon) > 180, 360 * sign(goal.lon - lon), 0)) AS east
    FROM ticks WHERE tick > micros AND tick < goal.micros)
SELECT hex, make_timestamptz(micros) AS sampled_at, false AS interpolated, lat, lon, altitude
FROM points WHERE micros % 10000000 = 0
UNION ALL
SELECT hex, make_timestamptz(tick), true, lat + share * (goal.lat - lat),
    east - if(abs(east) > 180, 360 * sign(east), 0), altitude + share * (goal.altitude - altitude)
FROM inside
"""


def takeoffs_and_landings(spark: SparkSession, tables: str) -> DataFrame:
    """Return the time and position of each takeoff and landing, which a single state per session cannot capture."""
    return tracks.takeoffs_and_landings(ParquetFolderSource(spark, tables).snapshots())


TAKEOFFS_AND_LANDINGS_SQL = f"""
WITH points AS (
    SELECT *, row_number() OVER (PARTITION BY hex ORDER BY captured_at) AS place
    FROM (SELECT * FROM {sql.FIXES} WHERE altitude IS NOT NULL
        QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY hex, captured_at)))
SELECT hex, movement, snapshot_id, captured_at, lat, lon
FROM (SELECT ground.*, if(air.place > ground.place, 'takeoff', 'landing') AS movement,
        abs({sql.micros("ground.captured_at", "air.captured_at")}) AS pause,
        {sql.haversine("ground.lat", "ground.lon", "air.lat", "air.lon")} AS km
    FROM (SELECT *, unnest([place - 1, place + 1]) AS beside FROM points WHERE altitude <= 0) ground
    JOIN points air ON air.hex = ground.hex AND air.place = beside AND air.altitude BETWEEN 1 AND 3000)
WHERE pause <= 900000000 AND NOT (km > 10 AND km / (pause / 3.6e9) > 2000)
"""


def session_tracks(
    spark: SparkSession, tables: str, *, output: str | None = None
) -> DataFrame:
    """Export each aircraft's full track for every ended session and return a summary per track."""
    source = ParquetFolderSource(spark, tables)
    points = tracks.export_session_tracks(
        source.snapshots(), source.sessions(), resolve_output_folder(spark, output)
    )
    return tracks.summarize_tracks(points)


SESSION_TRACKS_SQL = f"""
SELECT session_id, hex, count(*) AS fixes, arg_min(snapshot_id, captured_at) AS first_snapshot_id,
    arg_max(snapshot_id, captured_at) AS last_snapshot_id, sum(leg_km) AS path_km
FROM (SELECT *, if(row_number() OVER in_order = 1, 0, {_LEG_KM}) AS leg_km
    FROM {sql.ENDED_WINDOWS} JOIN {sql.DISTINCT_FIXES} ON {sql.in_window("captured_at")}
    WINDOW in_order AS (PARTITION BY session_id, hex ORDER BY captured_at))
GROUP BY ALL
"""


def track_simplification(
    spark: SparkSession, tables: str, *, tolerance: float = 0.005
) -> DataFrame:
    """Simplify each hourly track for storage and map display, and return the retained fixes."""
    return simplify_tracks(ParquetFolderSource(spark, tables).snapshots(), tolerance)


def close_approaches(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of airborne aircraft within 5 km and 1000 feet of each other in the same 10-second window."""
    return proximity.close_approaches(ParquetFolderSource(spark, tables).snapshots())


CLOSE_APPROACHES_SQL = f"""
WITH positions AS (
    SELECT *, time_bucket(INTERVAL 10 SECOND, captured_at) AS slot_start FROM {sql.FIXES} WHERE altitude >= 1000
    QUALIFY row_number() OVER (PARTITION BY slot_start, hex ORDER BY {sql.NEWEST_FIRST}) = 1)
SELECT slot_start, a.hex AS hex_a, b.hex AS hex_b, {sql.haversine("a.lat", "a.lon", "b.lat", "b.lon")} AS distance_km,
    abs(a.altitude - b.altitude) AS altitude_gap
FROM positions a JOIN positions b USING (slot_start)
WHERE a.hex < b.hex AND distance_km < 5 AND altitude_gap < 1000
"""
