"""Queries on traffic volume by time, aircraft type and location."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import traffic
from airledger.plans import sql
from airledger.plans.defaults import HOME_ZONE
from airledger.sources.tables import ParquetFolderSource


def traffic_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up aircraft, snapshot and message counts by UTC hour, by day and overall."""
    source = ParquetFolderSource(spark, tables)
    return traffic.traffic_rollup(source.snapshots(), source.messages())


TRAFFIC_ROLLUP_SQL = f"""
SELECT CASE grouping(day_label, hour_label) WHEN 0 THEN 'hour' WHEN 1 THEN 'day' ELSE 'all' END AS grain,
    coalesce(hour_label, day_label, 'all') AS period_label,
    count(snapshot_id) AS snapshots, count(*) - count(snapshot_id) AS messages, count(DISTINCT hex) AS aircraft,
    count(DISTINCT hex) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL) AS located_aircraft
FROM (SELECT *, strftime({sql.utc("moment")}, '%Y-%m-%d') AS day_label,
        strftime({sql.utc("moment")}, '%Y-%m-%d %H') AS hour_label
    FROM (SELECT captured_at AS moment, snapshot_id, lower(nullif(icao, '')) AS hex, lat, lon FROM adsb_snapshots
        UNION ALL BY NAME SELECT received_at AS moment FROM adsb_messages)
    WHERE moment IS NOT NULL)
GROUP BY ROLLUP (day_label, hour_label)
"""


def top_types_per_day(
    spark: SparkSession, tables: str, *, zone: str = HOME_ZONE, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` aircraft types per local day, ranked by distinct aircraft count."""
    return traffic.top_types_per_day(
        ParquetFolderSource(spark, tables).snapshots(), zone, top_n
    )


TOP_TYPES_PER_DAY_SQL = f"""
SELECT local_day, row_number() OVER (PARTITION BY local_day ORDER BY count(*) DESC, type_code)::INTEGER AS place,
    type_code, count(*) AS aircraft, count(*) / sum(count(*)) OVER (PARTITION BY local_day) AS share
FROM (SELECT timezone('America/New_York', captured_at)::DATE AS local_day, type_code
    FROM {sql.SIGHTINGS} WHERE type_code <> ''
    QUALIFY row_number() OVER (PARTITION BY local_day, hex ORDER BY {sql.NEWEST_FIRST}) = 1)
GROUP BY local_day, type_code QUALIFY place <= 5
"""


def coverage_grid(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate received aircraft positions into a grid of quarter-degree cells."""
    return traffic.coverage_grid(ParquetFolderSource(spark, tables).snapshots())


COVERAGE_GRID_SQL = f"""
SELECT floor(4 * lat)::INTEGER AS cell_lat, floor(4 * lon)::INTEGER AS cell_lon, count(*) AS fixes,
    count(DISTINCT hex) AS aircraft, min(altitude) AS min_altitude, max(captured_at) AS last_seen
FROM {sql.FIXES} GROUP BY ALL
"""


def traffic_hotspots(spark: SparkSession, tables: str) -> DataFrame:
    """Find regions of adjacent cells with dense low-altitude traffic, such as airfields and their approaches."""
    return traffic.find_traffic_hotspots(ParquetFolderSource(spark, tables).snapshots())


TRAFFIC_HOTSPOTS_SQL = f"""
WITH RECURSIVE busy AS (
    SELECT floor(8 * lat)::INTEGER AS cell_lat, floor(8 * if(lon = 180, -180, lon))::INTEGER AS cell_lon,
        count(DISTINCT hex) AS aircraft
    FROM {sql.FIXES} WHERE altitude <= 10000 GROUP BY ALL HAVING aircraft >= 3),
touching AS (
    SELECT [a.cell_lat, a.cell_lon] AS reached, [b.cell_lat, b.cell_lon] AS neighbour
    FROM busy a JOIN busy b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) IN (0, 1, 2879)),
reachable(cell, reached) AS (
    SELECT * FROM touching UNION SELECT cell, neighbour FROM reachable JOIN touching USING (reached))
SELECT cell_lat, cell_lon, aircraft, min(reached)[1] AS region_lat, min(reached)[2] AS region_lon,
    count(*) AS region_cells
FROM busy JOIN reachable ON cell = [cell_lat, cell_lon] GROUP BY cell_lat, cell_lon, aircraft
"""
