"""Detection of close approaches between aircraft using a grid-based spatial join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airledger.functions.geo import EARTH_RADIUS_KM, haversine_km
from airledger.functions.times import SECOND, floor_div, slot_start
from airledger.operators.joins import HotKeys
from airledger.operators.observations import fixes, get_latest_rows

_CELL = ["slot_start", "layer", "band", "sector"]
_AIRCRAFT = ["altitude", "hex", "lat", "lon"]

# Join cost is quadratic in a cell's row count, so cells are split well before their size alone would require it.
MAX_FIXES_PER_CELL = 2_000

# Fine cells per coarse cell along each axis. An aircraft is replicated to 1.2 coarse cells on average instead of 8.
_WIDE = 16


def close_approaches(
    snapshots: DataFrame,
    max_km: float = 5.0,
    max_feet: int = 1000,
    min_altitude: int = 1000,
    slot_seconds: int = 10,
) -> DataFrame:
    """Find pairs of airborne aircraft whose latest fixes in a time slot are within ``max_km`` and ``max_feet``.

    Space is partitioned into altitude layers, latitude bands and, within a band, sectors of about equal
    length, so there are few sectors near the poles and the grid wraps at the antimeridian. Each aircraft
    is matched against those at or above its altitude in the cells within its search radius. Every pair
    is counted once, in the upper aircraft's own cell.

    Coarse cells are the default, so few aircraft are replicated to a second cell. Slots with a hot
    coarse cell use fine cells instead, which keeps the candidates proportional to the actual matches.
    """
    airborne = fixes(snapshots.filter(F.col("altitude") >= min_altitude))
    slot = slot_start("captured_at", slot_seconds * SECOND).alias("slot_start")
    slot_fixes = airborne.select(
        slot, "hex", "captured_at", "snapshot_id", "lat", "lon", "altitude"
    )
    positions = get_latest_rows(slot_fixes, ["hex", "slot_start"])

    radius_deg = math.degrees(max_km / EARTH_RADIUS_KM) * 1.001
    coarse_cells = _assign_grid_cell(slot_fixes, radius_deg * _WIDE, max_feet * _WIDE)
    hot_cells = _find_hot_keys(coarse_cells, _CELL)
    if hot_cells:
        is_hot_slot = _find_hot_keys(
            coarse_cells.filter(hot_cells.may_contain(*_CELL)), ["slot_start"]
        ).may_contain("slot_start")
        hot_fine_cells = _find_hot_keys(
            _assign_grid_cell(slot_fixes.filter(is_hot_slot), radius_deg, max_feet),
            _CELL,
        )
        hot_slot_pairs = _pairs_in_fine_cells(
            positions.filter(is_hot_slot), radius_deg, max_feet, hot_fine_cells
        )
        pairs = _pairs_in_coarse_cells(
            positions.filter(~is_hot_slot), radius_deg, max_feet, hot_cells
        ).unionByName(hot_slot_pairs)
    else:
        pairs = _pairs_in_coarse_cells(positions, radius_deg, max_feet, hot_cells)

    distance = haversine_km(
        F.col("lower.lat"), F.col("lower.lon"), F.col("upper.lat"), F.col("upper.lon")
    )
    altitude_gap = F.col("upper.altitude") - F.col("lower.altitude")
    return pairs.filter((altitude_gap < max_feet) & (distance < max_km)).select(
        "slot_start",
        F.least("lower.hex", "upper.hex").alias("hex_a"),
        F.greatest("lower.hex", "upper.hex").alias("hex_b"),
        distance.alias("distance_km"),
        altitude_gap.alias("altitude_gap"),
    )


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> HotKeys:
    return HotKeys.of(rows, keys, MAX_FIXES_PER_CELL, distinct="hex")


def _pairs_in_coarse_cells(
    positions: DataFrame, radius_deg: float, max_feet: int, crowded: HotKeys
) -> DataFrame:
    """Return candidate ``lower``/``upper`` pairs. The exploded cells are self-joined, so they are shuffled once."""
    cell = F.struct(*_CELL)
    with_home_cell = _assign_grid_cell(
        positions, radius_deg * _WIDE, max_feet * _WIDE
    ).withColumn("home", cell)
    exploded = _explode_neighbour_cells(with_home_cell, radius_deg, max_feet, _WIDE)
    left, right = (
        exploded.select(
            *_CELL,
            F.struct(*_AIRCRAFT).alias(side),
            (cell == F.col("home")).alias(f"{side}_is_home"),
        )
        for side in ("one", "other")
    )
    in_altitude_range = (
        F.abs(F.col("one.altitude") - F.col("other.altitude")) < max_feet
    )
    in_latitude_range = F.abs(F.col("one.lat") - F.col("other.lat")) <= radius_deg
    upper_is_home = F.when(
        F.col("one") > F.col("other"), F.col("one_is_home")
    ).otherwise(F.col("other_is_home"))
    return (
        crowded.join(left, right.hint("merge"), _CELL, spread_by="one.hex")
        .filter(
            in_altitude_range
            & in_latitude_range
            & (F.col("one.hex") < F.col("other.hex"))
            & upper_is_home
        )
        .select(
            "slot_start",
            F.least("one", "other").alias("lower"),
            F.greatest("one", "other").alias("upper"),
        )
    )


def _pairs_in_fine_cells(
    positions: DataFrame, radius_deg: float, max_feet: int, crowded: HotKeys
) -> DataFrame:
    """Return candidate ``lower``/``upper`` pairs. The radius spans many fine cells, so only ``lower`` is replicated."""
    aircraft = F.struct(*_AIRCRAFT)
    upper = _assign_grid_cell(positions, radius_deg, max_feet).select(
        *_CELL, aircraft.alias("upper")
    )
    lower = _explode_neighbour_cells(positions, radius_deg, max_feet).select(
        *_CELL, aircraft.alias("lower")
    )
    pairs = crowded.join(lower, upper.hint("merge"), _CELL, spread_by="lower.hex")
    return pairs.filter(F.col("lower") < F.col("upper")).select(
        "slot_start", "lower", "upper"
    )


def _latitude_band(lat: Column, radius_deg: float) -> Column:
    return F.floor(lat / (2 * radius_deg))


def _sectors_in_band(radius_deg: float) -> Column:
    """Return how many sectors at least ``2 * radius_deg`` long fit along the band's poleward edge."""
    edge_lat = F.greatest(F.abs("band"), F.abs(F.col("band") + 1)) * (2 * radius_deg)
    return F.greatest(F.floor(F.cos(F.radians(edge_lat)) * 180 / radius_deg), F.lit(1))


def _longitude_sector(lon: Column) -> Column:
    """Return the sector index of a longitude, before wrapping at the antimeridian."""
    return F.floor((lon + 180) / 360 * F.col("sectors"))


def _assign_grid_cell(
    positions: DataFrame, radius_deg: float, max_feet: int
) -> DataFrame:
    return (
        positions.withColumns(
            {
                "layer": floor_div(F.col("altitude"), max_feet),
                "band": _latitude_band(F.col("lat"), radius_deg),
            }
        )
        .withColumn("sectors", _sectors_in_band(radius_deg))
        .withColumn("sector", F.pmod(_longitude_sector(F.col("lon")), F.col("sectors")))
    )


def _explode_neighbour_cells(
    positions: DataFrame, radius_deg: float, max_feet: int, scale: int = 1
) -> DataFrame:
    cell_radius = radius_deg * scale
    lat = F.col("lat")
    lon = F.col("lon")
    layer = floor_div(F.col("altitude"), max_feet)
    max_lon_offset = F.degrees(
        F.asin(math.sin(math.radians(radius_deg)) / F.cos(F.radians(lat)))
    )
    lon_radius = F.when(
        F.abs(lat) + radius_deg < 90, F.nanvl(max_lon_offset, F.lit(180.0))
    ).otherwise(180.0)
    west_sector = _longitude_sector(lon - lon_radius)
    east_sector = F.least(
        _longitude_sector(lon + lon_radius), west_sector + F.col("sectors") - 1
    )
    return (
        positions.withColumn(
            "band",
            F.explode(
                F.sequence(
                    _latitude_band(lat - radius_deg, cell_radius),
                    _latitude_band(lat + radius_deg, cell_radius),
                )
            ),
        )
        .withColumn("sectors", _sectors_in_band(cell_radius))
        .withColumn("sector", F.explode(F.sequence(west_sector, east_sector)))
        .withColumn("sector", F.pmod("sector", "sectors"))
        .withColumn(
            "layer",
            F.explode(F.sequence(floor_div(layer, scale), floor_div(layer + 1, scale))),
        )
    )
