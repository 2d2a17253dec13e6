"""Traffic aggregations by time, aircraft type and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.functions.text import null_if_empty
from airledger.functions.times import (
    HOUR,
    day_label,
    local_day,
    slot_start,
    format_local_time,
)
from airledger.operators.components import connected_components
from airledger.operators.observations import fixes, recency_key, filter_sightings
from airledger.workspace import materialize

# (lat, lon) offsets to four of a cell's eight neighbours. Edges are undirected, so the other four are redundant.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def traffic_rollup(snapshots: DataFrame, messages: DataFrame) -> DataFrame:
    """Count snapshots, messages and distinct aircraft per UTC hour, per day and overall.

    The inputs are pre-aggregated to one row per hour and aircraft before the rollup.
    """
    snapshot_counts = snapshots.groupBy(
        slot_start("captured_at", HOUR).alias("hour"),
        F.lower(null_if_empty("icao")).alias("hex"),
    ).agg(
        F.count("*").alias("snapshots"),
        F.bool_or(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias(
            "is_located"
        ),
    )
    message_counts = messages.groupBy(
        slot_start("received_at", HOUR).alias("hour")
    ).agg(F.count("*").alias("messages"))
    zero_total_row = snapshots.sparkSession.range(1, numPartitions=1).toDF("snapshots")
    totals = [
        F.zeroifnull(F.sum(name)).alias(name) for name in ("snapshots", "messages")
    ]
    grain = (
        F.when(F.col("hour").isNotNull(), "hour")
        .when(F.col("day").isNotNull(), "day")
        .otherwise("all")
    )
    label = F.coalesce(
        F.substring_index(format_local_time("hour", "UTC"), ":", 1), "day", F.lit("all")
    )
    return (
        snapshot_counts.unionByName(message_counts, allowMissingColumns=True)
        .filter(F.col("hour").isNotNull())
        .withColumn("day", day_label("hour"))
        .groupingSets(
            [["hex", "day", "hour"], ["hex", "day"], ["hex"]], "hex", "day", "hour"
        )
        .agg(*totals, F.bool_or("is_located").alias("is_located"))
        .unionByName(zero_total_row, allowMissingColumns=True)
        .groupBy("day", "hour")
        .agg(
            *totals,
            F.count("hex").alias("aircraft"),
            F.count(F.when(F.col("is_located"), F.col("hex"))).alias(
                "located_aircraft"
            ),
        )
        .withColumns({"grain": grain, "period_label": label})
        .select(
            "grain",
            "period_label",
            "snapshots",
            "messages",
            "aircraft",
            "located_aircraft",
        )
    )


def top_types_per_day(snapshots: DataFrame, zone: str, top_n: int = 5) -> DataFrame:
    """Return the top types per local day by distinct aircraft, using each aircraft's latest type that day."""
    type_counts = materialize(
        filter_sightings(snapshots.filter(F.col("type_code") != ""))
        .groupBy("hex", local_day("captured_at", zone).alias("local_day"))
        .agg(F.max_by("type_code", recency_key()).alias("type_code"))
        .groupBy("local_day", "type_code")
        .agg(F.count("*").alias("aircraft"))
    )
    rank_window = Window.partitionBy("local_day").orderBy(
        F.desc("aircraft"), "type_code"
    )
    return (
        type_counts.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(
            type_counts.groupBy("local_day").agg(F.sum("aircraft").alias("typed")),
            "local_day",
        )
        .select(
            "local_day",
            "place",
            "type_code",
            "aircraft",
            (F.col("aircraft") / F.col("typed")).alias("share"),
        )
    )


def _cell_index(degrees: Column, cells_per_degree: int) -> Column:
    return F.floor(degrees * cells_per_degree).cast("int")


def coverage_grid(snapshots: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Return fix and aircraft counts, minimum altitude and last seen time for each grid cell with a fix."""
    cell_cols = [
        _cell_index(F.col(name), cells_per_degree).alias(f"cell_{name}")
        for name in ("lat", "lon")
    ]
    return (
        fixes(snapshots)
        .groupBy(*cell_cols)
        .agg(
            F.count("*").alias("fixes"),
            F.count_distinct("hex").alias("aircraft"),
            F.min("altitude").alias("min_altitude"),
            F.max("captured_at").alias("last_seen"),
        )
    )


def find_traffic_hotspots(
    snapshots: DataFrame,
    max_altitude: int = 10_000,
    min_aircraft: int = 3,
    cells_per_degree: int = 8,
) -> DataFrame:
    """Find grid cells with dense low-altitude traffic and label each with its connected region.

    A region is identified by its southernmost, then westernmost cell, and may cross the antimeridian.
    """
    num_lon_cells = 360 * cells_per_degree

    def encode_cell(cell_lat: Column, cell_lon: Column) -> Column:
        return cell_lat.cast("long") * num_lon_cells + F.pmod(
            cell_lon + num_lon_cells // 2, F.lit(num_lon_cells)
        )

    def decode_cell(id_col: str) -> tuple[Column, Column]:
        lon_index = F.pmod(F.col(id_col), F.lit(num_lon_cells))
        return ((F.col(id_col) - lon_index) / num_lon_cells).cast("int"), (
            lon_index - num_lon_cells // 2
        ).cast("int")

    dense_cells = materialize(
        fixes(snapshots.filter(F.col("altitude") <= max_altitude))
        .groupBy(
            encode_cell(
                _cell_index(F.col("lat"), cells_per_degree),
                _cell_index(F.col("lon"), cells_per_degree),
            ).alias("node")
        )
        .agg(F.count_distinct("hex").alias("aircraft"))
        .filter(F.col("aircraft") >= min_aircraft)
    )
    cell_lat, cell_lon = decode_cell("node")
    region_lat, region_lon = decode_cell("root")
    neighbours = F.array(
        *[
            encode_cell(cell_lat + dlat, cell_lon + dlon)
            for dlat, dlon in _NEIGHBOUR_OFFSETS
        ]
    )
    edges = dense_cells.select("node", F.explode(neighbours).alias("neighbour")).join(
        dense_cells.select(F.col("node").alias("neighbour")), "neighbour", "left_semi"
    )
    components = connected_components(edges)
    return (
        dense_cells.join(components, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .join(
            components.groupBy("root").agg(F.count("*").alias("other_cells")),
            "root",
            "left",
        )
        .select(
            cell_lat.alias("cell_lat"),
            cell_lon.alias("cell_lon"),
            "aircraft",
            region_lat.alias("region_lat"),
            region_lon.alias("region_lon"),
            (F.zeroifnull("other_cells") + 1).alias("region_cells"),
        )
    )
