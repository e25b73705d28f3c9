"""Placing cities in time zones.

The city list arrives as text (``city, latitude, longitude``), with a header
line stored as a row, duplicates and unparsable coordinates.  Zones are
ordered polygons; a point takes the name of the first ring, in priority
order, that contains it, and the UTC offset of the first zone row with that
name.

The spatial join never compares every city with every zone.  Each zone is
registered in the grid cells its bounding box covers, each city falls in one
cell, and an equi-join on the cell id pairs a city only with the zones whose
box covers it; the ring is then looked up by priority and tested exactly.  The zone
table comes from a file whose size the planner knows, so it broadcasts the
zone cells when they are small and shuffles both sides by cell otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isobar.functions.geometry import distinct_vertices, grid_cell, ring_bounds, ring_contains
from isobar.functions.parsing import decimal_number

# The header line of the city list, as it appears when stored as a row.
CITY_HEADER = ("City", "Latitude", "Longitude")

# Side of the grid cells used to pair cities with candidate zones, degrees.
CELL_DEGREES = 10.0

def is_header(city="city", latitude="latitude", longitude="longitude"):
    """True for the city list's header line stored as a row."""
    return (
        (F.col(city) == CITY_HEADER[0])
        & (F.col(latitude) == CITY_HEADER[1])
        & (F.col(longitude) == CITY_HEADER[2])
    )


def parse_city_list(city_attributes: DataFrame) -> DataFrame:
    """Distinct city list rows, header dropped, with parsed ``lat``/``lon``.

    Texts are kept next to the parsed values (``latitude``, ``longitude``)
    because two rows may differ only in how a coordinate is written.
    """
    return (
        city_attributes.select("city", "latitude", "longitude")
        .distinct()
        .where(~F.coalesce(is_header(), F.lit(False)))
        .withColumns(
            {
                "lat": decimal_number(F.col("latitude")),
                "lon": decimal_number(F.col("longitude")),
            }
        )
    )


def zone_offsets(zones: DataFrame) -> DataFrame:
    """``zone, utc_offset, priority``: the first row of each zone name."""
    first = F.min_by(F.struct("utc_offset", "priority"), F.col("priority"))
    return zones.groupBy("zone").agg(first.alias("_first")).select(
        "zone", F.col("_first.utc_offset").alias("utc_offset"), F.col("_first.priority").alias("priority")
    )


def zone_cells(zones: DataFrame, cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """One row per zone and grid cell its bounding box covers."""
    b = ring_bounds(F.col("ring"))
    return (
        zones.where(F.size("ring") >= 3)
        .select("priority", *[v.alias(k) for k, v in b.items()])
        .withColumn(
            "cx",
            F.explode(F.sequence(grid_cell(F.col("min_lon"), cell_degrees), grid_cell(F.col("max_lon"), cell_degrees))),
        )
        .withColumn(
            "cy",
            F.explode(F.sequence(grid_cell(F.col("min_lat"), cell_degrees), grid_cell(F.col("max_lat"), cell_degrees))),
        )
        .select("priority", "cx", "cy")
    )


def locate_points(points: DataFrame, zones: DataFrame, key_cols: list[str],
                  cell_degrees: float = CELL_DEGREES) -> DataFrame:
    """Add ``zone``: the first containing zone of each point, '' for none.

    ``points`` has ``lon``/``lat`` and unique ``key_cols``; points with a
    null coordinate get a null zone.
    """
    cells = zone_cells(zones, cell_degrees)
    located = points.withColumns(
        {"cx": grid_cell(F.col("lon"), cell_degrees), "cy": grid_cell(F.col("lat"), cell_degrees)}
    )
    near = located.join(cells, ["cx", "cy"], "left").select(*points.columns, F.col("priority").alias("_priority"))
    rings = zones.select(F.col("priority").alias("_priority"), F.col("zone").alias("_name"), F.col("ring").alias("_ring"))
    inside = ring_contains(F.col("_ring"), F.col("lon"), F.col("lat"))
    first = F.min(F.when(inside, F.struct("_priority", "_name")))
    return (
        near.join(rings, "_priority", "left")
        .groupBy(*points.columns)
        .agg(first["_name"].alias("_zone"))
        .withColumn(
            "zone",
            F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit(None).cast("string")).otherwise(
                F.coalesce(F.col("_zone"), F.lit(""))
            ),
        )
        .drop("_zone")
    )


def city_zones(city_attributes: DataFrame, zones: DataFrame) -> DataFrame:
    """``city, lat, lon, zone, utc_offset`` for each distinct listed row.

    ``zone`` is null for unusable coordinates and '' outside every zone; the
    offset is 0 in both cases and for names without an offset.
    """
    cities = parse_city_list(city_attributes)
    located = locate_points(cities, zones, ["city", "latitude", "longitude"])
    offsets = zone_offsets(zones).select("zone", F.col("utc_offset").alias("_offset"))
    return located.join(offsets, "zone", "left").select(
        "city",
        "lat",
        "lon",
        "zone",
        F.when((F.col("zone").isNull()) | (F.col("zone") == ""), F.lit(0))
        .otherwise(F.coalesce(F.col("_offset"), F.lit(0)))
        .cast("int")
        .alias("utc_offset"),
    )


def listed_zones(city_zones_df: DataFrame) -> DataFrame:
    """Distinct ``(city, zone)`` pairs: a city counts once per zone."""
    return city_zones_df.select("city", "zone").distinct()


def rejected_city_rows(city_attributes: DataFrame) -> DataFrame:
    """City list rows that give no usable location, with how often each occurs."""
    lat = decimal_number(F.col("latitude"))
    lon = decimal_number(F.col("longitude"))
    reason = (
        F.when(is_header(), F.lit("header"))
        .when(lat.isNull() | lon.isNull(), F.lit("bad_coordinates"))
        .when((F.abs(lat) > 90) | (F.abs(lon) > 180), F.lit("out_of_range"))
    )
    return (
        city_attributes.groupBy("city", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("city", "latitude", "longitude", "reason", "n")
    )


def invalid_zones(zones: DataFrame) -> DataFrame:
    """Zone rows that can never match (``degenerate_ring``) or whose offset
    is never returned by name (``shadowed_name``)."""
    degenerate = zones.where(distinct_vertices(F.col("ring")) < 3).select(
        "priority", "zone", F.lit("degenerate_ring").alias("reason")
    )
    firsts = zone_offsets(zones).select("zone", F.col("priority").alias("_first"))
    shadowed = (
        zones.join(firsts, "zone")
        .where(F.col("priority") > F.col("_first"))
        .select("priority", "zone", F.lit("shadowed_name").alias("reason"))
    )
    return degenerate.unionByName(shadowed)
