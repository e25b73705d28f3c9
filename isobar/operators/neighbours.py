"""The nearest places of each place, and what their readings say about it.

Points are put into cubes of a grid through the globe.  A point's neighbours
within one cube's width lie in its own cube or one next to it, so an equi-join on
the cube finds them.  Cubes start narrow, so that crowded regions meet few
candidates; only places that lack neighbours within that width are searched again
with wider cubes, up to the diameter of the globe.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.session import ensure_checkpoint_dir

DIAMETER = 2.0
WIDER = 4
# Width of the first cubes, as a share of the spacing that evenly spread places would have.
FIRST_WIDTH = 1 / 64


def _cubes(points: DataFrame, width: float) -> DataFrame:
    """``points`` (``city, lat, lon``) with the cube each lies in, for a globe of radius 1."""
    lat, lon = F.radians("lat"), F.radians("lon")
    xyz = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    return points.withColumns({name: F.floor(value / width) for name, value in xyz.items()})


def _chord(a: str, b: str) -> F.Column:
    """Straight distance between two points of the globe; it grows with the great-circle distance."""
    lat = F.sin(F.radians(F.col(f"{a}.lat") - F.col(f"{b}.lat")) / 2)
    lon = F.sin(F.radians(F.col(f"{a}.lon") - F.col(f"{b}.lon")) / 2)
    return 2 * F.sqrt(lat * lat + F.cos(F.radians(f"{a}.lat")) * F.cos(F.radians(f"{b}.lat")) * lon * lon)


def nearest_cities(points: DataFrame, k: int = 3) -> DataFrame:
    """``city, neighbour``: the ``k`` nearest other cities of each, or all if there are fewer.

    ``points`` has ``city, lat, lon``; a city with several locations counts from the
    closest.  Ties go by name.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.select("city", "lat", "lon").distinct().checkpoint()
    width = FIRST_WIDTH * math.sqrt(4 * math.pi * k / max(1, points.count()))
    searching, found = points, None
    while True:
        steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
        around = _cubes(searching, width)
        for axis in "xyz":
            around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step"))
        pairs = around.alias("a").join(_cubes(points, width).alias("b"), ["x", "y", "z"]).where("a.city <> b.city")
        near = (
            pairs.groupBy(F.col("a.city").alias("city"), F.col("b.city").alias("neighbour"))
            .agg(F.min(_chord("a", "b")).alias("distance"))
            .where(F.col("distance") <= width)
        )
        order = Window.partitionBy("city").orderBy("distance", "neighbour")
        near = near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).checkpoint()
        last = width >= DIAMETER
        complete = near.where(F.col("place") == k).select("city")
        kept = near if last else near.join(complete, "city", "left_semi")
        found = kept if found is None else found.unionByName(kept)
        if last:
            return found.select("city", "neighbour")
        searching = searching.join(complete, "city", "left_anti").checkpoint()
        if searching.isEmpty():
            return found.select("city", "neighbour")
        width = min(DIAMETER, width * WIDER)


def cities_within(points: DataFrame, km: float, radius: float = 6371.0) -> DataFrame:
    """``city, neighbour``: all pairs of different cities at most ``km`` apart on the globe, in both directions.

    ``points`` has ``city, lat, lon``; of a city with several locations the closest counts.
    """
    width = 2 * math.sin(min(km / radius, math.pi) / 2)
    around = _cubes(points, width)
    for axis in "xyz":
        steps = F.array(*(F.lit(i) for i in (-1, 0, 1)))
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step"))
    pairs = around.alias("a").join(_cubes(points, width).alias("b"), ["x", "y", "z"])
    near = pairs.where(F.col("a.city") != F.col("b.city")).where(_chord("a", "b") <= width)
    return near.select(F.col("a.city").alias("city"), F.col("b.city").alias("neighbour")).distinct()


def estimates(daily: DataFrame, points: DataFrame, k: int = 3) -> DataFrame:
    """Each city's daily mean next to what its neighbours suggest.

    ``daily`` has ``city, date, mean``.  A city's normal is the average of its daily
    means in one calendar month over all years; the estimate is its normal plus the
    average departure of its neighbours from theirs.  Days on which the city itself
    has no readings have a null ``mean``.
    """
    ensure_checkpoint_dir(daily.sparkSession)
    daily = daily.withColumn("month", F.month("date")).checkpoint()
    normals = daily.groupBy("city", "month").agg(F.avg("mean").alias("normal"))
    reporting = points.join(normals.select("city").distinct(), "city", "left_semi")
    departures = daily.join(normals, ["city", "month"]).select(
        F.col("city").alias("neighbour"), "date", "month", (F.col("mean") - F.col("normal")).alias("departure")
    )
    suggested = (
        departures.join(nearest_cities(reporting, k), "neighbour")
        .groupBy("city", "date", "month")
        .agg(F.avg("departure").alias("departure"), F.count("*").cast("int").alias("n_neighbours"))
    )
    return (
        suggested.join(normals, ["city", "month"])
        .join(daily.select("city", "date", "mean"), ["city", "date"], "left")
        .select("city", "date", "mean", (F.col("normal") + F.col("departure")).alias("expected"), "n_neighbours")
    )
