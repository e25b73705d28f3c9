"""Point-in-polygon tests on rings stored as arrays of (lon, lat) structs.

The test is the even-odd crossing rule over the ring's edges, the ring closed
from its last vertex to its first.  It is written with Spark's higher-order
array functions, so it runs as a JVM expression with no Python involved.
For a horizontal ray to the east of the point, an edge counts when it
straddles the point's latitude (one end strictly above, the other not) and
crosses the ray east of the point.  Points on a west or south edge come out
inside, points on an east or north edge outside.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ring_edges(ring: Column) -> Column:
    """Array of structs ``(a, b)``: each vertex paired with the next one."""
    n = F.size(ring)
    rotated = F.concat(F.slice(ring, 2, F.greatest(n - 1, F.lit(0))), F.slice(ring, 1, 1))
    return F.arrays_zip(ring.alias("a"), rotated.alias("b"))


def ring_contains(ring: Column, lon: Column, lat: Column) -> Column:
    """True when (lon, lat) lies inside the ring by the even-odd rule."""

    def crosses(edge: Column) -> Column:
        a, b = edge["a"], edge["b"]
        straddles = (a["lat"] > lat) != (b["lat"] > lat)
        x_at = a["lon"] + F.try_divide((lat - a["lat"]) * (b["lon"] - a["lon"]), b["lat"] - a["lat"])
        return straddles & (lon < x_at)

    return (F.size(F.filter(ring_edges(ring), crosses)) % 2) == 1


def ring_bounds(ring: Column) -> dict[str, Column]:
    """Bounding box of a ring."""
    lons = F.transform(ring, lambda v: v["lon"])
    lats = F.transform(ring, lambda v: v["lat"])
    return {
        "min_lon": F.array_min(lons),
        "max_lon": F.array_max(lons),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }


def distinct_vertices(ring: Column) -> Column:
    """Number of distinct vertices of a ring."""
    return F.size(F.array_distinct(ring))


def grid_cell(value: Column, cell_degrees: float) -> Column:
    """Index of the grid cell a coordinate falls in; null for one beyond all reason."""
    return F.floor(value / F.lit(float(cell_degrees))).try_cast("int")
