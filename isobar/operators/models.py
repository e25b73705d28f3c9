"""Small models learned from the readings.

- ``kmeans_clusters``: Lloyd's k-means over per-city vectors.  Points stay
  distributed; only the k centres travel, as literals in the assignment
  expression, and each iteration is one aggregation per cluster.
- ``temperature_anomalies``: a per-city harmonic regression of temperature
  on the seasonal and daily cycle.  The normal equations are summed with a
  distributed aggregation (one row of cross-products per city); only the
  5x5 solves run in pandas, many cities at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.functions.calendar import local_hour
from isobar.session import ensure_checkpoint_dir


def monthly_profiles(temperatures: DataFrame, cities: DataFrame, year: int) -> DataFrame:
    """``city, vec``: the 12 monthly mean temperatures of ``year`` for each
    listed city that has readings in every month."""
    per_month = (
        temperatures.where((F.col("measure") == "temperature") & (F.year("ts") == year))
        .withColumn("month", F.month("ts"))
        .groupBy("city", "month")
        .agg(F.avg("value").alias("m"))
        .join(cities.select("city").distinct(), "city", "left_semi")
    )
    return (
        per_month.groupBy("city")
        .agg(F.sort_array(F.collect_list(F.struct("month", "m"))).alias("_months"))
        .where(F.size("_months") == 12)
        .select("city", F.transform("_months", lambda e: e["m"]).alias("vec"))
    )


def _distance(vec: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    sq = F.zip_with(vec, c, lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, x: acc + x))


def _nearest(vec: Column, centres: list[list[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    return F.array_min(F.array(*(F.struct(_distance(vec, c), F.lit(j)) for j, c in enumerate(centres))))["col2"]


def kmeans_clusters(points: DataFrame, k: int = 4) -> DataFrame:
    """``city, cluster, distance`` by k-means from the first k cities by name."""
    ensure_checkpoint_dir(points.sparkSession)
    pts = points.select("city", "vec").checkpoint(eager=True)
    init = pts.orderBy("city").limit(k).collect()
    if not init:
        return pts.select("city", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    centres = [list(r["vec"]) for r in init]
    dims = len(centres[0])
    while True:
        assigned = pts.withColumn("cluster", _nearest(F.col("vec"), centres))
        means = assigned.groupBy("cluster").agg(
            *[F.avg(F.col("vec")[i]).alias(f"d{i}") for i in range(dims)]
        ).collect()
        new = [list(c) for c in centres]
        for r in means:
            new[r["cluster"]] = [r[f"d{i}"] for i in range(dims)]
        moved = pts.where(_nearest(F.col("vec"), centres) != _nearest(F.col("vec"), new)).limit(1).count()
        centres = new
        if moved == 0:
            break
    cluster = _nearest(F.col("vec"), centres)
    out = pts.withColumn("cluster", cluster)
    dist = F.lit(0.0)
    for j, c in enumerate(centres):
        dist = F.when(F.col("cluster") == j, _distance(F.col("vec"), c)).otherwise(dist)
    return out.select("city", F.col("cluster").cast("int"), dist.alias("distance"))


FEATURES = ["one", "sin_d", "cos_d", "sin_h", "cos_h"]


def cycle_features(readings: DataFrame) -> DataFrame:
    """Seasonal (day of year) and daily (local hour) harmonics of each reading."""
    day = 2 * math.pi * (F.dayofyear("ts") - 1) / 365.25
    hour = 2 * math.pi * (local_hour(F.hour("ts"), F.col("utc_offset")) + F.minute("ts") / 60.0) / 24.0
    return readings.withColumns(
        {"one": F.lit(1.0), "sin_d": F.sin(day), "cos_d": F.cos(day), "sin_h": F.sin(hour), "cos_h": F.cos(hour)}
    )


COEF_SCHEMA = T.StructType(
    [T.StructField("city", T.StringType()), T.StructField("coef", T.ArrayType(T.DoubleType()))]
)


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least-squares coefficients from each city's summed cross-products."""
    n = len(FEATURES)
    for rows in batches:
        xtx = np.empty((len(rows), n, n))
        for i in range(n):
            for j in range(i, n):
                xtx[:, i, j] = xtx[:, j, i] = rows[f"xx_{i}_{j}"]
        xty = np.stack([rows[f"xy_{i}"] for i in range(n)], axis=1)
        coef = np.einsum("cij,cj->ci", np.linalg.pinv(xtx, rcond=1e-10, hermitian=True), xty)
        yield pd.DataFrame({"city": rows["city"], "coef": list(coef)})


def fit_cycles(features: DataFrame) -> DataFrame:
    """``city, coef``: least-squares harmonic coefficients per city."""
    n = len(FEATURES)
    sums = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"xx_{i}_{j}") for i in range(n) for j in range(i, n)]
    sums += [F.sum(F.col(FEATURES[i]) * F.col("value")).alias(f"xy_{i}") for i in range(n)]
    normal = features.groupBy("city").agg(*sums)
    return normal.mapInPandas(_solve, COEF_SCHEMA)


def temperature_anomalies(temperatures: DataFrame, offsets: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` residual deviations from the city's
    fitted seasonal and daily cycle: ``city, ts, value, expected, residual, z``."""
    feats = cycle_features(
        temperatures.where(F.col("measure") == "temperature").join(offsets.select("city", "utc_offset"), "city")
    )
    coef = fit_cycles(feats)
    expected = None
    for i, f in enumerate(FEATURES):
        term = F.col("coef")[i] * F.col(f)
        expected = term if expected is None else expected + term
    resid = feats.join(coef, "city").withColumn("expected", expected).withColumn(
        "residual", F.col("value") - F.col("expected")
    )
    spread = resid.groupBy("city").agg(F.stddev_pop("residual").alias("sigma"))
    return (
        resid.join(spread, "city")
        .where((F.col("sigma") > 0) & (F.abs(F.col("residual")) > threshold * F.col("sigma")))
        .select("city", "ts", "value", "expected", "residual", (F.col("residual") / F.col("sigma")).alias("z"))
    )
