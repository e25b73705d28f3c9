"""Grouped statistics: count, mean, population standard deviation, extremes.

Statistics over zones are built in two steps.  Readings are first reduced to
partial moments per city and period (``n``, ``sum``, ``m2`` = sum of squared
deviations, ``min``, ``max``), which Spark computes with map-side partial
aggregation, so a city that reports every few minutes collapses to one row
per period before any shuffle.  The small partial table is then joined to
the city list and merged per zone in one aggregation.  For this, means are
measured from a fixed centre c, the middle of the measure's valid range:

    M2 = sum(m2_i) + sum(n_i * (mean_i - c)^2) - N * (mean - c)^2.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isobar.operators.validate import MEASURE_BOUNDS, NUMERIC_MEASURES

STAT_COLUMNS = ["n", "mean", "stdev", "min", "max"]


def stat_aggs(value: str = "value") -> list[Column]:
    """n, mean, population stdev (0 for one reading), min and max."""
    v = F.col(value)
    return [
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stdev"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ]


def grouped_stats(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Statistics per group, straight from the rows."""
    return df.groupBy(*keys).agg(*stat_aggs(value))


def partial_moments(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Mergeable moments per group: ``n, sum, m2, min, max``."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(v).alias("n"),
        F.sum(v).alias("sum"),
        (F.var_pop(v) * F.count(v)).alias("m2"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; one copy of each key is kept.

    The right side's keys are renamed first, so both sides may derive from the
    same DataFrame without ambiguous references.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    for k in keys:
        if how in ("right", "right_outer"):
            out = out.withColumn(k, F.col(f"_r_{k}"))
        elif how in ("full", "full_outer", "outer"):
            out = out.withColumn(k, F.coalesce(F.col(k), F.col(f"_r_{k}")))
        out = out.drop(f"_r_{k}")
    return out


def merged_stats() -> list[Column]:
    """Aggregates of partial moments (``measure, n, sum, m2, min, max``): n, mean, stdev, min, max."""
    centres = [F.when(F.col("measure") == m, F.lit((low + high) / 2)) for m, (low, high) in MEASURE_BOUNDS.items()]
    centre = F.coalesce(*centres, F.lit(0.0))
    n, away = F.sum("n"), F.col("sum") / F.col("n") - centre
    between = F.sum(F.col("n") * away * away) - F.pow(F.sum(F.col("n") * away), F.lit(2.0)) / n
    spread = F.sqrt(F.greatest((F.sum("m2") + between) / n, F.lit(0.0)))
    return [
        n.alias("n"),
        (F.sum("sum") / n).alias("mean"),
        F.when(F.min("min") == F.max("max"), F.lit(0.0)).otherwise(spread).alias("stdev"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
    ]


def merge_moments(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge partial moments into ``keys + n, mean, stdev, min, max``; null keys form groups of their own."""
    return partials.groupBy(*keys).agg(*merged_stats())


def numeric_readings(readings: DataFrame, measures: Sequence[str] = NUMERIC_MEASURES) -> DataFrame:
    return readings.where(F.col("measure").isin(*measures))


def city_period_moments(readings: DataFrame, period: str = "month",
                        measures: Sequence[str] = NUMERIC_MEASURES) -> DataFrame:
    """Partial moments per measure, city and period (``month``, ``year``, ``hour``)."""
    df = numeric_readings(readings, measures).withColumn("year", F.year("ts"))
    keys = ["measure", "city", "year"]
    if period in ("month", "hour"):
        df = df.withColumn("month", F.month("ts"))
        keys.append("month")
    if period == "hour":
        df = df.withColumn("hour", F.hour("ts"))
        keys.append("hour")
    return partial_moments(df, keys)


def zone_stats(readings: DataFrame, zones_of_cities: DataFrame, keys: Sequence[str],
               period: str = "month", measures: Sequence[str] = NUMERIC_MEASURES) -> DataFrame:
    """Statistics per ``keys`` (drawn from measure, zone, year, month) over
    readings of listed cities, once per distinct listed row."""
    partials = city_period_moments(readings, period, measures)
    joined = partials.join(zones_of_cities.select("city", "zone"), "city")
    return merge_moments(joined, keys)


def monthly_zone_stats(readings: DataFrame, zones_of_cities: DataFrame) -> DataFrame:
    """``measure, zone, year, month, mean, stdev, min, max``."""
    s = zone_stats(readings, zones_of_cities, ["measure", "zone", "year", "month"])
    return s.select("measure", "zone", "year", "month", "mean", "stdev", "min", "max")


def yearly_zone_stats(readings: DataFrame, zones_of_cities: DataFrame) -> DataFrame:
    """``measure, zone, year, n, mean, stdev, min, max``."""
    s = zone_stats(readings, zones_of_cities, ["measure", "zone", "year"], period="year")
    return s.select("measure", "zone", "year", *STAT_COLUMNS)


def zone_stats_rollup(readings: DataFrame, zones_of_cities: DataFrame, measure: str = "temperature") -> DataFrame:
    """Statistics of one measure at month, year, zone and overall levels."""
    partials = city_period_moments(readings, "month", [measure]).join(
        zones_of_cities.select("city", "zone"), "city"
    )
    level = F.grouping_id()
    names = F.when(level == 0, "month").when(level == 1, "year").when(level == 3, "zone").otherwise("all")
    return partials.rollup("zone", "year", "month").agg(names.alias("level"), *merged_stats()).select(
        "level", "zone", "year", "month", *STAT_COLUMNS
    )


def daily_city_stats(readings: DataFrame) -> DataFrame:
    """``measure, city, date, n, mean, stdev, min, max``."""
    df = numeric_readings(readings).withColumn("date", F.to_date("ts"))
    return grouped_stats(df, ["measure", "city", "date"])


def monthly_city_stats(readings: DataFrame) -> DataFrame:
    """``measure, city, year, month, n, mean, stdev, min, max``."""
    df = numeric_readings(readings).withColumns({"year": F.year("ts"), "month": F.month("ts")})
    return grouped_stats(df, ["measure", "city", "year", "month"])
