"""Seasonal midday temperature gap jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import geo
from isobar.operators import seasons as se
from isobar.operators.stats import null_safe_join
from isobar.plans.sql import with_clean_and_zones
from isobar.sources.tables import WeatherTables


def gaps_of(spark: SparkSession, data_dir: str, preset: se.GapPreset = se.INTENDED) -> DataFrame:
    t = WeatherTables(spark, data_dir)
    years = None if preset.max_year is None else list(range(preset.min_year, preset.max_year + 1))
    temps = t.readings(measures=["temperature"], years=years)
    return se.city_gaps(temps, geo.city_zones(t.city_attributes, t.zones), preset)


def season_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean midday temperature per zone, city, year and season."""
    t = WeatherTables(spark, data_dir)
    temps = t.readings(measures=["temperature"], years=[2016, 2017])
    return se.season_means(temps, geo.city_zones(t.city_attributes, t.zones), se.INTENDED).select(
        "zone", "city", "year", F.col("season").cast("int"), "mean", "n"
    )


_SEASON_MEANS_BODY = """
SELECT zone, city, year(ts) AS year, CASE WHEN month(ts) <= 4 THEN 0 ELSE 1 END AS season,
       avg(value) AS mean, count(*) AS n
FROM joined
WHERE measure = 'temperature' AND year(ts) IN (2016, 2017)
  AND (hour(ts) + utc_offset + 24) % 24 BETWEEN 12 AND 15 AND month(ts) IN (1, 2, 3, 4, 6, 7, 8, 9)
GROUP BY ALL
"""
SEASON_MEANS_SQL = with_clean_and_zones(_SEASON_MEANS_BODY)

_GAPS_BODY = f"""
, means AS ({_SEASON_MEANS_BODY}),
gaps AS (
  SELECT zone, city, year, abs(max(mean) FILTER (WHERE season = 1) - max(mean) FILTER (WHERE season = 0)) AS gap
  FROM means GROUP BY zone, city, year HAVING count(*) = 2),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone, year ORDER BY gap DESC, city) AS INTEGER) AS position FROM gaps)
"""


def seasonal_gap_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city of each zone ranked by seasonal gap, for 2016 and 2017."""
    return se.full_ranking(gaps_of(spark, data_dir))


SEASONAL_GAP_FULL_RANKING_SQL = with_clean_and_zones(
    _GAPS_BODY + "SELECT zone, year, city, gap, position FROM ranked"
)


def seasonal_gap_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per zone, the three cities with the largest 2017 gap, with their 2016 rank."""
    return se.top_cities(gaps_of(spark, data_dir))


_TOP_BODY = """
SELECT a.zone, a.city, a.gap AS value, a.position AS position2017, b.position AS position2016
FROM ranked a LEFT JOIN ranked b ON b.year = 2016 AND b.zone IS NOT DISTINCT FROM a.zone AND b.city = a.city
WHERE a.year = 2017 AND a.position <= 3
"""
SEASONAL_GAP_TOP_CITIES_SQL = with_clean_and_zones(_GAPS_BODY + _TOP_BODY)


def seasonal_gap_top_cities_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal gap ranking under the literal preset's rules."""
    return se.top_cities(gaps_of(spark, data_dir, se.AS_WRITTEN))


_GAPS_AS_WRITTEN_BODY = """
, means AS (
  SELECT zone, city, year(ts) AS year, CASE WHEN month(ts) <= 4 THEN 0 ELSE 1 END AS season, avg(value) AS mean
  FROM joined
  WHERE measure = 'temperature' AND year(ts) >= 2016
    AND CAST(fmod(hour(ts) - utc_offset, 24) AS INTEGER) BETWEEN 12 AND 15
  GROUP BY ALL),
gaps AS (
  SELECT zone, city, year,
         COALESCE(abs(max(mean) FILTER (WHERE season = 1) - max(mean) FILTER (WHERE season = 0)),
                  max(mean) FILTER (WHERE season = 1), max(mean) FILTER (WHERE season = 0)) AS gap
  FROM means GROUP BY zone, city, year),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY zone, year ORDER BY gap DESC, city) AS INTEGER) AS position FROM gaps)
"""
SEASONAL_GAP_TOP_CITIES_AS_WRITTEN_SQL = with_clean_and_zones(_GAPS_AS_WRITTEN_BODY + _TOP_BODY)


def seasonal_gap_preset_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The intended and the literal top cities side by side."""
    a = se.top_cities(gaps_of(spark, data_dir)).select(
        "zone", "city", F.col("value").alias("value_intended"), F.col("position2017").alias("position_intended")
    )
    b = se.top_cities(gaps_of(spark, data_dir, se.AS_WRITTEN)).select(
        "zone", "city", F.col("value").alias("value_literal"), F.col("position2017").alias("position_literal")
    )
    both = null_safe_join(a, b, ["zone", "city"], "full")
    same = F.coalesce(F.col("position_intended") == F.col("position_literal"), F.lit(False))
    return both.select(
        "zone", "city", "value_intended", "position_intended", "value_literal", "position_literal", same.alias("same")
    )


def gap_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose gap rank moved between 2016 and 2017 within their zone."""
    return se.rank_movers(se.full_ranking(gaps_of(spark, data_dir))).select(
        "zone", "city", "position2016", "position2017", "move"
    )


GAP_RANK_MOVERS_SQL = with_clean_and_zones(
    _GAPS_BODY
    + """
SELECT a.zone, a.city, a.position AS position2016, b.position AS position2017, a.position - b.position AS move
FROM ranked a JOIN ranked b ON a.zone IS NOT DISTINCT FROM b.zone AND a.city = b.city AND a.year = 2016 AND b.year = 2017
"""
)
