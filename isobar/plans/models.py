"""Jobs that learn from the readings: climate clusters and temperature anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.operators import geo
from isobar.operators import models as md
from isobar.sources.tables import WeatherTables


def climate_clusters(spark: SparkSession, data_dir: str, k: int = 4, year: int = 2016) -> DataFrame:
    """Listed cities grouped into k climate clusters by their monthly means."""
    t = WeatherTables(spark, data_dir)
    temps = t.readings(measures=["temperature"], years=[year])
    points = md.monthly_profiles(temps, geo.city_zones(t.city_attributes, t.zones), year)
    return md.kmeans_clusters(points, k)


def temperature_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings far from the city's learned seasonal and daily cycle."""
    t = WeatherTables(spark, data_dir)
    temps = t.readings(measures=["temperature"])
    offsets = geo.city_zones(t.city_attributes, t.zones).groupBy("city").agg(F.min("utc_offset").alias("utc_offset"))
    return md.temperature_anomalies(temps, offsets)
