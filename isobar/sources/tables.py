"""The three input tables, read from a folder of Parquet files.

``weather_raw`` holds one row per delivered cell of a wide export,
``city_attributes`` the city list as text, and ``zones`` ordered time-zone
polygons.  Reads are lazy; filters and projections applied later reach the
Parquet scan.  A prepared folder also holds ``clean_readings``, the valid cells as
typed readings, so that jobs need not validate the cells again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isobar.operators.validate import CLEAN_COLUMNS, clean_readings
from isobar.session import path_exists

WEATHER_RAW_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("raw", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

CITY_ATTRIBUTES_SCHEMA = T.StructType(
    [
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("city", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("weather", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("measure", T.StringType()),
        T.StructField("year", T.IntegerType()),
    ]
)

VERTEX = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("zone", T.StringType()),
        T.StructField("utc_offset", T.IntegerType()),
        T.StructField("ring", T.ArrayType(VERTEX)),
    ]
)


def _table(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_weather_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(WEATHER_RAW_SCHEMA).parquet(_table(spark, data_dir, "weather_raw"))


def read_city_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(CITY_ATTRIBUTES_SCHEMA).parquet(
        _table(spark, data_dir, "city_attributes")
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(ZONES_SCHEMA).parquet(_table(spark, data_dir, "zones"))


@dataclass
class WeatherTables:
    """The tables of one data folder, read lazily."""

    spark: SparkSession
    data_dir: str

    @property
    def weather_raw(self) -> DataFrame:
        return read_weather_raw(self.spark, self.data_dir)

    @property
    def city_attributes(self) -> DataFrame:
        return read_city_attributes(self.spark, self.data_dir)

    @property
    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.data_dir)

    @property
    def prepared(self) -> bool:
        """Whether the folder has a complete table of clean readings."""
        return path_exists(self.spark, f"{_table(self.spark, self.data_dir, 'clean_readings')}/_SUCCESS")

    def readings(self, measures: Sequence[str] | None = None, years: Sequence[int] | None = None, with_received: bool = False) -> DataFrame:
        """The valid readings, of some measures and years if given: ``measure, ts, city, value, weather``.

        They come from the folder's ``clean_readings`` if it has them, else from its raw cells.
        """
        if not self.prepared:
            return clean_readings(self.weather_raw, measures, years, with_received)
        stored = self.spark.read.schema(READINGS_SCHEMA).parquet(_table(self.spark, self.data_dir, "clean_readings"))
        if measures is not None:
            stored = stored.where(F.col("measure").isin(*measures))
        if years is not None:
            stored = stored.where(F.col("year").isin(*years))
        return stored.select(*CLEAN_COLUMNS, *(["received_at"] if with_received else []))
