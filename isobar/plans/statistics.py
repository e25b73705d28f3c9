"""Climate statistics jobs: per city, per zone, per period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_start
from isobar.functions.calendar import local_hour, local_time
from isobar.operators import geo
from isobar.operators import stats as st
from isobar.operators.ranking import top_k
from isobar.operators.validate import LABEL_MEASURE, NUMERIC_MEASURES, clean_readings
from isobar.plans.sql import with_clean, with_clean_and_zones
from isobar.sources.csv_files import scan_cities, scan_readings
from isobar.sources.tables import WeatherTables


def _inputs(spark: SparkSession, data_dir: str, measures=NUMERIC_MEASURES):
    t = WeatherTables(spark, data_dir)
    return t.readings(measures=list(measures)), geo.city_zones(t.city_attributes, t.zones)


def monthly_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, zone, year and month: mean, population stdev, min, max."""
    readings, zones = _inputs(spark, data_dir)
    return st.monthly_zone_stats(readings, zones)


MONTHLY_ZONE_STATS_SQL = with_clean_and_zones(
    """
SELECT measure, zone, year(ts) AS year, month(ts) AS month, avg(value) AS mean, stddev_pop(value) AS stdev,
       min(value) AS min, max(value) AS max
FROM joined WHERE measure IN ('humidity', 'pressure', 'temperature') GROUP BY ALL
"""
)


def monthly_zone_stats_from_files(spark: SparkSession, readings: str, city_list: str, zones: DataFrame) -> DataFrame:
    """The monthly zone statistics of text files, where no tables are at hand.

    ``readings`` is a folder that ``export_reading_lines`` wrote, with a subfolder per measure; ``city_list`` is a CSV file.
    """
    cells = scan_readings(spark, readings).select(
        F.concat("measure", F.lit(".csv")).alias("source_file"), "datetime", "raw", "city", F.lit(None).cast("timestamp_ntz").alias("received_at")
    )
    cells = cells.where(F.col("measure").isin(*NUMERIC_MEASURES))
    return st.monthly_zone_stats(clean_readings(cells), geo.city_zones(scan_cities(spark, city_list), zones))


def yearly_zone_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, zone and year: n, mean, population stdev, min, max."""
    readings, zones = _inputs(spark, data_dir)
    return st.yearly_zone_stats(readings, zones)


YEARLY_ZONE_STATS_SQL = with_clean_and_zones(
    """
SELECT measure, zone, year(ts) AS year, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stdev,
       min(value) AS min, max(value) AS max
FROM joined WHERE measure IN ('humidity', 'pressure', 'temperature') GROUP BY ALL
"""
)


def zone_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature statistics at month, year, zone and overall levels."""
    readings, zones = _inputs(spark, data_dir, ["temperature"])
    return st.zone_stats_rollup(readings, zones, "temperature")


ZONE_STATS_ROLLUP_SQL = with_clean_and_zones(
    """
SELECT CASE grouping(zone, year(ts), month(ts)) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'zone' ELSE 'all' END AS level,
       zone, year(ts) AS year, month(ts) AS month, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stdev,
       min(value) AS min, max(value) AS max
FROM joined WHERE measure = 'temperature'
GROUP BY ROLLUP (zone, year(ts), month(ts))
"""
)


def daily_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, city and date: n, mean, population stdev, min, max."""
    readings, _ = _inputs(spark, data_dir)
    return st.daily_city_stats(readings)


DAILY_CITY_STATS_SQL = with_clean(
    """
SELECT measure, city, CAST(ts AS DATE) AS date, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS stdev,
       min(value) AS min, max(value) AS max
FROM clean WHERE measure IN ('humidity', 'pressure', 'temperature') GROUP BY ALL
"""
)


def monthly_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per measure, city, year and month: n, mean, population stdev, min, max."""
    readings, _ = _inputs(spark, data_dir)
    return st.monthly_city_stats(readings)


MONTHLY_CITY_STATS_SQL = with_clean(
    """
SELECT measure, city, year(ts) AS year, month(ts) AS month, count(*) AS n, avg(value) AS mean,
       stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM clean WHERE measure IN ('humidity', 'pressure', 'temperature') GROUP BY ALL
"""
)


def monthly_mean_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of each zone's mean, per measure."""
    readings, zones = _inputs(spark, data_dir)
    m = st.monthly_zone_stats(readings, zones).select("measure", "zone", "year", "month", "mean")
    prev = m.select(
        "measure",
        "zone",
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        F.col("mean").alias("prev_mean"),
    )
    out = st.null_safe_join(m, prev, ["measure", "zone", "year", "month"], "left")
    return out.select(
        "measure", "zone", "year", "month", "mean", "prev_mean", (F.col("mean") - F.col("prev_mean")).alias("change")
    )


MONTHLY_MEAN_CHANGE_SQL = with_clean_and_zones(
    """
, m AS (SELECT measure, zone, year(ts) AS year, month(ts) AS month, avg(value) AS mean
        FROM joined WHERE measure IN ('humidity', 'pressure', 'temperature') GROUP BY ALL)
SELECT a.measure, a.zone, a.year, a.month, a.mean, b.mean AS prev_mean, a.mean - b.mean AS change
FROM m a LEFT JOIN m b ON a.measure = b.measure AND a.zone IS NOT DISTINCT FROM b.zone
  AND b.year * 12 + b.month = a.year * 12 + a.month - 1
""".replace("\n, m AS", ", m AS", 1)
)


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature by zone and local hour of day."""
    readings, zones = _inputs(spark, data_dir, ["temperature"])
    partials = (
        readings.withColumn("hour", F.hour("ts"))
        .groupBy("city", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("sum"), F.min("value").alias("min"),
             F.max("value").alias("max"))
    )
    joined = partials.join(zones.select("city", "zone", "utc_offset"), "city")
    return (
        joined.withColumn("local_hour", local_hour(F.col("hour"), F.col("utc_offset")).cast("int"))
        .groupBy("zone", "local_hour")
        .agg(
            (F.sum("sum") / F.sum("n")).alias("mean"),
            F.min("min").alias("min"),
            F.max("max").alias("max"),
            F.sum("n").alias("n"),
        )
    )


LOCAL_HOUR_PROFILE_SQL = with_clean_and_zones(
    """
SELECT zone, CAST((hour(ts) + utc_offset + 24) % 24 AS INTEGER) AS local_hour, avg(value) AS mean,
       min(value) AS min, max(value) AS max, count(*) AS n
FROM joined WHERE measure = 'temperature' GROUP BY ALL
"""
)


def daily_temperature_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature range per city on its local calendar day."""
    readings, zones = _inputs(spark, data_dir, ["temperature"])
    hourly = (
        readings.withColumn("hour", hour_start("ts"))
        .groupBy("city", "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("min"), F.max("value").alias("max"))
    )
    joined = hourly.join(zones.select("city", "zone", "utc_offset"), "city")
    return (
        joined.withColumn("local_date", F.to_date(local_time(F.col("hour"), F.col("utc_offset"))))
        .groupBy("city", "zone", "local_date")
        .agg(F.min("min").alias("min"), F.max("max").alias("max"), F.sum("n").alias("n"))
        .select("city", "zone", "local_date", "min", "max", (F.col("max") - F.col("min")).alias("range"), "n")
    )


DAILY_TEMPERATURE_RANGE_SQL = with_clean_and_zones(
    """
SELECT city, zone, CAST(ts + to_hours(utc_offset) AS DATE) AS local_date, min(value) AS min, max(value) AS max,
       max(value) - min(value) AS range, count(*) AS n
FROM joined WHERE measure = 'temperature' GROUP BY ALL
"""
)


def city_year_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hottest and coldest reading per city and year, with when they occurred."""
    readings, _ = _inputs(spark, data_dir, ["temperature"])
    df = readings.withColumn("year", F.year("ts"))
    hot = F.min(F.struct((-F.col("value")).alias("k"), F.col("ts").alias("ts")))
    cold = F.min(F.struct(F.col("value").alias("k"), F.col("ts").alias("ts")))
    return df.groupBy("city", "year").agg(
        F.max("value").alias("max_value"),
        hot["ts"].alias("max_ts"),
        F.min("value").alias("min_value"),
        cold["ts"].alias("min_ts"),
        F.count(F.lit(1)).alias("n"),
    )


CITY_YEAR_EXTREMES_SQL = with_clean(
    """
SELECT city, year(ts) AS year, max(value) AS max_value, arg_min(ts, (-value, ts)) AS max_ts,
       min(value) AS min_value, arg_min(ts, (value, ts)) AS min_ts, count(*) AS n
FROM clean WHERE measure = 'temperature' GROUP BY ALL
"""
)


def hottest_hours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five hottest readings per zone and year."""
    readings, zones = _inputs(spark, data_dir, ["temperature"])
    order = [F.col("value").desc(), F.col("city").asc(), F.col("ts").asc()]
    df = readings.withColumn("year", F.year("ts")).select("city", "year", "ts", "value")
    # Any reading in a zone's top k is in its own city's top k, so cut each
    # city to k candidates before joining the city list.
    candidates = top_k(df, ["city", "year"], order, k, "_city_rank").drop("_city_rank")
    zoned = candidates.join(zones.select("city", "zone"), "city")
    ranked = top_k(zoned, ["zone", "year"], order, k, "rank")
    return ranked.select("zone", "year", F.col("rank").cast("int"), "city", "ts", "value")


HOTTEST_HOURS_SQL = with_clean_and_zones(
    """
SELECT zone, year, rank, city, ts, value FROM (
  SELECT zone, year(ts) AS year, city, ts, value,
         CAST(row_number() OVER (PARTITION BY zone, year(ts) ORDER BY value DESC, city, ts) AS INTEGER) AS rank
  FROM joined WHERE measure = 'temperature') r
WHERE rank <= 5
"""
)


def monthly_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed city and month: mean humidity, pressure, temperature and clear share."""
    t = WeatherTables(spark, data_dir)
    readings = t.readings()
    zones = geo.city_zones(t.city_attributes, t.zones)
    clear = (F.col("weather") == "sky is clear").cast("int")
    v = F.col("value")
    m = F.col("measure")
    per_city = (
        readings.withColumns({"year": F.year("ts"), "month": F.month("ts")})
        .groupBy("city", "year", "month")
        .agg(
            F.avg(F.when(m == "humidity", v)).alias("humidity"),
            F.avg(F.when(m == "pressure", v)).alias("pressure"),
            F.avg(F.when(m == "temperature", v)).alias("temperature"),
            F.avg(F.when(m == LABEL_MEASURE, clear)).alias("clear_share"),
        )
    )
    # A city listed twice in one zone has the same means in both rows, so
    # each distinct (city, zone) pair is joined once.
    joined = per_city.join(geo.listed_zones(zones), "city")
    return joined.select(
        "city", "zone", "year", "month", "humidity", "pressure", "temperature", "clear_share"
    )


MONTHLY_CITY_PROFILE_SQL = with_clean_and_zones(
    """
SELECT city, zone, year(ts) AS year, month(ts) AS month,
       avg(value) FILTER (WHERE measure = 'humidity') AS humidity,
       avg(value) FILTER (WHERE measure = 'pressure') AS pressure,
       avg(value) FILTER (WHERE measure = 'temperature') AS temperature,
       avg(CASE WHEN weather = 'sky is clear' THEN 1.0 ELSE 0.0 END) FILTER (WHERE measure = 'weather_description') AS clear_share
FROM joined GROUP BY ALL
"""
)


def stat_outliers(spark: SparkSession, data_dir: str, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` standard deviations from their city-month mean."""
    readings, _ = _inputs(spark, data_dir)
    df = readings.withColumns({"year": F.year("ts"), "month": F.month("ts")})
    keys = ["measure", "city", "year", "month"]
    moments = df.groupBy(*keys).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("stdev")).where(
        F.col("stdev") > 0
    )
    # Only the statistics are held in memory; the readings pass by unsorted.
    joined = df.join(moments.hint("shuffle_hash"), keys)
    z = (F.col("value") - F.col("mean")) / F.col("stdev")
    return joined.where(F.abs(F.col("value") - F.col("mean")) > threshold * F.col("stdev")).select(
        "measure", "city", "ts", "value", "mean", "stdev", z.alias("z")
    )


STAT_OUTLIERS_SQL = with_clean(
    """
SELECT measure, city, ts, value, mean, stdev, (value - mean) / stdev AS z FROM (
  SELECT *, avg(value) OVER w AS mean, stddev_pop(value) OVER w AS stdev FROM clean
  WHERE measure IN ('humidity', 'pressure', 'temperature')
  WINDOW w AS (PARTITION BY measure, city, year(ts), month(ts))) s
WHERE stdev > 0 AND abs(value - mean) > 3 * stdev
"""
)


