"""Reports that combine several questions, and follow-ups on outages, revisions and heat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_start, local_time
from isobar.functions.parsing import measure_from_file
from isobar.operators import clear_sky as cs
from isobar.operators import neighbours, quality, seasons, stats
from isobar.operators.validate import LABEL_MEASURE, NUMERIC_MEASURES, clean_readings
from isobar.plans.clear_sky import label_readings
from isobar.plans.geography import city_zones_of
from isobar.plans.incremental import READING_KEY, latest_per_key
from isobar.plans.ingest import read_clean_readings, write_clean_readings
from isobar.plans.sql import with_clean, with_clean_and_zones
from isobar.plans.statistics import daily_city_stats, daily_temperature_range
from isobar.session import job_dir
from isobar.sinks.files import write_parquet
from isobar.sources.tables import WeatherTables


def clear_spring_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city with a clear spring as its own row per year."""
    return cs.clear_spring_cities(label_readings(spark, data_dir)).select("year", "city")


CLEAR_SPRING_CITIES_SQL = with_clean(
    """
, days AS (SELECT city, CAST(ts AS DATE) AS day FROM clean
           WHERE measure = 'weather_description' AND weather = 'sky is clear' AND month(ts) IN (3, 4, 5)
           GROUP BY ALL HAVING count(*) >= 18),
months AS (SELECT city, year(day) AS year, month(day) AS month FROM days GROUP BY ALL HAVING count(*) >= 15)
SELECT CAST(year AS INTEGER) AS year, city FROM months GROUP BY ALL HAVING count(*) = 3
"""
)


def climate_report(spark: SparkSession, data_dir: str, clean_path: str | None = None) -> DataFrame:
    """Answer the three climate questions from one stored table of clean readings.

    ``clean_path`` names a table that ``preprocess_readings`` or ``clean_wide_exports``
    made earlier; without it, and without a prepared folder, the deliveries are cleaned and stored first.  Each answer
    is written as its own output; the result stacks them.
    """
    root = job_dir(spark, "climate_report", data_dir)
    tables = WeatherTables(spark, data_dir)
    if clean_path is None and not tables.prepared:
        clean_path = f"{root}/clean_readings"
        write_clean_readings(tables.weather_raw, clean_path)
    readings = read_clean_readings(spark, clean_path) if clean_path else tables.readings()
    zones = city_zones_of(spark, data_dir)
    top = seasons.top_cities(seasons.city_gaps(readings, zones))
    places = [F.col(f"position{year}").cast("double").alias(f"position{year}") for year in (2017, 2016)]
    answers = {
        "clear_springs": cs.clear_spring_cities(readings.where(F.col("measure") == LABEL_MEASURE)),
        "monthly_stats": stats.monthly_zone_stats(readings, zones).unpivot(
            ["measure", "zone", "year", "month"], ["mean", "stdev", "min", "max"], "statistic", "value"
        ),
        "seasonal_gap": top.select("zone", "city", F.col("value").alias("gap"), *places)
        .unpivot(["zone", "city"], ["gap", "position2017", "position2016"], "statistic", "value")
        .where("value is not null"),
    }
    kinds = {"measure": "string", "zone": "string", "city": "string", "year": "int", "month": "int", "statistic": "string", "value": "double"}
    result = None
    for question, answer in answers.items():
        write_parquet(answer, f"{root}/{question}")
        stored = spark.read.schema(answer.schema).parquet(f"{root}/{question}")
        columns = [(F.col(c) if c in answer.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        rows = stored.select(F.lit(question).alias("question"), *columns)
        result = rows if result is None else result.unionByName(rows)
    return result


def zone_stats_by_local_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly zone statistics with months counted in each city's local time."""
    readings = WeatherTables(spark, data_dir).readings(measures=list(NUMERIC_MEASURES))
    hourly = stats.partial_moments(readings.withColumn("hour", hour_start("ts")), ["measure", "city", "hour"])
    joined = hourly.join(city_zones_of(spark, data_dir).select("city", "zone", "utc_offset"), "city")
    local = local_time(F.col("hour"), F.col("utc_offset"))
    return stats.merge_moments(
        joined.withColumns({"year": F.year(local), "month": F.month(local)}), ["measure", "zone", "year", "month"]
    ).drop("n")


ZONE_STATS_BY_LOCAL_MONTH_SQL = with_clean_and_zones(
    """
SELECT measure, zone, CAST(year(ts + to_hours(utc_offset)) AS INTEGER) AS year,
       CAST(month(ts + to_hours(utc_offset)) AS INTEGER) AS month,
       avg(value) AS mean, stddev_pop(value) AS stdev, min(value) AS min, max(value) AS max
FROM joined WHERE measure IN ('humidity', 'pressure', 'temperature') GROUP BY ALL
"""
)


def reading_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage hours and longest outage per measure, city and year, with the city's position by them."""
    readings = WeatherTables(spark, data_dir).readings()
    first, last = F.col("gap_start") + F.expr("INTERVAL 1 HOUR"), F.col("gap_end") - F.expr("INTERVAL 1 HOUR")
    split = (
        quality.reading_gaps(readings)
        .select("measure", "city", first.alias("first"), last.alias("last"))
        .withColumn("year", F.explode(F.sequence(F.year("first"), F.year("last"))))
    )
    start = F.greatest("first", F.make_date("year", F.lit(1), F.lit(1)).cast("timestamp_ntz"))
    end = F.least("last", F.make_date("year", F.lit(12), F.lit(31)).cast("timestamp_ntz") + F.expr("INTERVAL 23 HOUR"))
    keys = ["measure", "city", "year"]
    missing = split.select(*keys, (F.timestamp_diff("HOUR", start, end) + 1).alias("hours"))
    present = readings.select("measure", "city", F.year("ts").alias("year")).distinct().withColumn("hours", F.lit(0))
    totals = missing.unionByName(present).groupBy(*keys).agg(
        F.sum("hours").cast("long").alias("outage_hours"), F.max("hours").cast("long").alias("longest_outage")
    )
    by_hours = Window.partitionBy("measure", "year").orderBy("outage_hours")
    return totals.withColumn("position", F.rank().over(by_hours))


READING_GAP_SUMMARY_SQL = with_clean(
    """
, hours AS (SELECT DISTINCT measure, city, date_trunc('hour', ts) AS hour FROM clean),
pairs AS (SELECT *, lead(hour) OVER (PARTITION BY measure, city ORDER BY hour) AS next FROM hours),
gone AS (SELECT measure, city, hour AS gap, unnest(generate_series(hour + INTERVAL 1 HOUR, next - INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS h
         FROM pairs WHERE date_diff('hour', hour, next) > 6),
each_gap AS (SELECT measure, city, year(h) AS year, count(*) AS n FROM gone GROUP BY measure, city, gap, year(h)
             UNION ALL SELECT DISTINCT measure, city, year(hour), 0 FROM hours),
totals AS (SELECT measure, city, CAST(year AS INTEGER) AS year, CAST(sum(n) AS BIGINT) AS outage_hours, max(n) AS longest_outage
           FROM each_gap GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY measure, year ORDER BY outage_hours) AS INTEGER) AS position FROM totals
"""
)


def recover_misfiled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings from misnamed export files where the clean readings have none.

    A file's intended measure is its name up to the first dot, in lower case.
    """
    raw = WeatherTables(spark, data_dir).weather_raw
    intended = F.lower(F.substring_index("source_file", ".", 1))
    misfiled = raw.where(
        intended.isin(*NUMERIC_MEASURES, LABEL_MEASURE) & (intended != measure_from_file(F.col("source_file")))
    )
    valid = clean_readings(misfiled.withColumn("source_file", F.concat(intended, F.lit(".csv"))), with_received=True)
    known = clean_readings(raw).select(*READING_KEY)
    return latest_per_key(valid).drop("n_versions").join(known, READING_KEY, "left_anti")


def unusual_runs(days: DataFrame, share: float, least_days: int) -> DataFrame:
    """Runs of at least ``least_days`` days whose ``level`` is above that of ``share`` of a city's days.

    ``days`` has ``city, zone, local_date, level``.
    """
    limits = days.groupBy("city", "zone").agg(
        F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY level)").alias("threshold")
    )
    unusual = stats.null_safe_join(days, limits, ["city", "zone"]).where("level > threshold")
    order = F.row_number().over(Window.partitionBy("city", "zone").orderBy("local_date"))
    return (
        unusual.withColumn("run", F.date_sub("local_date", order))
        .groupBy("city", "zone", "run", "threshold")
        .agg(
            F.min("local_date").alias("start_date"),
            F.max("local_date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max("level").alias("peak"),
        )
        .where(F.col("days") >= least_days)
        .select("city", "zone", "start_date", "end_date", "days", "peak", "threshold")
    )


def heat_waves(spark: SparkSession, data_dir: str, share: float = 0.9, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` days hotter than ``share`` of a city's days."""
    days = daily_temperature_range(spark, data_dir).select("city", "zone", "local_date", F.col("max").alias("level"))
    return unusual_runs(days, share, least_days)


HEAT_WAVES_SQL = with_clean_and_zones(
    """
, days AS (SELECT city, zone, CAST(ts + to_hours(utc_offset) AS DATE) AS day, max(value) AS top
           FROM joined WHERE measure = 'temperature' GROUP BY ALL),
limits AS (SELECT city, zone, quantile_disc(top, 0.9) AS threshold FROM days GROUP BY ALL),
hot AS (SELECT days.*, threshold, day - CAST(row_number() OVER (PARTITION BY days.city, days.zone ORDER BY day) AS INTEGER) AS run
        FROM days JOIN limits ON days.city = limits.city AND days.zone IS NOT DISTINCT FROM limits.zone WHERE top > threshold)
SELECT city, zone, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, max(top) AS peak, threshold
FROM hot GROUP BY city, zone, run, threshold HAVING count(*) >= 3
"""
)


def cold_spells(spark: SparkSession, data_dir: str, share: float = 0.9, least_days: int = 3) -> DataFrame:
    """Runs of at least ``least_days`` days whose minimum is below that of ``share`` of a city's days.

    ``peak`` is the coldest reading of the run.
    """
    days = daily_temperature_range(spark, data_dir).select("city", "zone", "local_date", (-F.col("min")).alias("level"))
    return unusual_runs(days, share, least_days).withColumns({c: -F.col(c) for c in ("peak", "threshold")})


COLD_SPELLS_SQL = with_clean_and_zones(
    """
, days AS (SELECT city, zone, CAST(ts + to_hours(utc_offset) AS DATE) AS day, min(value) AS low
           FROM joined WHERE measure = 'temperature' GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY city, zone ORDER BY low DESC) AS place, count(*) OVER (PARTITION BY city, zone) AS n FROM days),
limits AS (SELECT city, zone, max(low) AS threshold FROM ranked WHERE place >= 0.9 * n GROUP BY ALL),
cold AS (SELECT days.*, threshold, day - CAST(row_number() OVER (PARTITION BY days.city, days.zone ORDER BY day) AS INTEGER) AS run
         FROM days JOIN limits ON days.city = limits.city AND days.zone IS NOT DISTINCT FROM limits.zone WHERE low < threshold)
SELECT city, zone, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS days, min(low) AS peak, threshold
FROM cold GROUP BY city, zone, run, threshold HAVING count(*) >= 3
"""
)


def monthly_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far later deliveries moved each monthly zone mean after its first publication.

    A month is published at the start of the second day of the next month.
    """
    readings = WeatherTables(spark, data_dir).readings(measures=list(NUMERIC_MEASURES), with_received=True)
    early = F.col("received_at") < F.date_add(F.last_day(F.to_date("ts")), 2).cast("timestamp_ntz")
    keys = ["year", "month"]
    per_city = readings.groupBy("measure", "city", F.year("ts").alias("year"), F.month("ts").alias("month")).agg(
        F.count(F.when(early, 1)).alias("n0"),
        F.sum(F.when(early, F.col("value"))).alias("s0"),
        F.count("*").alias("n1"),
        F.sum("value").alias("s1"),
    )
    return per_city.join(city_zones_of(spark, data_dir).select("city", "zone"), "city").groupBy("measure", "zone", *keys).agg(
        F.sum("n0").alias("n_first"),
        F.try_divide(F.sum("s0"), F.sum("n0")).alias("mean_first"),
        F.sum("n1").alias("n_final"),
        (F.sum("s1") / F.sum("n1")).alias("mean_final"),
    )


def located_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """``city, lat, lon`` of every usable location in the city list."""
    return city_zones_of(spark, data_dir).where("abs(lat) <= 90 and abs(lon) <= 180").select("city", "lat", "lon")


def estimate_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean temperatures estimated from the three nearest cities, to fill missing days and expose faulty stations."""
    daily = daily_city_stats(spark, data_dir).where("measure = 'temperature'").select("city", "date", "mean")
    return neighbours.estimates(daily, located_cities(spark, data_dir))


#: Each city's daily mean temperatures, and its three nearest cities, for statements that build on them.
NEAREST_CITIES_SQL = """
, daily AS (SELECT city, CAST(ts AS DATE) AS date, month(ts) AS month, avg(value) AS mean
            FROM clean WHERE measure = 'temperature' GROUP BY ALL),
places AS (SELECT DISTINCT city, radians(lat) AS lat, radians(lon) AS lon FROM city_zones
           WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND city IN (SELECT city FROM daily)),
pairs AS (SELECT a.city, b.city AS neighbour,
                 min(pow(sin((a.lat - b.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((a.lon - b.lon) / 2), 2)) AS apart
          FROM places a JOIN places b ON a.city <> b.city GROUP BY ALL),
nearest AS (SELECT city, neighbour FROM pairs QUALIFY row_number() OVER (PARTITION BY city ORDER BY apart, neighbour) <= 3)
"""

ESTIMATE_FROM_NEIGHBOURS_SQL = with_clean_and_zones(
    f"""{NEAREST_CITIES_SQL},
normals AS (SELECT city, month, avg(mean) AS normal FROM daily GROUP BY ALL),
suggested AS (SELECT nearest.city, date, month, avg(mean - normal) AS departure, count(*) AS n
              FROM nearest JOIN daily ON daily.city = neighbour JOIN normals USING (month)
              WHERE normals.city = neighbour GROUP BY ALL)
SELECT s.city, s.date, d.mean, normal + departure AS expected, CAST(n AS INTEGER) AS n_neighbours
FROM suggested s JOIN normals USING (city, month) LEFT JOIN daily d ON d.city = s.city AND d.date = s.date
"""
)
