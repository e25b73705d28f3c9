"""Jobs that set the readings of a station against its weather labels and its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_start
from isobar.operators.fronts import best_lags, day_changes
from isobar.operators.groups import linked_groups
from isobar.operators.matching import as_of
from isobar.operators.neighbours import cities_within, nearest_cities
from isobar.operators.shifts import level_shifts
from isobar.operators.validate import LABEL_MEASURE
from isobar.plans.incremental import latest_per_key
from isobar.plans.reports import (
    ESTIMATE_FROM_NEIGHBOURS_SQL,
    HEAT_WAVES_SQL,
    NEAREST_CITIES_SQL,
    estimate_from_neighbours,
    heat_waves,
    located_cities,
)
from isobar.plans.sql import CITY_ZONES_SQL, with_clean, with_clean_and_zones
from isobar.session import ensure_checkpoint_dir
from isobar.sources.tables import WeatherTables


def labels_as_of(spark: SparkSession, data_dir: str, hours: int = 3) -> DataFrame:
    """Every current temperature reading with the latest weather label at most ``hours`` older.

    Shows how warm it is under each kind of weather, although the two are reported at different times.
    """
    tables = WeatherTables(spark, data_dir)

    def current(measure: str, value: str) -> DataFrame:
        return latest_per_key(tables.readings(measures=[measure], with_received=True)).select("city", "ts", value)

    matched = as_of(current("temperature", "value"), current(LABEL_MEASURE, "weather"), "city", "ts", "label", hours)
    return matched.select("city", "ts", "value", "label.weather", F.col("label.ts").alias("label_ts"))


LABELS_AS_OF_SQL = with_clean(
    """
, latest AS (SELECT measure, city, ts, arg_max(value, (received_at, value)) AS value, arg_max(weather, (received_at, weather)) AS weather
             FROM clean GROUP BY measure, city, ts),
labels AS (SELECT * FROM latest WHERE measure = 'weather_description')
SELECT t.city, t.ts, t.value, CASE WHEN l.ts + INTERVAL 3 HOUR >= t.ts THEN l.weather END AS weather,
       CASE WHEN l.ts + INTERVAL 3 HOUR >= t.ts THEN l.ts END AS label_ts
FROM latest t ASOF LEFT JOIN labels l ON t.city = l.city AND t.ts >= l.ts
WHERE t.measure = 'temperature'
"""
)


def station_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date on which each station's temperatures jumped against what its neighbours suggest.

    Such a jump shows that a station was moved or got a new sensor, and by how much its older readings are off.
    """
    compared = estimate_from_neighbours(spark, data_dir)
    return level_shifts(compared.select("city", "date", (F.col("mean") - F.col("expected")).alias("value")))


STATION_SHIFTS_SQL = f"""
WITH d AS (SELECT city, date, month(date) AS month, mean - expected AS v FROM ({ESTIMATE_FROM_NEIGHBOURS_SQL}) e WHERE mean IS NOT NULL),
r AS (SELECT *, v - avg(v) OVER (PARTITION BY city, month) AS rest FROM d),
months AS (SELECT a.city, a.date, count(*) AS n, count(*) FILTER (b.date >= a.date) AS k,
                  COALESCE(sum(b.rest) FILTER (b.date >= a.date), 0) AS moved, sum(b.rest * b.rest) AS error
           FROM r a JOIN r b ON a.city = b.city GROUP BY a.city, a.date, b.month),
cuts AS (SELECT city, date, sum(moved) AS moved, sum(k * (n - k) / n) AS split, sum(error) AS error
         FROM months GROUP BY city, date HAVING sum(k) >= 30 AND sum(n - k) >= 30 AND sum(k * (n - k)) > 0)
SELECT city, date AS shift_date, moved / split AS shift, moved * moved / split / error AS explained
FROM cuts WHERE error > 1e-12 QUALIFY row_number() OVER (PARTITION BY city ORDER BY moved * moved / split DESC) = 1
"""


def regional_heat_waves(spark: SparkSession, data_dir: str, km: float = 1000) -> DataFrame:
    """Heat waves of cities at most ``km`` apart that share a day, joined into events.

    Shows how far each spell of heat reached and how long it lasted anywhere.
    """
    ensure_checkpoint_dir(spark)
    waves = heat_waves(spark, data_dir).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    hot = waves.select("city").distinct()
    near = cities_within(located_cities(spark, data_dir).join(hot, "city", "left_semi"), km)
    near = near.unionByName(hot.select("city", F.col("city").alias("neighbour")))
    one = waves.select("city", F.col("id").alias("a"), F.col("start_date").alias("a_start"), F.col("end_date").alias("a_end"))
    other = waves.select(
        F.col("city").alias("neighbour"), F.col("id").alias("b"), F.col("start_date").alias("b_start"), F.col("end_date").alias("b_end")
    )
    links = one.join(near, "city").join(other, "neighbour").where("a < b and a_start <= b_end and b_start <= a_end")
    events = waves.join(linked_groups(waves.select("id"), links.select("a", "b")), "id")
    first = F.min(F.struct("start_date", "city"))
    return events.groupBy("group").agg(
        F.min("start_date").alias("start_date"),
        first["city"].alias("first_city"),
        F.max("end_date").alias("end_date"),
        F.sort_array(F.collect_set("city")).alias("cities"),
        F.max("peak").alias("peak"),
    ).drop("group")


REGIONAL_HEAT_WAVES_SQL = f"""
WITH RECURSIVE waves AS (SELECT *, row_number() OVER () AS id FROM ({HEAT_WAVES_SQL}) w),
places AS (SELECT DISTINCT city, radians(lat) AS lat, radians(lon) AS lon FROM ({CITY_ZONES_SQL}) z WHERE abs(lat) <= 90 AND abs(lon) <= 180),
near AS (SELECT DISTINCT a.city, b.city AS neighbour FROM places a JOIN places b
         ON 6371 * acos(least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon))) <= 1000
         UNION SELECT city, city FROM waves),
links AS (SELECT DISTINCT a.id AS a, b.id AS b FROM waves a JOIN near USING (city) JOIN waves b ON b.city = neighbour
          AND a.start_date <= b.end_date AND b.start_date <= a.end_date),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
events AS (SELECT a AS id, min(b) AS event FROM reached GROUP BY a)
SELECT min(start_date) AS start_date, arg_min(city, (start_date, city)) AS first_city, max(end_date) AS end_date,
       list_sort(list(DISTINCT city)) AS cities, max(peak) AS peak
FROM waves JOIN events USING (id) GROUP BY event
"""


def front_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many hours each city's temperature changes come after those of its three nearest cities.

    Shows which neighbour announces a city's weather, and how far ahead.
    """
    ensure_checkpoint_dir(spark)
    readings = WeatherTables(spark, data_dir).readings(measures=["temperature"])
    hourly = readings.groupBy("city", hour_start("ts").alias("hour")).agg(F.avg("value").alias("value")).checkpoint()
    reporting = located_cities(spark, data_dir).join(hourly.select("city").distinct(), "city", "left_semi")
    return best_lags(day_changes(hourly).checkpoint(), nearest_cities(reporting))


FRONT_ARRIVALS_SQL = with_clean_and_zones(
    f"""{NEAREST_CITIES_SQL},
hourly AS (SELECT city, date_trunc('hour', ts) AS hour, avg(value) AS v FROM clean WHERE measure = 'temperature' GROUP BY ALL),
changes AS (SELECT a.city, a.hour, a.v - b.v AS change FROM hourly a JOIN hourly b ON a.city = b.city AND b.hour = a.hour - INTERVAL 24 HOUR),
shifted AS (SELECT neighbour, n.city, lag, hour + to_hours(lag) AS hour, change
            FROM changes c JOIN nearest n ON c.city = n.neighbour, range(-24, 25) t(lag)),
lags AS (SELECT a.city, neighbour, CAST(lag AS INTEGER) AS lag_hours, corr(a.change, b.change) AS correlation, count(*) AS n_hours
         FROM changes a JOIN shifted b ON a.city = b.city AND a.hour = b.hour
         GROUP BY ALL HAVING count(*) >= 720 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT * FROM lags QUALIFY row_number() OVER (PARTITION BY city, neighbour ORDER BY correlation DESC) = 1
"""
)
