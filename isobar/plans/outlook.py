"""Jobs that look for what is coming: storms, warmer years, the next day's temperature."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.functions.calendar import hour_start
from isobar.operators.curves import most_alike
from isobar.operators.forecast import forecasts, learn_changes
from isobar.operators.patterns import falls, sequences, trends
from isobar.operators.timeseries import hourly_observations
from isobar.operators.validate import LABEL_MEASURE, MEASURE_BOUNDS
from isobar.plans.sql import with_clean
from isobar.plans.statistics import daily_city_stats
from isobar.session import ensure_checkpoint_dir, job_dir
from isobar.sinks.files import write_parquet
from isobar.sources.tables import WeatherTables

FIRST_FORECAST = date(2017, 1, 1)


def pressure_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Falls of air pressure by at least 6 hPa within three hours, which announce storms."""
    readings = WeatherTables(spark, data_dir).readings(measures=["pressure"])
    return falls(readings.groupBy("city", hour_start("ts").alias("hour")).agg(F.avg("value").alias("value")))


PRESSURE_DROPS_SQL = with_clean(
    """
, hourly AS (SELECT city, date_trunc('hour', ts) AS hour, avg(value) AS p FROM clean WHERE measure = 'pressure' GROUP BY ALL),
falling AS (SELECT a.city, a.hour, a.p, max(b.p) - a.p AS fall FROM hourly a JOIN hourly b
            ON a.city = b.city AND b.hour < a.hour AND b.hour >= a.hour - INTERVAL 3 HOUR GROUP BY a.city, a.hour, a.p HAVING max(b.p) - a.p >= 6),
marked AS (SELECT *, CASE WHEN hour <= lag(hour) OVER (PARTITION BY city ORDER BY hour) + INTERVAL 3 HOUR THEN 0 ELSE 1 END AS new FROM falling),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY city ORDER BY hour) AS number FROM marked)
SELECT city, min(hour) AS start_hour, max(hour) AS end_hour, max(fall) AS fall, min(p) AS lowest FROM numbered GROUP BY city, number
"""
)


def weather_sequences(spark: SparkSession, data_dir: str, steps: Sequence[str] = ("clear", "thunderstorm", "clear"), hours: int = 24) -> DataFrame:
    """Where the sky was clear, a thunderstorm came, and the sky was clear again within a day."""
    labels = WeatherTables(spark, data_dir).readings(measures=[LABEL_MEASURE])
    return sequences(hourly_observations(labels).select("city", "hour", "weather"), steps, hours)


def _daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_city_stats(spark, data_dir).where("measure = 'temperature'").select("city", "date", "n", "mean")


def warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each city's monthly mean temperature changes from year to year, and whether that is more than chance."""
    month = [F.year("date").alias("year"), F.month("date").alias("month")]
    mean = (F.sum(F.col("mean") * F.col("n")) / F.sum("n")).alias("value")
    return trends(_daily_means(spark, data_dir).groupBy("city", *month).agg(mean))


def similar_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each city and quarter, the earlier year whose temperatures took the most similar course."""
    return most_alike(_daily_means(spark, data_dir))


def train_forecast(daily: DataFrame, path: str) -> None:
    """Learn from all of ``daily`` and store the model at ``path``."""
    model = daily.sparkSession.createDataFrame([(learn_changes(daily),)], "weights array<double>")
    write_parquet(model, path)


def forecast_next_days(daily: DataFrame, path: str) -> DataFrame:
    """Forecasts by the model stored at ``path``, next to what was measured: ``city, date, mean, forecast``."""
    weights = daily.sparkSession.read.parquet(path).first()["weights"]
    made = forecasts(daily, weights, MEASURE_BOUNDS["temperature"])
    return made.join(daily.select("city", "date", "mean"), ["city", "date"], "left").select("city", "date", "mean", "forecast")


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's mean temperature of the next day, forecast by a model of the years before 2017."""
    ensure_checkpoint_dir(spark)
    daily = _daily_means(spark, data_dir).drop("n").checkpoint()
    path = job_dir(spark, "temperature_forecast", data_dir)
    train_forecast(daily.where(F.col("date") < F.lit(FIRST_FORECAST)), path)
    return forecast_next_days(daily, path).where(F.col("date") >= F.lit(FIRST_FORECAST))
