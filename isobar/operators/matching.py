"""Finds for each row what was true at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of(rows: DataFrame, facts: DataFrame, key: str, time: str, name: str, hours: int) -> DataFrame:
    """``rows`` with a struct ``name``: the latest of ``facts`` with the same key, at most ``hours`` older.

    It is null where there is none.  A fact at a row's own time counts; facts are unique by key and time.
    Rows are matched day by day, so a station that reports every few minutes is spread over many tasks;
    facts that may still matter on the next day are sent there too.
    """
    assert 0 < hours <= 24, "facts are sent on to the next day only"
    reach = F.make_dt_interval(hours=F.lit(hours))
    today = F.to_date(time)
    known = facts.select(
        F.col(key).alias("_key"),
        F.col(time).alias("_time"),
        F.explode(F.array_distinct(F.array(today, F.to_date(F.col(time) + reach)))).alias("_day"),
        F.struct(*facts.columns).alias("_fact"),
    )
    asked = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), today.alias("_day"), F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asked, allowMissingColumns=True)
    # At the same time facts come first.
    order = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_row").isNotNull())
    latest = F.last("_fact", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    recent = F.col(f"_latest.{time}") + reach >= F.col("_time")
    return (
        both.withColumn("_latest", latest)
        .where("_row is not null")
        .select("_row.*", F.when(recent, F.col("_latest")).alias(name))
    )
