"""Finds events in the hourly and monthly series of single cities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def hours_since(column: str, earlier: F.Column) -> F.Column:
    return F.timestamp_diff("HOUR", earlier, F.col(column))


def falls(hourly: DataFrame, least: float = 6.0, hours: int = 3) -> DataFrame:
    """``city, start_hour, end_hour, fall, lowest``: when ``value`` fell by at least ``least`` within ``hours``.

    ``hourly`` has one row per city and hour.  An hour is part of a fall if one of the ``hours`` before it had a value that
    much higher; such hours belong together while at most ``hours`` lie between one and the next.
    """
    place = hours_since("hour", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    before = Window.partitionBy("city").orderBy("place").rangeBetween(-hours, -1)
    falling = (
        hourly.where("value is not null")
        .withColumn("place", place)
        .withColumn("fall", F.max("value").over(before) - F.col("value"))
        .where(F.col("fall") >= least)
    )
    order = Window.partitionBy("city").orderBy("place")
    apart = F.col("place") - F.lag("place").over(order) > hours
    each = falling.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("number", F.sum("new").over(order))
    return each.groupBy("city", "number").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.max("fall").alias("fall"), F.min("value").alias("lowest")
    ).drop("number")


def sequences(labels: DataFrame, steps: Sequence[str], hours: int) -> DataFrame:
    """``city, left_at, back_at``: where the kinds of weather in ``steps`` follow each other.

    ``labels`` has ``city, hour, weather`` with one row per city and hour.  A label is of the first kind whose word it
    contains; labels of no kind may come in between.  From the last hour of the first step to the first hour of the last
    one at most ``hours`` pass.
    """
    kinds = list(dict.fromkeys(steps))
    kind = F.coalesce(*(F.when(F.contains(F.lower("weather"), F.lit(word)), word) for word in kinds))
    order = Window.partitionBy("city").orderBy("hour")
    told = labels.withColumn("kind", kind).where("kind is not null")
    changed = F.coalesce(F.col("kind") != F.lag("kind").over(order), F.lit(True)).cast("int")
    stretches = (
        told.withColumn("changed", changed)
        .withColumn("stretch", F.sum("changed").over(order))
        .groupBy("city", "stretch", "kind")
        .agg(F.min("hour").alias("first"), F.max("hour").alias("last"))
    )
    following = Window.partitionBy("city").orderBy("stretch")
    matches = F.col("kind") == steps[0]
    for i, step in enumerate(steps[1:], 1):
        matches &= F.lead("kind", i).over(following) == step
    back = F.lead("first", len(steps) - 1).over(following)
    found = stretches.select("city", F.col("last").alias("left_at"), back.alias("back_at"), matches.alias("matches"))
    return found.where(F.col("matches") & (hours_since("back_at", F.col("left_at")) <= hours)).drop("matches")


def trends(monthly: DataFrame) -> DataFrame:
    """``city, n_pairs, slope, z``: how ``value`` changes per year, by comparing equal calendar months.

    ``monthly`` has one row per ``city, year, month``.  ``slope`` is the median over all pairs of years, which single odd months
    can't sway.  ``z`` says by how many standard deviations the rising pairs outnumber the falling ones, compared with chance;
    beyond 1.96 either way a trend is significant at 5 %.
    """
    a, b = (monthly.select("city", "month", F.col("year").alias(f"year{i}"), F.col("value").alias(f"value{i}")) for i in (1, 2))
    rise = F.col("value2") - F.col("value1")
    pairs = a.join(b, ["city", "month"]).where("year1 < year2")
    summed = pairs.groupBy("city").agg(
        F.count("*").alias("n_pairs"),
        F.median(rise / (F.col("year2") - F.col("year1"))).alias("slope"),
        F.sum(F.signum(rise)).alias("more"),
    )

    def spread(n: str) -> F.Column:
        return F.sum(F.col(n) * (F.col(n) - 1) * (2 * F.col(n) + 5)) / 18

    same = monthly.groupBy("city", "month", "value").agg(F.count("*").alias("ties"))
    per_month = same.groupBy("city", "month").agg(F.sum("ties").alias("years"), spread("ties").alias("tied"))
    chance = per_month.groupBy("city").agg((spread("years") - F.sum("tied")).alias("variance"))
    # The count moves in steps of two, so it is taken half a step nearer to zero.
    nearer = F.col("more") - F.signum("more")
    z = F.when(F.col("variance") > 0, nearer / F.sqrt("variance")).otherwise(0.0)
    return summed.join(chance, "city").select("city", "n_pairs", "slope", z.alias("z"))
