"""Compares the changes of two hourly series at many time lags.

Series are cut into blocks of a month.  A block of one city meets the same block of its
neighbour, widened by the greatest lag on both sides, and yields a few sums for every lag; the
sums of all blocks give the correlations.  So no task ever holds a whole series.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_HOURS = 720
SUMS = ("n", "x", "y", "xx", "yy", "xy")
ENDS = ("x_min", "x_max", "y_min", "y_max")


def day_changes(hourly: DataFrame) -> DataFrame:
    """``city, hour, change``: each hourly ``value`` less that of 24 hours before, where both exist.

    ``hourly`` has one row per city and hour; the hours of the result are counted from 1970.
    """
    hour = F.timestamp_diff("HOUR", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("hour"))
    now = F.struct(hour.alias("hour"), F.col("value").alias("part"))
    then = F.struct((hour + 24).alias("hour"), (-F.col("value")).alias("part"))
    parts = hourly.where("value is not null").select("city", F.explode(F.array(now, then)).alias("p")).select("city", "p.*")
    both = parts.groupBy("city", "hour").agg(F.sum("part").alias("change"), F.count("*").alias("n"))
    return both.where("n = 2").drop("n")


def _blocks(changes: DataFrame, margin: int) -> DataFrame:
    """``city, block, cells``: the changes of each block and up to ``margin`` hours around it, by place."""
    first, last = (F.floor((F.col("hour") + m) / BLOCK_HOURS) for m in (-margin, margin))
    placed = changes.withColumn("block", F.explode(F.sequence(first, last)))
    at = (F.col("hour") - F.col("block") * BLOCK_HOURS + margin).cast("int")
    return placed.groupBy("city", "block").agg(F.collect_list(F.struct(at.alias("at"), "change")).alias("cells"))


def _lists(cells: pa.Array, length: int) -> np.ndarray:
    """Each list of places and values as a row with gaps."""
    flat = cells.flatten()
    out = np.full((len(cells), length), np.nan)
    out[pc.list_parent_indices(cells).to_numpy(), flat.field("at").to_numpy()] = flat.field("change").to_numpy()
    return out


def lag_sums(x: np.ndarray, y: np.ndarray, lags: int) -> dict[str, np.ndarray]:
    """For every lag from ``-lags`` to ``lags`` the sums over hours at which ``x``, and ``y`` lag hours earlier, exist.

    ``y`` has ``lags`` more hours than ``x`` at both ends.
    """
    earlier = np.lib.stride_tricks.sliding_window_view(y, len(x))[::-1]
    both = ~np.isnan(earlier) & ~np.isnan(x)
    a, b = np.where(both, x, 0.0), np.where(both, earlier, 0.0)
    sums = {"n": both.sum(1), "x": a.sum(1), "y": b.sum(1), "xx": (a * a).sum(1), "yy": (b * b).sum(1), "xy": (a * b).sum(1)}
    for name, values in (("x", x), ("y", earlier)):
        sums[f"{name}_min"] = np.where(both, values, np.inf).min(1)
        sums[f"{name}_max"] = np.where(both, values, -np.inf).max(1)
    return sums


def best_lags(changes: DataFrame, pairs: DataFrame, lags: int = 24, least_hours: int = 720) -> DataFrame:
    """``city, neighbour, lag_hours, correlation, n_hours``: the lag at which each pair agrees best.

    ``changes`` has ``city, hour, change``, ``pairs`` has ``city, neighbour``.  A positive lag means that the city follows its
    neighbour.  Lags with fewer than ``least_hours`` common hours, or with a constant side, don't count.
    """
    own = _blocks(changes, 0).select("city", "block", F.col("cells").alias("own"))
    others = _blocks(changes, lags).select(F.col("city").alias("neighbour"), "block", F.col("cells").alias("other"))
    met = pairs.join(own, "city").join(others, ["neighbour", "block"]).select("city", "neighbour", "own", "other")
    names = ["city", "neighbour", "lag_hours", *SUMS, *ENDS]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                x = _lists(part.column("own"), BLOCK_HOURS)
                y = _lists(part.column("other"), BLOCK_HOURS + 2 * lags)
                sums = [lag_sums(*series, lags) for series in zip(x, y, strict=True)]
                repeated = pa.array(np.repeat(np.arange(len(x)), 2 * lags + 1))
                columns = [part.column(c).take(repeated) for c in names[:2]]
                columns.append(pa.array(np.tile(np.arange(-lags, lags + 1), len(x)), pa.int32()))
                columns += [pa.array(np.concatenate([s[c] for s in sums]).astype(np.float64)) for c in names[3:]]
                yield pa.RecordBatch.from_arrays(columns, names)

    numbers = ", ".join(f"{c} double" for c in (*SUMS, *ENDS))
    merged = [F.sum(c).alias(c) for c in SUMS] + [(F.min if c.endswith("min") else F.max)(c).alias(c) for c in ENDS]
    whole = (
        met.mapInArrow(run, f"city string, neighbour string, lag_hours int, {numbers}")
        .groupBy("city", "neighbour", "lag_hours")
        .agg(*merged)
        .where(F.col("n") >= least_hours)
        .where("x_min < x_max and y_min < y_max")
    )
    n, x, y, xx, yy, xy = map(F.col, SUMS)
    correlation = (n * xy - x * y) / F.sqrt((n * xx - x * x) * (n * yy - y * y))
    best = F.max(F.struct(correlation.alias("correlation"), "lag_hours", n.cast("long").alias("n_hours")))
    return whole.groupBy("city", "neighbour").agg(best.alias("best")).select(
        "city", "neighbour", "best.lag_hours", "best.correlation", "best.n_hours"
    )
