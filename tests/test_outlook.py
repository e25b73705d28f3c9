"""Falls, sequences, trends, forecasts and curve shapes, on small made-up series."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
import statistics

import numpy as np
import pytest

from isobar.operators.curves import most_alike, warped_distance
from isobar.operators.forecast import forecasts, learn_changes
from isobar.operators.patterns import falls, sequences, trends
from isobar.plans.outlook import forecast_next_days, train_forecast

START = dt.datetime(2016, 12, 31, 18)


def hourly(spark, series):
    rows = [(c, START + dt.timedelta(hours=h), v) for c, s in series.items() for h, v in s.items()]
    return spark.createDataFrame(rows, "city string, hour timestamp_ntz, value double")


def test_falls_equal_a_plain_scan(spark):
    draw = random.Random(1)
    series = {"a": {h: 1000.0 + draw.choice([0, 0, 3, 5.9, 6, 8]) for h in range(300) if draw.random() < 0.8}, "b": {0: 1010.0, 4: 1000.0}, "c": {0: 1010.0, 3: 1004.0, 6: 998.0, 10: 990.0}}
    expected = []
    for city, values in series.items():
        event = []
        for h in sorted(values):
            fall = max((values[b] - values[h] for b in range(h - 3, h) if b in values), default=0)
            if fall < 6:
                continue
            if event and h - event[-1][0] > 3:
                expected.append((city, event[0][0], event[-1][0], max(f for _, f, _ in event), min(v for _, _, v in event)))
                event = []
            event.append((h, fall, values[h]))
        if event:
            expected.append((city, event[0][0], event[-1][0], max(f for _, f, _ in event), min(v for _, _, v in event)))
    found = [(r["city"], *(int((r[c] - START).total_seconds() // 3600) for c in ("start_hour", "end_hour")), r["fall"], r["lowest"]) for r in falls(hourly(spark, series)).collect()]
    assert sorted(found) == sorted(expected) and ("c", 3, 6, 6.0, 998.0) in found


def test_sequences_need_every_step_in_order_and_in_time(spark):
    def labels(city, *weather):
        return [(city, START + dt.timedelta(hours=h), w) for h, w in weather]

    rows = [
        *labels("a", (0, "Sky is clear"), (1, "sky is clear"), (2, "mist"), (5, "thunderstorm"), (6, "proximity thunderstorm"), (24, "mist"), (25, "sky is clear")),
        *labels("too late", (0, "sky is clear"), (5, "thunderstorm"), (25, "sky is clear")),
        *labels("wrong order", (0, "thunderstorm"), (1, "sky is clear"), (2, "mist")),
        *labels("twice", (0, "sky is clear"), (1, "thunderstorm"), (2, "sky is clear"), (3, "thunderstorm"), (4, "sky is clear")),
        ("none", START, None),
    ]
    table = spark.createDataFrame(rows, "city string, hour timestamp_ntz, weather string")
    found = sequences(table, ["clear", "thunderstorm", "clear"], 24).collect()
    hours = sorted((r["city"], *((r[c] - START).total_seconds() / 3600 for c in ("left_at", "back_at"))) for r in found)
    assert hours == [("a", 1, 25), ("twice", 0, 2), ("twice", 2, 4)]


def test_trends_equal_counting_all_pairs(spark):
    draw = random.Random(2)
    series = {
        "warmer": {(y, m): 280 + m + 0.5 * (y - 2000) + draw.gauss(0, 0.3) for y in range(2000, 2008) for m in range(1, 13) if draw.random() < 0.9},
        "ties": {(y, m): float(draw.randrange(3)) for y in range(2000, 2009) for m in (1, 2)},
        "flat": {(y, 5): 280.0 for y in range(2000, 2004)},
        "one year": {(2000, m): 280.0 for m in range(1, 13)},
    }
    rows = [(c, y, m, v) for c, s in series.items() for (y, m), v in s.items()]
    found = {r["city"]: tuple(r)[1:] for r in trends(spark.createDataFrame(rows, "city string, year int, month int, value double")).collect()}
    assert set(found) == {"warmer", "ties", "flat"}
    for city, (n, slope, z) in found.items():
        slopes, more, variance = [], 0, 0
        for month in {m for _, m in series[city]}:
            values = [(y, v) for (y, m), v in sorted(series[city].items()) if m == month]
            for (y1, v1), (y2, v2) in itertools.combinations(values, 2):
                slopes.append((v2 - v1) / (y2 - y1))
                more += np.sign(v2 - v1)
            ties = [len(list(g)) for _, g in itertools.groupby(sorted(v for _, v in values))]
            variance += sum(k * (k - 1) * (2 * k + 5) / 18 * s for k, s in [(len(values), 1), *((t, -1) for t in ties)])
        assert n == len(slopes) and math.isclose(slope, statistics.median(slopes), abs_tol=1e-12)
        assert math.isclose(z, (more - np.sign(more)) / math.sqrt(variance) if variance else 0, abs_tol=1e-12)
    assert found["warmer"][2] > 1.96 and abs(found["warmer"][1] - 0.5) < 0.1


@pytest.fixture(scope="module")
def daily(spark):
    """Two years of noise around a season; ``new`` starts only in the second year."""
    draw = random.Random(3)
    first = dt.date(2016, 1, 1)
    rows = [(c, first + dt.timedelta(i), 285 + 10 * math.sin(i / 58) + draw.gauss(0, 2)) for c, start in (("old", 0), ("new", 400)) for i in range(start, 700) if draw.random() < 0.95]
    return spark.createDataFrame(rows, "city string, date date, mean double").checkpoint()


def test_forecasts_beat_repeating_the_last_day(daily, tmp_path):
    train_forecast(daily.where("date < '2017-01-01'"), str(tmp_path / "model"))
    found = forecast_next_days(daily, str(tmp_path / "model")).where("date >= '2017-01-01'").collect()
    known = {(r["city"], r["date"]): r["mean"] for r in daily.collect()}
    day = dt.timedelta(1)
    assert {(r["city"], r["date"]) for r in found} == {(c, d + day) for c, d in known if d + day >= dt.date(2017, 1, 1)}
    assert all(r["mean"] == known.get((r["city"], r["date"])) and 170 <= r["forecast"] <= 345 for r in found)
    measured = [r for r in found if r["mean"] is not None]
    error = statistics.mean(abs(r["forecast"] - r["mean"]) for r in measured)
    assert error < 0.85 * statistics.mean(abs(known[r["city"], r["date"] - day] - r["mean"]) for r in measured)


def test_forecasts_use_no_later_readings(daily):
    weights = learn_changes(daily.where("date < '2017-01-01'"))
    until = daily.where("date < '2017-06-01'")
    all_days, some = ({(r["city"], r["date"]): r["forecast"] for r in forecasts(d, weights, (170, 345)).collect()} for d in (daily, until))
    assert some and all(math.isclose(all_days[k], v, rel_tol=1e-12) for k, v in some.items())
    assert learn_changes(daily.limit(0)) is None
    assert forecasts(daily, None, (170, 345)).where("forecast is not null").count() == 0
    # A single day teaches nothing: the forecast repeats it.
    assert learn_changes(daily.limit(1)) == [0.0] * 6


def plain_distance(a, b, band):
    """The same distance by trying every way to match the days."""

    def least(i, j):
        if i < 0 or j < 0 or abs(i - j) > band:
            return math.inf
        rest = 0 if i == j == 0 else min(least(i - 1, j), least(i, j - 1), least(i - 1, j - 1))
        return abs(a[i] - b[j]) + rest

    return least(len(a) - 1, len(b) - 1) / max(len(a), len(b))


def test_warped_distance_equals_trying_all_matches():
    draw = random.Random(4)
    for band in (0, 1, 3):
        for _ in range(30):
            a, b = (np.array([draw.random() for _ in range(draw.randint(1, 6))]) for _ in "ab")
            assert math.isclose(warped_distance(a, b, band), plain_distance(a, b, band))


def test_most_alike_year_has_the_same_shape(spark):
    """2017 repeats the course of 2015 three days later and ten kelvin warmer; 2016 ran the other way."""
    def course(year, day):
        return {2015: 280 + 5 * math.sin(day / 9), 2016: 280 - 5 * math.sin(day / 9), 2017: 290 + 5 * math.sin((day - 3) / 9)}[year]

    rows = [("x", dt.date(y, 4, 1) + dt.timedelta(i), course(y, i)) for y in (2015, 2016, 2017) for i in range(91) if i % 10]
    rows += [("x", dt.date(2014, 4, 1), 280.0)]
    found = most_alike(spark.createDataFrame(rows, "city string, date date, mean double")).collect()
    assert sorted((r["quarter"], r["year"], r["like_year"]) for r in found) == [(2, 2016, 2015), (2, 2017, 2015)]
