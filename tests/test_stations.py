"""Matching, level shifts, groups and time lags, against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from isobar.operators.fronts import best_lags, day_changes
from isobar.operators.groups import linked_groups
from isobar.operators.matching import as_of
from isobar.operators.neighbours import cities_within
from isobar.operators.shifts import level_shifts

START = dt.datetime(2016, 1, 31, 20)


def test_each_row_gets_the_latest_fact_in_reach(spark):
    """Times around midnight, facts at the same time, exactly at the limit and just beyond it."""
    draw = random.Random(1)
    minutes = [0, 180, 181, 239, 240, 241, 420, 421, *(draw.randrange(4000) for _ in range(150))]
    rows = sorted({(c, START + dt.timedelta(minutes=m)) for m in minutes for c in "ab" if draw.random() < 0.7})
    facts = sorted({(c, START + dt.timedelta(minutes=m)) for m in (0, 60, 240, *(draw.randrange(4000) for _ in range(12))) for c in "ac"})
    left = spark.createDataFrame([(c, t, i) for i, (c, t) in enumerate(rows)], "city string, ts timestamp_ntz, n int")
    right = spark.createDataFrame([(c, t, str(i)) for i, (c, t) in enumerate(facts)], "city string, ts timestamp_ntz, weather string")
    found = {r["n"]: r["label"] and r["label"]["weather"] for r in as_of(left, right, "city", "ts", "label", 3).collect()}
    expected = {}
    for i, (city, ts) in enumerate(rows):
        near = [(t, str(k)) for k, (c, t) in enumerate(facts) if c == city and dt.timedelta(0) <= ts - t <= dt.timedelta(hours=3)]
        expected[i] = max(near)[1] if near else None
    assert found == expected and None in expected.values()


def least_squares_shift(series, least_days=30):
    """The same fit with a general solver, one date at a time."""
    dates = sorted(series)
    months = sorted({d.month for d in dates})
    levels = np.array([[d.month == m for m in months] for d in dates], float)
    value = np.array([series[d] for d in dates])

    def error(x):
        return ((value - x @ np.linalg.lstsq(x, value, rcond=None)[0]) ** 2).sum()

    best = None
    for i in range(least_days, len(dates) - least_days + 1):
        step = np.arange(len(dates)) >= i
        if any(len(set(step[levels[:, m] == 1])) == 2 for m in range(len(months))):
            x = np.column_stack([levels, step])
            left = error(x)
            if best is None or left < best[0]:
                best = left, dates[i], np.linalg.lstsq(x, value, rcond=None)[0][-1]
    return best and (best[1], best[2], 1 - best[0] / error(levels))


def test_shifts_equal_a_general_least_squares_fit(spark):
    draw = random.Random(2)
    first = dt.date(2015, 11, 20)

    def series(days, jump, noise=1.0):
        kept = [i for i in range(days) if draw.random() < 0.8]
        return {first + dt.timedelta(i): 3 * math.sin(i / 58) + draw.gauss(0, noise) + 4 * (i >= jump) for i in kept}

    cities = {"moved": series(500, 320), "steady": series(450, 999), "short": series(60, 30), "one season": series(90, 50)}
    flat = {first + dt.timedelta(i): 0.5 for i in range(200)}
    rows = [(c, d, v) for c, s in {**cities, "flat": flat}.items() for d, v in s.items()]
    table = spark.createDataFrame([*rows, ("moved", dt.date(2020, 1, 1), None)], "city string, date date, value double")
    found = {r["city"]: tuple(r)[1:] for r in level_shifts(table).collect()}
    expected = {c: least_squares_shift(s) for c, s in cities.items()}
    assert set(found) == {c for c, e in expected.items() if e}
    for city, (date, shift, explained) in found.items():
        assert date == expected[city][0]
        assert math.isclose(shift, expected[city][1], rel_tol=1e-6)
        assert math.isclose(explained, expected[city][2], rel_tol=1e-6)
    assert abs((found["moved"][0] - first).days - 320) <= 3 and abs(found["moved"][1] - 4) < 0.5


def test_linked_members_share_a_group(spark):
    """A long chain, a star, a ring, a pair linked twice and members without links."""
    links = [(i, i + 1) for i in range(64)] + [(100, 100 + i) for i in range(1, 40)]
    links += [(200 + i, 200 + (i + 1) % 7) for i in range(7)] + [(300, 301), (301, 300), (302, 302)]
    ids = [*range(65), *range(100, 140), *range(200, 207), 300, 301, 302, 303]
    members = spark.createDataFrame([(i,) for i in ids], "id long")
    found = linked_groups(members, spark.createDataFrame(links, "a long, b long")).collect()
    groups = sorted(sorted(r["id"] for r in g) for _, g in itertools.groupby(sorted(found, key=lambda r: r["group"]), lambda r: r["group"]))
    assert groups == [list(range(65)), list(range(100, 140)), list(range(200, 207)), [300, 301], [302], [303]]


def test_cities_within_equal_all_pairs(spark):
    draw = random.Random(3)
    places = [(f"c{i}", draw.uniform(-90, 90), draw.uniform(-180, 180)) for i in range(120)]
    places += [("c0", 10.0, 179.9), ("east", 10.0, -179.9), ("pole", 90.0, 12.0), ("other pole", -90.0, 0.0)]

    def km(a, b):
        (la, oa), (lb, ob) = (tuple(map(math.radians, p[1:])) for p in (a, b))
        h = math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2
        return 2 * 6371 * math.asin(min(1, math.sqrt(h)))

    table = spark.createDataFrame(places, "city string, lat double, lon double")
    for limit in (500, 1000, 12000):
        expected = {(a[0], b[0]) for a in places for b in places if a[0] != b[0] and km(a, b) <= limit}
        assert sorted(map(tuple, cities_within(table, limit).collect())) == sorted(expected)


def test_the_follower_lags_behind(spark):
    """``late`` repeats the changes of ``early`` five hours later, across many months and with gaps."""
    draw = random.Random(4)
    hours = 3000
    level = [280.0]
    for _ in range(hours + 5):
        level.append(level[-1] + draw.gauss(0, 1))
    origin = dt.datetime(2016, 11, 3)
    series = {"early": lambda i: level[i + 5], "late": lambda i: level[i] + 7, "flat": lambda i: 270.0}
    rows = [(c, origin + dt.timedelta(hours=i), f(i)) for c, f in series.items() for i in range(hours) if draw.random() < 0.9]
    changes = day_changes(spark.createDataFrame(rows, "city string, hour timestamp_ntz, value double"))
    known = {(c, t): v for c, t, v in rows}
    expected = {(c, t): v - known[c, t - dt.timedelta(days=1)] for c, t, v in rows if (c, t - dt.timedelta(days=1)) in known}
    assert changes.count() == len(expected)
    pairs = spark.createDataFrame([("late", "early"), ("early", "late"), ("late", "flat"), ("late", "gone")], "city string, neighbour string")
    found = {(r["city"], r["neighbour"]): (r["lag_hours"], r["correlation"], r["n_hours"]) for r in best_lags(changes, pairs).collect()}
    assert set(found) == {("late", "early"), ("early", "late")}
    for (city, neighbour), (lag, correlation, n_hours) in found.items():
        assert lag == (5 if city == "late" else -5)
        met = [(v, expected[neighbour, t - dt.timedelta(hours=lag)]) for (c, t), v in expected.items() if c == city and (neighbour, t - dt.timedelta(hours=lag)) in expected]
        assert n_hours == len(met) and math.isclose(correlation, np.corrcoef(np.array(met).T)[0, 1], rel_tol=1e-9)
    assert best_lags(changes.where(F.col("hour") < 0), pairs).count() == 0
