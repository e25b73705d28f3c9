"""Distributed algorithms checked against brute force on small inputs."""

from __future__ import annotations

import math
import random
import time

import numpy as np
from isobar.operators import models as md
from isobar.operators.neighbours import nearest_cities


def _kmeans_brute_force(points: dict[str, list[float]], k: int):
    names = sorted(points)
    centres = [np.array(points[n]) for n in names[:k]]
    prev = None
    while True:
        assign = {n: int(np.argmin([np.linalg.norm(np.array(points[n]) - c) for c in centres])) for n in names}
        if assign == prev:
            break
        prev = assign
        for j in range(len(centres)):
            members = [points[n] for n in names if assign[n] == j]
            if members:
                centres[j] = np.mean(members, axis=0)
    return {n: (assign[n], float(np.linalg.norm(np.array(points[n]) - centres[assign[n]]))) for n in names}


def test_kmeans_matches_brute_force(spark):
    rnd = random.Random(3)
    points = {f"city{i:02d}": [rnd.gauss(270 + 10 * (i % 3), 2) for _ in range(12)] for i in range(30)}
    df = spark.createDataFrame([(n, v) for n, v in points.items()], "city string, vec array<double>")
    got = {r["city"]: (r["cluster"], r["distance"]) for r in md.kmeans_clusters(df, 4).collect()}
    ref = _kmeans_brute_force(points, 4)
    assert {n: c for n, (c, _) in got.items()} == {n: c for n, (c, _) in ref.items()}
    for n in ref:
        assert math.isclose(got[n][1], ref[n][1], rel_tol=1e-9, abs_tol=1e-9)


def test_nearest_cities_match_all_pairs(spark):
    """Clusters, lone places, one city with two locations, and the date line."""
    rng = random.Random(5)
    places = [(f"c{i}", rng.gauss(45, 0.5), rng.gauss(9, 0.5)) for i in range(60)]
    places += [("c0", -40.0, 170.0), ("east", 0.0, 179.9), ("west", 0.0, -179.9), ("pole", 90.0, 0.0), ("twin", 45.0, 9.0), ("twin2", 45.0, 9.0)]

    def apart(a, b):
        (la, oa), (lb, ob) = (tuple(map(math.radians, p[1:])) for p in (a, b))
        return math.sin((la - lb) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((oa - ob) / 2) ** 2

    expected = set()
    for city in {p[0] for p in places}:
        best = {}
        for a in places:
            for b in places:
                if a[0] == city != b[0]:
                    best[b[0]] = min(best.get(b[0], 9.0), apart(a, b))
        expected |= {(city, n) for n in sorted(best, key=lambda n: (best[n], n))[:3]}
    found = nearest_cities(spark.createDataFrame(places, "city string, lat double, lon double"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert nearest_cities(spark.createDataFrame(places[:2], "city string, lat double, lon double")).count() == 2
    assert nearest_cities(spark.createDataFrame([], "city string, lat double, lon double")).count() == 0
