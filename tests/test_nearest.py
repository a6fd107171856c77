"""Nearest places against measuring every pair."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rentscope.functions.geodesy import with_vincenty_miles
from rentscope.operators import nearest


@pytest.mark.parametrize("block", [20_000, 7])
def test_nearest_places(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "BLOCK_PLACES", block)
    rng = random.Random(1)
    places = [(i, 51.5 + rng.uniform(-0.3, 0.3), rng.uniform(-0.5, 0.3)) for i in range(40)]
    places.append((99, *places[5][1:]))  # a tie
    points = [(i, 51.5 + rng.uniform(-0.3, 0.3), rng.uniform(-0.5, 0.3)) for i in range(60)]
    points += [(100, -0.1, 51.5), (101, *places[5][1:]), (102, 90.0, 0.0)]  # swapped axes, on a place, at the pole
    a = spark.createDataFrame(points, "id long, latitude double, longitude double")
    b = spark.createDataFrame(places, "place long, latitude double, longitude double")
    got = {(r.id, r["rank"]): (r.place, r.distance) for r in nearest.nearest_places(a, b, "id", "place").collect()}
    assert len(got) == 3 * len(points) and got[101, 1] == (5, 0.0) and got[101, 2] == (99, 0.0)
    every = {i: [] for i, _, _ in points}
    for place, lat, lon in places:
        for r in with_vincenty_miles(a, "latitude", "longitude", "d", lat, lon).select("id", "d").collect():
            every[r.id].append((r.d, place))
    for i, measured in every.items():
        assert [got[i, k][1] for k in (1, 2, 3)] == sorted(got[i, k][1] for k in (1, 2, 3))
        nearest_three = {got[i, k][0] for k in (1, 2, 3)}
        assert all(d >= got[i, 3][1] - 1e-9 for d, place in measured if place not in nearest_three)


def test_fewer_places_than_asked(spark):
    a = spark.createDataFrame([(1, 51.5, 0.0)], "id long, latitude double, longitude double")
    b = spark.createDataFrame([(7, 51.6, 0.0)], "place long, latitude double, longitude double")
    assert [(r.place, r["rank"]) for r in nearest.nearest_places(a, b, "id", "place").collect()] == [(7, 1)]
    assert nearest.nearest_places(a, b.where(F.lit(False)), "id", "place").count() == 0
