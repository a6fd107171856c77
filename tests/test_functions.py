"""Column functions against plain-Python computations, on small rows that include odd values."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from rentscope.functions import geodesy as G
from rentscope.functions.parsing import half_precision, iso_date, parse_price, presence_flag


def test_parse_price(spark):
    rows = [("£2,500 pcm",), ("£576.92 pw",), ("POA",), ("£ 2,500 pcm",), (None,), ("",), ("£1,950",)]
    got = [r[0] for r in spark.createDataFrame(rows, "p string").select(parse_price(F.col("p"))).collect()]
    assert got == [2500, 57692, None, None, None, None, 1950]


def test_half_precision_matches_numpy(spark):
    vals = [0.0, 2.0009, 2.001, 0.0358, 1e-6, 3.14159, 8.0, 7.99951171875, 2.0 + 2 ** -10, 123.456, 65504.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "x double").select(half_precision(F.col("x")).alias("h"))
    got = [r.h for r in df.collect()]
    for v, h in zip(vals, got):
        if v is None:
            assert h is None
        else:
            assert h == float(np.float16(v)), (v, h)


def test_half_precision_many_values(spark):
    rng = np.random.default_rng(1)
    vals = list(np.round(rng.uniform(0, 8, 3000), 4))
    df = spark.createDataFrame([(float(v),) for v in vals], "x double").select("x", half_precision(F.col("x")).alias("h"))
    for r in df.collect():
        assert r.h == float(np.float16(r.x))


def test_iso_date_keeps_written_day(spark):
    rows = [("2025-01-05T23:30:00-02:00",), ("2026-02-26T14:04:31Z",), ("not a date",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(iso_date(F.col("s"))).collect()]
    assert [str(g) if g else None for g in got] == ["2025-01-05", "2026-02-26", None, None]


def test_presence_flag(spark):
    got = [r[0] for r in spark.createDataFrame([(None,), (0.0,), (1500.0,)], "d double").select(presence_flag(F.col("d"))).collect()]
    assert got == [False, False, True]


def _vincenty_py(lat1, lon1, lat2, lon2):
    a, f = G.WGS84_A, G.WGS84_F
    b = (1 - f) * a
    L = math.radians(lon2 - lon1)
    U1 = math.atan((1 - f) * math.tan(math.radians(lat1)))
    U2 = math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sl, cl = math.sin(lam), math.cos(lam)
        ss = math.hypot(cosU2 * sl, cosU1 * sinU2 - sinU1 * cosU2 * cl)
        if ss == 0:
            return 0.0
        cs = sinU1 * sinU2 + cosU1 * cosU2 * cl
        sig = math.atan2(ss, cs)
        sa = cosU1 * cosU2 * sl / ss
        c2a = 1 - sa * sa
        c2m = cs - 2 * sinU1 * sinU2 / c2a if c2a else 0.0
        C = f / 16 * c2a * (4 + f * (4 - 3 * c2a))
        prev, lam = lam, L + (1 - C) * f * sa * (sig + C * ss * (c2m + C * cs * (-1 + 2 * c2m * c2m)))
        if abs(lam - prev) < 1e-13:
            break
    u2 = c2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * ss * (c2m + B / 4 * (cs * (-1 + 2 * c2m * c2m) - B / 6 * c2m * (-3 + 4 * ss * ss) * (-3 + 4 * c2m * c2m)))
    return b * A * (sig - ds) / G.METRES_PER_MILE


def test_distance_and_bearing(spark):
    pts = [(51.5072, -0.1276), (51.52, -0.10), (51.30, -0.50), (51.70, 0.30), (51.5072, 0.2), (None, 0.1)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    out = G.with_vincenty_miles(df, "lat", "lon", "d").withColumn("b", G.bearing_from(F.col("lat"), F.col("lon"))).collect()
    for r in out:
        if r.lat is None:
            assert r.d is None
            continue
        assert abs(r.d - _vincenty_py(51.5072, -0.1276, r.lat, r.lon)) < 1e-9
        p1, p2 = math.radians(51.5072), math.radians(r.lat)
        dl = math.radians(r.lon + 0.1276)
        want = math.atan2(math.cos(p2) * math.sin(dl), math.cos(p1) * math.sin(p2) - math.sin(p1) * math.cos(p2) * math.cos(dl))
        assert abs(r.b - want) < 1e-12
    south = G.with_vincenty_miles(spark.createDataFrame([(51.40, -0.1276)], "lat double, lon double"), "lat", "lon", "d")
    b = south.select(G.bearing_from(F.col("lat"), F.col("lon"))).first()[0]
    assert abs(abs(b) - math.pi) < 1e-12


def test_national_grid_to_wgs84_landmarks(spark):
    # A point near Westminster in National Grid metres and its published WGS-84 position.
    df = spark.createDataFrame([(530268.0, 179640.0)], "e double, n double")
    r = G.with_grid_to_wgs84(df, "e", "n", "lon", "lat").first()
    assert abs(r.lat - 51.50073) < 2e-4 and abs(r.lon - (-0.12463)) < 2e-4
