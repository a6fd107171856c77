"""Spatial joins against brute force: ray casting in Python and dense sampling of hexagons."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from rentscope.functions import hexgrid as H
from rentscope.operators import spatial as S


def _on_segment(px, py, x1, y1, x2, y2):
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    return abs(cross) <= 1e-12 and min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)


def _ring_state(px, py, ring):
    on, inside = False, False
    n = len(ring)
    for i in range(n):
        (x1, y1), (x2, y2) = ring[i], ring[(i + 1) % n]
        if _on_segment(px, py, x1, y1, x2, y2):
            on = True
        if (y1 > py) != (y2 > py) and px < x1 + (py - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return on, inside


def _brute_match(px, py, rings):
    on, ins = _ring_state(px, py, rings[0])
    if not (on or ins):
        return False
    for hole in rings[1:]:
        hon, hin = _ring_state(px, py, hole)
        if hin and not hon:
            return False
    return True


def _layer(spark, parts):
    rows = [(k, [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]) for k, rings in parts]
    return spark.createDataFrame(rows, "k long, rings array<array<struct<x:double,y:double>>>")


def test_point_in_polygon_matches_brute_force(spark):
    sq = [(0, 0), (2, 0), (2, 2), (0, 2), (0, 0)]
    hole = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5)]
    right = [(2, 0), (4, 0), (4, 2), (2, 2), (2, 0)]
    fill = [(0.5, 0.5), (1.5, 0.5), (1.5, 1.5), (0.5, 1.5), (0.5, 0.5)]
    tri = [(0.0, 3.0), (3.0, 3.0), (1.0, 5.0), (0.0, 3.0)]
    parts = [(1, [sq, hole]), (2, [right]), (3, [fill]), (4, [tri])]
    random.seed(3)
    pts = [(i, random.uniform(-0.5, 4.5), random.uniform(-0.5, 5.5)) for i in range(400)]
    # Odd points: shared border, shared vertex, in the hole, on the hole's edge, outside, null.
    pts += [(1000, 2.0, 1.0), (1001, 2.0, 2.0), (1002, 1.0, 1.0), (1003, 0.5, 1.0), (1004, 9.0, 9.0), (1005, None, 1.0)]
    df = spark.createDataFrame(pts, "id long, longitude double, latitude double")
    got = {(r.id, r.k) for r in S.point_in_polygon(df, _layer(spark, parts), ["k"], band=0.7).collect()}
    want = set()
    for i, x, y in pts:
        if x is None:
            continue
        for k, rings in parts:
            if _brute_match(x, y, rings):
                want.add((i, k))
    assert got == want
    assert {(1000, 1), (1000, 2)} <= got and (1002, 3) in got and (1002, 1) not in got and (1003, 1) in got


def test_band_size_does_not_change_matches(spark):
    ring = [(0, 0), (3, 0.3), (2.5, 2.0), (1.0, 2.5), (0.2, 1.4), (0, 0)]
    pts = spark.createDataFrame([(i, (i % 37) / 12.0, (i // 37) / 14.0) for i in range(37 * 40)], "id long, longitude double, latitude double")
    layer = _layer(spark, [(1, [ring])])
    a = {r.id for r in S.point_in_polygon(pts, layer, ["k"], band=0.05).collect()}
    b = {r.id for r in S.point_in_polygon(pts, layer, ["k"], band=5.0).collect()}
    assert a == b and len(a) > 0


def _hexagon(q, r, e=H.EDGE_M):
    cx, cy = e * math.sqrt(3) * (q + r / 2), 1.5 * e * r
    return [(cx + e * math.cos(math.radians(30 + 60 * k)), cy + e * math.sin(math.radians(30 + 60 * k))) for k in range(6)]


def _segments_cross(a, b, c, d):
    def orient(p, q, r):
        v = (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])
        return 0 if abs(v) < 1e-9 else (1 if v > 0 else -1)
    o1, o2, o3, o4 = orient(a, b, c), orient(a, b, d), orient(c, d, a), orient(c, d, b)
    return o1 != o2 and o3 != o4


def _inside_convex(p, poly):
    sign = None
    for i in range(len(poly)):
        a, b = poly[i], poly[(i + 1) % len(poly)]
        v = (b[0] - a[0]) * (p[1] - a[1]) - (b[1] - a[1]) * (p[0] - a[0])
        s = v >= 0
        sign = s if sign is None else sign
        if s != sign:
            return False
    return True


def test_segment_hexagon_test_matches_geometry(spark):
    random.seed(5)
    rows = []
    for _ in range(600):
        x1, y1 = random.uniform(-600, 600), random.uniform(-600, 600)
        ang, ln = random.uniform(0, 2 * math.pi), random.uniform(1, 500)
        x2, y2 = x1 + ln * math.cos(ang), y1 + ln * math.sin(ang)
        q, r = random.randint(-2, 2), random.randint(-2, 2)
        rows.append((x1, y1, x2, y2, q, r))
    df = spark.createDataFrame(rows, "x1 double, y1 double, x2 double, y2 double, q long, r long")
    got = [r[0] for r in df.select(H.segment_meets_cell(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"), F.col("q"), F.col("r"))).collect()]
    for (x1, y1, x2, y2, q, r), g in zip(rows, got):
        hexa = _hexagon(q, r)
        want = _inside_convex((x1, y1), hexa) or _inside_convex((x2, y2), hexa) or any(
            _segments_cross((x1, y1), (x2, y2), hexa[i], hexa[(i + 1) % 6]) for i in range(6))
        assert g == want


def test_nearest_cell_is_nearest_centre(spark):
    random.seed(7)
    pts = [(random.uniform(-3000, 3000), random.uniform(-3000, 3000)) for _ in range(500)]
    df = spark.createDataFrame(pts, "x double, y double")
    out = H.with_nearest_cell(df, F.col("x"), F.col("y"), "c").collect()
    for r in out:
        best = min(((H.EDGE_M * math.sqrt(3) * (q + rr / 2) - r.x) ** 2 + (1.5 * H.EDGE_M * rr - r.y) ** 2, q, rr)
                   for q in range(-20, 21) for rr in range(-15, 16))
        assert (r.c.q, r.c.r) == (best[1], best[2])


def test_cells_meeting_polygons_thin_strip(spark):
    # A thin strip crossing cell (0, 0) with no vertex inside it must pair with that cell.
    ys = [-5.0, 5.0]
    xs = [-1000.0, 1000.0]
    strip = [(H.lon_of_value(xs[0]), H.lat_of_value(ys[0])), (H.lon_of_value(xs[1]), H.lat_of_value(ys[0])),
             (H.lon_of_value(xs[1]), H.lat_of_value(ys[1])), (H.lon_of_value(xs[0]), H.lat_of_value(ys[1])),
             (H.lon_of_value(xs[0]), H.lat_of_value(ys[0]))]
    layer = _layer(spark, [(9, [strip])])
    cells = spark.createDataFrame([(f"{q}_{r}", q, r) for q in range(-4, 5) for r in range(-2, 3)], "hex_id string, q long, r long")
    cells = cells.withColumn("longitude", H.lon_of(H.centre_x(F.col("q"), F.col("r")))).withColumn("latitude", H.lat_of(H.centre_y(F.col("r"))))
    got = {r.hex_id for r in S.cells_meeting_polygons(cells, layer, "k").collect()}
    assert "0_0" in got and "0_2" not in got


def test_kml_rings_parse_any_whitespace(spark):
    text = "\n\t -0.1,51.5,0   -0.2,51.6\r\n\n-0.3,51.7,12.5\t\n"
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(S.parse_kml_ring(F.col("t")).alias("r")).first().r
    assert [(p.x, p.y) for p in got] == [(-0.1, 51.5), (-0.2, 51.6), (-0.3, 51.7)]
