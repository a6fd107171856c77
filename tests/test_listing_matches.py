"""Borough, zone and cell matches of real listings against plain-Python geometry over the same tables."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tests.test_spatial import _brute_match

from rentscope.functions import hexgrid as H
from rentscope.plans import geography


def _points(spark, folder):
    from rentscope.plans.cleaning import cleaned_table

    return [(r.id, r.longitude, r.latitude) for r in cleaned_table(spark, folder).select("id", "longitude", "latitude").collect()]


def _parse_kml(text):
    pts = []
    for piece in re.split(r"\s+", text.strip()):
        if piece:
            xy = piece.split(",")
            pts.append((float(xy[0]), float(xy[1])))
    return pts


def test_boroughs_and_zones_match_brute_force(spark):
    folder = data_dir("sf0.01")
    pts = _points(spark, folder)
    boroughs = pq.read_table(f"{folder}/boroughs.parquet").to_pylist()
    zones = pq.read_table(f"{folder}/fare_zones.parquet").to_pylist()
    b_rings = [(b["name"], [[(p["x"], p["y"]) for p in ring] for ring in b["rings"]]) for b in boroughs]
    z_rings = [(z["Name"], [_parse_kml(z["outer_boundary"])] + [_parse_kml(t) for t in (z["inner_boundaries"] or [])]) for z in zones]
    want_b, want_z = set(), set()
    for i, x, y in pts:
        if x is None or y is None:
            continue
        want_b |= {(i, n) for n, rings in b_rings if _brute_match(x, y, rings)}
        want_z |= {(i, n) for n, rings in z_rings if _brute_match(x, y, rings)}
    got_b = {(r.id, r.borough) for r in geography.listing_boroughs(spark, folder).collect() if r.borough is not None}
    got_z = {(r.id, r.zone) for r in geography.listing_zones(spark, folder).collect() if r.zone is not None}
    assert got_b == want_b and got_z == want_z
    assert any(n == "Zone 2/3" for _, n in got_z)


def test_listing_cells_are_nearest_centres(spark):
    folder = data_dir("sf0.01")
    got = {r.id: (r.q, r.r) for r in geography.listing_hex_cells(spark, folder).collect()}
    for i, x, y in _points(spark, folder)[:300]:
        if x is None or y is None:
            assert got[i] == (None, None)
            continue
        px = (x - H.CENTRE_LON) * H.METRES_PER_DEG_LON
        py = (y - H.CENTRE_LAT) * H.METRES_PER_DEG_LAT
        q0, r0 = got[i]
        best = min(((H.EDGE_M * math.sqrt(3) * (q + r / 2) - px) ** 2 + (1.5 * H.EDGE_M * r - py) ** 2, q, r)
                   for q in range(q0 - 2, q0 + 3) for r in range(r0 - 2, r0 + 3))
        assert (best[1], best[2]) == (q0, r0)
