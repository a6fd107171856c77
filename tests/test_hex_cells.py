"""Cell attributes on real layers against plain-Python polygon-hexagon intersection, on a seeded sample of cells."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pyarrow.parquet as pq

from tests.conftest import data_dir
from tests.test_spatial import _brute_match, _hexagon, _inside_convex, _segments_cross
from tests.test_listing_matches import _parse_kml

from rentscope.functions import hexgrid as H
from rentscope.plans import geography


def _plane(lon, lat):
    return (lon - H.CENTRE_LON) * H.METRES_PER_DEG_LON, (lat - H.CENTRE_LAT) * H.METRES_PER_DEG_LAT


def _meets(hexa, rings):
    shell = rings[0]
    edges = [(ring[i], ring[(i + 1) % len(ring)]) for ring in rings for i in range(len(ring))]
    if any(_inside_convex(p, hexa) for ring in rings for p in ring):
        return True
    if any(_segments_cross(a, b, hexa[k], hexa[(k + 1) % 6]) for a, b in edges for k in range(6)):
        return True
    cx = sum(p[0] for p in hexa) / 6
    cy = sum(p[1] for p in hexa) / 6
    return bool(shell) and _brute_match(cx, cy, rings)


def _close(hexa, rings, reach=6000.0):
    """Cheap pre-check: some vertex of the polygon lies within ``reach`` metres of the cell."""
    x0, y0 = hexa[0]
    return any(abs(p[0] - x0) < reach and abs(p[1] - y0) < reach for ring in rings for p in ring)


def test_cell_noise_and_zone_labels(spark):
    folder = data_dir("sf0.01")
    cells = geography.build_hex_cells(spark, folder).collect()
    random.seed(12)
    sample = random.sample(cells, 250)
    verts = defaultdict(lambda: defaultdict(list))
    for r in geography.reproject_noise_areas(spark, folder).collect():
        verts[r.noise_id][r.ring].append((r.pos, _plane(r.longitude, r.latitude)))
    classes = {r["noise_id"]: r["NoiseClass"] for r in pq.read_table(f"{folder}/noise_areas.parquet").to_pylist()}
    noise = [(nid, [[p for _, p in sorted(ring)] for _, ring in sorted(rings.items())]) for nid, rings in verts.items()]
    zones = [(z["Name"], [[_plane(x, y) for x, y in _parse_kml(z["outer_boundary"])]]
              + [[_plane(x, y) for x, y in _parse_kml(t)] for t in (z["inner_boundaries"] or [])])
             for z in pq.read_table(f"{folder}/fare_zones.parquet").to_pylist()]
    for c in sample:
        hexa = _hexagon(c.q, c.r)
        hits = [classes[nid] or "0" for nid, rings in noise if _close(hexa, rings) and _meets(hexa, rings)]
        assert c.NoiseClass == max(hits, default="0"), (c.hex_id, c.NoiseClass, hits)
        zs = [name for name, rings in zones if _meets(hexa, rings)]
        assert c.zone_hex == min(zs, default=None), (c.hex_id, c.zone_hex, zs)
