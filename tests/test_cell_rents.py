"""Cell outlines against plain geometry, and the map layer they are written to."""

from __future__ import annotations

import json
import math
from statistics import median

from pyspark.sql import functions as F

from rentscope.functions import hexgrid as H
from rentscope.plans.geography import cell_rents
from rentscope.sources.boundaries import write_geojson

CELLS = "hex_id string, q long, r long, NoiseClass string, zone_hex string"


def _cells(spark):
    return spark.createDataFrame([(f"{q}_{r}", q, r, "0", None) for q in range(-3, 4) for r in range(-3, 4)], CELLS)


def _plane(point):
    return (point[0] - H.CENTRE_LON) * H.METRES_PER_DEG_LON, (point[1] - H.CENTRE_LAT) * H.METRES_PER_DEG_LAT


def test_outlines_are_hexagons_that_share_corners(spark):
    listings = spark.createDataFrame([(1, "0_0", 900), (1, "0_0", 900), (2, "0_0", 1200), (3, "1_0", None)], "id long, hex_id string, price long")
    rows = {r.hex_id: r for r in cell_rents(_cells(spark), listings).collect()}
    assert (rows["0_0"].listings, rows["0_0"].median_price) == (2, median([900, 1200]))
    assert (rows["1_0"].listings, rows["1_0"].median_price) == (1, None) and rows["0_1"].listings == 0
    for r in rows.values():
        ring = [_plane(p) for p in r.ring]
        assert len(ring) == 7 and ring[0] == ring[6] and ring[0][1] == max(y for _, y in ring)
        assert all(abs(math.dist(a, b) - H.EDGE_M) < 1e-3 for a, b in zip(ring, ring[1:]))
        area = sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring, ring[1:])) / 2
        assert abs(area - 1.5 * math.sqrt(3) * H.EDGE_M**2) < 1  # positive: counter-clockwise
    near = lambda a, b: sum(math.dist(p, q) < 1e-9 for p in rows[a].ring[:6] for q in rows[b].ring[:6])
    assert [near("0_0", f"{q}_{r}") for q, r in H.NEIGHBOURHOOD[1:]] == [2] * 6 and near("0_0", "2_0") == 0


def test_the_layer_is_one_collection_or_several_whole_ones(spark, tmp_path):
    rows = cell_rents(_cells(spark), spark.createDataFrame([], "id long, hex_id string, price long"))
    for limit, files in ((100, 1), (20, 3)):
        out = str(tmp_path / str(limit))
        write_geojson(rows, "ring", out, limit)
        layers = [json.loads(r.value) for r in spark.read.text(out).collect()]
        features = [f for layer in layers for f in layer["features"]]
        assert len(layers) == files and len(features) == 49
        assert features[0]["geometry"]["type"] == "Polygon" and len(features[0]["geometry"]["coordinates"][0]) == 7
        assert set(features[0]["properties"]) == {"hex_id", "NoiseClass", "zone_hex", "listings", "median_price"}
    assert spark.read.text(str(tmp_path / "100")).select(F.get_json_object("value", "$.type")).first()[0] == "FeatureCollection"
