"""Readers of boundary and delivery files, with files made up for the tests."""

from __future__ import annotations

import json

import pytest

from rentscope.sources.boundaries import boundary_layers, read_geojson, read_kml
from rentscope.sources.tables import read_item_files

SQUARE = [[0.1, 51.25], [0.3, 51.25], [0.3, 51.5], [0.1, 51.25]]
HOLE = [[0.2, 51.3], [0.25, 51.3], [0.25, 51.35], [0.2, 51.3]]

KML = """<?xml version="1.0" encoding="UTF-8"?>
<kml xmlns="http://www.opengis.net/kml/2.2"><Document><Folder>
<Placemark id="4"><name> Zone &lt;1&gt; &amp; é </name><MultiGeometry>
<Polygon><outerBoundaryIs><LinearRing><coordinates>
  0.1,51.25,0
  0.3,51.25,0 0.3,51.5,0\t0.1,51.25,0
</coordinates></LinearRing></outerBoundaryIs>
<innerBoundaryIs><LinearRing><coordinates>0.2,51.3 0.25,51.3 0.25,51.35 0.2,51.3</coordinates></LinearRing></innerBoundaryIs>
<innerBoundaryIs><LinearRing><coordinates> </coordinates></LinearRing></innerBoundaryIs></Polygon>
<Polygon><outerBoundaryIs><LinearRing><coordinates>1,2 3,4 5,6 1,2</coordinates></LinearRing></outerBoundaryIs></Polygon>
</MultiGeometry></Placemark></Folder></Document></kml>"""


def _feature(number, name, kind, coordinates):
    return {"type": "Feature", "id": number, "properties": {"name": name}, "geometry": {"type": kind, "coordinates": coordinates}}


def _rows(df):
    return sorted((r.layer, r.feature_id, r.part, r.name, [[list(p) for p in ring] for ring in r.rings]) for r in df.collect())


def test_boundary_files_become_one_layer(spark, tmp_path):
    features = [_feature(1, " Élan & <Co>\n", "Polygon", [SQUARE, HOLE]), _feature(2, "Two", "MultiPolygon", [[SQUARE], [HOLE]])]
    (tmp_path / "b.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": features}), encoding="utf-8")
    (tmp_path / "z.kml").write_text(KML, encoding="utf-8")
    assert _rows(boundary_layers(spark, f"{tmp_path}/b.geojson", f"{tmp_path}/z.kml")) == [
        ("borough", 1, 0, "Élan & <Co>", [SQUARE, HOLE]), ("borough", 2, 0, "Two", [SQUARE]), ("borough", 2, 1, "Two", [HOLE]),
        ("zone", 4, 0, "Zone <1> & é", [SQUARE, HOLE]), ("zone", 4, 1, "Zone <1> & é", [[[1, 2], [3, 4], [5, 6], [1, 2]]])]


@pytest.mark.parametrize("text", ['{"type":"FeatureCollection","features":[{"type":"Feat', "[]", '{"type":"Feature"}', "",
                                  json.dumps({"type": "FeatureCollection", "features": [_feature(1, "x", "Point", [1, 2])]})])
def test_malformed_geojson_fails(spark, tmp_path, text):
    (tmp_path / "b.geojson").write_text(text or "\n")
    with pytest.raises(Exception):
        read_geojson(spark, f"{tmp_path}/b.geojson", "borough").collect()


@pytest.mark.parametrize("text", [KML[:-20], KML.replace("outerBoundaryIs", "boundary"), "plain text"])
def test_malformed_kml_fails(spark, tmp_path, text):
    (tmp_path / "z.kml").write_text(text, encoding="utf-8")
    with pytest.raises(Exception):
        read_kml(spark, f"{tmp_path}/z.kml", "zone").collect()


def test_item_files_keep_values_and_places(spark, tmp_path):
    items = [{"id": 1, "scraped_at": "2026-03-02T10:11:12.123456Z", "title": " é\r\n\t😀 ", "features": [], "deposit": 0.1, "nearestStations": []},
             {"id": 2, "coordinates": {"latitude": 51.123456789012, "longitude": None}}]
    folder = tmp_path / "runs" / "2026-03-02 a+b"
    folder.mkdir(parents=True)
    (folder / "one.json").write_text(json.dumps(items), encoding="utf-8")
    (folder / "none.json").write_text(" [] \n")
    a, b = sorted(read_item_files(spark, f"{tmp_path}/runs").collect(), key=lambda r: r.file_pos)
    assert (a.id, a.source_file, a.file_pos, a.title, a.features, a.deposit, a.nearestStations, a.price) == (
        1, "2026-03-02 a+b/one.json", 0, " é\r\n\t😀 ", [], 0.1, [], None)
    assert a.scraped_at.microsecond == 123456
    assert (b.id, b.file_pos, b.features, b.coordinates.latitude, b.coordinates.longitude) == (2, 1, None, 51.123456789012, None)


@pytest.mark.parametrize("text", ['{"id": 1}', '[{"id": 1}, {"id"', "null", '[{"id": 1}'])
def test_item_files_that_are_no_array_fail(spark, tmp_path, text):
    (tmp_path / "one.json").write_text(text)
    with pytest.raises(Exception):
        read_item_files(spark, str(tmp_path)).collect()
