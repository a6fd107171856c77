"""Read boundary files, GeoJSON and KML, into one polygon layer for the spatial joins, and write map layers.

Both readers give one row per polygon: layer, feature_id, part (the polygon's
place in its feature), name, and rings (the shell, then the holes, as longitude
x and latitude y). A malformed file fails the job.
"""

from __future__ import annotations

import math
import sys
import xml.etree.ElementTree as ET
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators.spatial import parse_kml_ring

# Worker-side functions of this module travel by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRICT = {"mode": "FAILFAST"}
_COLLECTION = "type string, features array<struct<id: bigint, properties: struct<name: string>, geometry: struct<type: string, coordinates: string>>>"
_POLYGON = "array<array<array<double>>>"


def _bare(name: Column) -> Column:
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def read_geojson(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Polygon and MultiPolygon features of the FeatureCollections at ``path``.

    Features need a numeric ``id``; their ``name`` property may be missing.
    A feature without a geometry has no rows; one of another type fails the job.
    """
    texts = spark.read.option("wholetext", "true").text(path)
    whole = F.from_json("value", _COLLECTION, _STRICT)
    features = texts.select(F.explode(F.coalesce(
        F.when(whole["type"] == "FeatureCollection", whole["features"]), F.raise_error("not a GeoJSON FeatureCollection"))).alias("f"))
    kind, shape = F.col("f.geometry.type"), F.col("f.geometry.coordinates")
    polygons = (F.when(kind == "Polygon", F.array(F.from_json(shape, _POLYGON, _STRICT)))
                .when(kind == "MultiPolygon", F.from_json(shape, f"array<{_POLYGON}>", _STRICT))
                .when(kind.isNotNull(), F.raise_error(F.concat(F.lit("not a polygon: "), kind))))
    rings = F.transform("rings", lambda ring: F.transform(ring, lambda p: F.struct(p[0].alias("x"), p[1].alias("y"))))
    return features.select(F.col("f.id").alias("feature_id"), F.col("f.properties.name").alias("name"), F.posexplode(polygons).alias("part", "rings")).select(
        F.lit(layer).alias("layer"), "feature_id", "part", _bare(F.col("name")).alias("name"), rings.alias("rings"))


def _placemark_polygons(content: bytes) -> Iterator[tuple[int, int, str | None, list[str]]]:
    """(id, part, name, coordinate text of each ring) of every polygon in one KML document."""
    for mark in ET.fromstring(content).iterfind(".//{*}Placemark"):
        for part, polygon in enumerate(mark.iterfind(".//{*}Polygon")):
            shell = polygon.findtext("{*}outerBoundaryIs/{*}LinearRing/{*}coordinates")
            if not shell or not shell.strip():
                raise ValueError("a KML polygon has no outer boundary")
            holes = [ring.text for ring in polygon.iterfind("{*}innerBoundaryIs/{*}LinearRing/{*}coordinates")]
            yield int(mark.attrib["id"]), part, mark.findtext("{*}name"), [shell, *(h for h in holes if h and h.strip())]


def read_kml(spark: SparkSession, path: str, layer: str) -> DataFrame:
    """Polygons of all placemarks of the KML documents at ``path``, in any folder depth.

    Placemarks need a numeric ``id``; altitudes and blank inner boundaries are left out.
    """
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                yield pd.DataFrame(_placemark_polygons(content), columns=["feature_id", "part", "name", "rings"])

    found = spark.read.format("binaryFile").load(path).select("content").mapInPandas(
        parse, "feature_id bigint, part int, name string, rings array<string>")
    spaced = F.transform("rings", lambda text: parse_kml_ring(F.regexp_replace(text, r"\s+", " ")))
    return found.select(F.lit(layer).alias("layer"), "feature_id", "part", _bare(F.col("name")).alias("name"), spaced.alias("rings"))


def boundary_layers(spark: SparkSession, boroughs_geojson: str, zones_kml: str) -> DataFrame:
    """Borough and fare-zone polygons from their files as one layer."""
    return read_geojson(spark, boroughs_geojson, "borough").unionByName(read_kml(spark, zones_kml, "zone"))


def write_geojson(rows: DataFrame, ring: str, path: str, features_per_file: int = 100_000) -> None:
    """Write rows as Polygon features, the other columns as their properties.

    ``ring`` holds a closed outline as points (x, y). Each file under ``path``
    is a whole feature collection; a layer of up to ``features_per_file`` rows
    is one file.
    """
    points = F.transform(ring, lambda p: F.array(p["x"], p["y"]))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(F.lit("Polygon").alias("type"), F.array(points).alias("coordinates")).alias("geometry"),
                       F.struct(*[c for c in rows.columns if c != ring]).alias("properties"))
    files = max(1, math.ceil(rows.count() / features_per_file))
    place = F.pmod(F.xxhash64(F.to_json(feature)), F.lit(files)).alias("file")
    collected = rows.select(place, F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")).groupBy("file").agg(F.collect_list("feature").alias("features"))
    whole = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.array_join("features", ","), F.lit("]}"))
    collected.select(whole.alias("value"), F.col("file").cast("int").alias("file")).repartitionById(files, "file").select("value").write.text(path)
