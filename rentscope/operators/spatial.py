"""Spatial joins as equi-joins on latitude bands, plus layer reshaping.

Catalyst has no spatial index, so a point-in-polygon join written as a plain
condition would be a nested loop. Instead every polygon edge is copied into
each horizontal band it spans, points join edges of their own band by
equality, and an even-odd ray cast westward counts crossings over all rings
of a part (so holes cancel). A point exactly on an edge (shared borders and
vertices included) is on the polygon's boundary and matches.

Layer schema: one row per polygon part with key columns, attribute columns
and ``rings`` array<array<struct<x, y>>> (ring 0 the shell, others holes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions import hexgrid as H

# Largest edge table (edge-band rows) that is broadcast to the point side.
BROADCAST_EDGE_ROWS = 2_000_000
# The same where the points are few and can be broadcast instead.
FEW_POINTS_EDGE_ROWS = 50_000
ON_EDGE_EPS = 1e-12


def ring_vertices(layer: DataFrame, keys: Sequence[str], rings: str = "rings") -> DataFrame:
    """One row per key, ring (0-based) and vertex position (0-based), with x and y."""
    return (
        layer.select(*keys, F.posexplode(rings).alias("ring", "pts"))
        .select(*keys, "ring", F.posexplode("pts").alias("pos", "pt"))
        .select(*keys, F.col("ring").cast("int"), F.col("pos").cast("int"), F.col("pt.x").alias("x"), F.col("pt.y").alias("y"))
    )


def polygon_edges(layer: DataFrame, keys: Sequence[str], rings: str = "rings") -> DataFrame:
    """One row per ring edge (x1, y1)–(x2, y2), ring closed, with the part's shell bounding box."""
    shell = F.col(rings)[0]
    with_box = layer.filter(F.size(rings) > 0).select(
        *keys, rings,
        F.array_min(F.transform(shell, lambda p: p.x)).alias("bx0"),
        F.array_max(F.transform(shell, lambda p: p.x)).alias("bx1"),
        F.array_min(F.transform(shell, lambda p: p.y)).alias("by0"),
        F.array_max(F.transform(shell, lambda p: p.y)).alias("by1"),
    )
    per_ring = with_box.select(*keys, "bx0", "bx1", "by0", "by1", F.posexplode(rings).alias("ring", "pts")).filter(F.size("pts") >= 2)
    n = F.size("pts")
    edges = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.get("pts", i).x.alias("x1"), F.get("pts", i).y.alias("y1"),
            F.get("pts", F.pmod(i + 1, n)).x.alias("x2"), F.get("pts", F.pmod(i + 1, n)).y.alias("y2"),
        ),
    )
    return (
        per_ring.select(*keys, "bx0", "bx1", "by0", "by1", F.col("ring").cast("int"), F.explode(edges).alias("e"))
        .select(*keys, "bx0", "bx1", "by0", "by1", "ring", "e.x1", "e.y1", "e.x2", "e.y2")
    )


def banded_edges(edges: DataFrame, band: float) -> DataFrame:
    """Copy each edge into every latitude band its y-range touches."""
    lo = F.floor(F.least("y1", "y2") / band)
    hi = F.floor(F.greatest("y1", "y2") / band)
    return edges.withColumn("band", F.explode(F.sequence(lo, hi)))


def _maybe_broadcast(df: DataFrame, limit: int) -> DataFrame:
    """Broadcast ``df`` only after counting it under ``limit`` rows; else leave a shuffle join."""
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


def point_in_polygon(
    points: DataFrame,
    layer: DataFrame,
    part_keys: Sequence[str],
    point_key: Sequence[str] | str = "id",
    x: str = "longitude",
    y: str = "latitude",
    band: float = 0.01,
    broadcast_limit: int = BROADCAST_EDGE_ROWS,
    few_points: bool = False,
) -> DataFrame:
    """Matches of points to polygon parts: one row per (point key, part key).

    A point matches a part when it lies inside or on the shell and not
    strictly inside one of its holes. Null coordinates match nothing. Only
    matches are returned; callers left-join back for unmatched points.

    Edges over ``broadcast_limit`` rows are not broadcast. With ``few_points``
    the points are then, which must be bounded whatever the layer's size.
    """
    pkeys = [point_key] if isinstance(point_key, str) else list(point_key)
    pts = (
        points.select(*pkeys, F.col(x).alias("_px"), F.col(y).alias("_py"))
        .filter(F.col("_px").isNotNull() & F.col("_py").isNotNull() & ~F.isnan("_px") & ~F.isnan("_py"))
        .withColumn("band", F.floor(F.col("_py") / band))
    )
    edges = banded_edges(polygon_edges(layer, part_keys), band)
    sent = _maybe_broadcast(edges, broadcast_limit)
    if few_points and sent is edges:
        pts = F.broadcast(pts)
    cand = pts.join(sent, "band").filter(
        (F.col("_px") >= F.col("bx0")) & (F.col("_px") <= F.col("bx1")) & (F.col("_py") >= F.col("by0")) & (F.col("_py") <= F.col("by1"))
    )
    px, py = F.col("_px"), F.col("_py")
    x1, y1, x2, y2 = F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2")
    cross = (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)
    on_edge = (
        (F.abs(cross) <= ON_EDGE_EPS)
        & (px >= F.least(x1, x2)) & (px <= F.greatest(x1, x2))
        & (py >= F.least(y1, y2)) & (py <= F.greatest(y1, y2))
    )
    straddles = (y1 > py) != (y2 > py)
    crosses = straddles & (px < x1 + F.try_divide((py - y1) * (x2 - x1), y2 - y1))
    # Even-odd over every ring of the part: a point strictly inside a hole crosses the shell
    # and the hole an odd number of times each, so the total is even. Boundary points match.
    parts = cand.groupBy(*pkeys, *part_keys).agg(
        F.max(on_edge.cast("int")).alias("on"),
        (F.sum(crosses.cast("int")) % 2).alias("odd"),
    )
    return parts.filter((F.col("on") == 1) | (F.col("odd") == 1)).select(*pkeys, *part_keys)


def attach_polygon_attribute(
    points: DataFrame, layer: DataFrame, part_keys: Sequence[str], attr: str, out: str,
    point_key: str = "id", x: str = "longitude", y: str = "latitude", band: float = 0.01,
    unique_points: bool = False, keep_unmatched: bool = True,
) -> DataFrame:
    """(point key, attribute) for every polygon holding each point; one null row for points in none.

    Several parts with the same attribute (a multi-part borough) give one
    row. ``unique_points`` skips de-duplicating point keys that are already
    unique; without ``keep_unmatched`` only matches are returned.
    """
    hits = point_in_polygon(points, layer, part_keys, point_key, x, y, band)
    names = layer.select(*part_keys, F.col(attr).alias(out))
    matched = hits.join(F.broadcast(names), list(part_keys)).select(point_key, out).distinct()
    if not keep_unmatched:
        return matched
    ids = points.select(point_key)
    ids = ids if unique_points else ids.distinct()
    return ids.join(matched, point_key, "left")


def parse_kml_ring(text: Column) -> Column:
    """KML coordinate text to an array of struct(x, y): tuples 'lon,lat[,alt]' split on white space."""
    pieces = F.filter(F.split(F.trim(text), r"\s+"), lambda s: s != "")
    return F.transform(pieces, lambda s: F.struct(
        F.split(s, ",")[0].cast("double").alias("x"),
        F.split(s, ",")[1].cast("double").alias("y"),
    ))


def zone_layer(fare_zones: DataFrame) -> DataFrame:
    """Fare-zone placemarks as a polygon layer: outer boundary the shell, inner boundaries holes."""
    inner = F.coalesce(F.col("inner_boundaries"), F.array().cast("array<string>"))
    return fare_zones.select(
        "placemark_id", "Name", "Description",
        F.concat(F.array(parse_kml_ring(F.col("outer_boundary"))), F.transform(inner, parse_kml_ring)).alias("rings"),
    )


def zone_vertices(fare_zones: DataFrame) -> DataFrame:
    """One row per placemark, ring and vertex with the zone's Name and Description."""
    layer = zone_layer(fare_zones)
    v = ring_vertices(layer, ["placemark_id", "Name", "Description"])
    return v.select("placemark_id", "Name", "Description", "ring", "pos", "x", "y")


def swap_shell_axes(layer: DataFrame, keys: Sequence[str], rings: str = "rings") -> DataFrame:
    """Keep only each part's shell and swap x and y of its vertices."""
    return layer.select(*keys, F.array(F.transform(F.col(rings)[0], lambda p: F.struct(p.y.alias("x"), p.x.alias("y")))).alias(rings))


def reproject_grid_layer(layer: DataFrame, keys: Sequence[str], rings: str = "rings") -> DataFrame:
    """National Grid (OSGB36) polygon rings to WGS-84 longitude and latitude, vertex order kept."""
    from rentscope.functions.geodesy import with_grid_to_wgs84

    v = ring_vertices(layer, keys, rings)
    return with_grid_to_wgs84(v, "x", "y", "longitude", "latitude").select(*keys, "ring", "pos", "longitude", "latitude")


def regroup_rings(vertices: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Rebuild ``rings`` from vertex rows (key, ring, pos, x, y), keeping ring and vertex order."""
    per_ring = vertices.groupBy(*keys, "ring").agg(
        F.array_sort(F.collect_list(F.struct(F.col("pos"), F.struct(F.col(x).alias("x"), F.col(y).alias("y")).alias("pt")))).alias("pts")
    ).select(*keys, "ring", F.transform("pts", lambda p: p.pt).alias("pts"))
    return per_ring.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("ring", "pts"))).alias("r")).select(
        *keys, F.transform("r", lambda s: s.pts).alias("rings"))


# ---------------------------------------------------------------- hexagon cells

def cell_candidates(layer: DataFrame, edge: float = H.EDGE_M) -> DataFrame:
    """Cells (q, r) whose centre falls in some part's bounding box (plus a margin), with centre lon/lat."""
    shell = F.col("rings")[0]
    boxes = layer.select(
        H.plane_x(F.array_min(F.transform(shell, lambda p: p.x))).alias("x0"),
        H.plane_x(F.array_max(F.transform(shell, lambda p: p.x))).alias("x1"),
        H.plane_y(F.array_min(F.transform(shell, lambda p: p.y))).alias("y0"),
        H.plane_y(F.array_max(F.transform(shell, lambda p: p.y))).alias("y1"),
    )
    rows = boxes.select("*", F.explode(F.sequence(
        F.floor(F.col("y0") / (1.5 * edge)).cast("bigint") - 1, F.ceil(F.col("y1") / (1.5 * edge)).cast("bigint") + 1)).alias("r"))
    step = edge * H.SQRT3
    cells = rows.select("r", F.explode(F.sequence(
        F.floor(F.col("x0") / step - F.col("r") / 2).cast("bigint") - 1,
        F.ceil(F.col("x1") / step - F.col("r") / 2).cast("bigint") + 1)).alias("q")).distinct()
    return cells.select(
        "q", "r",
        H.lon_of(H.centre_x(F.col("q"), F.col("r"), edge)).alias("longitude"),
        H.lat_of(H.centre_y(F.col("r"), edge)).alias("latitude"),
    )


def covered_cells(boroughs: DataFrame, edge: float = H.EDGE_M) -> DataFrame:
    """Cells whose centre lies in or on a borough polygon (holes excluded): (hex_id, q, r, longitude, latitude)."""
    cand = cell_candidates(boroughs, edge)
    hits = point_in_polygon(cand, boroughs, ["feature_id", "part"], point_key=["q", "r"]).select("q", "r").distinct()
    return cand.join(hits, ["q", "r"]).select(H.hex_id(F.col("q"), F.col("r")).alias("hex_id"), "q", "r", "longitude", "latitude")


def cells_meeting_polygons(cells: DataFrame, layer: DataFrame, key: str, edge: float = H.EDGE_M, band: float = 0.01) -> DataFrame:
    """Pairs (hex_id, key) of covered cells and polygons that share any point.

    A closed hexagon meets a polygon when an edge of the polygon (shell or
    hole) meets the hexagon, or when the hexagon's centre is inside the
    polygon (the hexagon then lies inside or is crossed by an edge). Edge
    candidates come from samples every half inradius along the edge plus
    their neighbours, each tested exactly with the separating-axis test.
    """
    edges = polygon_edges(layer, [key]).select(
        key,
        H.plane_x(F.col("x1")).alias("ax"), H.plane_y(F.col("y1")).alias("ay"),
        H.plane_x(F.col("x2")).alias("bx"), H.plane_y(F.col("y2")).alias("by"),
    )
    spacing = edge * H.SQRT3 / 4
    steps = F.greatest(F.lit(1), F.ceil(F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2) / spacing)).cast("int")
    samples = edges.select("*", F.explode(F.sequence(F.lit(0), steps)).alias("_i"), steps.alias("_n"))
    t = F.col("_i") / F.col("_n")
    sx = F.col("ax") + t * (F.col("bx") - F.col("ax"))
    sy = F.col("ay") + t * (F.col("by") - F.col("ay"))
    rounded = samples.select(key, "ax", "ay", "bx", "by", H.rounded_cell(sx, sy, edge).alias("_rc"))
    cand = rounded.select(key, "ax", "ay", "bx", "by", F.explode(H.neighbourhood(F.col("_rc"))).alias("c")).select(
        key, "ax", "ay", "bx", "by", F.col("c.q").alias("q"), F.col("c.r").alias("r")).distinct()
    # Covered cells are bounded by the area they cover, not by the polygon or listing counts.
    cell_keys = F.broadcast(cells.select("hex_id", "q", "r"))
    by_edge = cand.join(cell_keys, ["q", "r"]).filter(
        H.segment_meets_cell(F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"), F.col("q"), F.col("r"), edge)
    ).select("hex_id", key)
    by_centre = point_in_polygon(cells, layer, [key], point_key="hex_id", band=band,
                                 broadcast_limit=FEW_POINTS_EDGE_ROWS, few_points=True).select("hex_id", key)
    return by_edge.union(by_centre).distinct()
