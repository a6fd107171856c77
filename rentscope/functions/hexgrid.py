"""A planar pointy-top hexagon grid over the city, as column expressions.

The plane is a local equirectangular one in metres around the centre:
x = (lon + 0.1276)·111320·cos(51.5072°), y = (lat − 51.5072)·110574. Cell
(q, r) in axial coordinates has its centre at x = e·√3·(q + r/2), y = 1.5·e·r
for edge length e (200 m by default, close to the area of a resolution-9 cell
of the common global grid).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.geodesy import CENTRE_LAT, CENTRE_LON

EDGE_M = 200.0
METRES_PER_DEG_LON = 111320.0 * math.cos(math.radians(CENTRE_LAT))
METRES_PER_DEG_LAT = 110574.0
SQRT3 = math.sqrt(3.0)

# Axial offsets of a cell and its six neighbours.
NEIGHBOURHOOD = [(0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1)]


def plane_x(lon: Column) -> Column:
    return (lon - F.lit(CENTRE_LON)) * F.lit(METRES_PER_DEG_LON)


def plane_y(lat: Column) -> Column:
    return (lat - F.lit(CENTRE_LAT)) * F.lit(METRES_PER_DEG_LAT)


def lon_of(x: Column) -> Column:
    return x / F.lit(METRES_PER_DEG_LON) + F.lit(CENTRE_LON)


def lat_of(y: Column) -> Column:
    return y / F.lit(METRES_PER_DEG_LAT) + F.lit(CENTRE_LAT)


def lon_of_value(x: float) -> float:
    """Longitude of a plane x (plain number)."""
    return x / METRES_PER_DEG_LON + CENTRE_LON


def lat_of_value(y: float) -> float:
    """Latitude of a plane y (plain number)."""
    return y / METRES_PER_DEG_LAT + CENTRE_LAT


def centre_x(q: Column, r: Column, edge: float = EDGE_M) -> Column:
    return F.lit(edge * SQRT3) * (q + r / 2.0)


def centre_y(r: Column, edge: float = EDGE_M) -> Column:
    return F.lit(1.5 * edge) * r


def rounded_cell(x: Column, y: Column, edge: float = EDGE_M) -> Column:
    """Cube-rounded axial cell of a plane point, as struct(q, r)."""
    qf = (F.lit(SQRT3 / 3) * x - y / 3.0) / edge
    rf = (F.lit(2.0 / 3.0) * y) / edge
    sf = -qf - rf
    q0, r0, s0 = F.round(qf, 0), F.round(rf, 0), F.round(sf, 0)
    dq, dr, ds = F.abs(q0 - qf), F.abs(r0 - rf), F.abs(s0 - sf)
    q = F.when((dq > dr) & (dq > ds), -r0 - s0).otherwise(q0)
    r = F.when((dq > dr) & (dq > ds), r0).when(dr > ds, -q0 - s0).otherwise(r0)
    return F.struct(q.cast("bigint").alias("q"), r.cast("bigint").alias("r"))


def with_nearest_cell(df: DataFrame, x: Column, y: Column, out: str = "cell", edge: float = EDGE_M) -> DataFrame:
    """Adds ``out`` = struct(q, r): the cell whose centre is nearest to the plane point.

    Ties go to the smaller q, then r: the cube-rounded cell and its six
    neighbours are compared on (squared distance, q, r). The plane point and
    the rounded cell are materialised first so each is computed once.
    """
    staged = df.withColumns({"_hx": x, "_hy": y})
    staged = staged.withColumn("_hc", rounded_cell(F.col("_hx"), F.col("_hy"), edge))
    # Only plain columns stay materialised: fields of a struct would be computed anew at each use.
    staged = staged.withColumns({"_hq": F.col("_hc.q"), "_hr": F.col("_hc.r")}).drop("_hc")
    q, r, px, py = F.col("_hq"), F.col("_hr"), F.col("_hx"), F.col("_hy")
    cands = F.array(*[
        F.struct(
            ((centre_x(q + dq, r + dr, edge) - px) ** 2 + (centre_y(r + dr, edge) - py) ** 2).alias("d"),
            (q + dq).alias("q"),
            (r + dr).alias("r"),
        )
        for dq, dr in NEIGHBOURHOOD
    ])
    staged = staged.withColumn("_hb", F.array_min(cands))
    return staged.withColumn(out, F.when(px.isNotNull() & py.isNotNull(), F.struct(F.col("_hb.q").alias("q"), F.col("_hb.r").alias("r")))).drop(
        "_hx", "_hy", "_hq", "_hr", "_hb")


def neighbourhood(cell: Column) -> Column:
    """Array of the cell and its six neighbours, each struct(q, r)."""
    return F.array(*[F.struct((cell.q + dq).alias("q"), (cell.r + dr).alias("r")) for dq, dr in NEIGHBOURHOOD])


def hex_id(q: Column, r: Column) -> Column:
    return F.concat_ws("_", q.cast("string"), r.cast("string"))


def outline(q: Column, r: Column, edge: float = EDGE_M) -> Column:
    """The cell's six corners in degrees as struct(x, y), counter-clockwise from the northernmost, and that one again."""
    def corner(angle: int) -> Column:
        east, north = (edge * f(math.radians(angle)) for f in (math.cos, math.sin))
        return F.struct(lon_of(centre_x(q, r, edge) + east).alias("x"), lat_of(centre_y(r, edge) + north).alias("y"))

    return F.array(*[corner(angle) for angle in (90, 150, 210, 270, 330, 30, 90)])


def segment_meets_cell(x1: Column, y1: Column, x2: Column, y2: Column, q: Column, r: Column, edge: float = EDGE_M) -> Column:
    """True when the segment and the closed hexagon share a point (separating-axis test).

    The hexagon is convex, so they are disjoint exactly when one of its three
    edge normals or the segment's normal separates their projections.
    """
    cx, cy = centre_x(q, r, edge), centre_y(r, edge)
    inr = edge * SQRT3 / 2
    separated = F.lit(False)
    for ang in (0.0, 60.0, 120.0):
        nx, ny = math.cos(math.radians(ang)), math.sin(math.radians(ang))
        p1 = x1 * nx + y1 * ny
        p2 = x2 * nx + y2 * ny
        c = cx * nx + cy * ny
        separated = separated | (F.greatest(p1, p2) < c - inr) | (F.least(p1, p2) > c + inr)
    mx, my = -(y2 - y1), (x2 - x1)
    s = x1 * mx + y1 * my
    c = cx * mx + cy * my
    reach = F.greatest(*[F.abs(F.lit(edge * math.cos(math.radians(a))) * mx + F.lit(edge * math.sin(math.radians(a))) * my) for a in (30.0, 90.0, 150.0)])
    separated = separated | (s < c - reach) | (s > c + reach)
    return ~separated
