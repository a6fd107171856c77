"""Geodesy as column expressions: ellipsoidal distance, bearing and datum change.

Iterative formulas run inside ``aggregate`` over a fixed number of steps, so
each row iterates in the JVM and the plan stays small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# City centre used for distance and bearing features (latitude, longitude).
CENTRE_LAT = 51.5072
CENTRE_LON = -0.1276

# WGS-84 ellipsoid: semi-major axis in metres and flattening.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
METRES_PER_MILE = 1609.344

# Airy 1830 ellipsoid and the National Grid projection (OSGB36).
AIRY_A = 6377563.396
AIRY_B = 6356256.909
GRID_SCALE = 0.9996012717
GRID_LAT0 = 49.0
GRID_LON0 = -2.0
GRID_E0 = 400000.0
GRID_N0 = -100000.0

# Seven-parameter shift from OSGB36 to WGS-84 (position-vector convention):
# translations in metres, scale in parts per million, rotations in arc seconds.
HELMERT_T = (446.448, -125.157, 542.060)
HELMERT_S_PPM = -20.4894
HELMERT_R_SEC = (0.1502, 0.2470, 0.8421)


def bearing_from(lat: Column, lon: Column, lat0: float = CENTRE_LAT, lon0: float = CENTRE_LON) -> Column:
    """Initial bearing in radians from (lat0, lon0) to the point; north 0, east positive."""
    p1 = math.radians(lat0)
    p2 = F.radians(lat)
    dl = F.radians(lon) - F.lit(math.radians(lon0))
    return F.atan2(F.cos(p2) * F.sin(dl), F.lit(math.cos(p1)) * F.sin(p2) - F.lit(math.sin(p1)) * F.cos(p2) * F.cos(dl))


def with_vincenty_miles(df: DataFrame, lat: str, lon: str, out: str, lat0: float | Column = CENTRE_LAT,
                        lon0: float | Column = CENTRE_LON, iterations: int = 20) -> DataFrame:
    """Adds ``out``: shortest distance on the WGS-84 ellipsoid from (lat0, lon0), in miles.

    Vincenty's inverse method with a fixed number of iterations; for city
    distances it converges to machine precision in a handful. Zero at the
    centre itself, null without coordinates. Intermediate values are
    materialised as columns step by step, so the plan stays linear in size.
    """
    a, f = WGS84_A, WGS84_F
    b = (1 - f) * a
    u1 = F.atan(F.lit(1 - f) * F.tan(F.radians(F.lit(lat0))))
    c = F.col
    step0 = df.withColumns({
        "_v_su1": F.sin(u1),
        "_v_cu1": F.cos(u1),
        "_v_su2": F.sin(F.atan(F.lit(1 - f) * F.tan(F.radians(c(lat))))),
        "_v_cu2": F.cos(F.atan(F.lit(1 - f) * F.tan(F.radians(c(lat))))),
        "_v_L": F.radians(c(lon)) - F.radians(F.lit(lon0)),
    })
    su1, cu1, su2, cu2, big_l = c("_v_su1"), c("_v_cu1"), c("_v_su2"), c("_v_cu2"), c("_v_L")

    def terms(lam):
        sl, cl = F.sin(lam), F.cos(lam)
        sin_sigma = F.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2)
        cos_sigma = su1 * su2 + cu1 * cu2 * cl
        sigma = F.atan2(sin_sigma, cos_sigma)
        sin_alpha = F.coalesce(F.try_divide(cu1 * cu2 * sl, sin_sigma), F.lit(0.0))
        cos2_alpha = 1 - sin_alpha * sin_alpha
        cos2sm = F.coalesce(cos_sigma - 2 * su1 * F.try_divide(su2, cos2_alpha), F.lit(0.0))
        return sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos2sm

    def step(lam, _i):
        sin_sigma, cos_sigma, sigma, sin_alpha, cos2_alpha, cos2sm = terms(lam)
        cc = F.lit(f / 16) * cos2_alpha * (4 + F.lit(f) * (4 - 3 * cos2_alpha))
        nxt = big_l + (1 - cc) * F.lit(f) * sin_alpha * (
            sigma + cc * sin_sigma * (cos2sm + cc * cos_sigma * (-1 + 2 * cos2sm * cos2sm)))
        return F.when(sin_sigma == 0, lam).otherwise(nxt)

    step1 = step0.withColumn("_v_lam", F.aggregate(F.sequence(F.lit(1), F.lit(iterations)), big_l, step))
    sl, cl = F.sin(c("_v_lam")), F.cos(c("_v_lam"))
    step2 = step1.withColumns({
        "_v_ss": F.sqrt((cu2 * sl) ** 2 + (cu1 * su2 - su1 * cu2 * cl) ** 2),
        "_v_cs": su1 * su2 + cu1 * cu2 * cl,
    })
    ss, cs = c("_v_ss"), c("_v_cs")
    step3 = step2.withColumns({
        "_v_sigma": F.atan2(ss, cs),
        "_v_c2a": 1 - F.coalesce(F.try_divide(cu1 * cu2 * sl, ss), F.lit(0.0)) ** 2,
    })
    c2a = c("_v_c2a")
    step4 = step3.withColumns({
        "_v_c2sm": F.coalesce(cs - 2 * su1 * F.try_divide(su2, c2a), F.lit(0.0)),
        "_v_usq": c2a * F.lit((a * a - b * b) / (b * b)),
    })
    usq, c2sm = c("_v_usq"), c("_v_c2sm")
    step5 = step4.withColumns({
        "_v_A": 1 + usq / 16384 * (4096 + usq * (-768 + usq * (320 - 175 * usq))),
        "_v_B": usq / 1024 * (256 + usq * (-128 + usq * (74 - 47 * usq))),
    })
    big_b = c("_v_B")
    d_sigma = big_b * ss * (c2sm + big_b / 4 * (
        cs * (-1 + 2 * c2sm * c2sm) - big_b / 6 * c2sm * (-3 + 4 * ss * ss) * (-3 + 4 * c2sm * c2sm)))
    metres = F.lit(b) * c("_v_A") * (c("_v_sigma") - d_sigma)
    result = (F.when(c(lat).isNull() | c(lon).isNull(), F.lit(None).cast("double"))
              .when(ss == 0, F.lit(0.0)).otherwise(metres / METRES_PER_MILE))
    tmp = ["_v_su1", "_v_cu1", "_v_su2", "_v_cu2", "_v_L", "_v_lam", "_v_ss", "_v_cs", "_v_sigma", "_v_c2a", "_v_c2sm", "_v_usq", "_v_A", "_v_B"]
    return step5.withColumn(out, result).drop(*tmp)


def _meridional_arc(phi: Column) -> Column:
    a, b, f0 = AIRY_A, AIRY_B, GRID_SCALE
    n = (a - b) / (a + b)
    p0 = math.radians(GRID_LAT0)
    dp, sp = phi - F.lit(p0), phi + F.lit(p0)
    return F.lit(b * f0) * (
        F.lit(1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * dp
        - F.lit(3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * F.sin(dp) * F.cos(sp)
        + F.lit(15 / 8 * n ** 2 + 15 / 8 * n ** 3) * F.sin(2 * dp) * F.cos(2 * sp)
        - F.lit(35 / 24 * n ** 3) * F.sin(3 * dp) * F.cos(3 * sp)
    )


def with_grid_to_wgs84(df: DataFrame, easting: str, northing: str, out_lon: str, out_lat: str, iterations: int = 10) -> DataFrame:
    """Adds WGS-84 longitude and latitude (degrees) of National Grid (OSGB36) metres, height 0.

    Inverse transverse Mercator on Airy 1830, then the seven-parameter
    Helmert shift through geocentric coordinates, then WGS-84 geodetic
    latitude by fixed-point iteration. Each intermediate is its own column.
    """
    a, b, f0 = AIRY_A, AIRY_B, GRID_SCALE
    e2 = 1 - (b * b) / (a * a)
    p0, l0 = math.radians(GRID_LAT0), math.radians(GRID_LON0)
    c = F.col
    dn = c(northing) - F.lit(GRID_N0)
    s1 = df.withColumn("_g_phi", F.aggregate(
        F.sequence(F.lit(1), F.lit(iterations)),
        dn / F.lit(a * f0) + F.lit(p0),
        lambda ph, _i: ph + (dn - _meridional_arc(ph)) / F.lit(a * f0),
    ))
    phi = c("_g_phi")
    s2 = s1.withColumns({
        "_g_s": F.sin(phi), "_g_c": F.cos(phi), "_g_t": F.tan(phi), "_g_de": c(easting) - F.lit(GRID_E0),
    })
    sn, cs, t, de = c("_g_s"), c("_g_c"), c("_g_t"), c("_g_de")
    s3 = s2.withColumns({
        "_g_nu": F.lit(a * f0) / F.sqrt(1 - F.lit(e2) * sn * sn),
        "_g_rho": F.lit(a * f0 * (1 - e2)) * F.pow(1 - F.lit(e2) * sn * sn, -1.5),
    })
    nu, rho = c("_g_nu"), c("_g_rho")
    t2, t4, t6 = t * t, t ** 4, t ** 6
    eta2 = nu / rho - 1
    sec = 1 / cs
    s4 = s3.withColumns({
        "_g_lat": phi - t / (2 * rho * nu) * de ** 2
        + t / (24 * rho * nu ** 3) * (5 + 3 * t2 + eta2 - 9 * t2 * eta2) * de ** 4
        - t / (720 * rho * nu ** 5) * (61 + 90 * t2 + 45 * t4) * de ** 6,
        "_g_lon": F.lit(l0) + sec / nu * de
        - sec / (6 * nu ** 3) * (nu / rho + 2 * t2) * de ** 3
        + sec / (120 * nu ** 5) * (5 + 28 * t2 + 24 * t4) * de ** 5
        - sec / (5040 * nu ** 7) * (61 + 662 * t2 + 1320 * t4 + 720 * t6) * de ** 7,
    })
    lat, lon = c("_g_lat"), c("_g_lon")
    s5 = s4.withColumn("_g_nu2", F.lit(a) / F.sqrt(1 - F.lit(e2) * F.sin(lat) * F.sin(lat)))
    nu2 = c("_g_nu2")
    s6 = s5.withColumns({
        "_g_x1": nu2 * F.cos(lat) * F.cos(lon),
        "_g_y1": nu2 * F.cos(lat) * F.sin(lon),
        "_g_z1": F.lit(1 - e2) * nu2 * F.sin(lat),
    })
    x1, y1, z1 = c("_g_x1"), c("_g_y1"), c("_g_z1")
    tx, ty, tz = HELMERT_T
    s = HELMERT_S_PPM * 1e-6
    rx, ry, rz = (math.radians(r / 3600) for r in HELMERT_R_SEC)
    s7 = s6.withColumns({
        "_g_x2": F.lit(tx) + F.lit(1 + s) * x1 - F.lit(rz) * y1 + F.lit(ry) * z1,
        "_g_y2": F.lit(ty) + F.lit(rz) * x1 + F.lit(1 + s) * y1 - F.lit(rx) * z1,
        "_g_z2": F.lit(tz) - F.lit(ry) * x1 + F.lit(rx) * y1 + F.lit(1 + s) * z1,
    })
    x2, y2, z2 = c("_g_x2"), c("_g_y2"), c("_g_z2")
    wa, wf = WGS84_A, WGS84_F
    we2 = 2 * wf - wf * wf
    s8 = s7.withColumn("_g_p", F.sqrt(x2 * x2 + y2 * y2))
    p = c("_g_p")
    s9 = s8.withColumn("_g_wphi", F.aggregate(
        F.sequence(F.lit(1), F.lit(6)),
        F.atan2(z2, p * F.lit(1 - we2)),
        lambda ph, _i: F.atan2(z2 + F.lit(we2 * wa) / F.sqrt(1 - F.lit(we2) * F.sin(ph) * F.sin(ph)) * F.sin(ph), p),
    ))
    tmp = ["_g_phi", "_g_s", "_g_c", "_g_t", "_g_de", "_g_nu", "_g_rho", "_g_lat", "_g_lon", "_g_nu2",
           "_g_x1", "_g_y1", "_g_z1", "_g_x2", "_g_y2", "_g_z2", "_g_p", "_g_wphi"]
    return s9.withColumns({out_lon: F.degrees(F.atan2(y2, x2)), out_lat: F.degrees(c("_g_wphi"))}).drop(*tmp)
