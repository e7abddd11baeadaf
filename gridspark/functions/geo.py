"""British National Grid (OSGB36 easting/northing) to WGS84 latitude/longitude.

The conversion follows the Ordnance Survey's published method: an inverse
transverse Mercator projection on the Airy 1830 ellipsoid, a seven-parameter
Helmert shift of the Cartesian position onto WGS84, and Bowring's closed-form
geodetic latitude on the WGS84 ellipsoid.

Everything is built from Spark's own math functions, so the conversion stays
inside whole-stage code generation.  Each intermediate quantity gets its own
projection (``withColumns``); nesting the latitude iterations inside one
expression would grow the expression tree exponentially.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# National Grid projection on the Airy 1830 ellipsoid.
AIRY_A = 6377563.396
AIRY_B = 6356256.909
SCALE_F0 = 0.9996012717
ORIGIN_LAT = math.radians(49.0)
ORIGIN_LON = math.radians(-2.0)
FALSE_EASTING = 400000.0
FALSE_NORTHING = -100000.0

# OSGB36 -> WGS84 position-vector Helmert parameters.
HELMERT_T = (446.448, -125.157, 542.060)      # metres
HELMERT_R_ARCSEC = (0.150, 0.247, 0.842)      # arc-seconds
HELMERT_S_PPM = -20.489                       # parts per million

# WGS84 ellipsoid.
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563

# Fixed number of meridional-arc iterations; five leave a residual far below
# a millimetre everywhere on the grid.
LATITUDE_ITERATIONS = 5

_E2 = (AIRY_A ** 2 - AIRY_B ** 2) / AIRY_A ** 2
_N = (AIRY_A - AIRY_B) / (AIRY_A + AIRY_B)
_WGS84_B = WGS84_A * (1 - WGS84_F)
_WGS84_E2 = (WGS84_A ** 2 - _WGS84_B ** 2) / WGS84_A ** 2
_WGS84_EP2 = (WGS84_A ** 2 - _WGS84_B ** 2) / _WGS84_B ** 2


def _meridional_arc(phi: Column) -> Column:
    """Meridional arc length from the true origin to latitude ``phi`` (radians)."""
    n = _N
    d = phi - F.lit(ORIGIN_LAT)
    s = phi + F.lit(ORIGIN_LAT)
    return F.lit(AIRY_B * SCALE_F0) * (
        F.lit(1 + n + 1.25 * n ** 2 + 1.25 * n ** 3) * d
        - F.lit(3 * n + 3 * n ** 2 + 21 / 8 * n ** 3) * F.sin(d) * F.cos(s)
        + F.lit(15 / 8 * n ** 2 + 15 / 8 * n ** 3) * F.sin(2 * d) * F.cos(2 * s)
        - F.lit(35 / 24 * n ** 3) * F.sin(3 * d) * F.cos(3 * s))


def with_wgs84(df: DataFrame, x: str = "x_coordinate", y: str = "y_coordinate",
               latitude: str = "latitude", longitude: str = "longitude") -> DataFrame:
    """Add WGS84 ``latitude`` and ``longitude`` (degrees) for grid columns ``x`` and ``y``.

    Null in, null out: a row with either coordinate null gets null position.
    Scratch columns are prefixed ``_bng_`` and dropped at the end.
    """
    p = "_bng_"
    e, nn = F.col(x).cast("double"), F.col(y).cast("double")
    out = df.withColumns({
        f"{p}e": e,
        f"{p}n": nn,
        f"{p}phi": (nn - F.lit(FALSE_NORTHING)) / F.lit(AIRY_A * SCALE_F0) + F.lit(ORIGIN_LAT),
    })
    for _ in range(LATITUDE_ITERATIONS):
        phi = F.col(f"{p}phi")
        out = out.withColumn(
            f"{p}phi",
            (F.col(f"{p}n") - F.lit(FALSE_NORTHING) - _meridional_arc(phi)) / F.lit(AIRY_A * SCALE_F0) + phi)

    phi = F.col(f"{p}phi")
    out = out.withColumns({
        f"{p}sin": F.sin(phi),
        f"{p}tan": F.tan(phi),
        f"{p}sec": F.lit(1.0) / F.cos(phi),
    })
    sin2 = F.col(f"{p}sin") * F.col(f"{p}sin")
    out = out.withColumns({
        f"{p}nu": F.lit(AIRY_A * SCALE_F0) / F.sqrt(F.lit(1.0) - F.lit(_E2) * sin2),
        f"{p}rho": F.lit(AIRY_A * SCALE_F0 * (1 - _E2)) / F.pow(F.lit(1.0) - F.lit(_E2) * sin2, 1.5),
        f"{p}de": F.col(f"{p}e") - F.lit(FALSE_EASTING),
    })
    nu, rho, t, sec, de = (F.col(f"{p}{c}") for c in ("nu", "rho", "tan", "sec", "de"))
    t2 = t * t
    t4 = t2 * t2
    eta2 = nu / rho - F.lit(1.0)
    out = out.withColumns({
        f"{p}c7": t / (F.lit(2.0) * rho * nu),
        f"{p}c8": t / (F.lit(24.0) * rho * F.pow(nu, 3)) * (F.lit(5.0) + 3 * t2 + eta2 - 9 * t2 * eta2),
        f"{p}c9": t / (F.lit(720.0) * rho * F.pow(nu, 5)) * (F.lit(61.0) + 90 * t2 + 45 * t4),
        f"{p}c10": sec / nu,
        f"{p}c11": sec / (F.lit(6.0) * F.pow(nu, 3)) * (nu / rho + 2 * t2),
        f"{p}c12": sec / (F.lit(120.0) * F.pow(nu, 5)) * (F.lit(5.0) + 28 * t2 + 24 * t4),
        f"{p}c12a": sec / (F.lit(5040.0) * F.pow(nu, 7)) * (F.lit(61.0) + 662 * t2 + 1320 * t4 + 720 * t4 * t2),
    })
    c = {k: F.col(f"{p}{k}") for k in ("c7", "c8", "c9", "c10", "c11", "c12", "c12a")}
    out = out.withColumns({
        f"{p}lat": phi - c["c7"] * F.pow(de, 2) + c["c8"] * F.pow(de, 4) - c["c9"] * F.pow(de, 6),
        f"{p}lon": (F.lit(ORIGIN_LON) + c["c10"] * de - c["c11"] * F.pow(de, 3)
                    + c["c12"] * F.pow(de, 5) - c["c12a"] * F.pow(de, 7)),
    })

    # Geodetic (height 0) to Cartesian on Airy 1830.
    lat, lon = F.col(f"{p}lat"), F.col(f"{p}lon")
    out = out.withColumn(f"{p}nu0", F.lit(AIRY_A) / F.sqrt(F.lit(1.0) - F.lit(_E2) * F.pow(F.sin(lat), 2)))
    nu0 = F.col(f"{p}nu0")
    out = out.withColumns({
        f"{p}cx": nu0 * F.cos(lat) * F.cos(lon),
        f"{p}cy": nu0 * F.cos(lat) * F.sin(lon),
        f"{p}cz": F.lit(1 - _E2) * nu0 * F.sin(lat),
    })

    # Helmert shift onto WGS84.
    tx, ty, tz = HELMERT_T
    rx, ry, rz = (math.radians(r / 3600.0) for r in HELMERT_R_ARCSEC)
    s1 = 1 + HELMERT_S_PPM * 1e-6
    cx, cy, cz = (F.col(f"{p}{k}") for k in ("cx", "cy", "cz"))
    out = out.withColumns({
        f"{p}wx": F.lit(tx) + F.lit(s1) * cx - F.lit(rz) * cy + F.lit(ry) * cz,
        f"{p}wy": F.lit(ty) + F.lit(rz) * cx + F.lit(s1) * cy - F.lit(rx) * cz,
        f"{p}wz": F.lit(tz) - F.lit(ry) * cx + F.lit(rx) * cy + F.lit(s1) * cz,
    })

    # Cartesian to geodetic on WGS84 (Bowring).
    wx, wy, wz = (F.col(f"{p}{k}") for k in ("wx", "wy", "wz"))
    out = out.withColumns({
        f"{p}pp": F.sqrt(wx * wx + wy * wy),
    })
    pp = F.col(f"{p}pp")
    out = out.withColumn(f"{p}theta", F.atan2(wz * F.lit(WGS84_A), pp * F.lit(_WGS84_B)))
    theta = F.col(f"{p}theta")
    out = out.withColumns({
        latitude: F.degrees(F.atan2(wz + F.lit(_WGS84_EP2 * _WGS84_B) * F.pow(F.sin(theta), 3),
                                    pp - F.lit(_WGS84_E2 * WGS84_A) * F.pow(F.cos(theta), 3))),
        longitude: F.degrees(F.atan2(wy, wx)),
    })
    return out.drop(*[name for name in out.columns if name.startswith(p)])


EARTH_RADIUS_KM = 6371.0088


def with_nearest_centre(df: DataFrame, centres: list[tuple[float, float]], latitude: str = "latitude",
                        longitude: str = "longitude", index: str = "centre", distance: str = "centre_km") -> DataFrame:
    """Add the index of the nearest (lat, lon) centre by great-circle distance, and that distance in km.

    Points and centres are compared as unit vectors: the nearest centre has
    the largest dot product, three multiplications per centre.  The centres
    are one constant array, scanned per row by ``array_min`` over (negated
    dot, index) structs, so ties go to the lower index and the generated
    code stays small however many centres there are.
    """
    lat, lon = F.radians(F.col(latitude).cast("double")), F.radians(F.col(longitude).cast("double"))
    out = df.withColumns({"_ux": F.cos(lat) * F.cos(lon), "_uy": F.cos(lat) * F.sin(lon), "_uz": F.sin(lat)})
    items = []
    for j, (clat, clon) in enumerate(centres):
        a, b = math.radians(clat), math.radians(clon)
        items.append(f"named_struct('x', {math.cos(a) * math.cos(b)!r}D, 'y', {math.cos(a) * math.sin(b)!r}D, "
                     f"'z', {math.sin(a)!r}D, 'j', {j})")
    table = F.expr(f"array({', '.join(items)})")
    ux, uy, uz = F.col("_ux"), F.col("_uy"), F.col("_uz")

    def score(c: Column) -> Column:
        return F.struct((-(ux * c["x"] + uy * c["y"] + uz * c["z"])).alias("d"), c["j"].alias("j"))

    out = out.withColumn("_best", F.array_min(F.transform(table, score)))
    chord = F.sqrt(F.greatest(F.lit(0.0), F.lit(2.0) + F.lit(2.0) * F.col("_best.d")))
    return (out.withColumn(index, F.col("_best.j"))
            .withColumn(distance, F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), chord / 2)))
            .drop("_ux", "_uy", "_uz", "_best"))
