"""Map geometry as column expressions: a projection and distances.

The equal-area projection is the spherical Albers conic from Snyder, *Map
Projections: A Working Manual* (USGS Professional Paper 1395, 1987):
``n = (sin p1 + sin p2) / 2``, ``C = cos^2 p1 + 2 n sin p1``,
``rho(f) = sqrt(C - 2 n sin f) / n``, ``theta = n (lon - lon0)``,
``x = rho(lat) sin theta`` and ``y = rho(lat0) - rho(lat) cos theta``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard parallels used by the county maps, and the projection origin.
ALBERS_PARALLELS = (39.0, 45.0)
ALBERS_ORIGIN = (23.0, -96.0)
EARTH_RADIUS_KM = 6371.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def albers_xy(
    lon: Column | str,
    lat: Column | str,
    parallels=ALBERS_PARALLELS,
    origin=ALBERS_ORIGIN,
) -> tuple[Column, Column]:
    """Project degrees to unit-sphere Albers equal-area ``(x, y)`` columns."""
    p1, p2 = (math.radians(p) for p in parallels)
    lat0, lon0 = (math.radians(v) for v in origin)
    n = (math.sin(p1) + math.sin(p2)) / 2.0
    c = math.cos(p1) ** 2 + 2.0 * n * math.sin(p1)
    rho0 = math.sqrt(c - 2.0 * n * math.sin(lat0)) / n
    rho = F.sqrt(F.lit(c) - F.lit(2.0 * n) * F.sin(F.radians(_col(lat)))) / F.lit(n)
    theta = F.lit(n) * (F.radians(_col(lon)) - F.lit(lon0))
    return rho * F.sin(theta), F.lit(rho0) - rho * F.cos(theta)


def distance_km(lon_a: Column | str, lat_a: Column | str, lon_b: Column | str, lat_b: Column | str) -> Column:
    """Great-circle distance between two points given in degrees, on a sphere (haversine form)."""
    a, b = F.radians(_col(lat_a)), F.radians(_col(lat_b))
    half = (b - a) / 2, F.radians(_col(lon_b) - _col(lon_a)) / 2
    chord = F.pow(F.sin(half[0]), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(half[1]), 2)
    # Rounding can lift the chord of opposite points above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))
