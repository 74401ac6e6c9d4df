"""Lambert conformal conic (two standard parallels) as Spark column expressions, after
Snyder, "Map Projections: A Working Manual" (1987), on an ellipsoid.

State-plane zones such as New York Long Island (EPSG 2263, US survey feet) use this
projection; its parameters are passed in, never read from a file.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

US_SURVEY_FOOT = 1200.0 / 3937.0


@dataclass(frozen=True)
class LambertConic:
    """Projection parameters; angles in degrees, offsets in the projected unit."""
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float
    a: float = 6378137.0
    inv_f: float = 298.257222101
    unit_m: float = US_SURVEY_FOOT

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    @property
    def n(self) -> float:
        p1, p2 = math.radians(self.lat1), math.radians(self.lat2)
        return (math.log(self._m(p1)) - math.log(self._m(p2))) / (math.log(self._t(p1)) - math.log(self._t(p2)))

    @property
    def big_f(self) -> float:
        p1 = math.radians(self.lat1)
        return self._m(p1) / (self.n * self._t(p1) ** self.n)

    @property
    def rho0(self) -> float:
        return self.a * self.big_f * self._t(math.radians(self.lat0)) ** self.n


# New York Long Island state plane (NAD83, US survey feet): public EPSG 2263 parameters.
NY_LONG_ISLAND = LambertConic(lat1=41.0 + 2.0 / 60, lat2=40.0 + 40.0 / 60, lat0=40.0 + 10.0 / 60,
                              lon0=-74.0, false_easting=984250.0, false_northing=0.0)


def forward(p: LambertConic, lon: Column, lat: Column) -> tuple[Column, Column]:
    """Longitude and latitude (degrees) to projected ``(x, y)`` in the projection's unit."""
    phi = F.radians(lat)
    es = F.lit(p.e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(p.e / 2))
    rho = F.lit(p.a * p.big_f) * F.pow(t, F.lit(p.n))
    theta = F.lit(p.n) * (F.radians(lon) - F.lit(math.radians(p.lon0)))
    x = rho * F.sin(theta) / F.lit(p.unit_m) + F.lit(p.false_easting)
    y = (F.lit(p.rho0) - rho * F.cos(theta)) / F.lit(p.unit_m) + F.lit(p.false_northing)
    return x, y


def inverse(p: LambertConic, x: Column, y: Column, iterations: int = 8) -> tuple[Column, Column]:
    """Projected ``(x, y)`` back to longitude and latitude in degrees.

    Latitude is found by fixed-point iteration, unrolled ``iterations`` times (it
    converges to double precision in about five).
    """
    sign = 1.0 if p.n > 0 else -1.0
    dx = (x - F.lit(p.false_easting)) * F.lit(p.unit_m)
    dy = F.lit(p.rho0) - (y - F.lit(p.false_northing)) * F.lit(p.unit_m)
    rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
    t = F.pow(rho / F.lit(p.a * p.big_f), F.lit(1.0 / p.n))
    theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
    lon = F.degrees(theta / F.lit(p.n)) + F.lit(p.lon0)
    phi = F.lit(math.pi / 2) - 2 * F.atan(t)
    for _ in range(iterations):
        es = F.lit(p.e) * F.sin(phi)
        phi = F.lit(math.pi / 2) - 2 * F.atan(t * F.pow((1 - es) / (1 + es), F.lit(p.e / 2)))
    return lon, F.degrees(phi)


def transform_parts(parts: Column, fn) -> Column:
    """Apply a point function ``(x, y) -> (x', y')`` to every vertex of a geometry."""
    def point(pt: Column) -> Column:
        nx, ny = fn(pt.x, pt.y)
        return F.struct(nx.alias("x"), ny.alias("y"))
    return F.transform(parts, lambda part: F.transform(part, lambda ring: F.transform(ring, point)))
