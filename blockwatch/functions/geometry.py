"""Planar geometry as column maths: map projection, point-in-polygon and point-to-line distance.

Points are struct<x, y>, lines array<point>, polygons array<array<array<point>>> (parts, rings,
vertices). Everything here is a Spark expression; nothing leaves the JVM.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


@dataclass(frozen=True)
class LambertConic:
    """Lambert conformal conic with two standard parallels on an ellipsoid.

    Formulas follow Snyder, Map Projections: A Working Manual (USGS PP 1395), chapter 15.
    Cone constants are computed once on the driver; the per-row work is plain column maths.
    Angles are in degrees, false easting/northing in output units, `unit` is metres per unit.
    """

    a: float
    inv_f: float
    lat1: float
    lat2: float
    lat0: float
    lon0: float
    false_easting: float
    false_northing: float
    unit: float

    @property
    def e(self) -> float:
        f = 1.0 / self.inv_f
        return math.sqrt(2 * f - f * f)

    def _m(self, phi: float) -> float:
        e = self.e
        return math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)

    def _t(self, phi: float) -> float:
        e = self.e
        es = e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (e / 2)

    @property
    def constants(self) -> tuple[float, float, float]:
        p1, p2, p0 = (math.radians(v) for v in (self.lat1, self.lat2, self.lat0))
        n = (math.log(self._m(p1)) - math.log(self._m(p2))) / (math.log(self._t(p1)) - math.log(self._t(p2)))
        big_f = self._m(p1) / (n * self._t(p1) ** n)
        rho0 = self.a * big_f * self._t(p0) ** n
        return n, big_f, rho0

    def forward(self, lon, lat) -> tuple[Column, Column]:
        """Longitude/latitude in degrees to projected (x, y). Latitude is clamped to [-90, 90]."""
        n, big_f, rho0 = self.constants
        e = self.e
        phi = F.radians(F.greatest(F.least(_c(lat), F.lit(90.0)), F.lit(-90.0)))
        es = F.lit(e) * F.sin(phi)
        t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(e / 2))
        rho = F.lit(self.a * big_f) * F.pow(t, F.lit(n))
        theta = F.lit(n) * F.radians(_c(lon) - F.lit(self.lon0))
        x = F.lit(self.false_easting) + rho * F.sin(theta) / F.lit(self.unit)
        y = F.lit(self.false_northing) + (F.lit(rho0) - rho * F.cos(theta)) / F.lit(self.unit)
        return x, y

    def inverse(self, x, y) -> tuple[Column, Column]:
        """Projected (x, y) back to longitude/latitude in degrees (series form for latitude)."""
        n, big_f, rho0 = self.constants
        e2 = self.e**2
        dx = (_c(x) - F.lit(self.false_easting)) * F.lit(self.unit)
        dy = F.lit(rho0) - (_c(y) - F.lit(self.false_northing)) * F.lit(self.unit)
        sign = 1.0 if n > 0 else -1.0
        rho = F.lit(sign) * F.sqrt(dx * dx + dy * dy)
        t = F.pow(rho / F.lit(self.a * big_f), F.lit(1.0 / n))
        theta = F.atan2(F.lit(sign) * dx, F.lit(sign) * dy)
        lon = F.degrees(theta / F.lit(n)) + F.lit(self.lon0)
        chi = F.lit(math.pi / 2) - 2 * F.atan(t)
        c2 = e2 / 2 + 5 * e2**2 / 24 + e2**3 / 12 + 13 * e2**4 / 360
        c4 = 7 * e2**2 / 48 + 29 * e2**3 / 240 + 811 * e2**4 / 11520
        c6 = 7 * e2**3 / 120 + 81 * e2**4 / 1120
        c8 = 4279 * e2**4 / 161280
        phi = (
            chi
            + F.lit(c2) * F.sin(2 * chi)
            + F.lit(c4) * F.sin(4 * chi)
            + F.lit(c6) * F.sin(6 * chi)
            + F.lit(c8) * F.sin(8 * chi)
        )
        return lon, F.degrees(phi)


# Pennsylvania South state plane in US survey feet (EPSG:2272): GRS80 ellipsoid, standard
# parallels 39 deg 56 min and 40 deg 58 min, origin 39 deg 20 min N 77 deg 45 min W,
# false easting 1,968,500 ft, false northing 0, 0.3048006096012192 m per foot.
STATE_PLANE_FEET = LambertConic(
    a=6378137.0,
    inv_f=298.257222101,
    lat1=39 + 56 / 60,
    lat2=40 + 58 / 60,
    lat0=39 + 20 / 60,
    lon0=-77.75,
    false_easting=1968500.0,
    false_northing=0.0,
    unit=0.3048006096012192,
)


def point(x, y) -> Column:
    return F.struct(_c(x).alias("x"), _c(y).alias("y"))


def project_point(pt, proj: LambertConic = STATE_PLANE_FEET) -> Column:
    """A lon/lat point struct to a projected point struct; null stays null."""
    pt = _c(pt)
    x, y = proj.forward(pt["x"], pt["y"])
    return F.when(pt.isNotNull(), point(x, y))


def unproject_point(pt, proj: LambertConic = STATE_PLANE_FEET) -> Column:
    """A projected point struct back to lon/lat; null stays null."""
    pt = _c(pt)
    lon, lat = proj.inverse(pt["x"], pt["y"])
    return F.when(pt.isNotNull(), point(lon, lat))


def project_line(line, inverse: bool = False, proj: LambertConic = STATE_PLANE_FEET) -> Column:
    fn = unproject_point if inverse else project_point
    return F.transform(_c(line), lambda v: fn(v, proj))


def project_polygon(poly, inverse: bool = False, proj: LambertConic = STATE_PLANE_FEET) -> Column:
    fn = unproject_point if inverse else project_point
    return F.transform(
        _c(poly), lambda part: F.transform(part, lambda ring: F.transform(ring, lambda v: fn(v, proj)))
    )


def line_length(line) -> Column:
    """Euclidean length of a polyline."""
    line = _c(line)
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(F.size(line) - 1, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc
        + F.when(
            i < F.size(line),
            F.hypot(line[i]["x"] - line[i - 1]["x"], line[i]["y"] - line[i - 1]["y"]),
        ).otherwise(F.lit(0.0)),
    )


def line_edges(line) -> Column:
    """The consecutive vertex pairs of a polyline as array<struct<ax, ay, bx, by>>."""
    line = _c(line)
    return F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.size(line) - 1, F.lit(1))), lambda i: i < F.size(line)),
        lambda i: F.struct(
            line[i - 1]["x"].alias("ax"), line[i - 1]["y"].alias("ay"),
            line[i]["x"].alias("bx"), line[i]["y"].alias("by"),
        ),
    )


def ring_edges(ring) -> Column:
    """Edges of a polygon ring, adding the closing edge when the ring is not closed."""
    ring = _c(ring)
    closed = F.when(
        (F.size(ring) > 1) & (ring[0] != ring[F.size(ring) - 1]), F.concat(ring, F.array(ring[0]))
    ).otherwise(ring)
    return line_edges(closed)


def segment_distance(px, py, e) -> Column:
    """Distance from point (px, py) to segment e = struct<ax, ay, bx, by>; zero-length safe."""
    vx = e["bx"] - e["ax"]
    vy = e["by"] - e["ay"]
    len2 = vx * vx + vy * vy
    t = F.when(len2 > 0, ((px - e["ax"]) * vx + (py - e["ay"]) * vy) / len2).otherwise(F.lit(0.0))
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))
    return F.hypot(px - (e["ax"] + t * vx), py - (e["ay"] + t * vy))


def _orient(px, py, e) -> Column:
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])


def crosses_ray(px, py, e) -> Column:
    """Whether the ray from (px, py) towards +x crosses edge e (half-open in y, no division)."""
    o = _orient(px, py, e)
    up = (e["ay"] <= py) & (e["by"] > py) & (o > 0)
    down = (e["by"] <= py) & (e["ay"] > py) & (o < 0)
    return up | down


def touches(px, py, e) -> Column:
    """Whether (px, py) lies exactly on edge e, vertices included."""
    return (
        (_orient(px, py, e) == 0)
        & (px >= F.least(e["ax"], e["bx"]))
        & (px <= F.greatest(e["ax"], e["bx"]))
        & (py >= F.least(e["ay"], e["by"]))
        & (py <= F.greatest(e["ay"], e["by"]))
    )


def strictly_inside(px, py, edges) -> Column:
    """Even-odd rule over all edges of a polygon (every ring of every part); points on an edge
    or vertex are outside, and so are points in holes."""
    crossings = F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + F.when(crosses_ray(px, py, e), F.lit(1)).otherwise(F.lit(0))
    )
    on_edge = F.exists(edges, lambda e: touches(px, py, e))
    return (crossings % 2 == 1) & ~on_edge
