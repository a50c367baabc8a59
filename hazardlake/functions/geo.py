"""Geodesy expressions: validity, haversine distance and the shared grid-cell key.

Distances use the haversine formula on a sphere of radius 6371.0088 km (the mean Earth
radius). Cells are a latitude/longitude grid: row from latitude, column from longitude
modulo the number of columns, so longitude 180 shares the column of -180.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def valid_position(lat: Column | str, lon: Column | str) -> Column:
    """True for non-null latitude in -90..90 and longitude in -180..180."""
    la, lo = _c(lat), _c(lon)
    return (la.isNotNull() & lo.isNotNull() & la.between(-90.0, 90.0)
            & lo.between(-180.0, 180.0))


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in kilometres."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.lit(1.0), F.greatest(F.lit(0.0), a))
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def grid_shape(degrees: float) -> tuple[int, int]:
    """Rows and columns of a grid of ``degrees``-sized cells."""
    rows = int(round(180.0 / degrees))
    cols = int(round(360.0 / degrees))
    return rows, cols


def cell_row(lat: Column | str, degrees: float) -> Column:
    rows, _ = grid_shape(degrees)
    return F.least(F.floor((_c(lat) + 90.0) / degrees), F.lit(rows - 1)).cast("long")


def cell_col(lon: Column | str, degrees: float) -> Column:
    _, cols = grid_shape(degrees)
    return F.pmod(F.floor((_c(lon) + 180.0) / degrees), F.lit(cols)).cast("long")


def cell_id(lat: Column | str, lon: Column | str, degrees: float = 3.0) -> Column:
    """Grid-cell key shared by every feed; null for an invalid position."""
    _, cols = grid_shape(degrees)
    key = cell_row(lat, degrees) * cols + cell_col(lon, degrees)
    return F.when(valid_position(lat, lon), key)


def box_distance_km(lat: Column | str, lon: Column | str, south: Column | str, north: Column | str,
                    west: Column | str, east: Column | str) -> Column:
    """Shortest great-circle distance from a point to a latitude/longitude box, 0 inside it.

    Boxes with ``west`` above ``east`` cross 180 degrees. Level with the box the nearest point lies on the
    point's own meridian; otherwise on the western or eastern edge, at one of its ends or where a great
    circle from the point meets the edge at a right angle.
    """
    lat, lon, south, north, west, east = map(_c, (lat, lon, south, north, west, east))
    width = F.when(east - west >= 360, F.lit(360.0)).otherwise(F.pmod(east - west, F.lit(360.0)))
    level = F.pmod(lon - west, F.lit(360.0)) <= width
    along = haversine_km(lat, lon, F.greatest(south, F.least(north, lat)), lon)

    def to_edge(edge: Column) -> Column:
        foot = F.degrees(F.atan2(F.sin(F.radians(lat)), F.cos(F.radians(lat)) * F.cos(F.radians(lon - edge))))
        return F.least(haversine_km(lat, lon, south, edge), haversine_km(lat, lon, north, edge),
                       F.when(foot.between(south, north), haversine_km(lat, lon, foot, edge)))

    return F.when(level, along).otherwise(F.least(to_edge(west), to_edge(east)))


def place_between(lat1: Column | str, lon1: Column | str, lat2: Column | str, lon2: Column | str,
                  share: Column) -> tuple[Column, Column]:
    """Latitude and longitude after a share (0 to 1) of the shorter great circle from one place to another."""
    angle = haversine_km(lat1, lon1, lat2, lon2) / EARTH_RADIUS_KM
    apart = F.sin(angle) > 0
    first = F.when(apart, F.sin((1 - share) * angle) / F.sin(angle)).otherwise(1 - share)
    second = F.when(apart, F.sin(share * angle) / F.sin(angle)).otherwise(share)
    (a, b), (c, d) = ((F.radians(_c(lat)), F.radians(_c(lon))) for lat, lon in ((lat1, lon1), (lat2, lon2)))
    x = first * F.cos(a) * F.cos(b) + second * F.cos(c) * F.cos(d)
    y = first * F.cos(a) * F.sin(b) + second * F.cos(c) * F.sin(d)
    z = first * F.sin(a) + second * F.sin(c)
    return F.degrees(F.atan2(z, F.sqrt(x * x + y * y))), F.degrees(F.atan2(y, x))
