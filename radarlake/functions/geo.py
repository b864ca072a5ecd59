"""Planar and great-circle distances, boxes and grid view coordinates as column expressions.

Positions are plain latitude/longitude doubles in degrees; no geometry type is needed because
the workload only uses points, boxes and circles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radarlake.functions.columns import col_of

# Mean earth radius in km used by the great-circle distance.
EARTH_RADIUS_KM = 6373.0


def planar_distance(lat1, lon1, lat2, lon2) -> Column:
    """Euclidean distance in degrees: sqrt(dlat^2 + dlon^2)."""
    dlat = col_of(lat1) - col_of(lat2)
    dlon = col_of(lon1) - col_of(lon2)
    return F.sqrt(dlat * dlat + dlon * dlon)


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km, atan2 form of the haversine formula."""
    phi1 = F.radians(col_of(lat1))
    phi2 = F.radians(col_of(lat2))
    dphi = F.radians(col_of(lat2) - col_of(lat1))
    dlmb = F.radians(col_of(lon2) - col_of(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))


def in_box(lat, lon, lat_lo, lat_hi, lon_lo, lon_hi, closed: bool) -> Column:
    """Point inside a latitude/longitude box; closed includes the edges, open excludes them.

    A null coordinate is never inside."""
    lat, lon = col_of(lat), col_of(lon)
    if closed:
        return lat.between(lat_lo, lat_hi) & lon.between(lon_lo, lon_hi)
    return (lat > lat_lo) & (lat < lat_hi) & (lon > lon_lo) & (lon < lon_hi)


def view_coordinate(p, lo, hi, resolution) -> Column:
    """Map a coordinate onto grid view units: (p - lo) / (hi - lo) * resolution."""
    return (col_of(p) - lo) / (hi - lo) * resolution
