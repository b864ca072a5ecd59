"""Spatial selections and joins of track points: boxes, radii, nearest points and site joins.

Queries around a fixed location use literal bounds, so the bounding box reaches the Parquet
scan as pushed filters. Joins of points with a table of sites use cell buckets: each site is
exploded to the cells its search region touches and each point keeps its own cell, giving an
equi-join with the exact distance or box test as residual (no nested-loop join).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarlake.functions.geo import EARTH_RADIUS_KM, haversine_km, planar_distance
from radarlake.functions.columns import col_of
from radarlake.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, bucket_of, bucket_range
from radarlake.session import checkpoint_root


def site_location(sites: DataFrame, name: str, name_col: str = "waypoint") -> tuple[float, float]:
    """(lat, lon) of one named site; names are unique, so this reads a single row."""
    rows = sites.where(F.col(name_col) == name).select("lat", "lon").limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected exactly one site named {name!r}, found {len(rows)}")
    return float(rows[0]["lat"]), float(rows[0]["lon"])


def box_filter(lat: float, lon: float, half_width: float, closed: bool):
    """Predicate of the box (lat ± h, lon ± h) around a location, open or closed."""
    if closed:
        return (F.col("lat").between(lat - half_width, lat + half_width)
                & F.col("lon").between(lon - half_width, lon + half_width))
    return ((F.col("lat") > lat - half_width) & (F.col("lat") < lat + half_width)
            & (F.col("lon") > lon - half_width) & (F.col("lon") < lon + half_width))


def radius_filter(lat: float, lon: float, radius: float, strict: bool = True):
    """Planar distance below (or up to) radius, with a closed bounding-box prefilter that the
    Parquet scan can use."""
    dist = planar_distance("lat", "lon", F.lit(lat), F.lit(lon))
    within = dist < radius if strict else dist <= radius
    return box_filter(lat, lon, radius, closed=True) & within


def points_near_sites(points: DataFrame, sites: DataFrame, radius: float, shape: str = "circle",
                      closed: bool = True, site_col: str = "waypoint",
                      broadcast_rows: int = DEFAULT_BROADCAST_ROWS, dedupe_key: list[str] | None = None) -> DataFrame:
    """One row per (site, point) with the point within `radius` of the site.

    shape='circle': planar distance <= radius (closed) or < radius (open), with column dist.
    shape='box': |dlat| and |dlon| <= radius (closed) or < radius (open).
    dedupe_key: when given, points may hold re-sent copies sharing these columns; they are removed
    after the points are filtered to the cells of some site, so only points near a site shuffle."""
    w = float(radius)
    s = sites.select(F.col(site_col).alias("site"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    s = (s.withColumn("cy", F.explode(bucket_range(F.col("s_lat") - w, F.col("s_lat") + w, w)))
         .withColumn("cx", F.explode(bucket_range(F.col("s_lon") - w, F.col("s_lon") + w, w))))
    s = broadcast_if_small(s, broadcast_rows)
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "cy", bucket_of("lat", w)).withColumn("cx", bucket_of("lon", w))
    if dedupe_key:
        cells = broadcast_if_small(s.select("cy", "cx").distinct(), broadcast_rows)
        p = p.join(cells, ["cy", "cx"], "left_semi").dropDuplicates(dedupe_key)
    pairs = p.join(s, ["cy", "cx"]).drop("cy", "cx")
    dist = planar_distance("lat", "lon", "s_lat", "s_lon")
    if shape == "circle":
        cond = dist <= w if closed else dist < w
        pairs = pairs.where(cond).withColumn("dist", dist)
    elif shape == "box":
        if closed:
            cond = (F.col("lat").between(F.col("s_lat") - w, F.col("s_lat") + w)
                    & F.col("lon").between(F.col("s_lon") - w, F.col("s_lon") + w))
        else:
            cond = ((F.col("lat") > F.col("s_lat") - w) & (F.col("lat") < F.col("s_lat") + w)
                    & (F.col("lon") > F.col("s_lon") - w) & (F.col("lon") < F.col("s_lon") + w))
        pairs = pairs.where(cond)
    else:
        raise ValueError("shape must be 'circle' or 'box'")
    return pairs.withColumnRenamed("site", site_col).drop("s_lat", "s_lon")


def cap_lon_half_width(lat, radius_deg: float) -> Column:
    """Half width in degrees of longitude of the box around a spherical cap of angular radius
    radius_deg centred at latitude lat: asin(sin(a) / cos(lat)); the whole circle of longitude
    when the cap reaches a pole."""
    a = math.radians(radius_deg)
    ratio = F.lit(math.sin(a)) / F.cos(F.radians(col_of(lat)))
    return F.when((F.abs(col_of(lat)) + F.lit(radius_deg) >= 90.0) | (ratio >= 1.0), F.lit(180.0)).otherwise(
        F.degrees(F.asin(ratio)))


def points_within_km_of_sites(points: DataFrame, sites: DataFrame, radius_km: float, site_col: str = "waypoint",
                              broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                              dedupe_key: list[str] | None = None) -> DataFrame:
    """One row per (site, point) with great-circle distance below radius_km, with column dist_km.

    The cap of angular radius a = radius_km / R around a site lies inside |dlat| <= a and
    |dlon| <= asin(sin a / cos lat), so each site is exploded to the (lat, lon) cells of that box
    (cells of side a, copies shifted by 360 degrees where the box crosses the date line) and
    the exact distance is the residual of an equi-join on the cell."""
    a = math.degrees(float(radius_km) / EARTH_RADIUS_KM)
    # Margin against rounding at the box edge; the residual decides exactly.
    margin = 1e-9
    s = sites.select(F.col(site_col).alias("site"), F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon"))
    s = s.withColumn("_dlon", cap_lon_half_width("s_lat", a) + margin)
    lon_lo, lon_hi = F.col("s_lon") - F.col("_dlon"), F.col("s_lon") + F.col("_dlon")
    shifts = F.filter(F.array(F.lit(-360.0), F.lit(0.0), F.lit(360.0)),
                      lambda sh: (lon_lo + sh <= 180.0) & (lon_hi + sh >= -180.0))
    s = (s.withColumn("_shift", F.explode(shifts))
         .withColumn("cy", F.explode(bucket_range(F.col("s_lat") - a - margin, F.col("s_lat") + a + margin, a)))
         .withColumn("cx", F.explode(bucket_range(F.greatest(lon_lo + F.col("_shift"), F.lit(-180.0)),
                                                  F.least(lon_hi + F.col("_shift"), F.lit(180.0)), a)))
         .drop("_dlon", "_shift").dropDuplicates(["site", "cy", "cx"]))
    s = broadcast_if_small(s, broadcast_rows)
    p = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "cy", bucket_of("lat", a)).withColumn("cx", bucket_of("lon", a))
    if dedupe_key:
        cells = broadcast_if_small(s.select("cy", "cx").distinct(), broadcast_rows)
        p = p.join(cells, ["cy", "cx"], "left_semi").dropDuplicates(dedupe_key)
    dist = haversine_km("s_lat", "s_lon", "lat", "lon")
    pairs = p.join(s, ["cy", "cx"]).drop("cy", "cx").withColumn("dist_km", dist)
    return pairs.where(F.col("dist_km") < float(radius_km)).withColumnRenamed("site", site_col).drop("s_lat", "s_lon")


def nearest_points(points: DataFrame, lat: float, lon: float, k: int) -> DataFrame:
    """The k points nearest to (lat, lon) by planar distance, ties by src_file then line_no,
    with rank 1..k. points may hold re-sent copies, which share src_file and line_no.

    Planned as a distributed top-k (TakeOrderedAndProject), so the table is not shuffled to remove copies: a few more
    than k rows are taken, and again twice as many while copies leave fewer than k points."""
    checkpoint_root(points.sparkSession)
    with_dist = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).withColumn(
        "dist", planar_distance("lat", "lon", F.lit(lat), F.lit(lon)))
    taken = 4 * k
    while True:
        nearest = with_dist.orderBy("dist", "src_file", "line_no").limit(taken).checkpoint()
        distinct = nearest.dropDuplicates(["src_file", "line_no"])
        if nearest.count() < taken or distinct.count() >= k:
            break
        taken *= 2
    top = distinct.orderBy("dist", "src_file", "line_no").limit(k)
    # The window runs over the k rows left after the top-k, not over all points.
    return top.withColumn("rank", F.row_number().over(Window.orderBy("dist", "src_file", "line_no")).cast("int"))
