"""Distance queries around approach waypoints: radius, nearest, ranking and site joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.functions.geo import haversine_km, planar_distance
from radarlake.operators.nearest import nearest_points_of_sites
from radarlake.operators.ranking import global_row_number
from radarlake.operators.spatial import (nearest_points, points_near_sites, points_within_km_of_sites, radius_filter,
                                        site_location)
from radarlake.session import checkpoint_root
from radarlake.sources.points import LINE_KEY, POINT_OUTPUT, distinct_events, distinct_points, points_with_copies
from radarlake.sources.tables import read_table

APPROACH_FIX = "KQRA_FAF_08R"


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_points")


def _fix(spark: SparkSession, data_dir: str, waypoint: str) -> tuple[float, float]:
    return site_location(read_table(spark, data_dir, "waypoints"), waypoint)


def _positioned(spark: SparkSession, data_dir: str, columns=POINT_OUTPUT) -> DataFrame:
    return distinct_points(_tracks(spark, data_dir), F.col("lat").isNotNull() & F.col("lon").isNotNull(), columns)


def distance_join_pairs(spark: SparkSession, data_dir: str, radius: float = 0.1) -> DataFrame:
    """Every (waypoint, point) pair within `radius` degrees planar distance, with the distance."""
    positioned = points_with_copies(_tracks(spark, data_dir), F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                                    ["src_file", "line_no", "ac_id", "t", "lat", "lon"])
    pairs = points_near_sites(positioned, read_table(spark, data_dir, "waypoints"), radius, shape="circle",
                              closed=True, dedupe_key=LINE_KEY)
    return pairs.select("waypoint", "src_file", "line_no", "ac_id", "t", "dist")


def radius_great_circle_points(spark: SparkSession, data_dir: str, radius_km: float = 2.0) -> DataFrame:
    """Every (waypoint, point) pair with the point less than radius_km great-circle kilometres
    from the waypoint: the metric form of the planar radius query, for all approach fixes at once."""
    positioned = points_with_copies(_tracks(spark, data_dir), F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                                    POINT_OUTPUT)
    pairs = points_within_km_of_sites(positioned, read_table(spark, data_dir, "waypoints"), radius_km,
                                      dedupe_key=LINE_KEY)
    return pairs.select("waypoint", *POINT_OUTPUT, "dist_km")


def distances_to_waypoint(spark: SparkSession, data_dir: str, waypoint: str = APPROACH_FIX) -> DataFrame:
    """Great-circle km and planar degrees from every point to a waypoint, and 0.1/0.5 degree flags."""
    wlat, wlon = _fix(spark, data_dir, waypoint)
    pts = _positioned(spark, data_dir, ["src_file", "line_no", "ac_id", "lat", "lon"])
    deg = planar_distance("lat", "lon", F.lit(wlat), F.lit(wlon))
    return pts.select(
        "src_file", "line_no", "ac_id",
        haversine_km("lat", "lon", F.lit(wlat), F.lit(wlon)).alias("km"),
        deg.alias("deg"), (deg < 0.1).alias("within_01"), (deg < 0.5).alias("within_05"),
    )


def radius_planar_points(spark: SparkSession, data_dir: str, waypoint: str = APPROACH_FIX,
                         radius: float = 0.01) -> DataFrame:
    """Points strictly within `radius` degrees of a waypoint; the bounding box is pushed to the scan."""
    wlat, wlon = _fix(spark, data_dir, waypoint)
    return distinct_points(_tracks(spark, data_dir), radius_filter(wlat, wlon, radius, strict=True), POINT_OUTPUT)


def nearest_points_to_waypoint(spark: SparkSession, data_dir: str, waypoint: str = APPROACH_FIX,
                               k: int = 5) -> DataFrame:
    """The k points nearest to a waypoint, rank 1..k."""
    wlat, wlon = _fix(spark, data_dir, waypoint)
    points = points_with_copies(_tracks(spark, data_dir), columns=["src_file", "line_no", "ac_id", "t", "alt", "lat", "lon"])
    top = nearest_points(points, wlat, wlon, k)
    return top.select("rank", "src_file", "line_no", "ac_id", "t", "alt", "dist")


def points_by_distance(spark: SparkSession, data_dir: str, waypoint: str = APPROACH_FIX) -> DataFrame:
    """Every point with its distance to a waypoint and its position nearest-first and farthest-first
    (ties by src_file, line_no in both), from two distributed sorts."""
    wlat, wlon = _fix(spark, data_dir, waypoint)
    pts = _positioned(spark, data_dir, ["src_file", "line_no", "ac_id", "t", "alt", "lat", "lon"]).select(
        "src_file", "line_no", "ac_id", "t", "alt", planar_distance("lat", "lon", F.lit(wlat), F.lit(wlon)).alias("dist"))
    near = global_row_number(pts, [F.col("dist").asc(), F.col("src_file"), F.col("line_no")], "rank_near")
    both = global_row_number(near, [F.col("dist").desc(), F.col("src_file"), F.col("line_no")], "rank_far")
    return both.select("src_file", "line_no", "ac_id", "t", "alt", "dist", "rank_near", "rank_far")


def nearest_points_all_sites(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five track points nearest to every approach fix and every positioned flight event, in one run.

    A fix is named by its waypoint, an event by its source file and line, as in EV_A.csv:12."""
    checkpoint_root(spark)
    positioned = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    events = distinct_events(read_table(spark, data_dir, "flight_events"), positioned, [*LINE_KEY, "lat", "lon"])
    sites = read_table(spark, data_dir, "waypoints").select(F.col("waypoint").alias("site"), "lat", "lon").unionByName(
        events.select(F.concat_ws(":", *LINE_KEY).alias("site"), "lat", "lon"))
    points = points_with_copies(read_table(spark, data_dir, "track_points"), positioned, [*LINE_KEY, "ac_id", "t", "lat", "lon"])
    return nearest_points_of_sites(points, sites, k).select("site", "rank", *LINE_KEY, "ac_id", "t", "dist")
