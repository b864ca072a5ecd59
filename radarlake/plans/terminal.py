"""Terminal-area queries: flow classes, class sizes, trajectories and waypoint extracts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.operators import flows
from radarlake.sources.points import LINE_KEY, POINT_OUTPUT, distinct_points, points_with_copies, typed_points
from radarlake.sources.tables import read_table


def _tracks(spark: SparkSession, data_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, "track_points", files)


def _flows(spark: SparkSession, data_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    # First/last points are the same with or without re-sent copies: no de-duplication needed.
    return flows.flow_classification(typed_points(_tracks(spark, data_dir, files)))


def flow_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure, arrival or unknown for each callsign of each date."""
    return _flows(spark, data_dir)


def flow_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Callsigns per flow class and date, all three classes listed."""
    return flows.flow_sizes(_flows(spark, data_dir))


def trajectory_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time-ordered path of every classified callsign per date."""
    pts = distinct_points(_tracks(spark, data_dir), F.col("ac_id").isNotNull() & F.col("t").isNotNull(), POINT_OUTPUT)
    return flows.trajectory_paths(pts, _flows(spark, data_dir))


def first_callsigns_of_class(spark: SparkSession, data_dir: str, per_class: int = 100) -> DataFrame:
    """Points of the first 100 callsigns (binary order) of each flow class per date."""
    pts = points_with_copies(_tracks(spark, data_dir), F.col("ac_id").isNotNull() & F.col("t").isNotNull(), POINT_OUTPUT)
    return flows.first_callsigns_of_class(pts, _flows(spark, data_dir), per_class, dedupe_key=LINE_KEY)


def arrival_waypoint_extract(spark: SparkSession, data_dir: str, half_width: float = 0.001,
                             files: Sequence[str] | None = None) -> DataFrame:
    """Points of arriving flights inside the closed box around each approach waypoint, in all or given source files."""
    pts = points_with_copies(_tracks(spark, data_dir, files), F.col("ac_id").isNotNull() & F.col("t").isNotNull(), POINT_OUTPUT)
    sites = read_table(spark, data_dir, "waypoints")
    out = flows.arrival_waypoint_points(pts, _flows(spark, data_dir, files), sites, half_width, dedupe_key=LINE_KEY)
    return out.select("waypoint", *POINT_OUTPUT)
