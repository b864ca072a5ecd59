"""SQL access: spatial functions as SQL functions and the curated tables as temporary views.

Analysts who write spatial SQL (windows, radii, distance rankings) with named parameters get the
same vocabulary as the DataFrame API:

    register_functions(spark)
    register_views(spark, data_dir)
    spark.sql("SELECT count(*) AS n FROM tracks WHERE in_open_box(lat, lon, :lat_lo, :lon_lo, :lat_hi, :lon_hi)",
              args={"lat_lo": 34.40, "lon_lo": -84.30, "lat_hi": 34.43, "lon_hi": -84.28})

The functions are SQL-bodied (`CREATE TEMPORARY FUNCTION ... RETURN <expression>`). Spark inlines
them into the plan, so they run as built-in expressions inside generated code and predicates on
literal bounds still reach the Parquet scan; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radarlake.functions.geo import EARTH_RADIUS_KM
from radarlake.sources.points import EVENT_COLUMNS, POINT_COLUMNS, distinct_events, distinct_points
from radarlake.sources.tables import read_table

# Half of the haversine term of two positions, shared by the great-circle function.
_HAVERSINE_A = ("pow(sin(radians(lat2 - lat1) / 2), 2)"
                " + cos(radians(lat1)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon1) / 2), 2)")

# name -> (parameters, return type, body). Positions are (lat, lon) in degrees; boxes are given
# as (lat_lo, lon_lo, lat_hi, lon_hi), the lower corner first.
FUNCTIONS = {
    "planar_distance": (
        "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE", "DOUBLE",
        "sqrt((lat1 - lat2) * (lat1 - lat2) + (lon1 - lon2) * (lon1 - lon2))"),
    "great_circle_km": (
        "lat1 DOUBLE, lon1 DOUBLE, lat2 DOUBLE, lon2 DOUBLE", "DOUBLE",
        f"{2 * EARTH_RADIUS_KM} * atan2(sqrt({_HAVERSINE_A}), sqrt(1 - ({_HAVERSINE_A})))"),
    "in_open_box": (
        "lat DOUBLE, lon DOUBLE, lat_lo DOUBLE, lon_lo DOUBLE, lat_hi DOUBLE, lon_hi DOUBLE", "BOOLEAN",
        "lat > lat_lo AND lat < lat_hi AND lon > lon_lo AND lon < lon_hi"),
    "in_closed_box": (
        "lat DOUBLE, lon DOUBLE, lat_lo DOUBLE, lon_lo DOUBLE, lat_hi DOUBLE, lon_hi DOUBLE", "BOOLEAN",
        "lat BETWEEN lat_lo AND lat_hi AND lon BETWEEN lon_lo AND lon_hi"),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Create (or replace) the spatial SQL functions in the session; returns their names."""
    for name, (params, returns, body) in FUNCTIONS.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")
    return list(FUNCTIONS)


def register_views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Temporary views over the curated tables of data_dir: `tracks` (distinct typed track points),
    `flight_events` (distinct events with absolute times) and `waypoints`. Views are lazy: a
    query over them reads only the columns and rows it needs."""
    views = {
        "tracks": distinct_points(read_table(spark, data_dir, "track_points"), columns=POINT_COLUMNS),
        "flight_events": distinct_events(read_table(spark, data_dir, "flight_events"), columns=EVENT_COLUMNS),
        "waypoints": read_table(spark, data_dir, "waypoints"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def run_sql(spark: SparkSession, data_dir: str, text: str, args: dict | None = None) -> DataFrame:
    """Register functions and views, then run `text` with named parameters (`:name`) bound from args."""
    register_functions(spark)
    register_views(spark, data_dir)
    return spark.sql(text, args=args or {})
