"""Track points stored in spatial order, so that a box query opens few files.

Points are cut into strips of latitude with equal numbers of points, and each strip into files by longitude, from
west to east and back in turn, so that neighbouring files are neighbours on the ground. A list beside the table holds
the extent of each file; box queries pick their files from it.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_FILE = 2_000_000
# A small table is still cut into so many files.
MIN_FILES = 64
EXTENT = ["file", "n", "lat_min", "lat_max", "lon_min", "lon_max"]


def store_points(points: DataFrame, root: str, rows_per_file: int = ROWS_PER_FILE, min_files: int = MIN_FILES) -> DataFrame:
    """Write points (with lat, lon, src_file, line_no) to root/points and the extent of each file to root/extents, and
    return the extents: file, n (rows), lat_min, lat_max, lon_min, lon_max. Rows without a position are stored too."""
    root = root.rstrip("/")
    strips = math.ceil(math.sqrt(min_files))
    shares = [i / strips for i in range(1, strips)]
    size = points.agg(F.count("*").alias("n"), F.percentile_approx("lat", shares).alias("borders")).first()
    files = max(min_files, math.ceil(size["n"] / rows_per_file))
    strip = reduce(lambda total, border: total + (F.col("lat") > border).cast("int"), size["borders"] or [], F.lit(0))
    # File and line split places that hold more points than a file.
    order = [F.when(F.col("lat").isNotNull(), strip), F.when(strip % 2 == 0, F.col("lon")).otherwise(-F.col("lon")), "src_file", "line_no"]
    points.repartitionByRange(files, *order).write.parquet(f"{root}/points")
    extents = (points.sparkSession.read.parquet(f"{root}/points").groupBy(F.col("_metadata.file_name").alias("file"))
               .agg(F.count("*").alias("n"), *[f(c).alias(f"{c}_{f.__name__}") for c in ("lat", "lon") for f in (F.min, F.max)]))
    extents.select(*EXTENT).coalesce(1).write.parquet(f"{root}/extents")
    return points.sparkSession.read.parquet(f"{root}/extents")


def points_in_box(spark: SparkSession, root: str, lat_lo: float, lat_hi: float, lon_lo: float, lon_hi: float) -> DataFrame:
    """Stored points inside or on the edge of a box, read only from files whose extent meets it."""
    root, table = root.rstrip("/"), spark.read.parquet(f"{root.rstrip('/')}/points")
    meets = ((F.col("lat_min") <= lat_hi) & (F.col("lat_max") >= lat_lo) & (F.col("lon_min") <= lon_hi) & (F.col("lon_max") >= lon_lo))
    names = [row["file"] for row in spark.read.parquet(f"{root}/extents").where(meets).select("file").collect()]
    found = spark.read.schema(table.schema).parquet(*[f"{root}/points/{name}" for name in names]) if names else table.limit(0)
    return found.where(F.col("lat").between(lat_lo, lat_hi) & F.col("lon").between(lon_lo, lon_hi))
