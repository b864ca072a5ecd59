"""Track-point queries: curated table, snapshots, windows, de-duplication, summaries.

Every function takes (spark, data_dir), reads the landed tables below data_dir and returns a
lazy DataFrame. Row filters are passed into `distinct_points` so they run before the
de-duplication shuffle and, for position bounds, inside the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.functions.columns import day_start, file_date, number
from radarlake.operators.joins import broadcast_if_small
from radarlake.operators.ordered import ordered_scan
from radarlake.operators.ranking import global_row_number
from radarlake.operators.spatial import box_filter, site_location
from radarlake.sources.points import (GROUND_ALTITUDE, LINE_KEY, POINT_COLUMNS, POINT_OUTPUT, distinct_points,
                                      points_with_copies, typed_headers, typed_points)
from radarlake.sources.tables import read_callsign_list, read_table


def _tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_points")


def curated_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated track points: the input of all track queries (see sinks for the
    date-partitioned, restartable write)."""
    return distinct_points(_tracks(spark, data_dir), columns=POINT_COLUMNS)


def box_open_points(spark: SparkSession, data_dir: str, waypoint: str = "KQRA_IAF_08R",
                    half_width: float = 0.001) -> DataFrame:
    """Points strictly inside the box waypoint ± half_width (edges out)."""
    lat, lon = site_location(read_table(spark, data_dir, "waypoints"), waypoint)
    return distinct_points(_tracks(spark, data_dir), box_filter(lat, lon, half_width, closed=False), POINT_OUTPUT)


def box_open_points_at_second(spark: SparkSession, data_dir: str, waypoint: str = "KQRA_IAF_08R",
                              half_width: float = 0.001, second_of_day: int = 21600) -> DataFrame:
    """Points strictly inside the waypoint box at one exact second of each date."""
    lat, lon = site_location(read_table(spark, data_dir, "waypoints"), waypoint)
    cond = box_filter(lat, lon, half_width, closed=False) & (F.col("t") == day_start("date") + second_of_day)
    return distinct_points(_tracks(spark, data_dir), cond, POINT_OUTPUT)


def box_closed_points(spark: SparkSession, data_dir: str, lat_lo: float = 30.01, lat_hi: float = 40.01,
                      lon_lo: float = -90.01, lon_hi: float = -80.01) -> DataFrame:
    """Points inside or on the edge of a fixed latitude/longitude window."""
    cond = F.col("lat").between(lat_lo, lat_hi) & F.col("lon").between(lon_lo, lon_hi)
    return distinct_points(_tracks(spark, data_dir), cond, POINT_OUTPUT)


def rows_in_window_count(spark: SparkSession, data_dir: str, lat_lo: float = 34.40, lat_hi: float = 34.43,
                         lon_lo: float = -84.30, lon_hi: float = -84.28) -> DataFrame:
    """One row: the number of points strictly inside a small window (0 when empty)."""
    cond = (F.col("lat") > lat_lo) & (F.col("lat") < lat_hi) & (F.col("lon") > lon_lo) & (F.col("lon") < lon_hi)
    pts = distinct_points(_tracks(spark, data_dir), cond, ["src_file", "line_no"])
    return pts.agg(F.count(F.lit(1)).alias("n"))


def _track_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    # Dates of the track files; copies share the file, so no de-duplication is needed.
    return _tracks(spark, data_dir).select(file_date("src_file").alias("date")).distinct()


def distinct_callsigns_in_box(spark: SparkSession, data_dir: str, start_s: int = 14400, end_s: int = 28800,
                              lat_lo: float = 33.0, lat_hi: float = 36.0, lon_lo: float = -86.0,
                              lon_hi: float = -82.0) -> DataFrame:
    """Per date: distinct callsigns and points strictly inside a window during [start, end]."""
    start = day_start("date")
    cond = ((F.col("t") >= start + start_s) & (F.col("t") <= start + end_s)
            & (F.col("lat") > lat_lo) & (F.col("lat") < lat_hi) & (F.col("lon") > lon_lo) & (F.col("lon") < lon_hi))
    pts = distinct_points(_tracks(spark, data_dir), cond, ["src_file", "line_no", "date", "ac_id"])
    counted = pts.groupBy("date").agg(F.count_distinct("ac_id").alias("n_callsigns"),
                                      F.count(F.lit(1)).alias("n_points"))
    return _track_dates(spark, data_dir).join(counted, "date", "left").select(
        "date", F.coalesce("n_callsigns", F.lit(0)).cast("bigint").alias("n_callsigns"),
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"))


def distinct_callsigns_in_box_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per (date, hour): approximate distinct callsigns (HyperLogLog++) and exact point counts
    inside the closed study box."""
    cond = F.col("lat").between(32.0, 38.0) & F.col("lon").between(-88.0, -78.0) & F.col("t").isNotNull()
    pts = distinct_points(_tracks(spark, data_dir), cond, ["src_file", "line_no", "date", "ac_id", "t"])
    hour = F.floor((F.col("t") - day_start("date")) / 3600).cast("int")
    return pts.groupBy("date", hour.alias("hour")).agg(
        F.approx_count_distinct("ac_id", rsd).cast("bigint").alias("n_callsigns"),
        F.count(F.lit(1)).alias("n_points"))


def one_row_per_callsign(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest point per (date, callsign): largest t, then largest line_no, then src_file.

    max_by is insensitive to re-sent copies, so no de-duplication shuffle is needed."""
    pts = typed_points(_tracks(spark, data_dir)).where(F.col("ac_id").isNotNull() & F.col("t").isNotNull())
    latest = pts.groupBy("date", "ac_id").agg(
        F.max_by(F.struct(*POINT_OUTPUT), F.struct("t", "line_no", "src_file")).alias("p"))
    return latest.select(*[F.col(f"p.{c}").alias(c) for c in POINT_OUTPUT])


def distinct_track_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (date, ac_id, t, lat, lon, alt) tuples; copies project to the same tuple, so a
    single distinct aggregation suffices."""
    return typed_points(_tracks(spark, data_dir)).select("date", "ac_id", "t", "lat", "lon", "alt").distinct()


def records_at_time(spark: SparkSession, data_dir: str, second_of_day: int = 21600) -> DataFrame:
    """Points of each date reported at one exact second (fractions truncate to it)."""
    cond = F.col("t") == day_start("date") + second_of_day
    return distinct_points(_tracks(spark, data_dir), cond, POINT_OUTPUT)


def records_by_callsign(spark: SparkSession, data_dir: str, callsign: str = "NX4TQ") -> DataFrame:
    """All points of one callsign with seq = position in (t nulls last, src_file, line_no)."""
    pts = distinct_points(_tracks(spark, data_dir), F.col("ac_id") == callsign, POINT_OUTPUT)
    ranked = global_row_number(pts, [F.col("t").asc_nulls_last(), F.col("src_file"), F.col("line_no")], "seq")
    return ranked.select("seq", *POINT_OUTPUT)


def _points_of_callsigns(spark: SparkSession, data_dir: str, listed: DataFrame) -> DataFrame:
    """Points of the callsigns in listed (ac_id). They are selected first, so only their own rows are shuffled."""
    points = points_with_copies(_tracks(spark, data_dir), F.col("ac_id").isNotNull(), POINT_OUTPUT)
    return points.join(listed, "ac_id", "left_semi").dropDuplicates(LINE_KEY).select(*POINT_OUTPUT)


def records_in_callsign_list(spark: SparkSession, data_dir: str, dest: str = "KQRA") -> DataFrame:
    """Points of the callsigns whose flight headers name `dest` as destination."""
    listed = (read_table(spark, data_dir, "flight_headers").where((F.col("Dest") == dest) & F.col("acId").isNotNull())
              .select(F.col("acId").alias("ac_id")).distinct())
    listed = broadcast_if_small(listed)
    return _points_of_callsigns(spark, data_dir, listed)


def records_of_listed_callsigns(spark: SparkSession, data_dir: str, list_path: str) -> DataFrame:
    """Points of the callsigns named in a callsign list file (one quoted callsign per line)."""
    listed = broadcast_if_small(read_callsign_list(spark, list_path))
    return _points_of_callsigns(spark, data_dir, listed)


def points_in_time_interval(spark: SparkSession, data_dir: str, start_s: int = 18000, end_s: int = 18060) -> DataFrame:
    """Points of each date within the closed interval [day start + start_s, day start + end_s]."""
    start = day_start("date")
    cond = (F.col("t") >= start + start_s) & (F.col("t") <= start + end_s)
    return distinct_points(_tracks(spark, data_dir), cond, POINT_OUTPUT)


def points_at_ground_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points reported at the on-ground altitude marker (exact double equality)."""
    return distinct_points(_tracks(spark, data_dir), F.col("alt") == GROUND_ALTITUDE, POINT_OUTPUT)


def extent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per date: point count, positioned points, bounding box and time range."""
    pts = distinct_points(_tracks(spark, data_dir), columns=["src_file", "line_no", "date", "t", "lat", "lon"])
    return pts.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("n_pos"),
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
        F.min("t").alias("t_min"), F.max("t").alias("t_max"),
    )


def track_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every point with its UTC timestamp and the fractional record time."""
    pts = distinct_points(_tracks(spark, data_dir), columns=["src_file", "line_no", "ac_id", "t"],
                          extra=["recTime"])
    return pts.select("src_file", "line_no", "ac_id", "t",
                      F.timestamp_seconds("t").alias("ts"), number("recTime").alias("time"))


def track_quality_summary(spark: SparkSession, data_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Per source file: rows, copies, bad and fractional times, missing positions, altitudes and
    callsigns, and late rows (a time below an earlier line's time), so a bad day is visible."""
    raw = read_table(spark, data_dir, "track_points", files)
    num = number("recTime")
    per_file = raw.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(num.isNull()).alias("bad_time"),
        F.count_if(num.isNotNull() & (num != F.floor(num))).alias("frac_time"),
        F.count_if(F.col("lat").isNull() | F.col("lon").isNull()).alias("no_pos"),
        F.count_if(F.col("alt").isNull()).alias("no_alt"),
        F.count_if(F.col("acId").isNull()).alias("no_callsign"),
    )
    distinct_rows = raw.select("src_file", "line_no", num.alias("time")).dropDuplicates(["src_file", "line_no"])
    scanned = ordered_scan(distinct_rows, ["src_file"], "line_no", "time", "earlier_max", agg="max", direction="before")
    per_file_distinct = scanned.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("time") < F.col("earlier_max")).alias("late"),
    )
    out = per_file.join(per_file_distinct, "src_file")
    return out.select(
        "src_file", "rows", (F.col("rows") - F.col("distinct_rows")).alias("copies"), "bad_time", "frac_time",
        "no_pos", "no_alt", "no_callsign", F.col("late").cast("bigint"))


def flight_header_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current header per flight key: largest numeric recTime (non-numeric last), then
    largest line_no, then largest src_file. max_by ignores re-sent copies."""
    hdr = typed_headers(read_table(spark, data_dir, "flight_headers"))
    order = F.struct(F.col("rec_time_num").isNotNull(), F.col("rec_time_num"), F.col("line_no"), F.col("src_file"))
    latest = hdr.groupBy("flt_key").agg(
        F.max_by(F.struct("ac_id", "ac_type", "orig", "dest", "rec_time_num"), order).alias("h"))
    return latest.select(
        "flt_key", F.col("h.ac_id").alias("ac_id"), F.col("h.ac_type").alias("ac_type"),
        F.col("h.orig").alias("orig"), F.col("h.dest").alias("dest"),
        F.col("h.rec_time_num").try_cast("bigint").alias("rec_time"))
