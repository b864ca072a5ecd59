"""Jobs that store their results: curated tables, feature tables, frames, typed record tables,
waypoint extracts and continuous ingestion. Each takes the input folder and an output root.

The `*_query`-style functions with the (spark, data_dir) signature run the job into a fresh
folder below the session's checkpoint root and return a DataFrame read back from what was
stored, so the stored result can be inspected like any other query result.
"""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake import point_store, refresh, sinks
from radarlake.functions.columns import file_date
from radarlake.operators import callsign_counts
from radarlake.plans import density as density_plans
from radarlake.plans import events as event_plans
from radarlake.plans import terminal as terminal_plans
from radarlake.plans import tracks as track_plans
from radarlake.session import work_path
from radarlake.sources import iff, landing
from radarlake.sources.points import LINE_KEY, POINT_COLUMNS, TARGET_EVENT_TYPES, distinct_points
from radarlake.sources.tables import read_table, table_path
from radarlake.streaming import ingest as streaming

EVENT_COLUMNS_OUT = ["src_file", "line_no", "date", "ac_id", "ev_type", "te", "lat", "lon"]


def _restrict(dates: DataFrame, only_dates: DataFrame | None) -> DataFrame:
    return dates if only_dates is None else dates.join(only_dates.select("date").distinct(), "date", "left_semi")


def _source_files(*tables: DataFrame) -> dict[datetime.date, list[str]]:
    """Names of the source files of each date: one row per file reaches the driver."""
    names = [table.select("src_file").distinct() for table in tables]
    found: dict[datetime.date, list[str]] = {}
    for row in functools.reduce(DataFrame.union, names).select(file_date("src_file").alias("date"), "src_file").collect():
        found.setdefault(row["date"], []).append(row["src_file"])
    return found


def _dates(spark: SparkSession, files: dict[datetime.date, list[str]]) -> DataFrame:
    return spark.createDataFrame([(date,) for date in files if date], "date date")


def _of(files: dict[datetime.date, list[str]], todo: DataFrame) -> list[str]:
    """Source files of a group of dates, so that a job over it reads only these."""
    return [name for row in todo.collect() for name in files[row["date"]]]


def store_curated_tracks(spark: SparkSession, data_dir: str, root: str,
                         only_dates: DataFrame | None = None) -> DataFrame:
    """Write the curated point table (root/points, by date) and the per-file quality report
    beside it (root/quality); a rerun after a stop writes only unfinished dates.

    only_dates (column date) limits the run to those dates, e.g. for a backfill."""
    files = _source_files(read_table(spark, data_dir, "track_points"))

    def quality(todo: DataFrame) -> DataFrame:
        return track_plans.track_quality_summary(spark, data_dir, _of(files, todo)).withColumn("date", file_date("src_file"))

    return sinks.run_by_date(spark, root, _restrict(_dates(spark, files), only_dates), {
        "points": lambda todo: distinct_points(read_table(spark, data_dir, "track_points", _of(files, todo)), columns=POINT_COLUMNS),
        "quality": quality,
    })


def store_event_features(spark: SparkSession, data_dir: str, root: str,
                         only_dates: DataFrame | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the per-event feature table (root/features) and the preceding-event counts beside
    it (root/preceding), by date; a rerun redoes only unfinished dates.

    only_dates (column date) limits the run to those dates, e.g. for a backfill. fmt="csv" writes
    CSV files with a header line, the form modelling tools usually read."""
    ev_raw = read_table(spark, data_dir, "flight_events")
    with_targets = _source_files(ev_raw.where(F.col("EvType").isin(*TARGET_EVENT_TYPES)))
    files = _source_files(ev_raw, read_table(spark, data_dir, "track_points"))

    def preceding(todo: DataFrame) -> DataFrame:
        return event_plans.preceding_event_counts(spark, data_dir, _of(files, todo)).withColumn("date", file_date("src_file"))

    return sinks.run_by_date(spark, root, _restrict(_dates(spark, with_targets), only_dates), {
        "features": lambda todo: event_plans.event_feature_table(spark, data_dir, _of(files, todo)),
        "preceding": preceding,
    }, fmt=fmt)


def store_arrival_extract(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the arrival waypoint extract as one CSV folder per date."""
    sinks.write_csv_per_date(terminal_plans.arrival_waypoint_extract(spark, data_dir), path)


def refresh_daily_products(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Bring the stored points, event features and arrival extracts below root up to date with the landed tables,
    redoing only dates with new or changed rows, and report the state of every date.

    The report has, per date of either input table: n_points, n_features and n_arrivals (stored rows), ac_120 (sum of
    ac_count_120 over its features) and redone (written in this run)."""
    inputs = [read_table(spark, data_dir, name) for name in ("track_points", "flight_events")]
    run = refresh.refresh_dates(spark, root, refresh.date_states(*inputs), {
        "points": lambda files: distinct_points(read_table(spark, data_dir, "track_points", files), columns=POINT_COLUMNS),
        "features": lambda files: event_plans.event_feature_table(spark, data_dir, files),
        "arrivals": lambda files: terminal_plans.arrival_waypoint_extract(spark, data_dir, files=files),
    })
    report = run.dates
    for name, sums in (("points", {}), ("features", {"ac_120": F.sum("ac_count_120")}), ("arrivals", {})):
        counts = run.tables[name].groupBy("date").agg(F.count("*").alias(f"n_{name}"), *[v.alias(k) for k, v in sums.items()])
        report = report.join(counts, "date", "left")
    return report.select("date", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n)
                                   for n in ("n_points", "n_features", "n_arrivals", "ac_120")], "redone")


def spatial_point_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the curated points in spatial order, and list the rows and extent of each file."""
    return point_store.store_points(track_plans.curated_tracks(spark, data_dir), work_path(spark, "spatial-points"))


def rolling_callsign_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different callsigns and points of the last 24 hours per hour and one-degree cell, from stored hourly summaries."""
    usable = F.col("ac_id").isNotNull() & F.col("t").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    points = distinct_points(read_table(spark, data_dir, "track_points"), usable, [*LINE_KEY, "ac_id", "t", "lat", "lon"])
    path = work_path(spark, "callsign-summaries")
    callsign_counts.hourly_summaries(points).write.parquet(path)
    return callsign_counts.rolling_counts(spark.read.parquet(path))


FRAME_JOBS = {
    "aircraft_grid": (density_plans.aircraft_grid_frames, "n",
                      {"grid_nodes": density_plans.GRID_NODES, "frame_s": 60, "cells": "open"}),
    "aircraft_knn": (density_plans.track_knn_density_frames, "value",
                     {"resolution": density_plans.TRACK_KNN_RESOLUTION, "k": density_plans.KNN_NEIGHBOURS, "frame_s": 60}),
    "event_knn": (density_plans.event_knn_density_frames, "value",
                  {"resolution": density_plans.EVENT_KNN_RESOLUTION, "k": density_plans.KNN_NEIGHBOURS, "frame_s": 60}),
    "event_histogram": (density_plans.event_histogram_frames, "n",
                        {"bins": density_plans.HISTOGRAM_BINS, "frame_s": 60}),
}


def store_density_frames(spark: SparkSession, data_dir: str, root: str) -> None:
    """Write the four frame jobs for the whole date range to root/<job>, partitioned by date,
    with the grid parameters as columns."""
    for name, (fn, value, params) in FRAME_JOBS.items():
        frames = sinks.with_parameters(fn(spark, data_dir).withColumn("value", F.col(value).cast("double")).drop(
            *([] if value == "value" else [value])), **params)
        sinks.write_by_date(frames, f"{root.rstrip('/')}/{name}", gather=False)


def density_frames_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and store all frame jobs, then summarise what was stored per job and date."""
    root = work_path(spark, "density-frames")
    store_density_frames(spark, data_dir, root)
    parts = [spark.read.parquet(f"{root}/{name}").select(F.lit(name).alias("job"), "date", "value")
             for name in FRAME_JOBS]
    stored = parts[0]
    for p in parts[1:]:
        stored = stored.unionByName(p)
    return stored.groupBy("job", "date").agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(F.col("value") != 0).alias("non_zero"),
        F.max(F.when(~F.isnan("value") & (F.col("value") != float("inf")), F.col("value"))).alias("max_value"))


def _staged_lines(spark: SparkSession, split: DataFrame) -> DataFrame:
    """Split lines stored in the shared work folder, in one partition per record type (known_type) of the format and
    one for all other lines."""
    staged = work_path(spark, "split-lines")
    known = F.when(F.col("rec_type").isin(*iff.RECORD_FIELDS), F.col("rec_type"))
    rows = split.withColumn("known_type", known)
    rows.write.partitionBy("known_type").parquet(staged)
    return spark.read.schema(rows.schema).parquet(staged)


def store_record_tables(spark: SparkSession, lines: DataFrame, root: str) -> None:
    """Write one typed table per record type (root/type_<n>) and the quarantined lines beside them.

    The lines are read and split once: the split lines (fields, record type, file version) are
    staged as one table partitioned by record type in the shared work folder, and each record
    type's table then reads only its own partition. Twelve writes thus cost one scan of the raw
    lines instead of twelve, and the staged table also cuts the lineage."""
    split = _staged_lines(spark, iff.split_lines(lines))
    for rec_type in iff.RECORD_FIELDS:
        table = iff.record_table(split.where(F.col("known_type") == rec_type), rec_type)
        table.write.mode("overwrite").parquet(f"{root.rstrip('/')}/type_{rec_type}")
    iff.quarantine(split).write.mode("overwrite").parquet(f"{root.rstrip('/')}/quarantine")


def iff_all_record_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record type 0-10 into its own typed table, store them, and list per table the
    rows and the columns it holds."""
    root = work_path(spark, "record-tables")
    store_record_tables(spark, read_table(spark, data_dir, "iff_lines"), root)
    summaries = []
    for rec_type in sorted(iff.RECORD_FIELDS):
        t = spark.read.parquet(f"{root}/type_{rec_type}")
        summaries.append(t.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(rec_type).alias("rec_type"), F.lit(f"type_{rec_type}").alias("table"), "rows",
            F.lit(len(t.columns)).alias("columns")))
    q = spark.read.parquet(f"{root}/quarantine")
    summaries.append(q.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(None).cast("int").alias("rec_type"), F.lit("quarantine").alias("table"), "rows",
        F.lit(len(q.columns)).alias("columns")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def land_track_files(spark: SparkSession, path: str, root: str) -> None:
    """Land a folder of raw track files as the tables track_points and flight_headers below root, which
    the track queries then take as their data folder."""
    lines = iff.read_raw_lines(spark, path)
    tables = {3: "track_points", 2: "flight_headers"}
    split = _staged_lines(spark, iff.split_lines(lines).where(F.col("rec_type").isin(*tables)))
    for rec_type, name in tables.items():
        records = landing.landed_records(split.where(F.col("known_type") == rec_type), rec_type)
        records.write.mode("overwrite").parquet(table_path(root, name))


def land_event_files(spark: SparkSession, path: str, root: str) -> None:
    """Land a folder of flight event files (CSV with a header line) as the table flight_events below root."""
    landing.read_event_files(spark, path).write.mode("overwrite").parquet(table_path(root, "flight_events"))


# Most files that one micro-batch of a backlog takes.
FILES_PER_BATCH = 200


def _stream_source(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """(folder, file name or None) to stream a landed table from: its own folder of part files, or for a
    table that is a single file, the folder around it and the exact name (a file can't be streamed itself)."""
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[1]
    if len(files) == 1 and files[0].rsplit("/", 1)[1] == name:
        return path.rstrip("/").rsplit("/", 1)[0], name
    return path, None


def _run_ingest(spark: SparkSession, data_dir: str, table: str, start, columns: list[str],
                max_files_per_trigger: int) -> DataFrame:
    root = work_path(spark, f"{table}-ingest")
    path = table_path(data_dir, table)
    folder, file_name = _stream_source(spark, path)
    query = start(spark, folder, spark.read.parquet(path).schema, f"{root}/table", f"{root}/checkpoint",
                  file_glob=file_name, max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{root}/table").select(*columns)


def incremental_track_ingest(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the landed track-point files into the curated point table and read it back."""
    return _run_ingest(spark, data_dir, "track_points", streaming.ingest_tracks, POINT_COLUMNS,
                       max_files_per_trigger)


def incremental_event_ingest(spark: SparkSession, data_dir: str,
                             max_files_per_trigger: int = FILES_PER_BATCH) -> DataFrame:
    """Stream the landed flight-event files into the de-duplicated event table and read it back."""
    return _run_ingest(spark, data_dir, "flight_events", streaming.ingest_events, EVENT_COLUMNS_OUT,
                       max_files_per_trigger)


__all__ = ["store_curated_tracks", "store_event_features", "store_arrival_extract", "store_density_frames",
           "density_frames_all_days", "store_record_tables", "iff_all_record_types", "incremental_track_ingest",
           "incremental_event_ingest", "land_track_files", "land_event_files", "LINE_KEY"]
