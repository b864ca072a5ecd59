"""Density-frame queries over the study box: gridded counts, peaks, histograms and kNN surfaces.

Grid parameters (study box, frame window, resolution, k) are the function defaults; the stored
form (see sinks.write_frames) keeps them as columns of the written frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.operators import density
from radarlake.sources.points import TARGET_EVENT_TYPES, distinct_events, distinct_points, typed_events, typed_points
from radarlake.sources.tables import read_table

# Grid lines per axis of the gridded aircraft count (63 x 63 cells).
GRID_NODES = 64
TRACK_KNN_RESOLUTION = 256
EVENT_KNN_RESOLUTION = 64
DATA_EXTENT_RESOLUTION = 128
HISTOGRAM_BINS = 32
KNN_NEIGHBOURS = 16
# Neighbour counts of the frame study's three smoothing levels.
KNN_SMOOTHING = (4, 16, 32)


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = F.col("t").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return distinct_points(read_table(spark, data_dir, "track_points"), usable,
                           ["src_file", "line_no", "date", "ac_id", "t", "lat", "lon"])


def _event_points(spark: SparkSession, data_dir: str, targets_only: bool = False) -> DataFrame:
    usable = F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("te").isNotNull()
    if targets_only:
        usable = usable & F.col("ev_type").isin(*TARGET_EVENT_TYPES)
    ev = distinct_events(read_table(spark, data_dir, "flight_events"), usable,
                         ["src_file", "line_no", "date", "te", "lat", "lon"])
    return ev.withColumnRenamed("te", "t")


def _point_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dates with a usable point, listed without removing copies."""
    return density.point_dates(typed_points(read_table(spark, data_dir, "track_points")))


def _event_dates(spark: SparkSession, data_dir: str, targets_only: bool = False) -> DataFrame:
    """Dates with an event (or a loop or go-around), with or without a position."""
    events = typed_events(read_table(spark, data_dir, "flight_events")).where(F.col("date").isNotNull())
    if targets_only:
        events = events.where(F.col("ev_type").isin(*TARGET_EVENT_TYPES))
    return events.select("date").distinct()


def aircraft_grid_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-minute aircraft counts on 63 x 63 open cells, 04:00-08:00 UTC of every date."""
    return density.grid_frames(_points(spark, data_dir), n_nodes=GRID_NODES, closed_cell=False, count_col="ac_id",
                               dates=_point_dates(spark, data_dir))


def aircraft_grid_frames_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gridded counts like aircraft_grid_frames, but with half-open frames [start, end): a point
    on a frame boundary counts only in the later frame, so frame sums equal the points counted."""
    return density.grid_frames(_points(spark, data_dir), n_nodes=GRID_NODES, closed_cell=False, count_col="ac_id",
                               closed_frames=False, dates=_point_dates(spark, data_dir))


def aircraft_grid_frames_closed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gridded counts with closed cells: edge points count in every touching cell; all rows count."""
    return density.grid_frames(_points(spark, data_dir), n_nodes=GRID_NODES, closed_cell=True, count_col=None,
                               dates=_point_dates(spark, data_dir))


def aircraft_grid_exact_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exact second of the study window and open cell, aircraft counts (n > 0)."""
    return density.grid_exact_second(_points(spark, data_dir), n_nodes=GRID_NODES)


def frame_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest gridded cell count and counted points per frame."""
    return density.frame_peaks(_points(spark, data_dir), n_nodes=GRID_NODES, dates=_point_dates(spark, data_dir))


def track_knn_density_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute kNN (k=16) traffic density on a 256 x 256 node grid over the study box."""
    return density.knn_frames_fixed_box(_points(spark, data_dir), TRACK_KNN_RESOLUTION, KNN_NEIGHBOURS,
                                        dates=_point_dates(spark, data_dir))


def track_knn_density_frames_multi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute kNN traffic density on the 256 x 256 node grid at k = 4, 16 and 32 (columns value_k4,
    value_k16, value_k32), all three from one nearest-neighbour search."""
    return density.knn_frames_fixed_box(_points(spark, data_dir), TRACK_KNN_RESOLUTION, KNN_SMOOTHING,
                                        dates=_point_dates(spark, data_dir))


def event_knn_density_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute kNN (k=16) density of all flight events on a 64 x 64 node grid."""
    return density.knn_frames_fixed_box(_event_points(spark, data_dir), EVENT_KNN_RESOLUTION, KNN_NEIGHBOURS,
                                        dates=_event_dates(spark, data_dir))


def event_knn_density_frames_multi_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute kNN density of all flight events on the 64 x 64 node grid at k = 4, 16 and 32
    (columns value_k4, value_k16, value_k32), all three from one nearest-neighbour search."""
    return density.knn_frames_fixed_box(_event_points(spark, data_dir), EVENT_KNN_RESOLUTION, KNN_SMOOTHING,
                                        dates=_event_dates(spark, data_dir))


def event_histogram_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense per-minute 32 x 32 histogram of loop and go-around events over the study box."""
    return density.histogram_frames(_event_points(spark, data_dir, targets_only=True), bins=HISTOGRAM_BINS,
                                    dates=_event_dates(spark, data_dir, targets_only=True))


def knn_density_data_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """kNN density frames (128 x 128 nodes) scaled to each frame's own point extent."""
    return density.knn_frames_data_extent(_points(spark, data_dir), DATA_EXTENT_RESOLUTION, KNN_NEIGHBOURS)
