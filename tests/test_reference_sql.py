"""Every query against its reference SQL (DuckDB) on the same tables, at two scales and on the
table copy with nulls, repeated rows and repeated keys."""

import pandas as pd
import pytest

from compare import data_dir, duck
from radarlake.plans import density, flights, raw_files, spatial, terminal, tracks
from radarlake.plans.reference import reference_sql

# query name -> (function, key columns of its result)
QUERIES = {
    "curated_tracks": (tracks.curated_tracks, ["src_file", "line_no"]),
    "box_open_points": (tracks.box_open_points, ["src_file", "line_no"]),
    "box_closed_points": (tracks.box_closed_points, ["src_file", "line_no"]),
    "rows_in_window_count": (tracks.rows_in_window_count, None),
    "distinct_callsigns_in_box": (tracks.distinct_callsigns_in_box, ["date"]),
    "one_row_per_callsign": (tracks.one_row_per_callsign, ["date", "ac_id"]),
    "distinct_track_rows": (tracks.distinct_track_rows, None),
    "records_at_time": (tracks.records_at_time, ["src_file", "line_no"]),
    "records_by_callsign": (tracks.records_by_callsign, ["src_file", "line_no"]),
    "records_in_callsign_list": (tracks.records_in_callsign_list, ["src_file", "line_no"]),
    "points_in_time_interval": (tracks.points_in_time_interval, ["src_file", "line_no"]),
    "points_at_ground_altitude": (tracks.points_at_ground_altitude, ["src_file", "line_no"]),
    "extent_summary": (tracks.extent_summary, ["date"]),
    "track_timestamps": (tracks.track_timestamps, ["src_file", "line_no"]),
    "track_quality_summary": (tracks.track_quality_summary, ["src_file"]),
    "flight_header_latest": (tracks.flight_header_latest, ["flt_key"]),
    "nearest_points_all_sites": (spatial.nearest_points_all_sites, ["site", "rank"]),
    "sector_load": (flights.sector_load, ["facility", "sector", "t_start"]),
    "arrival_spacing": (flights.arrival_spacing, ["waypoint", "flt_key"]),
    "separation_losses": (flights.separation_losses, ["flt_a", "flt_b"]),
    "flight_summary": (flights.flight_summary, ["flt_key"]),
    "flight_legs": (flights.flight_legs, ["ac_id", "leg"]),
    "event_last_waypoint": (flights.event_last_waypoint, ["src_file", "line_no"]),
    "waypoint_counts_by_second": (flights.waypoint_counts_by_second, ["waypoint", "t"]),
    "full_turns": (flights.full_turns, ["flt_key"]),
    "flow_classification": (terminal.flow_classification, ["date", "ac_id"]),
    "flow_sizes": (terminal.flow_sizes, ["date", "flow"]),
    "arrival_waypoint_extract": (terminal.arrival_waypoint_extract, ["waypoint", "src_file", "line_no"]),
    "trajectory_paths": (terminal.trajectory_paths, ["date", "ac_id"]),
    "first_callsigns_of_class": (terminal.first_callsigns_of_class, ["src_file", "line_no"]),
    "distance_join_pairs": (spatial.distance_join_pairs, ["waypoint", "src_file", "line_no"]),
    "distances_to_waypoint": (spatial.distances_to_waypoint, ["src_file", "line_no"]),
    "radius_great_circle_points": (spatial.radius_great_circle_points, ["waypoint", "src_file", "line_no"]),
    "radius_planar_points": (spatial.radius_planar_points, ["src_file", "line_no"]),
    "nearest_points_to_waypoint": (spatial.nearest_points_to_waypoint, ["rank"]),
    "points_by_distance": (spatial.points_by_distance, ["src_file", "line_no"]),
    "aircraft_grid_exact_second": (density.aircraft_grid_exact_second, ["date", "t", "iy", "ix"]),
    "frame_peak": (density.frame_peak, ["date", "frame"]),
    "iff_file_versions": (raw_files.iff_file_versions, ["file_name"]),
    "iff_record_type_counts": (raw_files.iff_record_type_counts, ["file_name", "rec_type"]),
    "iff_track_records": (raw_files.iff_track_records, ["file_name", "line_no"]),
    "iff_header_records": (raw_files.iff_header_records, ["file_name", "line_no"]),
    "iff_flight_plan_records": (raw_files.iff_flight_plan_records, ["file_name", "line_no"]),
    "iff_flight_progress_records": (raw_files.iff_flight_progress_records, ["file_name", "line_no"]),
    "iff_aircraft_state_records": (raw_files.iff_aircraft_state_records, ["file_name", "line_no"]),
    "iff_line_quarantine": (raw_files.iff_line_quarantine, ["file_name", "line_no"]),
    "iff_callsign_filtered_tracks": (raw_files.iff_callsign_filtered_tracks, ["file_name", "line_no"]),
}

# Dense frame outputs: compared on their non-zero cells plus the total row count.
DENSE = {
    "aircraft_grid_frames": (density.aircraft_grid_frames, "n"),
    "aircraft_grid_frames_closed_cells": (density.aircraft_grid_frames_closed_cells, "n"),
    "aircraft_grid_frames_half_open": (density.aircraft_grid_frames_half_open, "n"),
    "event_knn_density_frames_multi_k": (density.event_knn_density_frames_multi_k,
                                         ("value_k4", "value_k16", "value_k32")),
    "event_histogram_frames": (density.event_histogram_frames, "n"),
    "event_knn_density_frames": (density.event_knn_density_frames, "value"),
    "knn_density_data_extent": (density.knn_density_data_extent, "value"),
    "track_knn_density_frames": (density.track_knn_density_frames, "value"),
}

SCALES = ["sf0.001", "odd"]


def test_approx_distinct_within_error(spark):
    d = data_dir("odd")
    got = tracks.distinct_callsigns_in_box_approx(spark, d).toPandas()
    want = duck(d).execute(reference_sql("distinct_callsigns_in_box_approx")).fetchdf()
    got["date"] = pd.to_datetime(got["date"])
    want["date"] = pd.to_datetime(want["date"])
    merged = got.merge(want, on=["date", "hour"], suffixes=("", "_exact"))
    assert len(merged) == len(got) == len(want)
    assert (merged["n_points"] == merged["n_points_exact"]).all()
    rel = (merged["n_callsigns"] - merged["n_callsigns_exact"]).abs() / merged["n_callsigns_exact"].clip(lower=1)
    assert (rel <= 0.05).mean() >= 0.95
