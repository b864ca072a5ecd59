"""Spatial SQL with named parameters over the curated views, against the DataFrame queries; and
callsign lists read from text files."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from radarlake.functions.sql import run_sql
from radarlake.plans import spatial, tracks
from radarlake.sources.tables import read_callsign_list, read_table


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_window_count_in_sql_equals_the_query(spark, scale):
    d = data_dir(scale)
    got = run_sql(spark, d, "SELECT count(*) AS n FROM tracks "
                  "WHERE in_open_box(lat, lon, :lat_lo, :lon_lo, :lat_hi, :lon_hi)",
                  {"lat_lo": 34.40, "lon_lo": -84.30, "lat_hi": 34.43, "lon_hi": -84.28}).first()["n"]
    assert got == tracks.rows_in_window_count(spark, d).first()["n"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_radius_and_distances_in_sql_equal_the_queries(spark, scale):
    d = data_dir(scale)
    wp = read_table(spark, d, "waypoints").where(F.col("waypoint") == "KQRA_FAF_08R").first()
    args = {"lat": wp["lat"], "lon": wp["lon"], "r": 0.01}
    got = run_sql(spark, d, "SELECT src_file, line_no, date, ac_id, t, lat, lon, alt FROM tracks "
                  "WHERE planar_distance(lat, lon, :lat, :lon) < :r", args)
    assert_same(got.toPandas(), spatial.radius_planar_points(spark, d).toPandas(), ["src_file", "line_no"])
    km = run_sql(spark, d, "SELECT src_file, line_no, ac_id, great_circle_km(:lat, :lon, lat, lon) AS km FROM tracks "
                 "WHERE lat IS NOT NULL AND lon IS NOT NULL", args)
    want = spatial.distances_to_waypoint(spark, d).select("src_file", "line_no", "ac_id", "km")
    assert_same(km.toPandas(), want.toPandas(), ["src_file", "line_no"])


def test_callsign_list_file(spark):
    d = data_dir("sf0.001")
    some = [r["ac_id"] for r in tracks.curated_tracks(spark, d).where(F.col("ac_id").isNotNull())
            .select("ac_id").distinct().orderBy("ac_id").limit(3).collect()]
    folder = tempfile.mkdtemp(prefix="radarlake-list-")
    path = os.path.join(folder, "arrivals.dat")
    # A made-up list: quoted callsigns, a repeat, a blank line and a line without quotes.
    with open(path, "w") as f:
        f.write("\n".join([f"'{some[0]}'", f"'{some[1]}'", "", "no quotes here", f"'{some[0]}'",
                           f"'{some[2]}' extra"]) + "\n")
    listed = sorted(r["ac_id"] for r in read_callsign_list(spark, path).collect())
    assert listed == sorted(some)
    got = tracks.records_of_listed_callsigns(spark, d, path)
    want = tracks.curated_tracks(spark, d).where(F.col("ac_id").isin(*some))
    assert got.count() == want.count() > 0
