"""Queries without reference SQL of their own, checked against other queries or brute force:
the wide feature table, half-open frames and the great-circle site join at awkward places."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from radarlake.functions.columns import day_start
from radarlake.functions.geo import EARTH_RADIUS_KM
from radarlake.operators.spatial import nearest_points, points_within_km_of_sites
from radarlake.plans import density


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_half_open_frames_count_every_point_once(spark, scale):
    d = data_dir(scale)
    frames = density.aircraft_grid_frames_half_open(spark, d).groupBy("date").agg(F.sum("n").alias("n"))
    end = day_start("date") + 14400 + 240 * 60
    seconds = (density.aircraft_grid_exact_second(spark, d).where(F.col("t") < end)
               .groupBy("date").agg(F.sum("n").alias("n")))
    a = frames.where(F.col("n") > 0).toPandas().sort_values("date").reset_index(drop=True)
    b = seconds.toPandas().sort_values("date").reset_index(drop=True)
    assert len(a) == len(b) > 0
    assert (a["date"] == b["date"]).all() and (a["n"] == b["n"]).all()
    closed = density.aircraft_grid_frames(spark, d).agg(F.sum("n")).first()[0]
    assert closed >= a["n"].sum()


def _haversine(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin(np.radians(lat2 - lat1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arctan2(np.sqrt(a), np.sqrt(1 - a))


def test_great_circle_join_at_the_date_line_and_near_a_pole(spark):
    # Made-up sites and points: one site on each side of the date line, one near the north pole,
    # one at the equator; points scattered around each, some exactly at a site, some far away.
    sites = pd.DataFrame({"waypoint": ["east", "west", "polar", "equator"],
                          "lat": [10.0, -5.0, 89.95, 0.0], "lon": [179.999, -179.995, 30.0, 0.0]})
    rng = np.random.default_rng(11)
    rows = []
    for _, s in sites.iterrows():
        for i in range(300):
            lat = float(np.clip(s.lat + rng.normal(0, 0.05), -90, 90))
            lon = s.lon + rng.normal(0, 0.08 if s.waypoint != "polar" else 60.0)
            lon = float((lon + 180) % 360 - 180)
            rows.append((f"f_{s.waypoint}", i, lat, lon))
        rows.append((f"f_{s.waypoint}", 1000, float(s.lat), float(s.lon)))
    rows.append(("f_none", 1, None, 5.0))
    points = pd.DataFrame(rows, columns=["src_file", "line_no", "lat", "lon"])
    radius = 5.0
    got = points_within_km_of_sites(
        spark.createDataFrame(points, "src_file string, line_no long, lat double, lon double"),
        spark.createDataFrame(sites), radius).select("waypoint", "src_file", "line_no", "dist_km").toPandas()
    pairs = points.dropna().merge(sites, how="cross", suffixes=("", "_s"))
    pairs["dist_km"] = _haversine(pairs["lat_s"], pairs["lon_s"], pairs["lat"], pairs["lon"])
    want = pairs[pairs["dist_km"] < radius][["waypoint", "src_file", "line_no", "dist_km"]]
    assert len(want) > 50 and {"east", "west", "polar"} <= set(want["waypoint"])
    # Matches across the date line: points west of it paired with the site just east of it.
    crossed = pairs[(pairs["dist_km"] < radius) & (pairs["waypoint"] == "east") & (pairs["lon"] < 0)]
    assert len(crossed) > 0
    assert_same(got, want.reset_index(drop=True), ["waypoint", "src_file", "line_no"])


def test_traffic_surfaces_of_several_neighbour_counts(spark, monkeypatch):
    monkeypatch.setattr(density, "TRACK_KNN_RESOLUTION", 16)
    d = data_dir("sf0.01")
    both = density.track_knn_density_frames_multi_k(spark, d).join(
        density.track_knn_density_frames(spark, d), ["date", "frame", "iy", "ix"], "full")
    same = F.col("value_k16").eqNullSafe(F.col("value"))
    ordered = (F.col("value_k4") >= F.col("value_k16")) & (F.col("value_k16") >= F.col("value_k32"))
    n, good, filled = both.agg(F.count("*"), F.count_if(same & ordered), F.count_if(F.col("value_k4") > 0)).first()
    assert n == good and filled > 0


def test_nearest_points_among_many_copies(spark):
    rows = [("f", 1, 1.0, 1.0)] * 50 + [("f", 2, 1.0, 1.5)] * 30 + [("f", 3, None, 1.0), ("g", 1, 1.0, 1.5), ("g", 2, 9.0, 9.0)]
    points = spark.createDataFrame(rows, "src_file string, line_no long, lat double, lon double")
    for k in (1, 3, 9):
        found = [(r.rank, r.src_file, r.line_no) for r in nearest_points(points, 1.0, 1.0, k).orderBy("rank").collect()]
        assert found == [(1, "f", 1), (2, "f", 2), (3, "g", 1), (4, "g", 2)][:k]
