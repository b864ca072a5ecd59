"""Full circles and the forecasts of landing times and traffic, on small tables that the tests build and on whole tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from radarlake.operators import forecasts, turns
from radarlake.plans import flights


def first_circle(track):
    """(t_start, t_end, direction) by trying every pair of (t, src_file, line_no, course in tenths)."""
    track = sorted(set(track))
    turned = np.cumsum([0] + [(b[3] - a[3] + 1800) % 3600 - 1800 for a, b in zip(track, track[1:])])
    for j, end in enumerate(track):
        for i in reversed(range(j)):
            if end[0] - track[i][0] <= 1200 and abs(turned[j] - turned[i]) >= 3600:
                return track[i][0], end[0], "right" if turned[j] > turned[i] else "left"
    return None


def test_full_circles_match_all_pairs(spark):
    draw = random.Random(5)
    tracks = {}
    for flight in range(80):
        t, course, rows = draw.randrange(3000), 0, []
        side = draw.choice([-1, 1])
        for line in range(150):
            t += draw.choice([0, 0, 10, 40, 90])
            course += side * draw.randrange(-200, 500)
            rows.append((t, draw.choice("fg"), line, course % 3600))
        tracks[flight] = rows + rows[:20]
    # Exactly 360 degrees in exactly 1200 seconds, ending in the block after; one second more is no circle.
    tracks[100] = [(3000 + 300 * i, "f", i, 900 * i % 3600) for i in range(5)]
    tracks[101] = [(3000 + 300 * i + (i == 4), "f", i, 900 * i % 3600) for i in range(5)]
    rows = [(k, t, f, n, c / 10) for k, track in tracks.items() for t, f, n, c in track]
    found = turns.full_circles(spark.createDataFrame(rows, "flt_key long, t long, src_file string, line_no long, course double"))
    want = {k: first_circle(track) for k, track in tracks.items()}
    assert want[100] == (3000, 4200, "right") and want[101] is None
    assert {d for _, _, d in filter(None, want.values())} == {"left", "right"} and None in want.values()
    assert {r.flt_key: tuple(r)[1:] for r in found.collect()} == {k: v for k, v in want.items() if v}


KNOWN = "flt_key long, lat double, lon double, alt double, speed int, rest_s long"


def test_landing_time_backs_off_to_wider_states(spark):
    known = spark.createDataFrame([(1, 0.1, 0.0, 50.0, 210, 100), (2, 0.1, 0.0, 50.0, 220, 200), (2, 0.1, 0.0, 50.0, 220, 210),
                                   (3, 0.1, 0.0, 50.0, 410, 60), (4, 2.0, 0.0, 50.0, 410, 900), (5, None, None, 300.0, None, 2000)], KNOWN)
    scored = spark.createDataFrame([("speed", 0.2, 0.0, 60.0, 249), ("distance", 0.0, -0.2, 50.0, 410), ("altitude", 3.0, 0.0, 50.0, 210),
                                    ("all", 0.1, 0.0, 300.0, 210), ("nulls", None, None, None, None)],
                                   "id string, lat double, lon double, alt double, speed int")
    got = {r.id: r.pred_s for r in forecasts.remaining_seconds(known, scored, [(0.0, 0.0), (50.0, 50.0)]).collect()}
    # One flight alone never decides: flight 3 shares its speed with none, flight 5 its altitude.
    assert got == {"speed": 200, "distance": 150, "altitude": 200, "all": 205, "nulls": 205}
    assert {r.pred_s for r in forecasts.remaining_seconds(known.limit(0), scored, []).collect()} == {0}


def test_landing_times_of_the_last_dates(spark):
    rows = flights.landing_time_prediction(spark, data_dir("sf0.1")).toPandas()
    assert len(rows) and not rows.duplicated(["src_file", "line_no"]).any() and (rows.pred_s >= 0).all()
    # The best constant for the scored rows themselves is harder to beat than the median of the learned ones.
    assert (rows.rest_s - rows.pred_s).abs().mean() <= 0.5 * (rows.rest_s - rows.rest_s.median()).abs().mean()


def test_expected_counts(spark):
    slots = spark.createDataFrame([(h, y, 0) for h in (0, 1) for y in (0, 1)], "hour int, ilat int, ilon int")
    known = spark.createDataFrame([(0, 0, 0, 30), (1, 0, 0, 10)], "hour int, ilat int, ilon int, n long")
    got = {(r.hour, r.ilat): r.n_pred for r in forecasts.expected_counts(known, slots, 10).collect()}
    assert got == pytest.approx({(0, 0): 3, (1, 0): 1, (0, 1): 0, (1, 1): 0})
    assert {r.n_pred for r in forecasts.expected_counts(known.limit(0), slots, 0).collect()} == {0}


def test_traffic_forecast_reads_no_scored_traffic(spark, tmp_path):
    before = flights.traffic_forecast(spark, data_dir("sf0.1")).toPandas()
    assert len(before) == 3 * 24 * 60 and ((before.n - before.n_pred) ** 2).mean() <= 0.9 * before.n.var(ddof=0)
    scored = F.col("recTime").try_cast("double") >= F.unix_timestamp(F.lit(str(before.date.min())), "yyyy-MM-dd")
    points = spark.read.parquet(data_dir("sf0.1") + "/track_points.parquet").select("src_file", "line_no", "recTime", "fltKey", "acId", "lat", "lon", "alt")
    (points.withColumn("lat", F.when(scored, 33.5).otherwise(F.col("lat"))).withColumn("fltKey", F.when(scored, F.col("line_no")).otherwise(F.col("fltKey")))
     .write.parquet(str(tmp_path / "track_points.parquet")))
    after = flights.traffic_forecast(spark, str(tmp_path)).toPandas()
    both = before.merge(after, on=["date", "hour", "ilat", "ilon"])
    assert len(both) == len(before) and (both.n_x != both.n_y).any()
    assert both.n_pred_x.to_numpy() == pytest.approx(both.n_pred_y.to_numpy())


def test_empty_tables_give_empty_results(spark, tmp_path):
    for name in ("track_points", "flight_events", "waypoints"):
        spark.read.parquet(data_dir("sf0.001") + f"/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for query in (flights.full_turns, flights.landing_time_prediction, flights.traffic_forecast):
        assert query(spark, str(tmp_path)).count() == 0
