"""Tracks are put in order by tasks whose number follows the number of points."""

import re

import pytest
from pyspark.sql import functions as F

from radarlake.operators import flights, turns
from radarlake.plans.flights import flight_summary


@pytest.fixture
def points(spark, monkeypatch):
    monkeypatch.setattr(flights, "TASK_POINTS", 50)
    # Made-up tracks of 20 flights, each turning to the right all the time.
    return spark.range(2000).select(
        (F.col("id") % 20).alias("flt_key"), (F.col("id") % 20).cast("string").alias("ac_id"), F.lit("f").alias("src_file"),
        F.col("id").alias("line_no"), F.col("id").alias("t"), F.lit(34.0).alias("lat"), (F.col("id") / 1000).alias("lon"),
        F.lit(10.0).alias("alt"), (F.col("id") % 360).cast("double").alias("course"))


def tasks(df, key):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, block#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)}


def test_legs_are_cut_by_more_tasks_for_more_points(points):
    legs = flights.flight_legs(points)
    assert tasks(legs, "ac_id") == {40}
    assert {(row["leg"], row["n"]) for row in legs.collect()} == {(1, 100)}


def test_tracks_are_measured_by_more_tasks_for_more_points(points):
    lengths = flights.track_lengths(points)
    assert tasks(lengths, "flt_key") == {40}
    assert {row["n_points"] for row in lengths.collect()} == {100}


def test_events_are_counted_by_more_tasks_for_more_events(spark, points, tmp_path):
    lines = points.select(F.col("flt_key").alias("fltKey"), F.col("ac_id").alias("acId"), "src_file", "line_no", "lat", "lon",
                          "alt", F.col("t").cast("string").alias("recTime"))
    lines.write.parquet(f"{tmp_path}/track_points.parquet")
    lines.selectExpr("*", "'B738' AS acType", "'ATL' AS Orig", "'CLT' AS Dest").write.parquet(f"{tmp_path}/flight_headers.parquet")
    # Made-up events, one per point, half of them loops. Each is sent twice.
    events = lines.selectExpr(
        "concat(fltKey, '-20250505') AS lKey", "acId AS AcId", "src_file", "line_no", "lat AS Lat", "lon AS Lon",
        "if(line_no % 40 < 20, 'EV_LOOP', 'EV_TOC') AS EvType", "1.0D AS tEv", "0L AS tMidnightSecs")
    events.union(events).write.parquet(f"{tmp_path}/flight_events.parquet")
    summary = flight_summary(spark, str(tmp_path))
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(lKey#\d+, src_file#\d+, (\d+)\), REPARTITION_BY_NUM", plan) == ["80"]
    assert {(row["n_points"], row["n_events"], row["n_loop"], row["n_goa"]) for row in summary.collect()} == {(100, 100, 50, 0)}


def test_circles_are_found_by_more_tasks_for_more_points(points):
    circles = turns.full_circles(points)
    # The end of an hour's points also belongs to the next hour.
    assert min(tasks(circles, "flt_key")) >= 40
    assert {row["direction"] for row in circles.collect()} == {"right"}
    assert circles.count() == 20
