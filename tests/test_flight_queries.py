"""Encounters, hot spots, legs and forecasts on small tables that the tests build, against plain computation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from radarlake.operators import encounters, flights
from radarlake.operators.components import connected_components
from radarlake.operators.event_classes import class_probabilities
from radarlake.operators.hotspots import hot_spots

POINTS = "flt_key long, t long, src_file string, line_no long, lat double, lon double, alt double"


def km(a, b):
    y0, x0, y1, x1 = map(math.radians, (*a, *b))
    h = math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2
    return 2 * 6373.0 * math.atan2(math.sqrt(h), math.sqrt(1 - h))


def test_state_is_linear_between_reports_and_absent_in_gaps(spark):
    rows = [(1, 3595, "f", 1, 10.0, 20.0, 100.0), (1, 3605, "f", 2, 11.0, 22.0, 110.0), (1, 3605, "g", 1, 50.0, 50.0, 50.0),
            (1, 3665, "f", 3, 12.0, 22.0, 110.0), (1, 3730, "f", 4, 13.0, 22.0, 110.0), (1, 3730, "f", 4, 13.0, 22.0, 110.0)]
    got = sorted(tuple(row) for row in encounters.flight_states(spark.createDataFrame(rows, POINTS)).collect())
    # Across the hour at 3600, over 60 seconds up to 3665, nothing over the 65 seconds after, and the report at 3730 itself.
    assert [row[1] for row in got] == [3600, 3610, 3620, 3630, 3640, 3650, 3660, 3730]
    assert got[0][2:] == pytest.approx((10.5, 21.0, 105.0)) and got[1][2] == pytest.approx(11 + 5 / 60)


def test_losses_match_all_pairs(spark):
    draw = random.Random(1)
    places = [(33.0, -84.0), (10.0, 179.99), (80.0, 10.0)]
    rows = []
    for flight in range(40):
        lat, lon = draw.choice(places)
        for i in range(12):
            x = lon + draw.uniform(-0.4, 0.4)
            rows.append((flight, 3560 + 10 * i, "f", flight * 100 + i, lat + draw.uniform(-0.1, 0.1),
                         x - 360 if x > 180 else x, draw.choice([100.0, 105.0, 110.0, 115.5])))
    got = {(r.flt_a, r.flt_b): (r.n, r.t_first, r.t_last, r.min_km)
           for r in encounters.separation_losses(encounters.flight_states(spark.createDataFrame(rows, POINTS))).collect()}
    want = {}
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] == b[1] and abs(a[6] - b[6]) < 10 and km(a[4:6], b[4:6]) < 9.26:
                want.setdefault((a[0], b[0]), []).append((a[1], km(a[4:6], b[4:6])))
    assert len(want) > 50 and set(got) == set(want)
    for pair, found in want.items():
        times, dists = zip(*found, strict=True)
        assert got[pair] == pytest.approx((len(found), min(times), max(times), min(dists)))


def test_components_match_union_find(spark):
    draw = random.Random(2)
    edges = [(draw.randrange(300), draw.randrange(300)) for _ in range(220)] + [(1000 + i, 1001 + i) for i in range(60)] + [(7, 7)]
    root = {n: n for e in edges for n in e}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    linked = {n for a, b in edges if a != b for n in (a, b)}
    assert got == {n: find(n) for n in linked}


def test_hot_spots_match_definition(spark):
    draw = np.random.default_rng(3)
    # Crowds, a thin chain, a gap just over the radius, ties and repeated positions.
    at = np.concatenate([draw.normal((30, 30), 0.05, (300, 2)), draw.uniform((31, 30), (32, 31), (250, 2)),
                         [(40.0, 40 + 0.05 * i) for i in range(30)], [(50.0, 50.0)] * 6, [(50.0, 50.1)] * 6, [(50.0, 50.200001)] * 6,
                         [(60.0, 60.0)] * 5 + [(60.0, 60.15)] * 5 + [(60.0, 60.075)]])
    rows = [(f"f{i % 3}", i, float(y), float(x)) for i, (y, x) in enumerate(at)]
    got = {(r.src_file, r.line_no): (r.is_core, r.spot_file, r.spot_line)
           for r in hot_spots(spark.createDataFrame(rows, "src_file string, line_no long, lat double, lon double")).collect()}
    dist = np.sqrt(((at[:, None] - at[None]) ** 2).sum(-1))
    core = (dist <= 0.1).sum(1) >= 5
    keys = [row[:2] for row in rows]
    spot = {}
    for i in sorted(np.flatnonzero(core), key=lambda i: keys[i]):
        todo = [] if i in spot else [i]
        while todo:
            j = todo.pop()
            if j not in spot:
                spot[j] = keys[i]
                todo += np.flatnonzero(core & (dist[j] <= 0.1)).tolist()
    want = {}
    for i, key in enumerate(keys):
        near = [(dist[i, j], keys[j], j) for j in np.flatnonzero(core & (dist[i] <= 0.1))]
        first = spot[i] if core[i] else spot[min(near)[2]] if near else (None, None)
        want[key] = (bool(core[i]), *first)
    assert len(set(spot.values())) > 4 and not all(core)
    assert got == want


def test_legs_go_on_across_midnight_and_files(spark):
    rows = [("A", 86390, "f", 9, 10.06), ("A", 86500, "g", 1, 50.0), ("A", 86500, "g", 1, 50.0), ("A", 87100, "g", 2, 80.0),
            ("A", 87701, "g", 3, 80.0), ("A", 87800, "g", 4, 10.06), ("a", 5, "g", 5, None)]
    legs = flights.flight_legs(spark.createDataFrame(rows, "ac_id string, t long, src_file string, line_no long, alt double"))
    assert sorted(tuple(r) for r in legs.collect()) == [
        ("A", 1, 86390, 87100, 3, "departure"), ("A", 2, 87701, 87800, 2, "arrival"), ("a", 1, 5, 5, 1, "unknown")]


def test_track_length_across_days_and_missing_positions(spark):
    rows = [(1, 86390, "f", 1, 10.0, 20.0, 5.0), (1, 86395, "f", 2, None, None, 7.0), (1, None, "f", 3, 60.0, 60.0, None),
            (1, 86410, "g", 1, 10.0, 21.0, 6.0), (1, 86410, "g", 1, 10.0, 21.0, 6.0), (1, 5 * 86400, "h", 1, 11.0, 21.0, 6.0),
            (2, None, "f", 4, None, None, None)]
    got = {r.flt_key: tuple(r)[1:] for r in flights.track_lengths(spark.createDataFrame(rows, POINTS)).collect()}
    assert got[1] == pytest.approx((5, 86390, 432000, 7.0, km((10, 20), (10, 21)) + km((10, 21), (11, 21))))
    assert got[2] == (1, None, None, None, 0.0)


def test_last_pass_may_come_from_another_file(spark):
    passes = spark.createDataFrame([(1, 100, 0.005, "N", "X"), (1, 200, 0.004, "M", "X"), (1, 200, 0.004, "L", "Y"),
                                    (1, 301, 0.0, "N", "X"), (2, 100, 0.0, "N", "X")],
                                   "flt_key long, t long, dist double, waypoint string, airport string")
    found = flights.last_passes(spark.createDataFrame([(1, 99, "a"), (1, 100, "b"), (1, 300, "c"), (1, 300, "d"), (None, 500, "e")],
                                                      "flt_key long, te long, id string"), passes)
    assert {r.id: (r.waypoint, r.airport, r.t_pass) for r in found.collect()} == {
        "a": (None, None, None), "b": ("N", "X", 100), "c": ("L", "Y", 200), "d": ("L", "Y", 200), "e": (None, None, None)}


def test_class_forecast_learns_and_never_reads_scored_labels(spark):
    rows = spark.range(1200).select("id", F.pmod(F.xxhash64("id"), F.lit(7)).alias("busy"), F.when(F.col("id") % 9 > 0, F.rand(1)).alias("speed"))
    rows = rows.withColumn("goa", F.col("busy") + F.coalesce("speed", F.lit(0)) > 4).checkpoint()
    known, scored = rows.where("id < 900"), rows.where("id >= 900")
    forecast = {r.id: (r.goa, r.probability) for r in class_probabilities(known, scored, "goa", ["busy"], ["speed"]).collect()}
    swapped = class_probabilities(known, scored.withColumn("goa", ~F.col("goa")), "goa", ["busy"], ["speed"]).collect()
    assert {r.id: r.probability for r in swapped} == {i: p for i, (_, p) in forecast.items()}
    share = known.where("goa").count() / 900
    loss = np.mean([-math.log(p if goa else 1 - p) for goa, p in forecast.values()])
    assert loss < 0.8 * np.mean([-math.log(share if goa else 1 - share) for goa, _ in forecast.values()])
    for part, expected in (("id < 0", 0.5), ("goa", None)):
        only = known.where(part)
        n = only.count()
        got = {r.probability for r in class_probabilities(only, scored, "goa", ["busy"]).collect()}
        assert got == {expected or (n + 1) / (n + 2)}
