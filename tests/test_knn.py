"""k-nearest-neighbour density: the pruned in-task search against brute force, and frames split
into many chunks (several merge levels) against frames computed in one piece."""

import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import data_dir
from radarlake.operators import density
from radarlake.plans import density as density_plans


def brute_force(xs, ys, resolution, k):
    iy, ix = np.divmod(np.arange(resolution * resolution), resolution)
    dx, dy = ix[:, None] - xs[None, :], iy[:, None] - ys[None, :]
    d = np.sqrt(dx * dx + dy * dy)
    out = np.full((resolution * resolution, k), np.inf)
    kk = min(k, xs.shape[0])
    out[:, :kk] = np.sort(d, axis=1)[:, :kk]
    return out


@pytest.mark.parametrize("resolution,k", [(64, 16), (48, 4), (32, 32)])
def test_pruned_search_matches_brute_force(resolution, k):
    rng = np.random.default_rng(resolution + k)
    r = resolution
    xs = np.concatenate([
        rng.normal(r * 0.3, 2.0, 12000),            # a dense cluster
        rng.uniform(-3 * r, 4 * r, 2000),            # points far outside the grid
        np.full(3000, 7.0),                          # one position repeated many times
        np.arange(r, dtype=float),                   # points exactly on nodes
        rng.uniform(0, r, 500),
    ])
    ys = np.concatenate([
        rng.normal(r * 0.6, 3.0, 12000),
        rng.uniform(-3 * r, 4 * r, 2000),
        np.full(3000, float(r - 1)),
        np.arange(r, dtype=float),
        rng.uniform(0, r, 500),
    ])
    got = density.k_smallest_distances(xs, ys, r, k)
    np.testing.assert_array_equal(got, brute_force(xs, ys, r, k))


def test_pruned_search_with_few_points_inside_the_grid():
    rng = np.random.default_rng(7)
    xs = np.concatenate([rng.uniform(500, 900, 30000), [1.5, 2.5, 3.5]])
    ys = np.concatenate([rng.uniform(-400, 400, 30000), [1.0, 1.0, 60.0]])
    got = density.k_smallest_distances(xs, ys, 64, 16)
    np.testing.assert_array_equal(got, brute_force(xs, ys, 64, 16))


def test_crowded_frames_are_not_compared_with_every_node(monkeypatch):
    rng = np.random.default_rng(5)
    xs, ys = rng.uniform(0, 128, 3000), rng.uniform(0, 128, 3000)
    pairs, search = [], density._smallest_on_rect

    def counted(y0, y1, x0, x1, some_xs, some_ys, k):
        pairs.append((y1 - y0 + 1) * (x1 - x0 + 1) * len(some_xs))
        return search(y0, y1, x0, x1, some_xs, some_ys, k)

    monkeypatch.setattr(density, "_smallest_on_rect", counted)
    got = density.k_smallest_distances(xs, ys, 128, 16)
    assert sum(pairs) < 128 * 128 * 3000 / 10
    np.testing.assert_array_equal(got, brute_force(xs, ys, 128, 16))


def test_merging_partial_lists_equals_one_list():
    rng = np.random.default_rng(3)
    xs, ys = rng.uniform(-5, 40, 900), rng.uniform(-5, 40, 900)
    whole = density.k_smallest_distances(xs, ys, 32, 8)
    parts = np.stack([density.k_smallest_distances(xs[i::7], ys[i::7], 32, 8) for i in range(7)])
    np.testing.assert_array_equal(density.merge_smallest(parts, 8), whole)
    np.testing.assert_array_equal(density.density_of(whole), 1.0 / whole.sum(axis=1))


def test_density_of_zero_distance_sum_is_infinite():
    assert np.isinf(density.density_of(np.zeros((1, 4))))[0]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chunked_frames_equal_whole_frames(spark, scale):
    points = density_plans._points(spark, data_dir(scale))
    view = density.box_view_points(points, 32)
    frames = density.frame_spine(density.point_dates(points))
    whole = density.knn_frames(view, frames, 32, 4)
    # Three points per chunk and two partial lists per merge: many chunks and merge levels.
    split = density.knn_frames(view, frames, 32, 4, chunk_points=3, fanout=2)
    key = ["date", "frame", "iy", "ix"]
    a = whole.toPandas().sort_values(key).reset_index(drop=True)
    b = split.toPandas().sort_values(key).reset_index(drop=True)
    assert len(a) == len(b) > 0
    assert (a[key] == b[key]).all().all()
    np.testing.assert_allclose(a["value"].to_numpy(), b["value"].to_numpy(), rtol=1e-12)
    assert whole.where(F.col("value") > 0).count() > 0


def test_dates_whose_events_lack_a_position_get_empty_frames(spark):
    folder = tempfile.mkdtemp(prefix="radarlake-events-")
    events = spark.read.parquet(f"{data_dir('sf0.001')}/flight_events.parquet")
    day = events.where("EvType = 'EV_LOOP'").select("src_file").first()[0]
    nowhere = {name: F.when(F.col("src_file") != day, F.col(name)).cast("double") for name in ("Lat", "Lon")}
    events.withColumns(nowhere).write.parquet(f"{folder}/flight_events.parquet")
    for query in (density_plans.event_histogram_frames, density_plans.event_knn_density_frames):
        full, empty = (query(spark, where) for where in (data_dir("sf0.001"), folder))
        assert full.count() == empty.count()
