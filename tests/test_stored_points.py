"""Products that are stored once and asked often: refreshed dates, points in spatial order, callsign sketches."""

import glob
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir, duck
from radarlake import point_store, refresh
from radarlake.plans import jobs, tracks
from radarlake.plans.reference import reference_sql


def scratch() -> str:
    return tempfile.mkdtemp(prefix="radarlake-store-")


def files_of(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_changed_dates_alone_are_redone_and_a_stop_is_made_good(spark):
    root, lines = scratch(), [("X_20250101_1", 1, 5), ("X_20250101_1", 2, 6), ("X_20250102_1", 1, 7), ("X_20250102_1", 1, 7)]
    table = spark.createDataFrame(lines, "src_file string, line_no long, v long")

    def run(table, fail=False):
        def build(files):
            if fail and files:
                raise RuntimeError("stopped")
            rows = table.where(F.col("src_file").isin(list(files))).dropDuplicates(["src_file", "line_no"])
            return rows.withColumn("date", F.to_date(F.substring("src_file", 3, 8), "yyyyMMdd"))

        # "a" is written before "b" stops the run.
        products = {"a": lambda files: build(files) if not fail else table.where("v > 5").withColumn("date", F.lit(None).cast("date")),
                    "b": build}
        done = refresh.refresh_dates(spark, root, refresh.date_states(table), products)
        return ({str(r.date): r.redone for r in done.dates.collect()},
                sorted((r.src_file, r.line_no, r.v) for r in done.tables["a"].collect()), done.tables["b"].count())

    assert run(table) == ({"2025-01-01": True, "2025-01-02": True}, sorted(set(lines)), 3)
    before = files_of(root)
    assert run(table.union(table)) == ({"2025-01-01": False, "2025-01-02": False}, sorted(set(lines)), 3)
    assert files_of(root) == before
    late = table.union(spark.createDataFrame([("X_20250102_2", 9, 8)], table.schema))
    with pytest.raises(RuntimeError):
        run(late, fail=True)
    assert run(table)[1] == sorted(set(lines))  # readers still see the last finished state
    assert run(late) == ({"2025-01-01": False, "2025-01-02": True}, sorted({*lines, ("X_20250102_2", 9, 8)}), 4)
    assert before.items() <= files_of(root).items()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_box_queries_read_few_files_of_the_spatial_store(spark, scale):
    root, want = scratch(), tracks.curated_tracks(spark, data_dir(scale))
    extents = point_store.store_points(want, root).collect()
    total = want.count()
    assert sum(r.n for r in extents) == total and len(extents) == len({r.file for r in extents})
    stored = spark.read.parquet(f"{root}/points")
    assert_same(stored.toPandas(), want.toPandas(), ["src_file", "line_no"])
    squares = want.where("lat is not null and lon is not null").select(F.floor("lat"), F.floor("lon")).distinct().collect()
    met = [sum(r.n for r in extents if r.lat_min is not None and r.lon_min is not None and r.lat_min <= y + 1 and r.lat_max >= y
               and r.lon_min <= x + 1 and r.lon_max >= x) for y, x in squares]
    assert sum(met) / len(met) <= 0.25 * total
    y, x = squares[0]
    found = point_store.points_in_box(spark, root, y, y + 1, x, x + 1)
    assert len(found.inputFiles()) < len(extents) / 2
    inside = want.where(F.col("lat").between(y, y + 1) & F.col("lon").between(x, x + 1))
    assert sorted(map(tuple, found.select("src_file", "line_no").collect())) == sorted(
        map(tuple, inside.select("src_file", "line_no").collect()))
    assert point_store.points_in_box(spark, root, 89.0, 89.5, 0.0, 1.0).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rolling_counts_stay_within_their_error(spark, scale):
    got = {(r.hour, r.ilat, r.ilon): (r.n_callsigns, r.n_points)
           for r in jobs.rolling_callsign_counts(spark, data_dir(scale)).collect()}
    want = {row[:3]: row[3:] for row in duck(data_dir(scale)).execute(reference_sql("rolling_callsign_counts")).fetchall()}
    assert set(got) == set(want) and all(got[k][1] == want[k][1] for k in want)
    close = [abs(got[k][0] - want[k][0]) <= max(1, math.floor(0.03 * want[k][0])) for k in want]
    assert sum(close) >= 0.95 * len(close)
