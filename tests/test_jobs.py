"""Stored jobs: date-partitioned writes, restart after a stop, files written beside each other,
and continuous ingest that neither loses nor repeats rows across restarts and replays."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import assert_same, data_dir
from radarlake import sinks
from radarlake.plans import jobs, raw_files, terminal, tracks
from radarlake.sources.points import POINT_COLUMNS, typed_points
from radarlake.sources.tables import read_table
from radarlake.streaming import ingest


def scratch() -> str:
    return tempfile.mkdtemp(prefix="radarlake-job-")


def files_of(path: str) -> dict[str, float]:
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_curated_tracks_store_is_partitioned_and_complete(spark):
    d = data_dir("odd")
    root = scratch()
    done = jobs.store_curated_tracks(spark, d, root)
    want = tracks.curated_tracks(spark, d)
    assert done.count() == want.select("date").where(F.col("date").isNotNull()).distinct().count()
    assert os.path.isdir(os.path.join(root, "points")) and os.path.isdir(os.path.join(root, "quality"))
    assert any(name.startswith("date=") for name in os.listdir(os.path.join(root, "points")))
    stored = spark.read.parquet(f"{root}/points").select(*POINT_COLUMNS)
    assert_same(stored.toPandas(), want.where(F.col("date").isNotNull()).toPandas(), ["src_file", "line_no"])
    # Exact re-sent copies are collapsed.
    assert stored.count() == stored.dropDuplicates(["src_file", "line_no"]).count()
    quality = spark.read.parquet(f"{root}/quality")
    assert quality.count() == tracks.track_quality_summary(spark, d).count()


def test_rerun_after_a_stop_writes_only_unfinished_dates(spark):
    d = data_dir("sf0.001")
    root = scratch()
    dates = sorted(r["date"] for r in typed_points(read_table(spark, d, "track_points"))
                   .select("date").distinct().collect())
    assert len(dates) >= 3
    first = dates[: len(dates) // 2]
    # A run that stopped after finishing the first dates: those are in the manifest.
    early = spark.createDataFrame([(x,) for x in first], "date date")
    raw = read_table(spark, d, "track_points")
    jobs.store_curated_tracks(spark, d, root, only_dates=early)
    # The stopped run had also begun a date it did not finish: a partial partition.
    partial = typed_points(raw).select(*POINT_COLUMNS).where(F.col("date") == F.lit(dates[-1])).limit(3)
    sinks.write_by_date(partial.union(partial), f"{root}/points", mode="append")
    before = files_of(f"{root}/points/date={first[0]}")

    done = jobs.store_curated_tracks(spark, d, root)
    assert sorted(r["date"] for r in done.collect()) == dates[len(first):]
    assert files_of(f"{root}/points/date={first[0]}") == before
    stored = spark.read.parquet(f"{root}/points").select(*POINT_COLUMNS)
    assert_same(stored.toPandas(), tracks.curated_tracks(spark, d).toPandas(), ["src_file", "line_no"])

    # A third run finds nothing left to do and touches nothing.
    snapshot = files_of(f"{root}/points")
    assert jobs.store_curated_tracks(spark, d, root).count() == 0
    assert files_of(f"{root}/points") == snapshot


def test_arrival_extract_is_written_as_one_csv_folder_per_date(spark):
    d = data_dir("sf0.001")
    path = os.path.join(scratch(), "arrivals")
    jobs.store_arrival_extract(spark, d, path)
    want = terminal.arrival_waypoint_extract(spark, d)
    folders = {name for name in os.listdir(path) if name.startswith("date=")}
    assert folders == {f"date={r['date']}" for r in want.select("date").distinct().collect()}
    back = spark.read.option("header", "true").schema(want.schema).csv(path).select(*want.columns)
    assert_same(back.toPandas(), want.toPandas(), ["waypoint", "src_file", "line_no"])


def test_record_tables_are_stored_with_quarantine_beside(spark):
    d = data_dir("odd")
    root = scratch()
    jobs.store_record_tables(spark, read_table(spark, d, "iff_lines"), root)
    stored = set(os.listdir(root))
    assert "quarantine" in stored and "type_3" in stored and "type_2" in stored
    q = spark.read.parquet(f"{root}/quarantine")
    assert q.count() == raw_files.iff_line_quarantine(spark, d).count()
    t3 = spark.read.parquet(f"{root}/type_3")
    assert t3.count() == raw_files.iff_track_records(spark, d).count()


def _land(spark, rows, folder: str, name: str) -> None:
    # Landing files are named like the table; the ingest reads only those.
    tmp = os.path.join(scratch(), name)
    rows.coalesce(1).write.parquet(tmp)
    (part,) = glob.glob(f"{tmp}/part-*.parquet")
    os.link(part, os.path.join(folder, f"track_points_{name}.parquet"))


def test_track_ingest_restarts_without_lost_or_repeated_rows(spark):
    d = data_dir("odd")
    raw = read_table(spark, d, "track_points")
    schema = raw.schema
    work = scratch()
    landing, table, ckpt = (os.path.join(work, x) for x in ("landing", "table", "checkpoint"))
    os.makedirs(landing)
    h = F.abs(F.xxhash64("src_file", "line_no")) % 3
    _land(spark, raw.where(h == 0), landing, "a")
    _land(spark, raw.where(h == 1), landing, "b")
    ingest.ingest_tracks(spark, landing, schema, table, ckpt, file_glob="track_points*.parquet",
                         max_files_per_trigger=1).awaitTermination()
    first = spark.read.parquet(table).count()
    # After the restart: the rest lands, together with a file of copies re-sent from the first files.
    _land(spark, raw.where(h == 2), landing, "c")
    _land(spark, raw.where(h < 2).limit(50), landing, "d")
    ingest.ingest_tracks(spark, landing, schema, table, ckpt, file_glob="track_points*.parquet",
                         max_files_per_trigger=1).awaitTermination()
    stored = spark.read.parquet(table).select(*POINT_COLUMNS)
    want = tracks.curated_tracks(spark, d).where(F.col("date").isNotNull())
    assert 0 < first < stored.count()
    assert_same(stored.toPandas(), want.toPandas(), ["src_file", "line_no"])


def test_replayed_micro_batch_adds_nothing(spark):
    d = data_dir("odd")
    raw = read_table(spark, d, "flight_events")
    table = os.path.join(scratch(), "events")
    merge = ingest._merge_batch(ingest.curate_event_batch, table, ["src_file", "line_no"])
    merge(raw, 0)
    once = spark.read.parquet(table).count()
    merge(raw, 0)  # the same batch again, as after a failure before the commit
    want = ingest.curate_event_batch(raw).where(F.col("date").isNotNull()).dropDuplicates(["src_file", "line_no"])
    assert spark.read.parquet(table).count() == once == want.count()


def test_interrupted_job_goes_on_with_the_next_group(spark):
    root = scratch()
    days = spark.sql("select explode(sequence(date'2025-01-01', date'2025-01-06')) as date")
    runs = []

    def build(dates):
        runs.append(dates.count())
        if len(runs) == 2:
            raise RuntimeError("stopped")
        return dates.withColumn("n", F.lit(1))

    with pytest.raises(RuntimeError):
        sinks.run_by_date(spark, root, days, {"rows": build}, dates_per_group=2)
    before = files_of(f"{root}/rows")
    assert sinks.run_by_date(spark, root, days, {"rows": build}, dates_per_group=2).count() == 4
    after = files_of(f"{root}/rows")
    assert len(before) == 2 and all(after[name] == time for name, time in before.items())
    assert spark.read.parquet(f"{root}/rows").count() == 6 and len(after) == 6
