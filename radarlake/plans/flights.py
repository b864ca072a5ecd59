"""Queries on whole flights: summaries, legs, encounters, and fixes passed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.functions.columns import SECONDS_PER_DAY, day_start, file_date, null_marker_to_null
from radarlake.operators import encounters, flights, forecasts, occupancy, turns
from radarlake.operators.spatial import points_near_sites
from radarlake.plans.tracks import flight_header_latest
from radarlake.session import checkpoint_root
from radarlake.sources.points import (GROUND_ALTITUDE, LINE_KEY, TARGET_EVENT_TYPES, distinct_events, points_with_copies,
                                      typed_events, typed_points)
from radarlake.sources.tables import read_table

# Half side in degrees of the box in which a point occupies a fix, and radius within which a flight passes it.
FIX_BOX = 0.001
PASS_RADIUS = 0.01

# One-degree cells of the study area, by their southern and western edges.
CELL_ROWS, CELL_COLUMNS = range(32, 38), range(-88, -78)
# Forecasts are made for this many last dates and learned from all earlier ones.
SCORED_DATES = 3


def _points(spark: SparkSession, data_dir: str, needed: list[str], columns: list[str]) -> DataFrame:
    """Points with no null in the needed columns; copies may remain."""
    present = F.lit(True)
    for name in needed:
        present &= F.col(name).isNotNull()
    return points_with_copies(read_table(spark, data_dir, "track_points"), present, [*LINE_KEY, *columns])


def flight_of_event() -> Column:
    """The flight key that an event's lKey holds before its first hyphen."""
    return F.substring_index("lKey", "-", 1).try_cast("bigint").alias("flt_key")


def separation_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of flights that came closer than 5 nautical miles and 1000 feet while airborne."""
    needed = ["t", "lat", "lon", "alt"]
    airborne = _points(spark, data_dir, needed, ["flt_key", *needed]).where(F.col("alt") != GROUND_ALTITUDE)
    return encounters.separation_losses(encounters.flight_states(airborne))


def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per flight with points: identity from its latest header, extent and length of its track, its events."""
    tracks = flights.track_lengths(_points(spark, data_dir, [], ["flt_key", "t", "lat", "lon", "alt"]))
    names = ["ac_id", "ac_type", "orig", "dest"]
    headers = flight_header_latest(spark, data_dir).select("flt_key", *[null_marker_to_null(n).alias(n) for n in names])
    sent = typed_events(read_table(spark, data_dir, "flight_events"), ["lKey"]).select(*LINE_KEY, "ev_type", "lKey")
    # Copies share lKey too, so the events of a flight and file can be counted where their copies are removed.
    events = (flights.dealt_by(sent, "lKey", "src_file").dropDuplicates(["lKey", *LINE_KEY])
              .groupBy(flight_of_event()).agg(F.count("*").alias("n_events"),
                                              *[F.count_if(F.col("ev_type") == kind).alias(name) for kind, name in
                                                zip(TARGET_EVENT_TYPES, ("n_loop", "n_goa"), strict=True)]))
    counts = [F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_events", "n_loop", "n_goa")]
    return (tracks.join(headers, "flt_key", "left").join(events, "flt_key", "left")
            .select("flt_key", *names, "n_points", "t_first", "t_last", (F.col("max_alt") * 100).alias("max_alt"), "km", *counts))


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single flights of every callsign, cut at silences of over 600 seconds, with their flow class."""
    return flights.flight_legs(_points(spark, data_dir, ["ac_id", "t"], ["ac_id", "t", "alt"]))


def event_last_waypoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The approach fix that the flight of each loop or go-around passed last before it, in any file."""
    columns = [*LINE_KEY, "ev_type", "te"]
    events = distinct_events(read_table(spark, data_dir, "flight_events"), F.col("ev_type").isin(*TARGET_EVENT_TYPES),
                             columns, ["lKey"]).select(*columns, flight_of_event())
    points = _points(spark, data_dir, ["t", "lat", "lon"], ["flt_key", "t", "lat", "lon"])
    passes = points_near_sites(points, read_table(spark, data_dir, "waypoints"), PASS_RADIUS, closed=False, dedupe_key=LINE_KEY)
    names = read_table(spark, data_dir, "waypoints").select("waypoint", "airport")
    return flights.last_passes(events, passes.join(names, "waypoint")).drop("flt_key")


def waypoint_counts_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points strictly inside the small box around each approach fix, per second with any."""
    points = _points(spark, data_dir, ["t", "lat", "lon"], ["t", "lat", "lon"])
    near = points_near_sites(points, read_table(spark, data_dir, "waypoints"), FIX_BOX, shape="box", closed=False,
                             dedupe_key=LINE_KEY)
    return near.groupBy("waypoint", "t").agg(F.count("*").alias("n"))


def sector_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights handled and taken over by each control sector per quarter hour, and its busiest minute."""
    raw = read_table(spark, data_dir, "track_points")
    points = typed_points(raw, ["controllingFac", "controllingSec"]).withColumnsRenamed(
        {"controllingFac": "facility", "controllingSec": "sector"})
    known = F.col("t").isNotNull() & F.col("facility").isNotNull() & F.col("sector").isNotNull()
    return occupancy.sector_load(points.where(known).select(*LINE_KEY, "flt_key", "t", "facility", "sector"))


def arrival_spacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals over every approach fix in sequence, with the time gap to the flight ahead."""
    points = _points(spark, data_dir, ["t"], ["flt_key", "t", "lat", "lon", "alt"])
    passes = points_near_sites(points.drop("alt"), read_table(spark, data_dir, "waypoints"), PASS_RADIUS, closed=False,
                               dedupe_key=LINE_KEY)
    return occupancy.arrival_spacing(passes, occupancy.arriving_flights(points))


def full_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that flew a full circle within 20 minutes, by their courses, with the number of their loop events."""
    points = typed_points(read_table(spark, data_dir, "track_points"), ["course"]).where(
        F.col("t").isNotNull() & F.col("course").isNotNull())
    loops = (distinct_events(read_table(spark, data_dir, "flight_events"), F.col("ev_type") == "EV_LOOP", LINE_KEY, ["lKey"])
             .groupBy(flight_of_event()).agg(F.count("*").alias("n_loop")))
    return (turns.full_circles(points).join(loops, "flt_key", "left")
            .select("flt_key", "t_start", "t_end", "direction", F.coalesce("n_loop", F.lit(0)).cast("bigint").alias("n_loop")))


def _last_dates(dates: DataFrame, n: int) -> list[dt.date]:
    """The last n different values of the only column, a date, in order."""
    return sorted(row[0] for row in dates.distinct().dropna().orderBy(F.desc(dates.columns[0])).limit(n).collect())


def landing_time_prediction(spark: SparkSession, data_dir: str, scored_dates: int = SCORED_DATES) -> DataFrame:
    """Seconds until landing at every point of the arrivals of the last dates, learned from all earlier arrivals.

    A forecast uses nothing but the point itself, so later points of the flight can't change it."""
    checkpoint_root(spark)
    points = typed_points(read_table(spark, data_dir, "track_points"), ["groundSpeed"]).where(F.col("t").isNotNull())
    arrivals = occupancy.arriving_flights(points).withColumn("landed", file_date("last_file"))
    state = ["flt_key", "t", "lat", "lon", "alt", F.col("groundSpeed").alias("speed")]
    rows = (points.select(*LINE_KEY, *state).join(arrivals, "flt_key").dropDuplicates(LINE_KEY)
            .withColumn("rest_s", F.col("t_last") - F.col("t")).drop("t_last", "last_file").checkpoint())
    first = min(_last_dates(rows.select("landed"), scored_dates), default=None)
    # The approach fixes of the airports under study are a short list.
    fixes = [(row["lat"], row["lon"]) for row in read_table(spark, data_dir, "waypoints").orderBy("waypoint").collect()]
    found = forecasts.remaining_seconds(rows.where(F.col("landed") < F.lit(first)), rows.where(F.col("landed") >= F.lit(first)), fixes)
    return found.select(*LINE_KEY, "flt_key", "t", "rest_s", "pred_s")


def traffic_forecast(spark: SparkSession, data_dir: str, scored_dates: int = SCORED_DATES) -> DataFrame:
    """Flights per hour and one-degree cell of the study area on the last dates: counted, and expected from earlier dates."""
    checkpoint_root(spark)
    raw = read_table(spark, data_dir, "track_points")
    dates = _last_dates(raw.select(file_date("src_file").alias("date")), scored_dates)
    inside = ((F.col("lat") >= CELL_ROWS[0]) & (F.col("lat") < CELL_ROWS[-1] + 1)
              & (F.col("lon") >= CELL_COLUMNS[0]) & (F.col("lon") < CELL_COLUMNS[-1] + 1))
    slot = ["hour", "ilat", "ilon"]
    # A flight counts once however often a point was sent, so copies need no step of their own.
    counts = (typed_points(raw).where(F.col("t").isNotNull() & inside)
              .select(F.floor(F.col("t") / SECONDS_PER_DAY).alias("day"),
                      F.floor(F.pmod("t", F.lit(SECONDS_PER_DAY)) / 3600).cast("int").alias("hour"),
                      F.floor("lat").cast("int").alias("ilat"), F.floor("lon").cast("int").alias("ilon"), "flt_key")
              .groupBy("day", *slot).agg(F.count_distinct("flt_key").alias("n")).checkpoint())
    slots = spark.range(1)
    for name, values in zip(slot, (range(24), CELL_ROWS, CELL_COLUMNS), strict=True):
        slots = slots.select("*", F.explode(F.array(*map(F.lit, values))).alias(name))
    first = F.lit(min(dates, default=None)).cast("date")
    earlier = counts.where(F.col("day") * SECONDS_PER_DAY < day_start(first))
    known = earlier.groupBy(*slot).agg(F.sum("n").alias("n"))
    expected = forecasts.expected_counts(known, slots.drop("id"), earlier.select("day").distinct().count())
    per_date = expected.withColumn("date", F.explode(F.array(*map(F.lit, dates)).cast("array<date>")))
    return (per_date.withColumn("day", F.unix_date("date").cast("bigint")).join(counts, ["day", *slot], "left")
            .select("date", *slot, F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "n_pred"))
