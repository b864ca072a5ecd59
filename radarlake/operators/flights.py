"""Whole flights: length and extent, single legs of a callsign, and the approach fix passed last.

Ordered work along a track is done in blocks of a day. Each block is reduced to a few rows, and only these are put
in order for the whole flight or callsign, so a track of any length is spread over many tasks and read once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarlake.functions.columns import SECONDS_PER_DAY
from radarlake.functions.geo import haversine_km
from radarlake.sources.points import GROUND_ALTITUDE, LINE_KEY

ORDER = ["t", "src_file", "line_no"]
# A callsign silent for longer than this starts a new leg.
LEG_GAP = 600
# Points or events put in order by one task, on average. They are held in memory for that.
TASK_POINTS = 100_000


def dealt_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Points or events partitioned by keys into as many tasks as keep each at about TASK_POINTS, however many there are."""
    tasks = math.ceil(rows.count() / TASK_POINTS)
    return rows.repartition(max(tasks, rows.sparkSession.sparkContext.defaultParallelism), *keys)


def in_day_blocks(points: DataFrame, key: str) -> DataFrame:
    """Points without copies, partitioned by key and day of t. Copies share both, so one shuffle serves the removal of
    copies and the ordered work."""
    days = dealt_by(points.withColumn("block", F.floor(F.col("t") / SECONDS_PER_DAY)), key, "block")
    return days.dropDuplicates([key, "block", *LINE_KEY])


def track_lengths(points: DataFrame) -> DataFrame:
    """Per flt_key: n_points, t_first, t_last, max_alt (as stored) and km, the sum of great-circle distances between
    successive points with time and position.

    points: flt_key, src_file, line_no, t, lat, lon, alt; copies may remain."""
    usable = F.col("t").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    placed = in_day_blocks(points, "flt_key").withColumn("at", F.when(usable, F.struct("lat", "lon")))
    before = Window.partitionBy("flt_key", "block").orderBy(*ORDER).rowsBetween(Window.unboundedPreceding, -1)
    steps = placed.withColumn("previous", F.last("at", ignorenulls=True).over(before))
    order = F.when(usable, F.struct(*ORDER))
    blocks = steps.groupBy("flt_key", "block").agg(
        F.count("*").alias("n_points"), F.min("t").alias("t_first"), F.max("t").alias("t_last"), F.max("alt").alias("max_alt"),
        F.sum(haversine_km("previous.lat", "previous.lon", "at.lat", "at.lon")).alias("km"),
        F.min_by("at", order).alias("first_at"), F.max_by("at", order).alias("last_at"))
    earlier = Window.partitionBy("flt_key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    joined = blocks.withColumn("previous", F.last("last_at", ignorenulls=True).over(earlier))
    bridge = haversine_km("previous.lat", "previous.lon", "first_at.lat", "first_at.lon")
    return joined.groupBy("flt_key").agg(
        F.sum("n_points").alias("n_points"), F.min("t_first").alias("t_first"), F.max("t_last").alias("t_last"),
        F.max("max_alt").alias("max_alt"),
        F.sum(F.coalesce("km", F.lit(0.0)) + F.coalesce(bridge, F.lit(0.0))).alias("km"))


def flight_legs(points: DataFrame, gap: int = LEG_GAP, ground_alt: float = GROUND_ALTITUDE) -> DataFrame:
    """(ac_id, leg, t_first, t_last, n, flow) of each leg: the points of a callsign between silences of over `gap` seconds.

    points: ac_id, src_file, line_no, t (both ac_id and t without nulls), alt; copies may remain. A leg that starts on
    the ground is a departure, else one that ends there an arrival, else it is unknown."""
    day = Window.partitionBy("ac_id", "block").orderBy(*ORDER)
    since = F.col("t") - F.lag("t").over(day)
    parts = (in_day_blocks(points, "ac_id").withColumn("starts", (since > gap).cast("int"))
             .withColumn("part", F.sum(F.coalesce("starts", F.lit(0))).over(day))
             .groupBy("ac_id", "block", "part").agg(
                 F.min("t").alias("t_first"), F.max("t").alias("t_last"), F.count("*").alias("n"),
                 F.min_by("alt", F.struct(*ORDER)).alias("first_alt"), F.max_by("alt", F.struct(*ORDER)).alias("last_alt")))
    # A leg that goes on past the end of a day has a part on either side.
    in_order = Window.partitionBy("ac_id").orderBy("block", "part")
    apart = F.col("t_first") - F.lag("t_last").over(in_order) > gap
    legs = (parts.withColumn("starts", F.coalesce(apart, F.lit(True)).cast("int"))
            .withColumn("leg", F.sum("starts").over(in_order))
            .groupBy("ac_id", "leg").agg(
                F.min("t_first").alias("t_first"), F.max("t_last").alias("t_last"), F.sum("n").alias("n"),
                F.min_by("first_alt", F.struct("block", "part")).alias("first_alt"),
                F.max_by("last_alt", F.struct("block", "part")).alias("last_alt")))
    flow = (F.when(F.col("first_alt") == ground_alt, "departure").when(F.col("last_alt") == ground_alt, "arrival")
            .otherwise("unknown"))
    return legs.select("ac_id", "leg", "t_first", "t_last", "n", flow.alias("flow"))


def last_passes(events: DataFrame, passes: DataFrame) -> DataFrame:
    """events with the latest pass of a fix by the same flight at or before te: waypoint, airport and t_pass, or nulls.

    events: flt_key, te and any other columns. passes: flt_key, t, dist, waypoint, airport. Of passes in one second the
    nearest counts, then the first by name. This is an as-of join: passes and events of a flight are put in one order
    and each event takes the last pass before it, so no event meets all passes."""
    nearest = passes.groupBy("flt_key", "t").agg(F.min(F.struct("dist", "waypoint", "airport")).alias("pass")).select(
        "flt_key", F.col("t").alias("te"), F.struct("t", "pass.waypoint", "pass.airport").alias("pass"))
    both = events.withColumn("is_event", F.lit(True)).unionByName(
        nearest.withColumn("is_event", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("flt_key").orderBy("te", "is_event").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn("last", F.last("pass", ignorenulls=True).over(so_far)).where("is_event")
            .select(*events.columns, "last.waypoint", "last.airport", F.col("last.t").alias("t_pass")))
