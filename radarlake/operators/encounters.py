"""Encounters of flights: states interpolated to common instants, and pairs of flights close to each other.

Tracks report at different seconds, so two flights can only be compared at instants at which both have a
position. Every flight gets a state at each multiple of a step, linear in time between the two reports around it.
Pairs then come from an equi-join on instant and cell: one side stays in its own cell, the other goes to each cell
that its search radius touches, so flights far apart never meet.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarlake.functions.geo import EARTH_RADIUS_KM, haversine_km
from radarlake.operators.joins import bucket_of, bucket_range
from radarlake.operators.spatial import cap_lon_half_width

# En-route minimum: 5 nautical miles, or 1000 feet (altitudes are in hundreds of feet).
MIN_KM = 9.26
MIN_ALT = 10.0
# Seconds between two instants, and longest time between two reports that a state may bridge.
STEP = 10
MAX_GAP = 60
# A flight is worked through in blocks of an hour, so no task holds a whole flight, however long it lasts.
BLOCK_SECONDS = 3600
# Side of a cell in degrees. It divides 360, so that cells meet at the date line.
CELL = 0.5


def flight_states(points: DataFrame, step: int = STEP, max_gap: int = MAX_GAP) -> DataFrame:
    """(flt_key, at, lat, lon, alt): the state of each flight at every multiple of `step` seconds.

    points: flt_key, t, src_file, line_no, lat, lon, alt without nulls; copies may remain. Of several points of a flight
    in one second the first by file and line counts. There is no state between reports over max_gap seconds apart."""
    block = F.floor(F.col("t") / BLOCK_SECONDS)
    # The first points of a block also go to the block before, where they end the last stretch.
    blocks = F.when(F.pmod("t", F.lit(BLOCK_SECONDS)) < max_gap, F.array(block, block - 1)).otherwise(F.array(block))
    reports = (points.withColumn("block", F.explode(blocks)).repartition("flt_key", "block")
               .groupBy("flt_key", "block", "t").agg(F.min(F.struct("src_file", "line_no", "lat", "lon", "alt")).alias("p")))
    following = F.lead(F.struct("t", "p.lat", "p.lon", "p.alt")).over(Window.partitionBy("flt_key", "block").orderBy("t"))
    stretches = reports.withColumn("q", following).where(F.col("block") == block)
    first = F.col("t") + F.pmod(-F.col("t"), F.lit(step))
    last = F.when(F.col("q.t") - F.col("t") <= max_gap, F.col("q.t") - 1).otherwise(F.col("t"))
    at = stretches.withColumn("at", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step).cast("bigint")))))
    share = (F.col("at") - F.col("t")) / (F.col("q.t") - F.col("t"))

    def between(name: str):
        start = F.col(f"p.{name}")
        return F.coalesce(start + (F.col(f"q.{name}") - start) * share, start).alias(name)

    return at.select("flt_key", "at", between("lat"), between("lon"), between("alt"))


def separation_losses(states: DataFrame, min_km: float = MIN_KM, min_alt: float = MIN_ALT) -> DataFrame:
    """One row per pair of flights (flt_a < flt_b) that were under min_km and min_alt apart at the same instant: the
    number of such instants, the first and last of them, and the smallest distance."""
    radius = math.degrees(min_km / EARTH_RADIUS_KM) + 1e-9
    around, columns = round(360 / CELL), F.struct("lat", "lon", "alt")
    width = cap_lon_half_width("lat", radius) + 1e-9
    own_cell = F.pmod(bucket_of("lon", CELL), F.lit(around))
    near_cells = F.array_distinct(F.transform(bucket_range(F.col("lon") - width, F.col("lon") + width, CELL),
                                              lambda x: F.pmod(x, F.lit(around))))
    a = (states.select("at", F.col("flt_key").alias("flt_a"), columns.alias("a"), "lat", near_cells.alias("near"))
         .withColumn("cy", F.explode(bucket_range(F.col("lat") - radius, F.col("lat") + radius, CELL)))
         .withColumn("cx", F.explode("near")).drop("lat", "near"))
    b = states.select("at", F.col("flt_key").alias("flt_b"), columns.alias("b"), bucket_of("lat", CELL).alias("cy"),
                      own_cell.alias("cx"))
    met = (a.join(b, ["at", "cy", "cx"]).where("flt_a < flt_b").where(F.abs(F.col("a.alt") - F.col("b.alt")) < min_alt)
           .withColumn("km", haversine_km("a.lat", "a.lon", "b.lat", "b.lon")).where(F.col("km") < min_km))
    return met.groupBy("flt_a", "flt_b").agg(F.count("*").alias("n"), F.min("at").alias("t_first"),
                                            F.max("at").alias("t_last"), F.min("km").alias("min_km"))
