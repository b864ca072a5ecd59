"""How busy sectors and approaches are: flights per control sector, and the spacing of arrivals over a fix."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarlake.functions.columns import SECONDS_PER_DAY
from radarlake.operators.flights import ORDER, in_day_blocks
from radarlake.session import checkpoint_root
from radarlake.sources.points import GROUND_ALTITUDE

SECTOR = ["facility", "sector"]
QUARTER_HOUR = 900


def sector_load(points: DataFrame) -> DataFrame:
    """(facility, sector, t_start, flights, peak, entries) per control sector and quarter hour with points: different
    flights, most different flights in one minute, and points at which a flight comes from another sector or appears.

    points: flt_key, facility, sector, t, src_file, line_no without nulls; copies may remain. A day of a flight is first
    reduced to its minutes per sector; where its days meet, the last sector of the day before decides."""
    checkpoint_root(points.sparkSession)
    place, day = F.struct(*SECTOR), Window.partitionBy("flt_key", "block").orderBy(*ORDER)
    minutes = (in_day_blocks(points, "flt_key").withColumn("entered", (place != F.lag(place).over(day)).cast("int"))
               .groupBy("flt_key", "block", F.floor(F.col("t") / 60).alias("minute"), *SECTOR)
               .agg(F.sum(F.coalesce("entered", F.lit(0))).alias("entries"), F.min(F.struct(*ORDER)).alias("first"),
                    F.max(F.struct(*ORDER)).alias("last")).checkpoint())
    days = minutes.groupBy("flt_key", "block").agg(F.min_by(F.struct(*SECTOR, "minute"), "first").alias("at"),
                                                   F.max_by(place, "last").alias("left"))
    before = F.lag("left").over(Window.partitionBy("flt_key").orderBy("block"))
    seams = days.withColumn("before", before).where(
        F.col("before").isNull() | (F.struct("at.facility", "at.sector") != F.col("before"))).select(
        "flt_key", "at.*", F.lit(1).cast("bigint").alias("entries"))
    minute = F.pmod("minute", F.lit(QUARTER_HOUR // 60)).cast("int")
    flights = (minutes.select("flt_key", *SECTOR, "minute", "entries").unionByName(seams)
               .groupBy(*SECTOR, (F.floor(F.col("minute") * 60 / QUARTER_HOUR) * QUARTER_HOUR).alias("t_start"), "flt_key")
               .agg(F.sum("entries").alias("entries"), F.bit_or(F.call_function("shiftleft", F.lit(1), minute)).alias("minutes")))
    present = [F.count_if(F.col("minutes").bitwiseAND(1 << i) != 0) for i in range(QUARTER_HOUR // 60)]
    return flights.groupBy(*SECTOR, "t_start").agg(F.count("*").alias("flights"), F.greatest(*present).alias("peak"),
                                                   F.sum("entries").alias("entries"))


def arriving_flights(points: DataFrame, ground_alt: float = GROUND_ALTITUDE) -> DataFrame:
    """(flt_key, t_last, last_file) of the flights that end on the ground but don't start there, with time and file of
    their last point. points: flt_key, t, src_file, line_no, alt."""
    ends = points.groupBy("flt_key").agg(F.min_by("alt", F.struct(*ORDER)).alias("first"), F.max_by("alt", F.struct(*ORDER)).alias("last"),
                                         F.max(F.struct(*ORDER)).alias("end"))
    return ends.where((F.col("last") == ground_alt) & ~F.coalesce(F.col("first") == ground_alt, F.lit(False))).select(
        "flt_key", F.col("end.t").alias("t_last"), F.col("end.src_file").alias("last_file"))


def arrival_spacing(passes: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(waypoint, flt_key, seq, t_pass, dist, prev_flt, gap_s): the arrivals over each fix in sequence, each at its point
    nearest to the fix, with the flight ahead and the seconds since it passed.

    passes: waypoint, flt_key, dist, t, src_file, line_no. The sequence is counted day by day and continued across
    days, so a busy fix is spread over many tasks."""
    checkpoint_root(passes.sparkSession)
    nearest = (passes.join(arrivals, "flt_key", "left_semi").groupBy("waypoint", "flt_key")
               .agg(F.min(F.struct("dist", *ORDER)).alias("p"))
               .select("waypoint", "flt_key", F.col("p.t").alias("t_pass"), "p.dist",
                       F.floor(F.col("p.t") / SECONDS_PER_DAY).alias("day")).checkpoint())
    ahead = F.struct("t_pass", "flt_key")
    days = nearest.groupBy("waypoint", "day").agg(F.count("*").alias("n"), F.max(ahead).alias("last"))
    earlier = Window.partitionBy("waypoint").orderBy("day")
    carried = days.select("waypoint", "day", F.coalesce(F.sum("n").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                          .alias("passed"), F.lag("last").over(earlier).alias("last"))
    order = Window.partitionBy("waypoint", "day").orderBy("t_pass", "flt_key")
    return (nearest.join(carried, ["waypoint", "day"])
            .withColumn("previous", F.coalesce(F.lag(ahead).over(order), "last"))
            .select("waypoint", "flt_key", (F.col("passed") + F.row_number().over(order)).alias("seq"), "t_pass", "dist",
                    F.col("previous.flt_key").alias("prev_flt"), (F.col("t_pass") - F.col("previous.t_pass")).alias("gap_s")))
