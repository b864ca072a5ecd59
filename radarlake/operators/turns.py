"""Full circles in a flight's track: holding patterns and loops, found from the reported courses alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarlake.operators.flights import ORDER, dealt_by

# A circle is a turn of 360 degrees within 20 minutes. Courses are compared in tenths of a degree.
CIRCLE = 3600
CIRCLE_SECONDS = 1200
BLOCK_SECONDS = 3600


def full_circles(points: DataFrame, seconds: int = CIRCLE_SECONDS, block: int = BLOCK_SECONDS) -> DataFrame:
    """(flt_key, t_start, t_end, direction) of each flight's first full circle: it ends at the first point before which
    the flight turned by 360 degrees to one side within `seconds`, and starts at the last point from which it did.

    points: flt_key, t, src_file, line_no, course (in degrees) without nulls; copies may remain. Turns to the left and
    right cancel out. A track is cut into blocks of time, each with the `seconds` before it, so that a circle never
    needs a second block and a flight of any length is spread over many tasks."""
    own = F.floor(F.col("t") / block)
    # The end of a block is also needed by circles that end in the next one.
    blocks = F.array_distinct(F.array(own, F.floor((F.col("t") + seconds) / block)))
    if seconds > block:
        raise ValueError("a block must be at least as long as a circle may take")
    tenths = F.round(F.col("course") * 10).try_cast("bigint")
    rows = dealt_by(points.select("flt_key", *ORDER, tenths.alias("tenths"), own.alias("own"), F.explode(blocks).alias("block"))
                    .where(F.col("tenths").isNotNull()), "flt_key", "block").dropDuplicates(["flt_key", "block", "src_file", "line_no"])
    track = Window.partitionBy("flt_key", "block").orderBy(*ORDER)
    turn = F.pmod(F.col("tenths") - F.lag("tenths").over(track) + CIRCLE // 2, F.lit(CIRCLE)) - CIRCLE // 2
    headed = (rows.withColumn("turn", F.coalesce(turn, F.lit(0)))
              .withColumn("turned", F.sum("turn").over(track.rowsBetween(Window.unboundedPreceding, 0))))
    # Extremes over the seconds before, and over the earlier points of the same second.
    recent = Window.partitionBy("flt_key", "block").orderBy("t").rangeBetween(-seconds, -1)
    same = Window.partitionBy("flt_key", "block", "t").orderBy("src_file", "line_no").rowsBetween(Window.unboundedPreceding, -1)
    least = F.least(F.min("turned").over(recent), F.min("turned").over(same))
    most = F.greatest(F.max("turned").over(recent), F.max("turned").over(same))
    ends = (headed.withColumn("least", least).withColumn("most", most)
            .where((F.col("block") == F.col("own"))
                   & ((F.col("turned") - F.col("least") >= CIRCLE) | (F.col("most") - F.col("turned") >= CIRCLE)))
            .groupBy("flt_key").agg(F.min(F.struct(*ORDER, "block", "turned")).alias("end"))
            .select("flt_key", "end.block", "end"))
    by = F.col("end.turned") - F.col("turned")
    before = F.struct(*ORDER) < F.struct(*[F.col(f"end.{name}").alias(name) for name in ORDER])
    return (headed.join(ends, ["flt_key", "block"])
            .where(before & (F.col("t") >= F.col("end.t") - seconds) & (F.abs(by) >= CIRCLE))
            .groupBy("flt_key", F.col("end.t").alias("t_end")).agg(F.max(F.struct(*ORDER, by.alias("by"))).alias("start"))
            .select("flt_key", F.col("start.t").alias("t_start"), "t_end",
                    F.when(F.col("start.by") > 0, "right").otherwise("left").alias("direction")))
