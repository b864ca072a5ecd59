"""Numbers of different callsigns per cell over any span of hours, from stored hourly sketches.

A distinct count can't be added up, but a HyperLogLog sketch of it can be merged. One sketch per hour and cell is
stored once; every window is then answered from the sketches, without reading points again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["ilat", "ilon"]
# 2^14 registers: a standard error of about 0.8 %.
SKETCH_BITS = 14
WINDOW_HOURS = 24


def hourly_summaries(points: DataFrame) -> DataFrame:
    """(hour, ilat, ilon, callsigns, n_points) for each hour since 1970 and one-degree cell with points.

    points: ac_id, t, lat and lon without nulls, copies removed. callsigns is a mergeable sketch."""
    return points.groupBy(F.floor(F.col("t") / 3600).alias("hour"), F.floor("lat").cast("int").alias("ilat"),
                          F.floor("lon").cast("int").alias("ilon")).agg(
        F.hll_sketch_agg("ac_id", F.lit(SKETCH_BITS)).alias("callsigns"), F.count("*").alias("n_points"))


def _factors(hours: int) -> list[int]:
    """Prime factors of a number, smallest first."""
    found, factor = [], 2
    while hours > 1:
        while hours % factor == 0:
            found.append(factor)
            hours //= factor
        factor += 1
    return found


def rolling_counts(summaries: DataFrame, hours: int = WINDOW_HOURS) -> DataFrame:
    """(hour, ilat, ilon, n_callsigns, n_points) of the `hours` hours that end with each hour, for every cell with a point
    in them, up to the last hour of the summaries.

    Windows grow by merging: of two hours, then of two such windows, and so on, so each sketch is copied as often as
    the factors of `hours` add up to, not once per hour."""
    last = summaries.agg(F.max("hour")).first()[0]
    merged, width = summaries, 1
    for factor in _factors(hours):
        ends = F.sequence(F.col("hour"), F.col("hour") + width * (factor - 1), F.lit(width).cast("bigint"))
        merged = (merged.withColumn("hour", F.explode(ends)).where(F.col("hour") <= F.lit(last)).groupBy("hour", *CELL)
                  .agg(F.hll_union_agg("callsigns").alias("callsigns"), F.sum("n_points").alias("n_points")))
        width *= factor
    return merged.select("hour", *CELL, F.hll_sketch_estimate("callsigns").alias("n_callsigns"), "n_points")
