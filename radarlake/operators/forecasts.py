"""Forecasts learned from earlier dates: seconds until an arriving flight lands, and flights per hour and cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarlake.operators.joins import broadcast_if_small
from radarlake.session import checkpoint_root

# Steps in which arrivals are compared: 4000 feet, a quarter of a degree from the nearest fix, 50 knots.
ALTITUDE_STEP, DISTANCE_STEP, SPEED_STEP = 40.0, 0.25, 50.0
# The expected flights of an hour in a cell count as much as this many flights seen in it.
PRIOR_FLIGHTS = 5.0


def _nearest(sites: Sequence[tuple[float, float]]) -> Column:
    """Planar distance in degrees to the nearest of a short list of positions; null without any."""
    apart = [F.hypot(F.col("lat") - lat, F.col("lon") - lon) for lat, lon in sites]
    return F.array_min(F.array(*apart)) if apart else F.lit(None).cast("double")


def remaining_seconds(known: DataFrame, scored: DataFrame, sites: Sequence[tuple[float, float]]) -> DataFrame:
    """scored with pred_s, the seconds until landing that were usual for arrivals in the same state.

    known: flt_key, lat, lon, alt, speed, and rest_s, the whole seconds until the flight landed. scored: lat, lon, alt,
    speed and any other columns; each row is judged by itself. The state is the altitude, the distance from the nearest
    site and the speed, in steps. The median of the known rows in that state counts if they come from two flights or
    more; else the speed is left out, then the distance, then the altitude. Without known rows pred_s is 0. A missing
    value is a step of its own."""
    checkpoint_root(scored.sparkSession)
    steps = {"by_altitude": F.col("alt") / ALTITUDE_STEP, "by_distance": _nearest(sites) / DISTANCE_STEP,
             "by_speed": F.col("speed") / SPEED_STEP}
    steps = {name: F.coalesce(F.floor(step), F.lit(-1000)) for name, step in steps.items()}
    names = list(steps)
    # Landing takes a limited number of different whole seconds, so exact medians need little memory.
    usual = (known.withColumns(steps).rollup(*names)
             .agg(F.grouping_id().alias("left_out"), F.median("rest_s").alias("usual"),
                  (F.min("flt_key") != F.max("flt_key")).alias("several")).checkpoint())
    overall = usual.where(F.col("left_out") == 2 ** len(names) - 1).first()
    found, guesses = scored.withColumns(steps), []
    for n in range(len(names), 0, -1):
        level = usual.where(F.col("several") & (F.col("left_out") == 2 ** (len(names) - n) - 1))
        found = found.join(broadcast_if_small(level.select(*names[:n], F.col("usual").alias(f"usual_{n}"))), names[:n], "left")
        guesses.append(F.col(f"usual_{n}"))
    last = F.lit(0.0 if overall is None or overall["usual"] is None else overall["usual"])
    return found.select(*scored.columns, F.coalesce(*guesses, last).alias("pred_s"))


def expected_counts(known: DataFrame, slots: DataFrame, days: int) -> DataFrame:
    """slots (hour, ilat, ilon) with n_pred, the flights to expect there on one day.

    known: hour, ilat, ilon and n, the flights counted in each slot over `days` days. The first guess is the cell's
    share of all flights times the hour's flights. The more flights it stands for, the more the slot's own count
    decides (mean of a gamma-Poisson model). Without known flights n_pred is 0."""
    whole = Window.partitionBy("everything")
    filled = (slots.join(known, ["hour", "ilat", "ilon"], "left").withColumn("seen", F.coalesce("n", F.lit(0)))
              .withColumn("everything", F.lit(1))
              .withColumn("usual", F.sum("seen").over(Window.partitionBy("hour")) * F.sum("seen").over(Window.partitionBy("ilat", "ilon"))
                          / F.nullif(F.sum("seen").over(whole), F.lit(0))))
    mean = F.col("usual") * (F.col("seen") + PRIOR_FLIGHTS) / (F.col("usual") + PRIOR_FLIGHTS) / max(days, 1)
    return filled.select("hour", "ilat", "ilon", F.coalesce(mean, F.lit(0.0)).alias("n_pred"))
