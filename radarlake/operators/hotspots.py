"""Hot spots: density clusters of positions (cores, their neighbours, and chains of cores).

Positions are dealt to cells so small that any two in one cell are neighbours. A cell with enough positions
consists of cores, whatever lies around it, so distances are only measured for the few positions of thin cells. Chains
are followed from cell to cell, not from core to core: two cells are linked once one pair of cores, one from each, is
close enough. So a crowded place costs no more than its number of positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarlake.functions.geo import planar_distance
from radarlake.operators.components import connected_components
from radarlake.operators.joins import bucket_of
from radarlake.session import checkpoint_root

KEY = ["src_file", "line_no"]
RADIUS = 0.1
MIN_NEIGHBOURS = 5
# Cells on either side that can hold a neighbour, and parts of a cell side that each send one core ahead.
REACH = 2
FINE = 6


def _around(name: str) -> Column:
    """The cells whose positions may be neighbours of one in this cell, itself included."""
    steps = F.sequence(F.lit(-REACH), F.lit(REACH))
    return F.flatten(F.transform(steps, lambda y: F.transform(steps, lambda x: F.struct(
        (F.col(name).cy + y).alias("cy"), (F.col(name).cx + x).alias("cx")))))


def _linked_cells(cores: DataFrame, radius: float, side: float) -> DataFrame:
    """(a, b): pairs of different cells that hold two cores, one each, at most radius apart."""
    near = planar_distance("a_at.lat", "a_at.lon", "b_at.lat", "b_at.lon") <= radius
    at = F.struct("lat", "lon")
    # One core from each part of a cell links most pairs of cells.
    ahead = cores.groupBy("cell", bucket_of("lat", side / FINE), bucket_of("lon", side / FINE)).agg(F.min(at).alias("at"))
    some = ahead.select(F.col("cell").alias("a"), F.col("at").alias("a_at"), F.explode(_around("cell")).alias("b")).where("a > b")
    links = (some.join(ahead.select(F.col("cell").alias("b"), F.col("at").alias("b_at")), "b").where(near)
             .select("a", "b").distinct().checkpoint())
    # For the other pairs, only cores within reach of the other cell's extent can decide.
    extent = cores.groupBy("cell").agg(F.min("lat").alias("y0"), F.max("lat").alias("y1"), F.min("lon").alias("x0"),
                                       F.max("lon").alias("x1"))
    box = F.struct("y0", "y1", "x0", "x1")
    others = extent.select(F.col("cell").alias("b"), box.alias("b_box"))
    open_pairs = (extent.select(F.col("cell").alias("a"), box.alias("a_box"), F.explode(_around("cell")).alias("b"))
                  .where("a > b").join(others, "b").join(links, ["a", "b"], "left_anti"))

    def within(of: str, other: str) -> DataFrame:
        lat, lon = (F.greatest(F.col(f"{other}_box.{axis}0") - F.col(name), F.col(name) - F.col(f"{other}_box.{axis}1"), F.lit(0.0))
                    for axis, name in (("y", "lat"), ("x", "lon")))
        # The margin covers rounding; the distance of the two cores decides.
        return (open_pairs.join(cores.select(F.col("cell").alias(of), "lat", "lon"), of)
                .where(lat * lat + lon * lon <= radius * radius * (1 + 1e-9)).select("a", "b", at.alias(f"{of}_at")).distinct())

    return links.unionByName(within("a", "b").join(within("b", "a"), ["a", "b"]).where(near).select("a", "b").distinct())


def hot_spots(events: DataFrame, radius: float = RADIUS, min_neighbours: int = MIN_NEIGHBOURS) -> DataFrame:
    """events with is_core, and the key of the first core of their hot spot (spot_file, spot_line; null outside any).

    events: src_file, line_no (one row per key), lat, lon (no nulls), and any other columns. Events at most `radius`
    degrees apart are neighbours, an event is its own neighbour, and one with min_neighbours of them is a core. Cores
    linked by a chain of neighbouring cores form a hot spot; others join that of their nearest core, the first by key
    among equally near ones."""
    checkpoint_root(events.sparkSession)
    side = radius / math.sqrt(2) * (1 - 1e-9)
    cell = F.struct(bucket_of("lat", side).alias("cy"), bucket_of("lon", side).alias("cx"))
    placed = events.select(*KEY, "lat", "lon", cell.alias("cell"))
    crowded = placed.groupBy("cell").agg((F.count("*") >= min_neighbours).alias("crowded"))
    placed = placed.join(crowded, "cell").checkpoint()
    # Events of thin cells look around.
    thin = placed.where("not crowded").select(*KEY, F.struct("lat", "lon").alias("at"), F.explode(_around("cell")).alias("cell"))
    dist = planar_distance("at.lat", "at.lon", "lat", "lon")
    counted = (thin.join(placed.select("cell", "lat", "lon"), "cell").where(dist <= radius)
               .groupBy(*KEY).agg((F.count("*") >= min_neighbours).alias("enough")))
    judged = (placed.join(counted, KEY, "left").withColumn("is_core", F.col("crowded") | F.coalesce("enough", F.lit(False)))
              .drop("crowded", "enough").checkpoint())
    cores = judged.where("is_core")
    components = connected_components(_linked_cells(cores, radius, side)).withColumnRenamed("node", "cell")
    cells = (cores.groupBy("cell").agg(F.min(F.struct(*KEY)).alias("first")).join(components, "cell", "left")
             .withColumn("component", F.coalesce("component", "cell")))
    spots = cells.groupBy("component").agg(F.min("first").alias("spot"))
    spot_of_cell = cells.select("cell", "component").join(spots, "component").select("cell", "spot").checkpoint()
    nearest = (thin.join(cores.select("cell", "lat", "lon", F.struct(*KEY).alias("core")), "cell").where(dist <= radius)
               .groupBy(*KEY).agg(F.min(F.struct(dist.alias("dist"), "core", "cell")).alias("nearest"))
               .select(*KEY, F.col("nearest.cell").alias("cell")))
    members = cores.select(*KEY, "is_core", "cell").unionByName(
        nearest.join(cores, KEY, "left_anti").select(*KEY, F.lit(False).alias("is_core"), "cell")).join(spot_of_cell, "cell")
    return (events.join(members.select(*KEY, "is_core", "spot"), KEY, "left")
            .select(*events.columns, F.coalesce("is_core", F.lit(False)).alias("is_core"),
                    F.col("spot.src_file").alias("spot_file"), F.col("spot.line_no").alias("spot_line")))
