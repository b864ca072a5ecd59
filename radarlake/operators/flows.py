"""Terminal traffic: departure/arrival classification, trajectories and waypoint extracts.

A callsign's flow on a date comes from its first and last point in time order: a first point
at the on-ground altitude marker is a departure, otherwise a last point at the marker is an
arrival, otherwise unknown. One hash aggregation with min_by/max_by per (date, callsign)
computes it for every callsign at once; the aggregation combines map-side, so a callsign with
a large share of the points does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from radarlake.operators.joins import broadcast_if_small
from radarlake.operators.spatial import points_near_sites
from radarlake.sources.points import GROUND_ALTITUDE

FLOWS = ("departure", "arrival", "unknown")


def _time_order():
    # Order of points within a callsign: time, then line, then file (a total order).
    return F.struct("t", "line_no", "src_file")


def flow_classification(points: DataFrame, ground_alt: float = GROUND_ALTITUDE) -> DataFrame:
    """(date, ac_id, flow) for every callsign with a point with non-null callsign and time.

    Duplicated rows do not change first/last points, so points need not be de-duplicated."""
    usable = points.where(F.col("ac_id").isNotNull() & F.col("t").isNotNull())
    ends = usable.groupBy("date", "ac_id").agg(
        F.min_by("alt", _time_order()).alias("first_alt"),
        F.max_by("alt", _time_order()).alias("last_alt"),
    )
    flow = (F.when(F.col("first_alt") == F.lit(ground_alt), F.lit("departure"))
            .when(F.col("last_alt") == F.lit(ground_alt), F.lit("arrival"))
            .otherwise(F.lit("unknown")))
    return ends.select("date", "ac_id", flow.alias("flow"))


def flow_sizes(flows: DataFrame) -> DataFrame:
    """(date, flow, n): callsigns per class, all three classes for every classified date."""
    per_date = flows.groupBy("date").agg(*[F.count_if(F.col("flow") == f).alias(f) for f in FLOWS])
    stacked = per_date.select(
        "date",
        F.explode(F.array(*[F.struct(F.lit(f).alias("flow"), F.col(f).alias("n")) for f in FLOWS])).alias("s"),
    )
    return stacked.select("date", F.col("s.flow").alias("flow"), F.col("s.n").cast("bigint").alias("n"))


def trajectory_paths(points: DataFrame, flows: DataFrame) -> DataFrame:
    """Per classified (date, ac_id): flow, n points with a position, and the time-ordered path
    array of struct(t, lat, lon, alt). points must be de-duplicated."""
    usable = points.where(F.col("ac_id").isNotNull() & F.col("t").isNotNull())
    positioned = usable.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    paths = positioned.groupBy("date", "ac_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list(F.struct("t", "line_no", "src_file", "lat", "lon", "alt"))).alias("_path"),
    )
    out = flows.join(paths, ["date", "ac_id"], "left")
    path = F.transform(F.coalesce("_path", F.array().cast(paths.schema["_path"].dataType)),
                       lambda p: F.struct(p["t"].alias("t"), p["lat"].alias("lat"), p["lon"].alias("lon"),
                                          p["alt"].alias("alt")))
    return out.select("date", "ac_id", "flow", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), path.alias("path"))


def first_callsigns_of_class(points: DataFrame, flows: DataFrame, per_class: int = 100,
                             broadcast_rows: int = 1_000_000, dedupe_key: list[str] | None = None) -> DataFrame:
    """Points (with a position) of the first `per_class` callsigns, in binary callsign order, of
    each (date, flow). The per-group limit runs before the shuffle (window group limit).

    dedupe_key: when given, points may hold re-sent copies sharing these columns; they are removed
    after the join with the chosen callsigns, so only the chosen callsigns' points shuffle."""
    ordered = Window.partitionBy("date", "flow").orderBy(F.col("ac_id").cast("binary"))
    chosen = (flows.withColumn("_pos", F.row_number().over(ordered))
              .where(F.col("_pos") <= per_class).select("date", "ac_id", "flow"))
    chosen = broadcast_if_small(chosen, broadcast_rows)
    usable = points.where(F.col("ac_id").isNotNull() & F.col("t").isNotNull()
                          & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    picked = usable.join(chosen, ["date", "ac_id"])
    if dedupe_key:
        picked = picked.dropDuplicates(dedupe_key)
    return picked.select("flow", "src_file", "line_no", "date", "ac_id", "t", "lat", "lon", "alt")


def arrival_waypoint_points(points: DataFrame, flows: DataFrame, sites: DataFrame, half_width: float = 0.001,
                            dedupe_key: list[str] | None = None) -> DataFrame:
    """Points of arriving (date, callsign) pairs inside the closed box site ± half_width.

    The box join runs first (selective, bucketed on cells), then a semi-join with the arrivals.
    dedupe_key: as in points_near_sites."""
    near = points_near_sites(points, sites, half_width, shape="box", closed=True, dedupe_key=dedupe_key)
    arrivals = flows.where(F.col("flow") == "arrival").select("date", "ac_id")
    return near.join(arrivals, ["date", "ac_id"], "left_semi")
