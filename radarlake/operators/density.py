"""Space-time density frames: gridded counts, 2-D histograms and k-nearest-neighbour surfaces.

A frame is a time interval of a date's study window (by default 240 one-minute frames from
04:00 UTC). Frames are closed on both ends, so a point exactly on a frame boundary belongs to
two frames. Cells, bins and nodes are computed arithmetically per point; no per-cell query.
Dense, zero-filled frames are generated per (date, frame) from a map of that frame's non-zero
cells, which is bounded by the grid size, so the dense grid is never shuffled.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarlake.functions.columns import col_of, day_start
from radarlake.operators.joins import broadcast_if_small
from radarlake.session import checkpoint_root

# The per-group kNN functions run in Python workers. They are shipped with this module's code
# (pickled by value), so the workers need numpy and pandas but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class FrameWindow:
    """Frames i = 0..count-1 covering [day start + offset + step*i, ... + step*(i+1)]."""

    offset_s: int = 14400
    step_s: int = 60
    count: int = 240


@dataclass(frozen=True)
class StudyBox:
    """Latitude/longitude extent of the density grids, in degrees."""

    lat_lo: float = 32.0
    lat_hi: float = 38.0
    lon_lo: float = -88.0
    lon_hi: float = -78.0


DEFAULT_WINDOW = FrameWindow()
DEFAULT_BOX = StudyBox()


def frame_ids(t, date, window: FrameWindow = DEFAULT_WINDOW, closed: bool = True) -> Column:
    """Array of the frames of `date` that contain time t (two on a shared boundary when closed)."""
    u = col_of(t) - day_start(date) - F.lit(window.offset_s)
    k = F.floor(u / F.lit(window.step_s)).cast("int")
    on_edge = F.pmod(u, F.lit(window.step_s)) == 0
    ids = F.when(on_edge & F.lit(closed), F.array(k - 1, k)).otherwise(F.array(k))
    return F.filter(ids, lambda f: (f >= 0) & (f < window.count))


def with_frames(points: DataFrame, window: FrameWindow = DEFAULT_WINDOW, closed: bool = True) -> DataFrame:
    """One row per (point, frame it falls in); points outside every frame disappear."""
    return points.withColumn("frame", F.explode(frame_ids("t", "date", window, closed)))


def grid_node(a, lo: float, hi: float, n_nodes: int) -> Column:
    """Position of grid line a of n_nodes equally spaced lines from lo to hi: lo + a*(hi-lo)/(n-1)."""
    return F.lit(lo) + col_of(a).cast("double") * F.lit(hi - lo) / F.lit(n_nodes - 1)


def open_cell(p, lo: float, hi: float, n_nodes: int) -> Column:
    """Index c of the open cell node(c) < p < node(c+1), or null (outside, or on a grid line)."""
    p = col_of(p)
    guess = F.floor((p - F.lit(lo)) * F.lit(n_nodes - 1) / F.lit(hi - lo)).cast("int")
    result = F.lit(None).cast("int")
    for off in (1, -1, 0):
        c = guess + off
        ok = (c >= 0) & (c <= n_nodes - 2) & (p > grid_node(c, lo, hi, n_nodes)) & (p < grid_node(c + 1, lo, hi, n_nodes))
        result = F.when(ok, c).otherwise(result)
    return result


def closed_cells(p, lo: float, hi: float, n_nodes: int) -> Column:
    """Array of the closed cells node(c) <= p <= node(c+1) containing p (two on a grid line)."""
    p = col_of(p)
    guess = F.floor((p - F.lit(lo)) * F.lit(n_nodes - 1) / F.lit(hi - lo)).cast("int")
    cands = F.array(guess - 1, guess, guess + 1)
    return F.filter(cands, lambda c: (c >= 0) & (c <= n_nodes - 2)
                    & (p >= grid_node(c, lo, hi, n_nodes)) & (p <= grid_node(c + 1, lo, hi, n_nodes)))


def histogram_bin(p, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin over the closed range [lo, hi]; hi itself goes to the last bin, outside is null."""
    p = col_of(p)
    b = F.floor((p - F.lit(lo)) / F.lit((hi - lo) / bins)).cast("int")
    return F.when(p == F.lit(hi), F.lit(bins - 1)).when((p >= lo) & (p < hi), F.least(b, F.lit(bins - 1)))


def spread(frames: DataFrame, *cols: str) -> DataFrame:
    """Hash-spread a small per-frame table over all cores before it is expanded to grid cells.

    The frame table is tiny (one row per frame), so adaptive execution would otherwise leave it
    in one partition and a single task would generate every dense row. An explicit partition
    count is kept as given by adaptive execution."""
    n = max(1, frames.sparkSession.sparkContext.defaultParallelism * 2)
    return frames.repartition(n, *cols)


def frame_spine(dates: DataFrame, window: FrameWindow = DEFAULT_WINDOW) -> DataFrame:
    """Every (date, frame) of the given dates."""
    return dates.select("date", F.explode(F.sequence(F.lit(0), F.lit(window.count - 1))).alias("frame"))


def densify(counts: DataFrame, spine: DataFrame, ny: int, nx: int, value: str = "n") -> DataFrame:
    """Dense (date, frame, iy, ix, value) over the spine's frames, zero where counts has no row.

    counts holds non-zero cells only; per frame they are folded into one map (at most ny*nx
    entries), joined to the frame spine and expanded to every cell."""
    per_frame = counts.groupBy("date", "frame").agg(
        F.map_from_entries(F.collect_list(F.struct((F.col("iy") * nx + F.col("ix")).cast("int"), F.col(value)))).alias("_cells")
    )
    full = spread(spine.join(per_frame, ["date", "frame"], "left"), "date", "frame")
    full = full.select("date", "frame", "_cells", F.explode(F.sequence(F.lit(0), F.lit(ny * nx - 1))).alias("_cell"))
    return full.select(
        "date",
        F.col("frame").cast("int").alias("frame"),
        (F.col("_cell") / nx).cast("int").alias("iy"),
        (F.col("_cell") % nx).cast("int").alias("ix"),
        F.coalesce(F.try_element_at("_cells", F.col("_cell")), F.lit(0)).cast("bigint").alias(value),
    )


def grid_counts(points: DataFrame, box: StudyBox = DEFAULT_BOX, n_nodes: int = 64, closed_cell: bool = False,
                count_col: str | None = "ac_id", window: FrameWindow = DEFAULT_WINDOW,
                closed_frames: bool = True) -> DataFrame:
    """Sparse per-(date, frame, iy, ix) point counts on the cell grid between n_nodes grid lines.

    points: date, t, lat, lon (+ count_col). Open cells drop points on grid lines; closed cells
    count them in every cell they touch. count_col counts its non-null values only (None = rows).
    closed_frames=False makes frames half-open [start, end), so a point is in at most one frame."""
    usable = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t").isNotNull())
    framed = with_frames(usable, window, closed_frames)
    if closed_cell:
        framed = framed.withColumn("iy", F.explode(closed_cells("lat", box.lat_lo, box.lat_hi, n_nodes)))
        framed = framed.withColumn("ix", F.explode(closed_cells("lon", box.lon_lo, box.lon_hi, n_nodes)))
    else:
        framed = framed.withColumn("iy", open_cell("lat", box.lat_lo, box.lat_hi, n_nodes))
        framed = framed.withColumn("ix", open_cell("lon", box.lon_lo, box.lon_hi, n_nodes))
        framed = framed.where(F.col("iy").isNotNull() & F.col("ix").isNotNull())
    counter = F.count(count_col) if count_col else F.count(F.lit(1))
    return framed.groupBy("date", "frame", "iy", "ix").agg(counter.alias("n"))


def point_dates(points: DataFrame) -> DataFrame:
    """Distinct dates that have a usable point (non-null t, lat, lon)."""
    return (points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t").isNotNull())
            .select("date").where(F.col("date").isNotNull()).distinct())


def grid_frames(points: DataFrame, box: StudyBox = DEFAULT_BOX, n_nodes: int = 64, closed_cell: bool = False,
                count_col: str | None = "ac_id", window: FrameWindow = DEFAULT_WINDOW,
                closed_frames: bool = True, dates: DataFrame | None = None) -> DataFrame:
    """Dense zero-filled gridded counts for every frame of every date that has a point, or of the given dates."""
    counts = grid_counts(points, box, n_nodes, closed_cell, count_col, window, closed_frames)
    spine = frame_spine(point_dates(points) if dates is None else dates, window)
    return densify(counts, spine, n_nodes - 1, n_nodes - 1)


def grid_exact_second(points: DataFrame, box: StudyBox = DEFAULT_BOX, n_nodes: int = 64, count_col: str = "ac_id",
                      window: FrameWindow = DEFAULT_WINDOW) -> DataFrame:
    """Per exact second of the study window and open cell, the count of points (n > 0 only)."""
    start = day_start("date") + F.lit(window.offset_s)
    usable = points.where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t").isNotNull()
        & F.col("t").between(start, start + F.lit(window.step_s * window.count))
    )
    cells = usable.select(
        "date", "t", count_col,
        open_cell("lat", box.lat_lo, box.lat_hi, n_nodes).alias("iy"),
        open_cell("lon", box.lon_lo, box.lon_hi, n_nodes).alias("ix"),
    ).where(F.col("iy").isNotNull() & F.col("ix").isNotNull())
    return (cells.groupBy("date", "t", "iy", "ix").agg(F.count(count_col).alias("n"))
            .where(F.col("n") > 0))


def frame_peaks(points: DataFrame, box: StudyBox = DEFAULT_BOX, n_nodes: int = 64, count_col: str = "ac_id",
                window: FrameWindow = DEFAULT_WINDOW, dates: DataFrame | None = None) -> DataFrame:
    """Per (date, frame): the largest cell count and the points counted in any cell. dates: as in grid_frames."""
    counts = grid_counts(points, box, n_nodes, False, count_col, window)
    per_frame = counts.groupBy("date", "frame").agg(F.max("n").alias("peak"), F.sum("n").alias("n_points"))
    spine = frame_spine(point_dates(points) if dates is None else dates, window)
    return spine.join(per_frame, ["date", "frame"], "left").select(
        "date", F.col("frame").cast("int").alias("frame"),
        F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak"),
        F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
    )


def histogram_frames(points: DataFrame, box: StudyBox = DEFAULT_BOX, bins: int = 32,
                     window: FrameWindow = DEFAULT_WINDOW, dates: DataFrame | None = None) -> DataFrame:
    """Dense per-frame 2-D histogram of points over the closed box (outside points dropped). dates: as in grid_frames."""
    usable = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t").isNotNull())
    binned = with_frames(usable, window).select(
        "date", "frame",
        histogram_bin("lat", box.lat_lo, box.lat_hi, bins).alias("iy"),
        histogram_bin("lon", box.lon_lo, box.lon_hi, bins).alias("ix"),
    ).where(F.col("iy").isNotNull() & F.col("ix").isNotNull())
    counts = binned.groupBy("date", "frame", "iy", "ix").agg(F.count(F.lit(1)).alias("n"))
    spine = frame_spine(point_dates(points) if dates is None else dates, window)
    return densify(counts, spine, bins, bins)


# ---------------------------------------------------------------------------------------------
# k-nearest-neighbour density surfaces
#
# The value of a node is 1 / (sum of the distances to its k nearest points of the frame). One task
# handles one frame, or one chunk of a frame: the points of a frame are split by a hash of their
# row key into ceil(n / CHUNK_POINTS) chunks, so no task holds more than about CHUNK_POINTS
# points however many a frame has. "The k smallest distances" is an associative aggregate: a
# chunk returns the k smallest per node, and these partial lists are merged MERGE_FANOUT at a
# time until one list per node is left. Inside a task the candidates of each node are pruned
# with a grid of point counts, so a task's work follows the local density, not nodes x points.

# Points of one frame handled by one task.
CHUNK_POINTS = 200_000
# Partial k-nearest lists merged by one task per merge level.
MERGE_FANOUT = 32
# Dense output rows (nodes x frames) per task: of the kNN stage, where each task also carries a
# Python worker's start-up, and of the zero-fill stage, which is plain Spark.
OUTPUT_ROWS_PER_TASK = 8_000_000
ZERO_ROWS_PER_TASK = 2_000_000
# Node x point distances held in memory at once inside a task.
_MAX_PAIRS = 1_000_000
# Up to this many node x point pairs a frame is computed by brute force, without the pruning grid. Beyond some hundred
# points the grid is faster, and from there on the time of a frame hardly grows with its points.
_BRUTE_FORCE_PAIRS = 4_000_000

KNN_PART_SCHEMA = "day int, frame int, chunk int, iy int, vals array<double>"


def _smallest_on_rect(y0: int, y1: int, x0: int, x1: int, xs: np.ndarray, ys: np.ndarray, k: int) -> np.ndarray:
    """((y1-y0+1)*(x1-x0+1), k): for the nodes (iy, ix) of the rectangle y0..y1 x x0..x1 in row-major
    order, the k smallest Euclidean distances to the points, ascending, +inf padded where there
    are fewer than k points.

    Squared distances separate into (iy - y)^2 + (ix - x)^2, so one row and one column table of
    squares give all node x point pairs with one addition each; the k smallest squares are
    selected first and only those k are square-rooted (the root is monotonic, so the selection
    and the order are the same)."""
    ny, nx = y1 - y0 + 1, x1 - x0 + 1
    out = np.full((ny * nx, k), np.inf)
    n = xs.shape[0]
    kk = min(k, n)
    if kk == 0:
        return out
    dx = np.arange(x0, x1 + 1, dtype=np.float64)[:, None] - xs[None, :]
    dy = np.arange(y0, y1 + 1, dtype=np.float64)[:, None] - ys[None, :]
    dx2, dy2 = dx * dx, dy * dy
    step = max(1, _MAX_PAIRS // (nx * n))
    for r in range(0, ny, step):
        d2 = (dy2[r:r + step, None, :] + dx2[None, :, :]).reshape(-1, n)
        if n > 4 * kk:
            # Selecting first pays off only when most candidates are dropped.
            d2 = np.partition(d2, kk - 1, axis=1)[:, :kk]
        out[r * nx:(r + step) * nx, :kk] = np.sqrt(np.sort(d2, axis=1)[:, :kk])
    return out


def _tile_size(resolution: int, n_inside: int, k: int) -> int:
    """Side of the node tiles: about k points per tile on average, between 4 and R/8 nodes.

    Work per frame grows with (points per cell) x R^2 x side^2, the Python loop with (R/side)^2."""
    if n_inside == 0:
        return max(4, resolution // 8)
    side = float(np.sqrt(k * resolution * resolution / n_inside))
    return int(min(max(4, resolution // 8), max(4, 2 ** int(np.round(np.log2(side))))))


def k_smallest_distances(xs: np.ndarray, ys: np.ndarray, resolution: int, k: int) -> np.ndarray:
    """(R*R, k): for node (iy, ix) at row iy*R + ix, the k smallest distances to the points
    (x, y), ascending, +inf padded. Points may lie outside the node grid.

    Nodes are taken in square tiles. Point counts per unit cell (a summed-area table) give, per
    tile, the smallest ring m of cells around it that holds k points; every node of the tile then
    has its k nearest points closer than D = hypot(w + m, h + m) (w, h = tile width and height in
    nodes), so only points within D of the tile are candidates. Tiles whose grid holds fewer than
    k points take all points."""
    r = int(resolution)
    n = xs.shape[0]
    if n * r * r <= _BRUTE_FORCE_PAIRS:
        return _smallest_on_rect(0, r - 1, 0, r - 1, xs, ys, k)

    inside = (xs >= 0) & (xs < r) & (ys >= 0) & (ys < r)
    cells = np.zeros((r + 1, r + 1), dtype=np.int64)
    np.add.at(cells, (ys[inside].astype(np.int64) + 1, xs[inside].astype(np.int64) + 1), 1)
    sat = cells.cumsum(axis=0).cumsum(axis=1)

    size = _tile_size(r, int(inside.sum()), k)
    lo = np.arange(0, r, size)
    hi = np.minimum(lo + size - 1, r - 1)
    y_lo, x_lo = np.meshgrid(lo, lo, indexing="ij")
    y_hi, x_hi = np.meshgrid(hi, hi, indexing="ij")
    ring = np.full(y_lo.shape, -1, dtype=np.int64)
    for m in range(r):
        todo = ring < 0
        if not todo.any():
            break
        y0, y1 = np.clip(y_lo - m, 0, r - 1), np.clip(y_hi + m, 0, r - 1)
        x0, x1 = np.clip(x_lo - m, 0, r - 1), np.clip(x_hi + m, 0, r - 1)
        in_ring = sat[y1 + 1, x1 + 1] - sat[y0, x1 + 1] - sat[y1 + 1, x0] + sat[y0, x0]
        ring[todo & (in_ring >= k)] = m

    order = np.argsort(ys, kind="stable")
    ys_sorted, xs_sorted = ys[order], xs[order]
    out = np.empty((r * r, k))
    for (ty, tx), m in np.ndenumerate(ring):
        ny0, ny1, nx0, nx1 = int(y_lo[ty, tx]), int(y_hi[ty, tx]), int(x_lo[ty, tx]), int(x_hi[ty, tx])
        if m < 0:
            cand_x, cand_y = xs, ys
        else:
            reach = float(np.hypot(nx1 - nx0 + 1 + m, ny1 - ny0 + 1 + m)) * (1 + 1e-9) + 1e-9
            a = np.searchsorted(ys_sorted, ny0 - reach, side="left")
            b = np.searchsorted(ys_sorted, ny1 + reach, side="right")
            sx, sy = xs_sorted[a:b], ys_sorted[a:b]
            keep = (sx >= nx0 - reach) & (sx <= nx1 + reach)
            cand_x, cand_y = sx[keep], sy[keep]
        rows = np.arange(ny0, ny1 + 1)[:, None] * r + np.arange(nx0, nx1 + 1)[None, :]
        out[rows.ravel()] = _smallest_on_rect(ny0, ny1, nx0, nx1, cand_x, cand_y, k)
    return out


def merge_smallest(parts: np.ndarray, k: int) -> np.ndarray:
    """Merge partial lists: parts (p, nodes, k) -> (nodes, k), the k smallest per node, ascending."""
    joined = np.concatenate(list(parts), axis=1)
    if joined.shape[1] > k:
        joined = np.partition(joined, k - 1, axis=1)[:, :k]
    return np.sort(joined, axis=1)


def density_of(smallest: np.ndarray) -> np.ndarray:
    """1 / (sum of the k smallest distances, summed in ascending order); a zero sum gives +inf."""
    s = smallest.sum(axis=1)
    with np.errstate(divide="ignore"):
        return np.where(s == 0.0, np.inf, 1.0 / s)


def _final_schema(n_values: int) -> str:
    return "day int, frame int, chunk int, iy int, " + ", ".join(f"v{i} array<double>" for i in range(n_values))


def _densities(smallest: np.ndarray, ks: tuple[int, ...]) -> list[np.ndarray]:
    """Density for each k in ks from one ascending list of the max(ks) smallest distances."""
    return [density_of(smallest[:, :kk]) for kk in ks]


def _knn_chunk_fn(resolution: int, ks: tuple[int, ...], final: bool):
    """Per (day, frame, chunk) group: one row holding the final densities of all nodes for each k,
    in row-major node order with iy null (final=True), or per node row iy the flattened k smallest
    distances of every node of the row (final=False)."""
    k = max(ks)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        smallest = k_smallest_distances(pdf["x"].to_numpy(dtype=np.float64), pdf["y"].to_numpy(dtype=np.float64),
                                        resolution, k)
        head = {"day": int(pdf["day"].iat[0]), "frame": int(pdf["frame"].iat[0]), "chunk": int(pdf["chunk"].iat[0])}
        if final:
            out = {name: [value] for name, value in head.items()}
            out["iy"] = pd.array([None], dtype="Int32")
            for i, dens in enumerate(_densities(smallest, ks)):
                out[f"v{i}"] = [dens]
        else:
            out = {**head, "iy": np.arange(resolution, dtype=np.int32),
                   "vals": list(smallest.reshape(resolution, resolution * k))}
        return pd.DataFrame(out)
    return fn


def _knn_merge_fn(resolution: int, ks: tuple[int, ...], final: bool):
    """Per (day, frame, chunk group, iy): merge the partial lists of one node row."""
    k = max(ks)

    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = np.stack([np.asarray(v, dtype=np.float64).reshape(resolution, k) for v in pdf["vals"]])
        merged = merge_smallest(parts, k)
        out = {
            "day": [int(pdf["day"].iat[0])], "frame": [int(pdf["frame"].iat[0])], "chunk": [int(pdf["chunk"].iat[0])],
            "iy": [int(pdf["iy"].iat[0])],
        }
        if final:
            for i, dens in enumerate(_densities(merged, ks)):
                out[f"v{i}"] = [dens]
        else:
            out["vals"] = [merged.reshape(-1)]
        return pd.DataFrame(out)
    return fn


def knn_frames(view_points: DataFrame, frames: DataFrame, resolution: int, k,
               chunk_points: int = CHUNK_POINTS, fanout: int = MERGE_FANOUT,
               broadcast_rows: int = 1_000_000) -> DataFrame:
    """Dense kNN density (date, frame, iy, ix, value) on integer nodes 0..resolution-1.

    k: one neighbour count (column `value`) or a sequence of them (columns `value_k<k>`, all from
    one search at the largest k, since the k smallest distances start every shorter list).
    view_points: date, frame, x, y and pid, a row key hash that spreads a frame's points over chunks.
    frames: date, frame of every frame to output (frames with no point give zeros).
    A node whose frame has fewer than k points is 0; frames with fewer points than the smallest k
    are all zero and are generated without touching points.

    The points of the frames are checkpointed once, so that sizing and search read the source only once.
    One small job sizes the frames first (one row per frame); it decides how many chunks each
    frame gets and how many merge levels the largest frame needs. Frames of one chunk are
    finished in one step; the others go through the merge levels."""
    ks = (int(k),) if isinstance(k, int) else tuple(sorted(int(x) for x in k))
    names = ["value"] if isinstance(k, int) else [f"value_k{x}" for x in ks]
    final_schema = _final_schema(len(ks))
    checkpoint_root(view_points.sparkSession)
    pts = view_points.select(F.unix_date("date").alias("day"), "frame", "x", "y", "pid").checkpoint()
    sizes = (pts.groupBy("day", "frame").agg(F.count(F.lit(1)).alias("n_points"))
             .where(F.col("n_points") >= ks[0])
             .select("day", "frame", F.ceil(F.col("n_points") / F.lit(chunk_points)).cast("int").alias("n_chunks"))
             .checkpoint())
    stats = sizes.agg(F.count(F.lit(1)).alias("frames"), F.max("n_chunks").alias("most"),
                      F.sum("n_chunks").alias("groups")).first()
    full = F.broadcast(sizes) if stats["frames"] <= broadcast_rows else sizes
    most = int(stats["most"] or 1)
    # The point input is small next to the work and the dense output, so adaptive execution
    # would coalesce it into very few tasks. The task count follows the dense output instead
    # (about OUTPUT_ROWS_PER_TASK rows each, at least a few tasks per core), so that a task's rows
    # fit in memory wherever they are sorted or written.
    parallelism = pts.sparkSession.sparkContext.defaultParallelism
    nodes = resolution * resolution
    frames_with_points = int(stats["frames"] or 0)
    tasks = max(1, min(int(stats["groups"] or 1),
                       max(4 * parallelism, -(-frames_with_points * nodes // OUTPUT_ROWS_PER_TASK))))

    chunked = (pts.join(full, ["day", "frame"])
               .withColumn("chunk", F.pmod(F.col("pid"), F.col("n_chunks")).cast("int"))
               .repartition(tasks, "day", "frame", "chunk"))
    single = chunked.where(F.col("n_chunks") == 1).groupBy("day", "frame", "chunk").applyInPandas(
        _knn_chunk_fn(resolution, ks, final=True), final_schema)
    results = [single]
    if most > 1:
        level = chunked.where(F.col("n_chunks") > 1).groupBy("day", "frame", "chunk").applyInPandas(
            _knn_chunk_fn(resolution, ks, final=False), KNN_PART_SCHEMA)
        remaining = most
        while remaining > 1:
            remaining = -(-remaining // fanout)
            final = remaining == 1
            level = (level.withColumn("chunk", F.floor(F.col("chunk") / F.lit(fanout)).cast("int"))
                     .groupBy("day", "frame", "chunk", "iy")
                     .applyInPandas(_knn_merge_fn(resolution, ks, final=final),
                                    final_schema if final else KNN_PART_SCHEMA))
        results.append(level)
    computed = results[0] if len(results) == 1 else results[0].unionByName(results[1])
    # Rows hold a whole frame (iy null, row-major) or one node row (iy set). One output row per
    # node: explode the first value array; further k read the same position of their arrays.
    computed = computed.select(
        F.date_from_unix_date("day").alias("date"), "frame", "iy", *[f"v{i}" for i in range(1, len(ks))],
        F.posexplode("v0").alias("_pos", "_v0"),
    ).select(
        "date", "frame",
        F.coalesce(F.col("iy"), (F.col("_pos") / resolution).cast("int")).alias("iy"),
        F.when(F.col("iy").isNull(), F.col("_pos") % resolution).otherwise(F.col("_pos")).alias("ix"),
        F.col("_v0").alias(names[0]),
        *[F.element_at(F.col(f"v{i}"), F.col("_pos") + 1).alias(name) for i, name in enumerate(names) if i > 0])

    spine = frames.select(F.unix_date("date").alias("day"), "frame")
    empty = spine.join(full.select("day", "frame"), ["day", "frame"], "left_anti")
    # Zero frames: one more small count sizes their tasks the same way.
    zero_tasks = max(2 * parallelism, -(-empty.count() * nodes // ZERO_ROWS_PER_TASK))
    empty = empty.repartition(zero_tasks, "day", "frame")
    axis = F.sequence(F.lit(0), F.lit(resolution - 1))
    zeros = (empty.select("day", "frame", F.explode(axis).alias("iy"))
             .select(F.date_from_unix_date("day").alias("date"), "frame", "iy", F.explode(axis).alias("ix"),
                     *[F.lit(0.0).alias(name) for name in names]))
    out = computed.unionByName(zeros)
    return out.select("date", F.col("frame").cast("int"), F.col("iy").cast("int"), F.col("ix").cast("int"),
                      *[F.col(name).cast("double") for name in names])


def row_key_hash() -> Column:
    """Non-negative hash of a point's row key (src_file, line_no): a fixed chunk per point, so a
    re-run task puts every point in the same chunk again."""
    return F.abs(F.xxhash64("src_file", "line_no") % F.lit(1 << 30))


def box_view_points(points: DataFrame, resolution: int, box: StudyBox = DEFAULT_BOX,
                    window: FrameWindow = DEFAULT_WINDOW) -> DataFrame:
    """Framed points in fixed-box view coordinates x = (lon-lon_lo)/(lon_hi-lon_lo)*R, y likewise."""
    usable = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t").isNotNull())
    return with_frames(usable, window).select(
        "date", "frame", row_key_hash().alias("pid"),
        ((F.col("lon") - F.lit(box.lon_lo)) / F.lit(box.lon_hi - box.lon_lo) * F.lit(resolution)).alias("x"),
        ((F.col("lat") - F.lit(box.lat_lo)) / F.lit(box.lat_hi - box.lat_lo) * F.lit(resolution)).alias("y"),
    )


def knn_frames_fixed_box(points: DataFrame, resolution: int, k, box: StudyBox = DEFAULT_BOX,
                         window: FrameWindow = DEFAULT_WINDOW, dates: DataFrame | None = None) -> DataFrame:
    """Dense kNN density frames over the fixed box for every frame of every date with a point, or of the given dates."""
    view = box_view_points(points, resolution, box, window)
    return knn_frames(view, frame_spine(point_dates(points) if dates is None else dates, window), resolution, k)


def knn_frames_data_extent(points: DataFrame, resolution: int, k,
                           window: FrameWindow = DEFAULT_WINDOW) -> DataFrame:
    """kNN density frames whose view extent is each frame's own point bounds (frames with points)."""
    usable = points.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("t").isNotNull())
    checkpoint_root(points.sparkSession)
    framed = with_frames(usable, window).select("date", "frame", "lat", "lon", row_key_hash().alias("pid")).checkpoint()
    extent = framed.groupBy("date", "frame").agg(
        F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
        F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"),
    )

    def scaled(p, lo, hi):
        span = F.col(hi) - F.col(lo)
        return F.when(span == 0, F.lit(0.0)).otherwise((F.col(p) - F.col(lo)) / span * F.lit(resolution))

    view = framed.join(extent, ["date", "frame"]).select(
        "date", "frame", "pid", scaled("lon", "lon_min", "lon_max").alias("x"), scaled("lat", "lat_min", "lat_max").alias("y"))
    return knn_frames(view, extent.select("date", "frame"), resolution, k)
