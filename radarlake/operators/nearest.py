"""The k nearest points of many sites at once.

The plane is cut into tiles of about as many points each: strips of latitude, cut again by longitude. A site is first
searched in its own tile. How far away its k-th point is there tells which other tiles may hold a nearer one: mostly
none, else the site is searched in all of these and the best of what they find counts. So a task holds a few
tiles however many points there are, and no site meets all points.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarlake.sources.points import LINE_KEY

# The search runs in Python workers, which need numpy and pyarrow but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points of one tile, on average.
TILE_POINTS = 20_000
# Site x point distances held in memory at once.
MAX_PAIRS = 1_000_000


@dataclass(frozen=True)
class Tiles:
    """Strips of latitude between `lat_edges`, each cut at its own `lon_edges`. An edge belongs to the tile above it.

    bounds: per strip the least and greatest latitude and longitude of its points, which the outer tiles end at."""
    lat_edges: np.ndarray
    lon_edges: list[np.ndarray]
    bounds: np.ndarray

    def first(self) -> np.ndarray:
        """Number of the first tile of each strip."""
        return np.cumsum([0, *[len(edges) + 1 for edges in self.lon_edges]])

    def strip(self, lat: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.lat_edges, lat, "right")

    def of(self, lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
        """The tile of each position."""
        strip, tile, first = self.strip(lat), np.zeros(len(lat), np.int64), self.first()
        for s in np.unique(strip):
            tile[strip == s] = first[s] + np.searchsorted(self.lon_edges[s], lon[strip == s], "right")
        return tile

    def within(self, lat: np.ndarray, lon: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(position number, tile) of the tiles that may hold points at most `reach` away from each position."""
        found, first, reach = [], self.first(), reach * (1 + 1e-9) + 1e-9
        for s, (south, north, west, east) in enumerate(self.bounds):
            dy = np.maximum(np.maximum(south - lat, lat - north), 0)
            at = np.flatnonzero(dy <= reach)
            if not len(at):
                continue
            low = np.searchsorted(self.lon_edges[s], lon[at] - reach[at], "right")
            high = np.searchsorted(self.lon_edges[s], lon[at] + reach[at], "right")
            site, column = spans(low, high + 1)
            site, borders = at[site], np.r_[west, self.lon_edges[s], east]
            dx = np.maximum(np.maximum(borders[column] - lon[site], lon[site] - borders[column + 1]), 0)
            near = dx * dx + dy[site] * dy[site] <= reach[site] * reach[site]
            found.append((site[near], first[s] + column[near]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 2


def spans(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, value) for every value from start[i] up to but without end[i]."""
    length = end - start
    i = np.repeat(np.arange(len(start)), length)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(length) - length, length) + start[i]


def k_nearest(lat: np.ndarray, lon: np.ndarray, site_lat: np.ndarray, site_lon: np.ndarray, reach: np.ndarray,
              k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(site, point, dist) of the k points nearest to each site and at most `reach` away, nearest first, of equally far
    ones the first in the given order.

    Each site looks at the cell of a grid around it and the eight next to it. This is enough if its k-th point or its
    reach ends within one cell's side; the others go on with cells of twice the side."""
    found, todo = [], np.arange(len(site_lat))
    south, west = lat.min(), lon.min()
    size = max(lat.max() - south, lon.max() - west, 1e-9) * (1 + 1e-9)
    for level in range(math.ceil(math.log2(len(lat)) / 2) + 2, -1, -1):
        side, width = size / 2 ** level, 2 ** level + 6
        # Sites outside the grid fall into empty cells around it.
        row, column = (np.clip(np.floor((at[todo] - low) / side), -2, 2 ** level + 1).astype(np.int64) + 3
                       for at, low in ((site_lat, south), (site_lon, west)))
        cell = (((lat - south) / side).astype(np.int64) + 3) * width + ((lon - west) / side).astype(np.int64) + 3
        order = np.argsort(cell, kind="stable")
        cell = cell[order]
        middle = (row[:, None] + np.array([-1, 0, 1])) * width + column[:, None]
        low, high = np.searchsorted(cell, middle - 1, "left"), np.searchsorted(cell, middle + 1, "right")
        if level == 0:
            # The last cell holds all points, also for sites far from it.
            low[:], high[:] = 0, [len(lat), 0, 0]
        pairs = (high - low).sum(axis=1)
        closed = (reach[todo] < side * (1 - 1e-9)) | (level == 0)
        ready = np.flatnonzero((pairs >= k) | closed)
        done = closed.copy()
        for part in np.split(ready, np.flatnonzero(np.diff(np.cumsum(pairs[ready]) // MAX_PAIRS)) + 1):
            line, at = spans(low[part].ravel(), high[part].ravel())
            site, point = part[line // 3], order[at]
            dy, dx = site_lat[todo[site]] - lat[point], site_lon[todo[site]] - lon[point]
            dist = np.sqrt(dy * dy + dx * dx)
            near = dist <= reach[todo[site]]
            site, point, dist = site[near], point[near], dist[near]
            by = np.lexsort((point, dist, site))
            site, point, dist = site[by], point[by], dist[by]
            place = np.arange(len(site)) - np.searchsorted(site, site, "left")
            done[site[(place == k - 1) & (dist < side * (1 - 1e-9))]] = True
            best = (place < k) & done[site]
            found.append((todo[site[best]], point[best], dist[best]))
        todo = todo[~done]
        if not len(todo):
            break
    site, point, dist = (np.concatenate(part) for part in zip(*found, strict=True))
    by = np.argsort(site, kind="stable")
    return site[by], point[by], dist[by]


def _without_copies(points: pa.Table) -> pa.Table:
    """Points in the order of their lines, each once."""
    points = points.combine_chunks().sort_by([(name, "ascending") for name in LINE_KEY])
    file, line = (points.column(name).combine_chunks() for name in LINE_KEY)
    file = file.dictionary_encode().indices.to_numpy(zero_copy_only=False)
    line = line.to_numpy(zero_copy_only=False)
    return points.filter(pa.array(np.r_[True, (file[1:] != file[:-1]) | (line[1:] != line[:-1])][:len(line)]))


def _search(tiles: Tiles | None, k: int, names: list[str]):
    """Per tile, the k nearest points of its sites, with their place in `rank`. With tiles given, a site that other tiles
    may hold nearer points of comes back without points instead, once for each tile (`tile`) to be searched."""
    def fn(sites: pa.Table, points: pa.Table) -> pa.Table:
        at = [sites.column(name).to_numpy() for name in ("site_lat", "site_lon", "reach")]
        points = _without_copies(points)
        lat, lon = (points.column(name).to_numpy() for name in ("lat", "lon"))
        site = point = np.zeros(0, np.int64)
        dist = np.zeros(0)
        if len(lat) and len(sites):
            site, point, dist = k_nearest(lat, lon, *at, k)
        rank = np.arange(len(site)) - np.searchsorted(site, site, "left") + 1
        again = tile = np.zeros(0, np.int64)
        if tiles is not None and len(sites):
            reach = np.full(len(sites), np.inf)
            reach[site[rank == k]] = dist[rank == k]
            again, tile = tiles.within(at[0], at[1], reach)
            other = np.bincount(again, minlength=len(sites)) > 1
            # A site without points in its own tile has to look elsewhere, even if there is only one such place.
            other |= np.isinf(reach) & (len(tiles.bounds) + sum(map(len, tiles.lon_edges)) > 1)
            again, tile = again[other[again]], tile[other[again]]
            site, point, dist, rank = (part[~other[site]] for part in (site, point, dist, rank))
            at[2] = reach
        rows = np.r_[site, again]
        found = {"site": sites.column("site").take(pa.array(rows)), "site_lat": at[0][rows], "site_lon": at[1][rows],
                 "reach": at[2][rows], "tile": pa.array(np.r_[np.zeros(len(site), np.int64), tile], mask=np.arange(len(rows)) < len(site)),
                 "rank": pa.array(np.r_[rank, np.zeros(len(again), np.int64)].astype(np.int32)),
                 "dist": np.r_[dist, np.zeros(len(again))]}
        taken = pa.array(np.r_[point, np.zeros(len(again), np.int64)], mask=np.arange(len(rows)) >= len(site))
        return pa.table(found | {name: points.column(name).take(taken) for name in names})
    return fn


def _tiles(points: DataFrame, tile_points: int) -> Tiles:
    """Tiles for points (lat, lon), cut at approximate quantiles of all of them."""
    n = max(1, math.ceil(math.sqrt(points.count() / tile_points)))
    shares = F.array(*[F.lit(i / n) for i in range(1, n)]).cast("array<double>")

    def edges(name: str) -> Column:
        return (F.percentile_approx(name, shares) if n > 1 else F.array().cast("array<double>")).alias("edges")

    lat_edges = np.unique(np.array(points.agg(edges("lat")).first()["edges"] or [], float))
    strip = F.pandas_udf(lambda lat: pd.Series(np.searchsorted(lat_edges, lat, "right")), "long")
    rows = {row["strip"]: row for row in points.groupBy(strip("lat").alias("strip")).agg(
        edges("lon"), F.min("lat").alias("south"), F.max("lat").alias("north"), F.min("lon").alias("west"),
        F.max("lon").alias("east")).collect()}
    # A strip without points is out of every reach.
    return Tiles(lat_edges, [np.unique(np.array(rows[s]["edges"], float)) if s in rows else np.zeros(0) for s in range(len(lat_edges) + 1)],
                 np.array([[rows[s][name] for name in ("south", "north", "west", "east")] if s in rows else [np.nan] * 4
                           for s in range(len(lat_edges) + 1)]))


def nearest_points_of_sites(points: DataFrame, sites: DataFrame, k: int, tile_points: int = TILE_POINTS) -> DataFrame:
    """The k points nearest to each site by planar distance, ties by src_file then line_no: site, rank (1 to k), dist and
    the columns of the point. Fewer rows if there are fewer points.

    points: src_file, line_no, lat, lon (no nulls) and any other columns; copies may remain. sites: site (unique),
    lat, lon without nulls. A position that is not a number is near nothing."""
    numbers = ~F.isnan("lat") & ~F.isnan("lon")
    points, sites = points.where(numbers), sites.where(numbers)
    tiles, names = _tiles(points.select("lat", "lon"), tile_points), points.columns
    tile_of = F.pandas_udf(lambda lat, lon: pd.Series(tiles.of(lat.to_numpy(), lon.to_numpy())), "long")
    placed = points.withColumn("tile", tile_of("lat", "lon"))
    asked = sites.select("site", F.col("lat").alias("site_lat"), F.col("lon").alias("site_lon"),
                         F.lit(math.inf).alias("reach"), tile_of("lat", "lon").alias("tile"))
    schema = ("site string, site_lat double, site_lon double, reach double, tile long, rank int, dist double, "
              + ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in points.schema))

    def searched(wanted: DataFrame, over: Tiles | None) -> DataFrame:
        return wanted.groupBy("tile").cogroup(placed.groupBy("tile")).applyInArrow(_search(over, k, names), schema)

    first = searched(asked, tiles).checkpoint()
    again = searched(first.where(F.col("tile").isNotNull()).select(asked.columns), None)
    best = F.row_number().over(Window.partitionBy("site").orderBy("dist", *LINE_KEY))
    return (first.where(F.col("tile").isNull()).unionByName(again.withColumn("rank", best).where(F.col("rank") <= k))
            .select("site", "rank", "dist", *names))
