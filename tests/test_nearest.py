"""Nearest points of many sites, against a search of all pairs."""

import numpy as np
import pandas as pd

from radarlake.operators.nearest import nearest_points_of_sites


def test_sites_find_their_nearest_points_across_tiles(spark):
    # Made-up positions: a crowd, a coarse lattice with many equal distances, and copies of both.
    rng = np.random.default_rng(7)
    lat = np.r_[rng.normal(34, 0.01, 500), np.repeat(np.arange(30.0, 40), 10), 34.0, 34.0]
    lon = np.r_[rng.normal(-84, 0.01, 500), np.tile(np.arange(-90.0, -80), 10), -84.0, -84.0]
    points = pd.DataFrame({"src_file": [f"f{i % 3}" for i in range(len(lat))], "line_no": np.arange(len(lat)), "lat": lat, "lon": lon})
    sites = pd.DataFrame({"lat": np.r_[rng.uniform(30, 40, 100), lat[:50], lat[500:550] + 0.5, 0.0, 34.0, 89.0],
                          "lon": np.r_[rng.uniform(-90, -80, 100), lon[:50], lon[500:550] + 0.5, 0.0, 170.0, -84.0]})
    sites["site"] = [f"s{i}" for i in range(len(sites))]
    pairs = sites.merge(points, "cross", suffixes=("_site", ""))
    pairs["dist"] = np.sqrt((pairs.lat_site - pairs.lat) ** 2 + (pairs.lon_site - pairs.lon) ** 2)
    pairs = pairs.sort_values(["site", "dist", "src_file", "line_no"])
    pairs["rank"] = pairs.groupby("site").cumcount() + 1
    columns = ["site", "rank", "src_file", "line_no", "dist"]

    sent = spark.createDataFrame(pd.concat([points, points[::7]]))
    for k, tile_points in ((5, 10), (5, 100_000), (700, 50)):
        found = nearest_points_of_sites(sent, spark.createDataFrame(sites), k, tile_points).select(columns).toPandas()
        expected = pairs[pairs["rank"] <= k][columns].reset_index(drop=True)
        found = found.sort_values(["site", "rank"]).reset_index(drop=True)
        pd.testing.assert_frame_equal(found, expected, check_dtype=False, check_exact=True)
