"""Spatio-temporal analytics of radar surveillance tracks and flight events on Spark.

The package reads landed track points, flight headers, flight events and raw multi-record
track files, and answers box, radius, nearest-neighbour and distance-join queries, builds
per-event neighbourhood features, produces gridded, histogram and k-nearest-neighbour density
frames, and classifies terminal traffic into arrivals and departures. Every job is a
DataFrame plan over whole date ranges; there is no per-point loop on the Spark driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
