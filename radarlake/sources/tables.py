"""Landed tables: one Parquet dataset per table below a data folder.

Track points, flight headers and flight events are the record-type-3 rows, record-type-2 rows
and event-file rows of the daily text files, landed with their source file name and line
number. `iff_lines` keeps the raw lines of the multi-record track files; `waypoints` holds the
approach fixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("track_points", "flight_headers", "flight_events", "iff_lines", "waypoints")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, files: Sequence[str] | None = None) -> DataFrame:
    """Read one landed table; Parquet keeps column pruning and filter pushdown.

    files: read only the rows of these source files. The names reach the scan, which skips what holds none of them."""
    table = spark.read.parquet(table_path(data_dir, name))
    return table if files is None else table.where(F.col("src_file").isin(list(files)))


def read_callsign_list(spark: SparkSession, path: str) -> DataFrame:
    """Distinct callsigns (column ac_id) of a text list with one quoted callsign per line, e.g.
    'DAL123': the second field of the line split at single quotes. Lines without one are skipped."""
    callsign = F.try_element_at(F.split("value", "'"), F.lit(2))
    return (spark.read.text(path).select(callsign.alias("ac_id"))
            .where(F.col("ac_id").isNotNull() & (F.col("ac_id") != "")).distinct())
