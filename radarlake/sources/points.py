"""Typed, de-duplicated views of the landed tables.

Re-sent copies of a line share (src_file, line_no) and are equal in every column, so removing
them is a de-duplication on that key. Row filters commute with it (copies are equal), so callers
pass their filter in `where` and it is applied before the shuffle, where the Parquet scan can
also use it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from radarlake.functions.columns import file_date, null_marker_to_null, number, whole_seconds

LINE_KEY = ["src_file", "line_no"]

# Columns of the curated point table.
POINT_COLUMNS = ["src_file", "line_no", "date", "flt_key", "ac_id", "t", "lat", "lon", "alt"]
# Point columns most queries return.
POINT_OUTPUT = ["src_file", "line_no", "date", "ac_id", "t", "lat", "lon", "alt"]

EVENT_COLUMNS = ["src_file", "line_no", "date", "ac_id", "ev_type", "t_ev", "te", "lat", "lon"]

# Event classes studied as prediction targets: loops and go-arounds.
TARGET_EVENT_TYPES = ("EV_LOOP", "EV_GOA")

# Altitude marker (hundreds of feet) reported by aircraft on the ground.
GROUND_ALTITUDE = 10.06


def typed_points(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Track-point rows with derived columns; one output row per input row."""
    cols = [
        F.col("src_file"),
        F.col("line_no"),
        file_date("src_file").alias("date"),
        F.col("fltKey").alias("flt_key"),
        F.col("acId").alias("ac_id"),
        whole_seconds("recTime").alias("t"),
        F.col("lat"),
        F.col("lon"),
        F.col("alt"),
    ]
    return raw.select(*cols, *[F.col(c) for c in extra])


def distinct_points(raw: DataFrame, where: Column | None = None, columns: Iterable[str] = POINT_COLUMNS,
                    extra: Iterable[str] = ()) -> DataFrame:
    """Distinct track points (re-sent copies once), optionally filtered before de-duplication."""
    df = typed_points(raw, extra)
    if where is not None:
        df = df.where(where)
    return df.select(*columns, *extra).dropDuplicates(LINE_KEY)


def points_with_copies(raw: DataFrame, where: Column | None = None, columns: Iterable[str] = POINT_COLUMNS) -> DataFrame:
    """Typed, filtered track points that may still hold re-sent copies, for operators that remove
    copies themselves after a selective join (their `dedupe_key` argument)."""
    df = typed_points(raw)
    if where is not None:
        df = df.where(where)
    return df.select(*columns)


def typed_events(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Flight-event rows with the file date and the absolute event time te (whole seconds)."""
    cols = [
        F.col("src_file"),
        F.col("line_no"),
        file_date("src_file").alias("date"),
        F.col("AcId").alias("ac_id"),
        F.col("EvType").alias("ev_type"),
        F.col("tEv").alias("t_ev"),
        (F.col("tMidnightSecs") + F.col("tEv")).try_cast("bigint").alias("te"),
        F.col("Lat").alias("lat"),
        F.col("Lon").alias("lon"),
    ]
    return raw.select(*cols, *[F.col(c) for c in extra])


def distinct_events(raw: DataFrame, where: Column | None = None, columns: Iterable[str] = EVENT_COLUMNS,
                    extra: Iterable[str] = ()) -> DataFrame:
    """Distinct flight events (re-sent copies once), optionally filtered before de-duplication."""
    df = typed_events(raw, extra)
    if where is not None:
        df = df.where(where)
    return df.select(*columns, *extra).dropDuplicates(LINE_KEY)


def target_events(raw: DataFrame, columns: Iterable[str] = EVENT_COLUMNS) -> DataFrame:
    """Distinct loop and go-around events, the labelled rows of the event study."""
    return distinct_events(raw, F.col("ev_type").isin(*TARGET_EVENT_TYPES), columns)


def typed_headers(raw: DataFrame) -> DataFrame:
    """Flight-header rows with the numeric record time and '?' origins read as null."""
    return raw.select(
        "src_file",
        "line_no",
        F.col("fltKey").alias("flt_key"),
        F.col("acId").alias("ac_id"),
        F.col("acType").alias("ac_type"),
        null_marker_to_null("Orig").alias("orig"),
        F.col("Dest").alias("dest"),
        number("recTime").alias("rec_time_num"),
    )
