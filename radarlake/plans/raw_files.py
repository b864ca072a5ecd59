"""Queries over the raw multi-record-type track files (one row per text line in `iff_lines`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.sources import iff
from radarlake.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "iff_lines")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return iff.split_lines(_lines(spark, data_dir))


def iff_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format version (and its numeric major/minor) and line count of every raw file."""
    return iff.file_versions(_lines(spark, data_dir))


def iff_record_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per (file, record type); unreadable types count under a null type."""
    lines = _lines(spark, data_dir)
    rec_type = iff.strip(F.try_element_at(F.split("line", ",", -1), F.lit(1))).try_cast("int")
    return lines.groupBy("file_name", rec_type.alias("rec_type")).agg(F.count(F.lit(1)).alias("n"))


def iff_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed track-point records (type 3)."""
    return iff.track_records(_split(spark, data_dir))


def iff_header_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight-header records (type 2)."""
    return iff.header_records(_split(spark, data_dir))


def iff_flight_plan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight-plan records (type 4)."""
    return iff.flight_plan_records(_split(spark, data_dir))


def iff_flight_progress_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flight-progress records (type 8)."""
    return iff.flight_progress_records(_split(spark, data_dir))


def iff_aircraft_state_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed aircraft-state records (type 9)."""
    return iff.aircraft_state_records(_split(spark, data_dir))


def iff_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot be read as a known record, with the reason."""
    return iff.quarantine(_split(spark, data_dir))


def iff_callsign_filtered_tracks(spark: SparkSession, data_dir: str, origin: str = "KQTC") -> DataFrame:
    """Track-point lines of the callsigns whose flight headers name `origin` as origin."""
    callsigns = (read_table(spark, data_dir, "flight_headers")
                 .where((F.col("Orig") == origin) & F.col("acId").isNotNull())
                 .select(F.col("acId").alias("ac_id")))
    return iff.callsign_tracks(_split(spark, data_dir), callsigns)
