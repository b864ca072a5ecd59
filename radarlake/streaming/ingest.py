"""Continuous ingestion of arriving track-point and flight-event files with Structured Streaming.

New Parquet files in a landing folder are picked up by the file stream source; progress is kept
in the query's checkpoint folder, so a restarted query continues where it stopped. Each
micro-batch is curated (typed columns, file date), de-duplicated on (src_file, line_no) inside
the batch, and anti-joined with the rows already in the target table for the batch's dates
before it is appended. That makes every batch idempotent: a batch replayed after a failure, or a
re-sent copy that arrives in a later file, adds no row twice. The anti-join reads only the
partitions of the dates in the batch (dynamic partition pruning on the date column).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from radarlake.operators.joins import broadcast_if_small
from radarlake.sinks import read_if_exists, write_by_date
from radarlake.sources.points import LINE_KEY, POINT_COLUMNS, typed_events, typed_points

EVENT_TABLE_COLUMNS = ["src_file", "line_no", "date", "ac_id", "ev_type", "te", "lat", "lon"]


def _merge_batch(curate: Callable[[DataFrame], DataFrame], table_path: str, key: list[str]):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_rows = curate(batch).dropDuplicates(key).persist()
        rows = batch_rows
        try:
            existing = read_if_exists(spark, table_path)
            if existing is not None:
                dates = broadcast_if_small(rows.select("date").distinct())
                present = existing.join(dates, "date", "left_semi").select(*key)
                rows = rows.join(present, key, "left_anti")
            write_by_date(rows, table_path, mode="append")
        finally:
            batch_rows.unpersist()
    return merge


def ingest(spark: SparkSession, source_path: str, schema: StructType, table_path: str, checkpoint_path: str,
           curate: Callable[[DataFrame], DataFrame], key: list[str] = LINE_KEY, file_glob: str | None = None,
           max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream over the landing folder source_path (files matching file_glob);
    with available_now it processes what has landed and stops.

    Returns the StreamingQuery (call awaitTermination() to wait)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    writer = (stream.writeStream.foreachBatch(_merge_batch(curate, table_path, key))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def curate_track_batch(batch: DataFrame) -> DataFrame:
    return typed_points(batch).select(*POINT_COLUMNS)


def curate_event_batch(batch: DataFrame) -> DataFrame:
    return typed_events(batch).select(*EVENT_TABLE_COLUMNS)


def ingest_tracks(spark: SparkSession, source_path: str, schema: StructType, table_path: str, checkpoint_path: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Keep the curated, date-partitioned point table current from arriving track-point files."""
    return ingest(spark, source_path, schema, table_path, checkpoint_path, curate_track_batch,
                  file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)


def ingest_events(spark: SparkSession, source_path: str, schema: StructType, table_path: str, checkpoint_path: str,
                  file_glob: str | None = None, max_files_per_trigger: int | None = None):
    """Keep the de-duplicated, date-partitioned event table current from arriving event files."""
    return ingest(spark, source_path, schema, table_path, checkpoint_path, curate_event_batch,
                  file_glob=file_glob, max_files_per_trigger=max_files_per_trigger)
