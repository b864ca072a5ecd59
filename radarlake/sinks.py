"""Writers: date-partitioned tables, restartable per-date jobs, CSV folders per date.

A restartable job records the dates it finished in a small manifest table next to its output.
A rerun computes only the dates not in the manifest and overwrites exactly those partitions
(dynamic partition overwrite), so a stop in the middle never leaves a date half-written and a
finished date is never rewritten.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.operators.joins import broadcast_if_small

MANIFEST = "_finished_dates"


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The table at path, or None when nothing was written there yet."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolves the file listing
        return df
    except AnalysisException:
        return None


def write_by_date(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                  options: Mapping[str, str] | None = None, gather: bool = True) -> None:
    """Write df partitioned by its date column; overwrite replaces only the dates present in df.

    gather brings the rows of a date together first, for few files per date (large dates are split by
    adaptive execution); leave it out where every task holds many rows of few dates anyway."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    rows = df.hint("rebalance", "date") if gather else df
    writer = rows.write.mode(mode).partitionBy("date").format(fmt)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(path)


def write_csv_per_date(df: DataFrame, path: str) -> None:
    """One CSV folder (with header) per date."""
    write_by_date(df, path, fmt="csv", options={"header": "true"})


def finished_dates(spark: SparkSession, root: str) -> DataFrame | None:
    return read_if_exists(spark, f"{root.rstrip('/')}/{MANIFEST}")


def run_by_date(spark: SparkSession, root: str, dates: DataFrame,
                outputs: Mapping[str, Callable[[DataFrame], DataFrame]], fmt: str = "parquet",
                dates_per_group: int = 7) -> DataFrame:
    """Run a restartable per-date job.

    dates: the dates of the input (column date). outputs: name -> function that, given the
    DataFrame of dates still to do, returns the rows to write for those dates (with a date
    column). Each output goes to root/<name>, partitioned by date. Dates are worked through in groups;
    the manifest root/_finished_dates gets a group once every output for it is written, so a stopped
    run loses one group at most. fmt: parquet, or csv with a
    header line. Returns the dates done now."""
    root = root.rstrip("/")
    done = finished_dates(spark, root)
    todo = dates.select("date").where(F.col("date").isNotNull()).distinct()
    if done is not None:
        todo = todo.join(broadcast_if_small(done.select("date")), "date", "left_anti")
    # One row per calendar day reaches the driver.
    days = sorted(row["date"] for row in todo.collect())
    for first in range(0, len(days), dates_per_group):
        group = F.broadcast(spark.createDataFrame([(day,) for day in days[first:first + dates_per_group]], "date date"))
        for name, build in outputs.items():
            rows = build(group).join(group, "date", "left_semi")
            write_by_date(rows, f"{root}/{name}", fmt=fmt, options={"header": "true"} if fmt == "csv" else None)
        group.coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")
    return spark.createDataFrame([(day,) for day in days], "date date")


def with_parameters(df: DataFrame, **params) -> DataFrame:
    """Add job parameters (grid size, k, window ...) as constant columns of a stored frame table."""
    for k, v in params.items():
        df = df.withColumn(k, F.lit(v))
    return df
