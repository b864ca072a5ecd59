"""Daily products kept up to date: only dates whose input changed are computed again.

The state of a date is a digest of the lines that its source files hold. Copies of a line don't change it. A date
whose state differs from the one its products were made from is redone. Each run writes to folders of its own, and a
row of the list root/_current then makes them valid, once every product of the date is written. So a stopped run
changes nothing that readers see, the next run completes it, and files of other dates stay untouched.
"""

from __future__ import annotations

import datetime
import functools
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.functions.columns import file_date
from radarlake.sinks import read_if_exists

CURRENT = "_current"
CURRENT_SCHEMA = "date date, turn long, run string, state string"
DATES_PER_GROUP = 7


@dataclass(frozen=True)
class Refreshed:
    """dates: every date with `redone`. tables: the valid rows of each product."""

    dates: DataFrame
    tables: dict[str, DataFrame]


def date_states(*tables: DataFrame) -> list[tuple[datetime.date, str, list[str]]]:
    """(date, state, source files) per file date of tables with src_file and line_no.

    Lines are gathered in bitmaps, so copies count once and little is shuffled. One row per date reaches the driver."""
    lines = functools.reduce(DataFrame.union, [table.select("src_file", "line_no") for table in tables])
    bitmaps = lines.groupBy("src_file", F.bitmap_bucket_number("line_no").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("line_no")).alias("lines"))
    digest = F.sum(F.xxhash64("src_file", "bucket", "lines").cast("decimal(38, 0)")).cast("string")
    rows = (bitmaps.groupBy(file_date("src_file").alias("date")).agg(digest.alias("state"), F.collect_set("src_file").alias("files"))
            .where("date is not null").orderBy("date").collect())
    return [(row["date"], row["state"], row["files"]) for row in rows]


def valid_dates(spark: SparkSession, root: str) -> DataFrame:
    """(date, turn, run, state) of the latest finished run of each date."""
    entries = read_if_exists(spark, f"{root}/{CURRENT}")
    if entries is None:
        entries = spark.createDataFrame([], CURRENT_SCHEMA)
    return entries.groupBy("date").agg(F.max(F.struct("turn", "run", "state")).alias("last")).select("date", "last.*")


def refresh_dates(spark: SparkSession, root: str, states: list[tuple[datetime.date, str, list[str]]],
                  products: Mapping[str, Callable[[Sequence[str]], DataFrame]]) -> Refreshed:
    """Redo the products of all dates whose state changed.

    products: name -> function that returns the rows (with a date column) made from the given source files. They are
    stored at root/<name>/run=<id>/date=<date>; dates are worked through a few at a time."""
    root, known = root.rstrip("/"), {row["date"]: row for row in valid_dates(spark, root.rstrip("/")).collect()}
    changed = [(date, state, files) for date, state, files in states if date not in known or known[date]["state"] != state]
    turn = max((row["turn"] for row in known.values()), default=0) + 1
    for first in range(0, len(changed), DATES_PER_GROUP):
        group, run = changed[first:first + DATES_PER_GROUP], uuid.uuid4().hex
        names = [name for _, _, files in group for name in files]
        for product, build in products.items():
            build(names).hint("rebalance", "date").write.partitionBy("date").parquet(f"{root}/{product}/run={run}")
        (spark.createDataFrame([(date, turn, run, state) for date, state, _ in group], CURRENT_SCHEMA)
         .coalesce(1).write.mode("append").parquet(f"{root}/{CURRENT}"))
    redone = {date for date, _, _ in changed}
    dates = spark.createDataFrame([(date, date in redone) for date, _, _ in states], "date date, redone boolean")
    valid = F.broadcast(valid_dates(spark, root).select("date", "run"))  # one row per calendar day
    tables = {}
    for product, build in products.items():
        schema = build([]).schema
        stored = spark.read.schema(schema.add("run", "string")).option("basePath", f"{root}/{product}").parquet(f"{root}/{product}")
        tables[product] = stored.join(valid, ["date", "run"], "left_semi").drop("run")
    return Refreshed(dates, tables)
