"""Global 1-based positions in a total order, computed without a single-partition window.

`row_number() OVER (ORDER BY ...)` with no partition moves every row into one task. Here the
rows are range-partitioned and sorted by Spark's global sort, each row takes its partition id
and its position inside the partition, the sorted rows are checkpointed (so the partitioning
is fixed before it is counted), and a table with one row per partition gives each partition's
offset. That table is bounded by the number of partitions, so broadcasting it is safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from radarlake.session import checkpoint_root

# monotonically_increasing_id puts the partition index above bit 33.
_ROW_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """Add `out` = position (1..n, no gaps) of each row in the total order `order`.

    The order must be total (end with a unique key) for the positions to be deterministic."""
    checkpoint_root(df.sparkSession)
    pid, local = "_rank_pid", "_rank_local"
    ordered = (
        df.orderBy(*order)
        .withColumn(pid, F.spark_partition_id())
        .withColumn(local, F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy(pid).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"))
    return (
        ordered.join(F.broadcast(offsets), pid)
        .withColumn(out, (F.col("_rank_offset") + F.col(local) + 1).cast("bigint"))
        .drop(pid, local, "_rank_offset")
    )
