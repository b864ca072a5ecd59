"""Scans in file order without putting a whole file into one task.

"The largest earlier value" or "the smallest later value" within a group (a file, or a file and
callsign) is a running aggregate. A window partitioned only by the group would send a whole
file to one task, and one file may hold a large share of all rows. Instead the order axis is
cut into blocks: a window inside each (group, block) gives the in-block part, and a second,
much smaller window over per-block aggregates carries the value across earlier (or later)
blocks. The join back is on the same (group, block) key the in-block window is partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 65536


def ordered_scan(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                 agg: str = "max", direction: str = "before", block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add column `out` = agg(value) over rows of the same `keys` group whose `order` is strictly
    smaller (direction='before') or strictly larger (direction='after') than the row's own.

    `order` must be unique within a group (a line number). Nulls in `value` are ignored; the result
    is null when no such row has a value."""
    if agg not in ("max", "min") or direction not in ("before", "after"):
        raise ValueError("agg must be max or min, direction before or after")
    fn = F.max if agg == "max" else F.min
    combine = F.greatest if agg == "max" else F.least
    keys = list(keys)
    blk, inner, carry = "_scan_block", "_scan_inner", "_scan_carry"
    if direction == "before":
        frame = (Window.unboundedPreceding, -1)
    else:
        frame = (1, Window.unboundedFollowing)

    d = df.withColumn(blk, F.floor(F.col(order) / F.lit(block)).cast("bigint"))
    in_block = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(*frame)
    d = d.withColumn(inner, fn(value).over(in_block))

    per_block = d.groupBy(*keys, blk).agg(fn(value).alias("_scan_block_value"))
    across = Window.partitionBy(*keys).orderBy(blk).rowsBetween(*frame)
    per_block = per_block.select(*keys, blk, fn("_scan_block_value").over(across).alias(carry))

    d = d.join(per_block, [*keys, blk], "left")
    return d.withColumn(out, combine(F.col(inner), F.col(carry))).drop(blk, inner, carry)
