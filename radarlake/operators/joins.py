"""Join helpers: size-checked broadcast and bucket keys that turn range conditions into equi-joins.

A theta condition such as |a - b| < w has no equi-key, and Spark would plan it as a nested-loop
join. Cutting the axis into buckets of width >= w turns it into an equi-join on the bucket id:
one side keeps its own bucket, the other side is exploded to every bucket its range touches,
and the exact condition stays as a residual predicate on the joined rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarlake.functions.columns import col_of

# Largest row count a join side may have to be broadcast to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest estimated size in bytes of a broadcast side (rows x estimated row width).
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024

# Assumed widths of variable-length values when estimating a row's size; generous on purpose,
# so that the estimate errs towards not broadcasting.
_STRING_BYTES = 64
_COLLECTION_BYTES = 256


def estimated_row_bytes(schema: T.DataType) -> int:
    """Upper-leaning size of one row of the schema in Spark's row format, in bytes."""
    if isinstance(schema, T.StructType):
        return 8 + sum(estimated_row_bytes(f.dataType) for f in schema.fields)
    if isinstance(schema, (T.StringType, T.BinaryType)):
        return _STRING_BYTES
    if isinstance(schema, (T.ArrayType, T.MapType)):
        return _COLLECTION_BYTES
    if isinstance(schema, T.DecimalType):
        return 24
    return 8  # fixed-width values take one 8-byte slot of the row


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark df for broadcast only after counting it: it must hold at most max_rows rows and at
    most max_bytes by the row-width estimate. Otherwise it stays a shuffle-join side.

    The count runs one job over the (small) side; the join itself is planned afterwards."""
    if max_rows <= 0:
        return df
    n = df.count()
    if n <= max_rows and n * estimated_row_bytes(df.schema) <= max_bytes:
        return F.broadcast(df)
    return df


def bucket_of(value, width: float) -> Column:
    """Bucket id floor(value / width) as bigint (null stays null)."""
    return F.floor(col_of(value) / F.lit(float(width))).cast("bigint")


def bucket_range(lo, hi, width: float) -> Column:
    """Array of the bucket ids touched by the closed range [lo, hi]; null when a bound is null."""
    return F.sequence(bucket_of(lo, width), bucket_of(hi, width))


def explode_buckets(df: DataFrame, name: str, lo, hi, width: float) -> DataFrame:
    """One row per bucket id of [lo, hi] in column `name`; rows with a null bound disappear."""
    return df.withColumn(name, F.explode(bucket_range(lo, hi, width)))
