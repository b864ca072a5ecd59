"""Column helpers for whole texts: words, digests and local names inside expressions.

A word is a run of characters other than the ASCII white space characters space, tab, line feed,
vertical tab, form feed and carriage return. A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.session import checkpoint_root, work_path

SPACES = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """name, with underscores added until df has no such column (Spark ignores case in names)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value computed once, however often `use` refers to it."""
    return F.get(F.transform(F.array(value), lambda x: use(x)), F.lit(0))


def whole_text(text: Column | str = "text") -> Column:
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column) -> Column:
    for space in "\t\n\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")  # one plain character splits far faster than a pattern


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def one_spaced(text: Column) -> Column:
    return F.regexp_replace(text, SPACES, " ")


def saved(df: DataFrame) -> DataFrame:
    """df written once to the shared checkpoint folder, so that lost executors cost no recomputation
    and later uses read equal rows. Meant for narrow tables; Spark's cleaner removes the files."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written as Parquet to a new folder below the shared checkpoint folder, and read back."""
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
