"""Column expressions shared by all readers: numbers from text, file dates, epoch arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# File names carry the file date as the first run of eight digits after an underscore,
# e.g. IFF_<facility>_<yyyymmdd>_<segment>.csv and EV_<facility>_<yyyymmdd>_<segment>.csv.
FILE_DATE_PATTERN = r"_(\d{8})(?:[_.]|$)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number(c: str | Column) -> Column:
    """Text read as a double; null when empty, '?' or not a number."""
    return col_of(c).try_cast("double")


def whole_seconds(c: str | Column) -> Column:
    """Text or double truncated toward zero to whole seconds (bigint); null when not a number."""
    return number(c).try_cast("bigint")


def file_date(path: str | Column) -> Column:
    """The yyyymmdd date embedded in a file name or path, as a DATE (null if absent)."""
    digits = F.regexp_extract(col_of(path), FILE_DATE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def day_start(date: str | Column) -> Column:
    """Epoch seconds of a date's 00:00 UTC, in integer arithmetic."""
    return F.unix_date(col_of(date)).cast("bigint") * F.lit(SECONDS_PER_DAY)


def null_marker_to_null(c: str | Column, markers: tuple[str, ...] = ("?",)) -> Column:
    """Replace missing-value markers of the track files by null."""
    c = col_of(c)
    return F.when(~c.isin(*markers), c)
