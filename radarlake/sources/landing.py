"""Tables as they land from the daily text files: track points, flight headers and flight events.

Values stay as the files have them ('?', case, blanks); only empty text becomes null, and number
columns are null where a field is no number.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.operators.joins import broadcast_if_small
from radarlake.sources import iff

# Columns whose names in the landed tables differ from those of the file format.
LANDED_NAMES = {"AcId": "acId", "coord1": "lat", "coord2": "lon", "coord1Accur": "latAcc", "coord2Accur": "lonAcc",
                "altAccur": "altAcc", "controllingSeg": "controllingSec"}

# Columns of the flight event files, found by their names in the header line.
EVENT_FIELDS = {
    "lKey": "string", "tMidnightSecs": "bigint", "tStart": "double", "tStop": "double", "AcId": "string",
    "AcType": "string", "tEv": "double", "EvType": "string", "Lat": "double", "Lon": "double", "aEv": "double",
    "cEv": "double", "vEv": "double", "rEv": "double", "DTD": "double", "FlD": "double", "DDT": "double",
    "FlT": "double", "EvNumInfo": "string",
}


def _value(text: Column, type_name: str) -> Column:
    return F.nullif(text, F.lit("")) if type_name == "string" else text.try_cast(type_name)


def landed_records(split: DataFrame, rec_type: int) -> DataFrame:
    """Records of one type with all their fields in file order, then src_file and line_no. Fields that
    the file's format version lacks are null; times stay text."""
    columns = []
    for i, (name, version) in enumerate(iff.layout(rec_type), start=1):
        value = _value(iff.field(i), "string" if name == "recTime" else iff.FIELD_TYPES.get(name, "string"))
        if version is not None:
            value = F.when(iff.version_at_least("major", "minor", version), value)
        columns.append(value.alias(LANDED_NAMES.get(name, name)))
    return split.where(F.col("rec_type") == rec_type).select(*columns, F.col("file_name").alias("src_file"), "line_no")


def _event_headers(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The files of each header line: one entry per column order in use."""
    first = (spark.read.text(path).where("_metadata.file_block_start = 0")
             .select(F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("row"), "value")
             .groupBy("file").agg(F.min_by("value", "row").alias("header")))
    return {row.header: row.files for row in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """Flight events of all CSV files in a folder, whatever the order of their columns, with src_file and
    line_no (the header is record 1). Quoted values may hold commas, quotes and line breaks. A column that a file
    lacks is null for its rows.

    Files with the same header are read together. The driver sees one line and one path per daily file."""
    tables = []
    for header, files in _event_headers(spark, path).items():
        names = next(csv.reader([header]))
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        rows = spark.read.csv(files, schema, header=True, enforceSchema=True, multiLine=True, quote='"', escape='"',
                              ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        found = {name: F.col(f"c{i}") for i, name in enumerate(names)}
        tables.append(rows.select(
            *(_value(found.get(name, F.lit(None).cast("string")), kind).alias(name) for name, kind in EVENT_FIELDS.items()),
            F.col("_metadata.file_name").alias("src_file"), F.monotonically_increasing_id().alias("_row")))
    numbered = []
    for table in tables:
        # A file with quoted line breaks is read by one task, so its row ids have no gaps.
        first = table.groupBy("src_file").agg(F.min("_row").alias("_first"))
        numbered.append(table.join(broadcast_if_small(first), "src_file").select(
            *EVENT_FIELDS, "src_file", (F.col("_row") - F.col("_first") + 2).alias("line_no")))
    if not numbered:
        raise FileNotFoundError(f"no event files in {path}")
    events = numbered[0]
    for table in numbered[1:]:
        events = events.unionByName(table)
    return events
