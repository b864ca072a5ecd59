"""Reader for the multi-record-type surveillance track files.

Each text line is one record; its first comma field is the record type (0 to 10) and decides the
layout of the other fields. Line 1 of a file is the file header `1,IFF,<version>`, and later
format versions append columns to record types 2, 3 and 4. The reader splits every line once,
joins each line to its file's version (a table with one row per file), and projects each record
type positionally with `try_cast`, so empty, '?' and malformed numbers become null instead of
failing the job. Lines that cannot be read are set aside with a reason.

The input is a DataFrame of (file_name, line_no, line); `read_raw_lines` builds it from text
files with Spark's text source, block by block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarlake.functions.columns import file_date
from radarlake.operators.joins import broadcast_if_small

# Fields shared by every flight record (record types 2, 3, 4, 7, 8, 9, 10).
FLIGHT_HEADER_FIELDS = ["recType", "recTime", "fltKey", "bcnCode", "cid", "Source", "msgType", "AcId", "recTypeCat"]

# Field names of each record type in file order; `VERSIONED_FIELDS` lists the fields that
# format versions 2.13 and 2.15 append.
RECORD_FIELDS = {
    0: ["recType", "comment"],
    1: ["recType", "fileType", "fileFormatVersion"],
    2: FLIGHT_HEADER_FIELDS + ["acType", "Orig", "Dest", "opsType", "estOrig", "estDest"],
    3: FLIGHT_HEADER_FIELDS + [
        "coord1", "coord2", "alt", "significance", "coord1Accur", "coord2Accur", "altAccur", "groundSpeed",
        "course", "rateOfClimb", "altQualifier", "altIndicator", "trackPtStatus", "leaderDir", "scratchPad",
        "msawInhibitInd", "assignedAltString", "controllingFac", "controllingSeg", "receivingFac", "receivingSec",
        "activeContr", "primaryContr", "kybrdSubset", "kybrdSymbol", "adsCode", "opsType", "airportCode"],
    4: FLIGHT_HEADER_FIELDS + [
        "acType", "Orig", "Dest", "altcode", "alt", "maxAlt", "assignedAltString", "requestedAltString", "route",
        "estTime", "fltCat", "perfCat", "opsType", "equipList", "coordinationTime", "coordinationTimeType",
        "leaderDir", "scratchPad1", "scratchPad2", "fixPairScratchPad", "prefDepArrRoute", "prefDepRoute",
        "prefArrRoute"],
    5: ["recType", "dataSource", "programName", "programVersion"],
    6: ["recType", "recTime", "Source", "msgType", "rectypeCat", "sectorizationString"],
    7: FLIGHT_HEADER_FIELDS + [
        "coord1", "coord2", "alt", "significance", "coord1Accur", "coord2Accur", "altAccur", "msawtype",
        "msawTimeCat", "msawLocCat", "msawMinSafeAlt", "msawIndex1", "msawIndex2", "msawVolID"],
    8: FLIGHT_HEADER_FIELDS + ["acType", "Orig", "Dest", "depTime", "depTimeType", "arrTime", "arrTimeType"],
    9: FLIGHT_HEADER_FIELDS + [
        "coord1", "coord2", "alt", "pitchAngle", "trueHeading", "rollAngle", "trueAirSpeed", "fltPhaseIndicator"],
    10: FLIGHT_HEADER_FIELDS + ["configType", "configSpec"],
}

# (minimum version, fields appended from that version on) per record type.
VERSIONED_FIELDS = {
    2: [((2, 13), ["modeSCode"])],
    3: [((2, 13), ["trackNumber", "tptReturnType", "modeSCode"]),
        ((2, 15), ["sensorTrackNumberList", "spi", "dvs", "dupM3a", "tid"])],
    4: [((2, 13), ["coordinationPoint", "coordinationPointType", "trackNumber", "modeSCode"])],
}

# Spark types of the numeric fields; every other field is a string.
FIELD_TYPES = {
    "recType": "short", "recTime": "double", "fltKey": "bigint", "bcnCode": "int", "cid": "int",
    "coord1": "double", "coord2": "double", "alt": "double", "significance": "short",
    "coord1Accur": "double", "coord2Accur": "double", "altAccur": "double", "groundSpeed": "int",
    "course": "double", "rateOfClimb": "double", "leaderDir": "int", "msawInhibitInd": "short",
    "activeContr": "int", "primaryContr": "int", "adsCode": "int", "trackNumber": "int",
    "maxAlt": "double", "estTime": "double", "coordinationTime": "double", "msawMinSafeAlt": "double",
    "depTime": "double", "arrTime": "double", "pitchAngle": "double", "trueHeading": "double",
    "rollAngle": "double", "trueAirSpeed": "double",
}

FLIGHT_RECORD_TYPES = (2, 3, 4, 7, 8, 9, 10)

_WS = r"^\s+|\s+$"


def strip(c: Column) -> Column:
    """Remove surrounding white space of any kind (blanks, tabs, carriage returns)."""
    return F.regexp_replace(c, _WS, "")


def read_raw_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1",
                   broadcast_rows: int = 1_000_000) -> DataFrame:
    """(file_name, line_no, line) from raw text files, line numbers 1-based per file.

    The text source splits large files into blocks, so no file has to fit into one task. Inside a
    block the lines keep their order, and monotonically_increasing_id grows with it; a table with
    one row per (file, block) gives each block its first line number (the lines of the earlier
    blocks of the file). Line text is decoded from its raw bytes with `encoding`, so bytes that
    are not UTF-8 (the files are latin-1) survive unchanged."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.decode(F.col("value").cast("binary"), encoding).alias("line"),
    )
    blocks = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first_row"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_path", "_block", "_first_row",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    numbered = raw.join(broadcast_if_small(blocks, broadcast_rows), ["_path", "_block"])
    return numbered.select(
        F.element_at(F.split(F.col("_path"), "/"), -1).alias("file_name"),
        (F.col("_offset") + F.col("_row") - F.col("_first_row") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def file_versions(lines: DataFrame) -> DataFrame:
    """(file_name, version, major, minor, n_lines): version = trimmed field 3 of line 1 when that
    line is of type 1; major/minor = integer parts around the first dot. One pass over the lines."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_first"),
    )
    fields = F.split("_first", ",", -1)
    is_header = strip(F.try_element_at(fields, F.lit(1))).try_cast("int") == 1
    version = F.when(is_header, strip(F.try_element_at(fields, F.lit(3))))
    parts = F.split(version, r"\.", 2)
    with_version = per_file.withColumn("version", version)
    return with_version.select(
        "file_name", "version",
        F.when(F.size(parts) == 2, strip(F.try_element_at(parts, F.lit(1))).try_cast("int")).alias("major"),
        F.when(F.size(parts) == 2, strip(F.try_element_at(parts, F.lit(2))).try_cast("int")).alias("minor"),
        F.col("n_lines").cast("bigint"),
    )


def version_at_least(major: str, minor: str, version: tuple[int, int]) -> Column:
    """(major, minor) >= version, comparing numbers so that 2.6 < 2.13 < 2.15; null is false."""
    ok = (F.col(major) > version[0]) | ((F.col(major) == version[0]) & (F.col(minor) >= version[1]))
    return F.coalesce(ok, F.lit(False))


def split_lines(lines: DataFrame, versions: DataFrame | None = None, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Lines with their fields array, record type and file version (major, minor)."""
    if versions is None:
        # Only the first line of a file names its version, so the scan can skip the text of all others.
        versions = file_versions(lines.where(F.col("line_no") == 1))
    versions = broadcast_if_small(versions.select("file_name", "major", "minor"), broadcast_rows)
    fields = F.split("line", ",", -1)
    return (lines.withColumn("_fields", fields)
            .withColumn("rec_type", strip(F.try_element_at(F.col("_fields"), F.lit(1))).try_cast("int"))
            .join(versions, "file_name", "left"))


def field(i: int, type_name: str | None = None) -> Column:
    """Field i (1-based) of the split line; null when missing; numbers via try_cast."""
    raw = F.try_element_at(F.col("_fields"), F.lit(i))
    return raw.try_cast(type_name) if type_name and type_name != "string" else raw


def layout(rec_type: int) -> list[tuple[str, tuple[int, int] | None]]:
    """(field name, minimum version or None) in file order for one record type."""
    out = [(name, None) for name in RECORD_FIELDS[rec_type]]
    for version, names in VERSIONED_FIELDS.get(rec_type, []):
        out.extend((name, version) for name in names)
    return out


def record_table(split: DataFrame, rec_type: int) -> DataFrame:
    """Typed table of one record type with its full version-gated layout (fields named as in the
    format); version-gated fields are null in files of older versions."""
    cols = [F.col("file_name"), F.col("line_no"), file_date("file_name").alias("date")]
    for i, (name, version) in enumerate(layout(rec_type), start=1):
        value = field(i, FIELD_TYPES.get(name, "string"))
        if version is not None:
            value = F.when(version_at_least("major", "minor", version), value)
        cols.append(value.alias(name))
    return split.where(F.col("rec_type") == rec_type).select(*cols)


def track_records(split: DataFrame) -> DataFrame:
    """Track points (type 3) with renamed columns; altitude in feet."""
    v213 = version_at_least("major", "minor", (2, 13))
    return split.where(F.col("rec_type") == 3).select(
        "file_name", "line_no",
        field(2, "double").alias("time"),
        field(3, "bigint").alias("flt_key"),
        field(8).alias("callsign"),
        field(10, "double").alias("latitude"),
        field(11, "double").alias("longitude"),
        (field(12, "double") * 100).alias("altitude"),
        field(17, "int").alias("tas"),
        field(18, "double").alias("heading"),
        field(19, "double").alias("rocd"),
        F.when(v213, field(40)).alias("mode_s"),
    )


def header_records(split: DataFrame) -> DataFrame:
    """Flight headers (type 2); mode_s only for versions >= 2.13."""
    v213 = version_at_least("major", "minor", (2, 13))
    return split.where(F.col("rec_type") == 2).select(
        "file_name", "line_no",
        field(2, "double").alias("time"),
        field(3, "bigint").alias("flt_key"),
        field(8).alias("callsign"),
        field(10).alias("ac_type"),
        field(11).alias("orig"),
        field(12).alias("dest"),
        field(13).alias("ops_type"),
        F.when(v213, field(16)).alias("mode_s"),
    )


def flight_plan_records(split: DataFrame) -> DataFrame:
    """Flight plans (type 4); altitudes in feet; mode_s (field 36) only for versions >= 2.13."""
    v213 = version_at_least("major", "minor", (2, 13))
    return split.where(F.col("rec_type") == 4).select(
        "file_name", "line_no",
        field(2, "double").alias("time"),
        field(3, "bigint").alias("flt_key"),
        field(8).alias("callsign"),
        field(10).alias("ac_type"),
        field(11).alias("orig"),
        field(12).alias("dest"),
        (field(14, "double") * 100).alias("alt"),
        (field(15, "double") * 100).alias("max_alt"),
        field(18).alias("route"),
        field(19, "double").alias("est_time"),
        F.when(v213, field(36)).alias("mode_s"),
    )


def flight_progress_records(split: DataFrame) -> DataFrame:
    """Flight progress (type 8) with departure and arrival times."""
    return split.where(F.col("rec_type") == 8).select(
        "file_name", "line_no",
        field(2, "double").alias("time"),
        field(3, "bigint").alias("flt_key"),
        field(8).alias("callsign"),
        field(10).alias("ac_type"),
        field(11).alias("orig"),
        field(12).alias("dest"),
        field(13, "double").alias("dep_time"),
        field(14).alias("dep_time_type"),
        field(15, "double").alias("arr_time"),
        field(16).alias("arr_time_type"),
    )


def aircraft_state_records(split: DataFrame) -> DataFrame:
    """Aircraft state (type 9) with attitude and airspeed; altitude in feet."""
    return split.where(F.col("rec_type") == 9).select(
        "file_name", "line_no",
        field(2, "double").alias("time"),
        field(3, "bigint").alias("flt_key"),
        field(8).alias("callsign"),
        field(10, "double").alias("latitude"),
        field(11, "double").alias("longitude"),
        (field(12, "double") * 100).alias("altitude"),
        field(13, "double").alias("pitch"),
        field(14, "double").alias("heading"),
        field(15, "double").alias("roll"),
        field(16, "double").alias("true_airspeed"),
        field(17).alias("phase"),
    )


def callsign_tracks(split: DataFrame, callsigns: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Track-point lines whose callsign (field 8) is in `callsigns` (column ac_id), exact match."""
    wanted = broadcast_if_small(callsigns.select(F.col("ac_id").alias("callsign")).distinct(), broadcast_rows)
    tracks = split.where(F.col("rec_type") == 3).select(
        "file_name", "line_no",
        field(8).alias("callsign"),
        field(2, "double").alias("time"),
        field(10, "double").alias("latitude"),
        field(11, "double").alias("longitude"),
        (field(12, "double") * 100).alias("altitude"),
    )
    return tracks.join(wanted, "callsign", "left_semi").select(
        "file_name", "line_no", "callsign", "time", "latitude", "longitude", "altitude")


def quarantine(split: DataFrame) -> DataFrame:
    """Lines that cannot be read as a known record, with the first reason that applies:
    empty, bad_type, no_version, bad_key (flight record without a numeric key or time)."""
    rt = F.col("rec_type")
    key_ok = field(3, "double").isNotNull() & field(2, "double").isNotNull()
    reason = (
        F.when(F.col("line").rlike(r"^\s*$"), F.lit("empty"))
        .when(rt.isNull() | (rt < 0) | (rt > 10), F.lit("bad_type"))
        .when(F.col("major").isNull() | F.col("minor").isNull(), F.lit("no_version"))
        .when(rt.isin(*FLIGHT_RECORD_TYPES) & ~key_ok, F.lit("bad_key"))
    )
    return (split.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("file_name", "line_no", "reason", "line"))
