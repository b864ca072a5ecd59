"""Raw multi-record files read block by block: every line once, numbered as in the file, latin-1
text intact, also when a file is split into many blocks."""

import os
import tempfile

from radarlake.sources import iff


def _write_files(folder: str) -> dict[str, list[str]]:
    # Made-up track files: header line, records with latin-1 letters, empty lines, CRLF endings.
    files = {}
    for f, (version, n, newline) in {"IFF_TEST_20250505_a.csv": ("2.15", 900, "\n"),
                                     "IFF_TEST_20250506_b.csv": ("2.6", 40, "\r\n"),
                                     "IFF_TEST_20250507_c.csv": ("2.13", 1, "\n")}.items():
        lines = [f"1,IFF,{version}"]
        for i in range(n):
            if i % 97 == 5:
                lines.append("")
            elif i % 31 == 7:
                lines.append(f"0,Kommentar über Zürich {i}")
            else:
                lines.append(f"3,{1746400000 + i},{i},1234,5,S,M,ÅB{i},,33.{i},-84.{i},100")
        with open(os.path.join(folder, f), "wb") as out:
            out.write(newline.join(lines).encode("latin-1") + newline.encode())
        files[f] = lines
    return files


def test_lines_are_numbered_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="radarlake-raw-")
    want = _write_files(folder)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        lines = iff.read_raw_lines(spark, folder)
        assert lines.rdd.getNumPartitions() > 5
        got = lines.toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    expected = {(f, i + 1, text) for f, ls in want.items() for i, text in enumerate(ls)}
    rows = {(r.file_name, int(r.line_no), r.line) for r in got.itertuples()}
    assert len(got) == len(expected)
    assert rows == expected


def test_versions_of_read_files(spark):
    folder = tempfile.mkdtemp(prefix="radarlake-raw-")
    _write_files(folder)
    versions = {r["file_name"]: (r["major"], r["minor"])
                for r in iff.file_versions(iff.read_raw_lines(spark, folder)).collect()}
    assert versions == {"IFF_TEST_20250505_a.csv": (2, 15), "IFF_TEST_20250506_b.csv": (2, 6),
                        "IFF_TEST_20250507_c.csv": (2, 13)}


def test_track_lines_round_trip(spark):
    """Track points written back as version-2.15 record lines parse to the same typed values."""
    from pyspark.sql import functions as F

    from compare import data_dir
    from radarlake.sources.tables import read_table

    raw = read_table(spark, data_dir("odd"), "track_points")
    fields = raw.columns[:45]
    names = [name for name, _ in iff.layout(3)]
    assert len(names) == len(fields) == 45
    text = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields])
    lines = raw.select(F.col("src_file").alias("file_name"), (F.col("line_no") + 1).alias("line_no"),
                       text.alias("line"))
    headers = raw.select(F.col("src_file").alias("file_name")).distinct().select(
        "file_name", F.lit(1).cast("bigint").alias("line_no"), F.lit("1,IFF,2.15").alias("line"))
    parsed = iff.record_table(iff.split_lines(lines.unionByName(headers)), 3)

    # A packed list with commas spreads over several fields, as in the files; compare those rows
    # up to the list only.
    whole = ~F.coalesce(F.col("sensorTrackNumberList").contains(","), F.lit(False))
    original = raw.select(F.col("src_file").alias("file_name"), (F.col("line_no") + 1).alias("line_no"),
                          whole.alias("_whole"),
                          *[F.col(c).alias(f"o{i}") for i, c in enumerate(fields)]).distinct()
    joined = parsed.distinct().join(original, ["file_name", "line_no"])
    assert joined.count() == original.count() == parsed.distinct().count() > 0
    n_full = fields.index("sensorTrackNumberList")
    checks = []
    for i, name in enumerate(names):
        o = F.col(f"o{i}")
        expected = o.try_cast("double") if name == "recTime" else o
        if dict(raw.dtypes)[fields[i]] == "string" and name != "recTime":
            expected = F.coalesce(o, F.lit(""))
        same = expected.eqNullSafe(F.col(name))
        if i >= n_full:
            same = same | ~F.col("_whole")
        checks.append(F.count_if(~same).alias(name))
    mismatches = joined.agg(*checks).first().asDict()
    assert all(v == 0 for v in mismatches.values()), {k: v for k, v in mismatches.items() if v}
