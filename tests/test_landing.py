"""Raw text files landed as tables, with results written out by hand, and a query run on the result."""

import os
import tempfile

from radarlake.plans import jobs, tracks


def _folder(files: dict[str, str], encoding: str) -> str:
    folder = tempfile.mkdtemp(prefix="radarlake-landing-")
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding=encoding, newline="") as out:
            out.write(text)
    return folder


def test_track_files(spark):
    # Made-up files: an old and a new format version, an empty line, '?' and a short row.
    tail = ",".join(["x"] * 25)
    folder = _folder({
        "IFF_T_20250505_a.csv": f"1,IFF,2.6\n3,100.5,7,12,?,S,M,ÅB1,,33.5,-84.5,10.06,{tail},9,RT,ABC\n\n3,?,8\n",
        "IFF_T_20250506_a.csv": f"1,IFF,2.15\n2,50,7,12,3,S,M, AB2,,B738,KAAA\n3,101,7,12,3,S,M,AB2,,33,-84,20,{tail},9,RT,ABC\n",
    }, "latin-1")
    root = tempfile.mkdtemp(prefix="radarlake-landed-")
    jobs.land_track_files(spark, folder, root)
    points = spark.read.parquet(f"{root}/track_points.parquet").orderBy("src_file", "line_no").collect()
    assert [(p.src_file[6:14], p.line_no, p.recTime, p.cid, p.acId, p.lat, p.trackNumber, p.modeSCode) for p in points] == [
        ("20250505", 2, "100.5", None, "ÅB1", 33.5, None, None),
        ("20250505", 4, "?", None, None, None, None, None),
        ("20250506", 3, "101", 3, "AB2", 33.0, 9, "ABC")]
    header, = spark.read.parquet(f"{root}/flight_headers.parquet").collect()
    assert (header.acId, header.acType, header.Orig, header.Dest) == (" AB2", "B738", "KAAA", None)
    assert tracks.extent_summary(spark, root).count() == 2


def test_event_file_without_a_column_does_not_stop_the_others(spark):
    # Made-up files: the first names no altitude and no notes, the second only holds its header.
    folder = _folder({"EV_T_20250505_a.csv": "lKey,tMidnightSecs,tEv,EvType\nk1,1746403200,5,EV_LOOP\n",
                      "EV_T_20250506_a.csv": "lKey,tMidnightSecs,tEv,EvType,aEv\n",
                      "EV_T_20250507_a.csv": "lKey,tMidnightSecs,tEv,EvType,aEv\nk2,1746576000,6,EV_GOA,900\n"}, "utf-8")
    root = tempfile.mkdtemp(prefix="radarlake-landed-")
    jobs.land_event_files(spark, folder, root)
    rows = spark.read.parquet(f"{root}/flight_events.parquet").orderBy("src_file").collect()
    assert [(r.lKey, r.line_no, r.EvType, r.aEv, r.EvNumInfo) for r in rows] == [
        ("k1", 2, "EV_LOOP", None, None), ("k2", 2, "EV_GOA", 900.0, None)]
