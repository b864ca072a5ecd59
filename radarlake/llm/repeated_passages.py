"""Removal of long byte strings that occur more than once, within a document or across documents.

Every byte is removed that lies in a string of 400 bytes which also starts somewhere else. A suffix array
of the corpus would show these strings as neighbours, but it would hold one suffix per byte. Here
suffixes are sorted only where neighbours can differ:

1. Each 400-byte string is anchored at its least 256-byte part (by hash). Strings in a row with one anchor
   form a run; equal strings sit at equal distance from equal anchors, wherever they occur.
2. Runs with equal text are repeated as a whole, which settles the inside of every copy.
3. What is left are runs whose anchor occurs in several surroundings, mostly the ends of copies. Their
   suffixes are dealt by sampled splitters to ranges of leading tokens, sorted by token after token, and
   compared with their neighbours, also across the borders of the ranges.

A token is a hash of 200 bytes, so two tokens stand for the 400 bytes that matter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.llm.batches import RollingHash, text_pieces
from radarlake.llm.text import read_documents, stored, whole_text
from radarlake.session import work_path

LENGTH = 400
ANCHOR = 256
TOKEN = LENGTH // 2


def least_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` hashes the position of its least one, the first of equals."""
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    rest = width - reach
    least = np.minimum(least[:len(least) - rest], least[rest:])
    return (least & np.uint64(0xFFFFFFFF)).astype(np.int64)


def text_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, length, anchor, content) of every run: `length` strings from `start` on share an anchor."""
    hasher = RollingHash()
    for batch in batches:
        for rows, data, starts in text_pieces(batch.column("text")):
            if len(data) < LENGTH:
                continue
            sums = hasher.sums(data)
            hashes = hasher.windows(sums, ANCHOR)
            anchor = least_positions(hashes, LENGTH - ANCHOR + 1)
            at = np.arange(len(anchor))
            doc = np.searchsorted(starts, at, "right") - 1
            edge = np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])]
            # Strings that would cross the end of a text belong to no run.
            inside = at + LENGTH <= starts[doc + 1]
            edge |= np.r_[True, inside[1:] != inside[:-1]]
            first = np.flatnonzero(edge)
            length = np.diff(np.r_[first, len(anchor)])
            first, length = first[inside[first]], length[inside[first]]
            yield pa.RecordBatch.from_arrays([
                batch.column("row")[rows].take(pa.array(doc[first])), pa.array((first - starts[doc[first]]).astype(np.int32)),
                pa.array(length.astype(np.int32)), pa.array(hashes[anchor[first]].view(np.int64)),
                pa.array(hasher.of(sums, first, first + length + LENGTH - 1).view(np.int64))],
                ["row", "start", "length", "anchor", "content"])


def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, start, lead, rest) of every string in the given runs of a text."""
    hasher = RollingHash()
    for batch in batches:
        for i, (row, runs) in enumerate(zip(batch.column("row"), batch.column("runs"), strict=True)):
            (_, data, _), = text_pieces(batch.column("text").slice(i, 1))
            first, length = (np.asarray(x) for x in runs.values.flatten())
            at = np.repeat(first - np.cumsum(length) + length, length) + np.arange(length.sum())
            sums = hasher.sums(data)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(at), row.as_py())), pa.array(at.astype(np.int32)),
                pa.array(hasher.of(sums, at, at + TOKEN).view(np.int64)),
                pa.array(hasher.of(sums, at + TOKEN, at + LENGTH).view(np.int64))], ["row", "start", "lead", "rest"])


def equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of sorted suffixes, those equal to a neighbour. The first and the last one of a task come once more,
    marked as border, to be compared with those of other tasks."""
    names, held, equal_before, first = ["row", "start", "lead", "rest"], None, False, True

    def marked(table: pa.Table, border: bool) -> Iterator[pa.RecordBatch]:
        yield from table.append_column("border", pa.array([border] * len(table), pa.bool_())).combine_chunks().to_batches()

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch.select(names)])
        if first:
            yield from marked(table.slice(0, 1), True)
        else:
            table = pa.concat_tables([held, table])
        lead, rest = (table.column(name).to_numpy() for name in ("lead", "rest"))
        same = (lead[1:] == lead[:-1]) & (rest[1:] == rest[:-1])
        found = np.r_[equal_before, same] | np.r_[same, False]
        yield from marked(table.slice(0, len(table) - 1).filter(pa.array(found[:-1])), False)
        held, equal_before, first = table.slice(len(table) - 1), bool(same[-1]) if len(same) else equal_before, False
    if held is not None:
        yield from marked(held, True)
        if equal_before:
            yield from marked(held, False)


def kept(df: DataFrame, name: str) -> DataFrame:
    """df stored, and the disk space of the shuffles that led to it given back.

    Spark removes shuffle files once the driver's garbage collection finds them unused, which may take longer than
    the whole job."""
    found = stored(df, name)
    df.sparkSession._jvm.java.lang.System.gc()
    return found


def repeated_strings(suffix_table: DataFrame) -> DataFrame:
    """(row, start) of the suffixes that equal another one."""
    order = ["lead", "rest", "row", "start"]
    found = kept(suffix_table.repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInArrow(equal_neighbours, "row long, start int, lead long, rest long, border boolean")
                 .withColumns({name: F.when(F.col("border"), F.col(name)) for name in ("lead", "rest")}), "equal_strings")
    borders = found.where("border").select(*order).distinct()
    met = borders.groupBy("lead", "rest").agg(F.count("*").alias("n")).where("n > 1")
    return found.where("not border").select("row", "start").union(borders.join(met, ["lead", "rest"]).select("row", "start"))


def removed_spans(texts: DataFrame) -> DataFrame:
    """(row, spans) for texts (row, text): spans are (start, length) of consecutive repeated strings."""
    every_run = texts.select("row", "text").mapInArrow(text_runs, "row long, start int, length int, anchor long, content long")
    # Most anchors occur once and can't be part of a repetition. Finding the runs twice is cheaper than keeping all.
    anchors = kept(every_run.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    runs = kept(every_run.join(anchors, "anchor", "left_semi"), "text_runs")
    contents = kept(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "start", "length")).alias("sample")), "contents")
    several = contents.groupBy("anchor").agg(F.count("*").alias("m")).where("m > 1")
    open_runs = (contents.join(several, "anchor", "left_semi").groupBy("sample.row")
                 .agg(F.collect_list(F.struct("sample.start", "sample.length")).alias("runs")))
    ends = repeated_strings(texts.join(kept(open_runs, "open_runs"), "row").mapInArrow(
        suffixes, "row long, start int, lead long, rest long"))
    copies = runs.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
    return (copies.select("row", "start", "length").union(ends.select("row", "start", F.lit(1)))
            .groupBy("row").agg(F.collect_list(F.struct("start", "length")).alias("spans")))


def without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: the bytes that stay, the number removed and the number of maximal removed stretches."""
    for batch in batches:
        kept, removed, stretches = [], [], []
        for text, spans in zip(batch.column("text").cast(pa.large_binary()), batch.column("spans"), strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            if spans.is_valid and len(spans):
                start, length = (np.asarray(x).astype(np.int64) for x in spans.values.flatten())
                change = (np.bincount(start, minlength=len(data) + 1)
                          - np.bincount(start + length + LENGTH - 1, minlength=len(data) + 1))
                gone = np.cumsum(change[:-1]) > 0
                stretches.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                removed.append(int(np.count_nonzero(gone)))
                data = data[~gone]
            else:
                removed.append(0)
                stretches.append(0)
            kept.append(data.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(stretches, pa.int64())],
            ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, kept (the remaining UTF-8 bytes), n_removed and n_spans.

    Null texts count as empty. Texts of fewer than 400 bytes stay whole. Cuts fall between bytes, so a
    character of several bytes may be cut in two."""
    # Texts are stored once by row, so that neither join below has to move them again.
    spark, parts = docs.sparkSession, max(docs.rdd.getNumPartitions(), 8)
    path = work_path(spark, "texts_by_row")
    table = path.rsplit("/", 1)[1].replace("-", "_")
    (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", whole_text().alias("text"))
     .repartition(parts, "row").write.option("path", path).option("compression", "zstd")
     .bucketBy(parts, "row").sortBy("row").saveAsTable(table))
    spark._jvm.java.lang.System.gc()
    texts = spark.table(table)
    return texts.join(removed_spans(texts), "row", "left").select("doc_id", "text", "spans").mapInArrow(
        without_spans, "doc_id long, kept binary, n_removed long, n_spans long")


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is repeated text, and a digest of what remains."""
    return remove_repeated(read_documents(spark, data_dir)).select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))
