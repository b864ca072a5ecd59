"""Fill-in-the-middle training texts: a document cut at line ends into prefix, middle and suffix, reordered so
that a model learns to write the middle last.

One match of the whole text against repeated lines keeps the end of every line, so the number of lines and both
cuts are read from the match. Which lines are cut and which order is used follow from a digest of a seed and the
document's id, so reruns agree whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radarlake.llm.text import read_documents, unused_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Percentage of documents that are reordered, and of those the percentage that starts with the suffix.
REORDERED = 100
SUFFIX_FIRST = 50
BATCH_ROWS = 64
# Possessive repeats: a line once matched is never tried again, so the match keeps no way back.
LINES = regex.compile(r"([^\n]*+\n|[^\n]++)*+")
PARTS = T.StructType([T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                      T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType())])


def draws(doc_id: Column, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1 that depend on the seed and the id alone. A null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)])


def reordered(text: str, draw: list[int], reorder: int, suffix_first: int) -> tuple[str, int, str, int | None, int | None]:
    """(output, lines, form, characters of the prefix, characters of the middle)."""
    ends = [0, *LINES.fullmatch(text).ends(1)]
    n = len(ends) - 1
    if not text or draw[2] % 100 >= reorder or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return text, n, "plain", None, None
    first, last = sorted(ends[x % (n + 1)] for x in draw[:2])
    prefix, middle, suffix = text[:first], text[first:last], text[last:]
    if draw[3] % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", n, "spm", first, last - first
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", n, "psm", first, last - first


def fill_in_middle(docs: DataFrame, seed: int = SEED, reorder: int = REORDERED, suffix_first: int = SUFFIX_FIRST,
                   name: str = "parts") -> DataFrame:
    """docs with `text` in its training order, and one more column: a struct of n (lines), form, prefix_chars and
    middle_chars (code points).

    form is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain: text unchanged, both lengths null.
    Null and empty texts, texts that hold a mark themselves and those outside the percentage stay plain; null becomes
    empty. Rows with one id and text get one result. Extra columns stay, an empty table stays empty, and a text of
    any length is cut as a whole."""
    name, drawn, columns = unused_name(docs, name), unused_name(docs, "draws"), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, BATCH_ROWS):
                some = batch.slice(first, BATCH_ROWS)
                found = [reordered(text or "", draw, reorder, suffix_first) for text, draw in
                         zip(some.column("text").to_pylist(), some.column(drawn).to_pylist(), strict=True)]
                texts, *parts = zip(*found, strict=True)
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
                struct = pa.StructArray.from_arrays([pa.array(x, kind) for x, kind in zip(parts, kinds, strict=True)], PARTS.names)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts, pa.string()) if c == "text" else some.column(c) for c in columns] + [struct], [*columns, name])

    return docs.withColumn(drawn, draws(F.col("doc_id"), seed)).mapInArrow(
        cut, T.StructType([*docs.schema, T.StructField(name, PARTS)]))


def restored(text: Column, form: Column) -> Column:
    """The original text of a training text. No mark can begin inside another or end in one, so the first mark found
    is the one that was set."""
    body = F.substr(text, F.lit(1 + len(PREFIX)))

    def between(second: str) -> tuple[Column, Column, Column]:
        rest = F.substring_index(body, second, -1)
        return F.substring_index(body, second, 1), F.substring_index(rest, MIDDLE, 1), F.substring_index(rest, MIDDLE, -1)

    prefix, suffix, middle = between(SUFFIX)
    suffix_, prefix_, middle_ = between(PREFIX)
    return (F.when(form == "psm", F.concat(prefix, middle, suffix))
            .when(form == "spm", F.concat(prefix_, middle_, suffix_)).otherwise(text))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and form of every document, with digests of its training text and of the text restored from that."""
    found = fill_in_middle(read_documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", "parts.*", F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("text"), F.col("parts.form")), 256).alias("restored_sha256"))
