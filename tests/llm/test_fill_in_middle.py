"""Fill-in-the-middle texts: cuts at line ends, every form, and exact restoring."""

import hashlib
import re

from pyspark.sql import functions as F

from radarlake.llm.fill_in_middle import fill_in_middle, reordered, restored

TEXTS = ["one\ntwo\nthree", "one\n", "\n\n", "no line end", "", None, "a mark <S> inside\nand more", "ends with <\n<", "é\n漢字\n"]


def restored_texts(docs, **parameters):
    found = fill_in_middle(docs, **parameters)
    return found.withColumn("back", restored(F.col("text"), F.col(found.columns[-1]).form)).collect()


def test_cuts_follow_the_draws():
    assert reordered("a\nbb\nccc", [1, 6, 0, 99], 100, 50) == ("<P>a\n<S>ccc<M>bb\n", 3, "psm", 2, 3)
    assert reordered("a\nbb\nccc", [3, 0, 0, 0], 100, 50) == ("<S><P><M>a\nbb\nccc", 3, "spm", 0, 8)
    assert reordered("a\nbb", [1, 1, 0, 50], 100, 50) == ("<P>a\n<S>bb<M>", 2, "psm", 2, 0)
    assert reordered("a\nbb", [1, 1, 40, 50], 40, 50) == ("a\nbb", 2, "plain", None, None)


def test_every_text_is_restored(spark):
    docs = spark.createDataFrame([(i, text, "x") for i in range(40) for text in TEXTS], "doc_id long, text string, Parts string")
    for row, (i, text) in zip(restored_texts(docs), [(i, text) for i in range(40) for text in TEXTS], strict=True):
        parts = row.parts_
        lines = re.findall(r"[^\n]*\n|[^\n]+", text or "")
        assert (row.doc_id, row.back, row.Parts, parts.n) == (i, text or "", "x", len(lines))
        if not text or "<S>" in text:
            assert (parts.form, parts.prefix_chars, parts.middle_chars, row.text) == ("plain", None, None, text or "")
            continue
        digest = hashlib.sha256(f"7:{i}".encode()).hexdigest()
        draws = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
        first, last = sorted(draw % (len(lines) + 1) for draw in draws[:2])
        assert parts.form == ("spm" if draws[3] % 100 < 50 else "psm")
        assert (parts.prefix_chars, parts.middle_chars) == (len("".join(lines[:first])), len("".join(lines[first:last])))
        assert row.text.endswith("<M>" + "".join(lines[first:last]))


def test_shares_of_the_forms(spark):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb").alias("text"))
    forms = [row.parts.form for row in fill_in_middle(docs, seed=1, reorder=50, suffix_first=20).collect()]
    assert abs(forms.count("plain") / 2000 - 0.5) < 0.05 and abs(forms.count("spm") / 2000 - 0.1) < 0.03


def test_odd_and_long_texts(spark, odd_docs, no_docs):
    assert [row.back for row in restored_texts(odd_docs)] == [row.text or "" for row in odd_docs.collect()]
    assert fill_in_middle(no_docs).collect() == []
    long = "x" * 100_000 + "\n" * 200_000 + "a line\n" * 50_000
    row, = restored_texts(spark.createDataFrame([(5, long)], "doc_id long, text string"))
    assert row.back == long and row.parts.n == 250_000
