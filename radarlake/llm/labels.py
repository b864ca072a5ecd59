"""Labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column | str = "doc_id") -> Column:
    """Fold of a document by its id; fold 0 is held out from training. No id: no fold."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id), F.lit(FOLDS))


def held_out() -> Column:
    return F.coalesce(fold() == 0, F.lit(False))


def training_labels(labels: DataFrame, name: str) -> DataFrame:
    """(doc_id, label) of the documents outside the held-out fold. Nulls are left out, and so are
    documents whose repeated labels disagree."""
    return (labels.where((fold() != 0) & F.col(name).isin(0, 1)).groupBy("doc_id")
            .agg(F.min(name).alias("label"), F.max(name).alias("other")).where("label = other").select("doc_id", "label"))


def sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most `rows` labelled documents of each class, the same ones on every run."""
    drawn = [labels.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
             for label in (0, 1)]
    return drawn[0].union(drawn[1])


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label) of the labelled documents."""
    return docs.select("doc_id", "text").join(labels, "doc_id").select("text", "label")
