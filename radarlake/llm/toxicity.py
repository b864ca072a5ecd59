"""Toxicity: a linear classifier over character n-grams, scaled by naive Bayes log-count ratios.

N-grams of several lengths count on a log scale: one that occurs once, twice or four times has one,
two or three features, so a word that is harmless once may tell when repeated. The ratio of a feature compares how often
toxic and other labelled documents have it. A logistic regression then weighs the present features, each scaled
by its ratio. N-grams share a fixed number of hashed places, and only the places that tell the classes apart
keep a weight, so a few telling words count however long the text around them is.

Both steps learn from one sample of labelled documents, bounded by TRAINING_ROWS, so training costs the same however
many documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.llm.batches import RollingHash, text_pieces
from radarlake.llm.labels import held_out, labelled_texts, sample, training_labels
from radarlake.llm.quality_model import probability
from radarlake.llm.text import read_documents, saved

LENGTHS = (5, 7, 10)
# Features of an n-gram: it occurs at least 1, 2 and 4 times. Each level has its own hashed places.
LEVELS = 3
LEVEL_PLACES = 1 << 19
PLACES = LEVELS * LEVEL_PLACES
# Least difference between the classes for a place to keep a weight, in standard errors. With 5, chance
# alone passes none of the places.
LEAST_EVIDENCE = 5.0
# Most documents of each class that the model learns from, and the tasks that share them. Each task reports the
# counts of its own documents, so few tasks keep the reports few.
TRAINING_ROWS = 5_000
TRAINING_TASKS = 12
THRESHOLD = 0.5


def present(hasher: RollingHash, data: np.ndarray, starts: np.ndarray, wanted: np.ndarray | None = None) -> np.ndarray:
    """row * PLACES + place of every feature present in a row, each once, in order.

    Case is ignored for ASCII letters. With wanted (one truth value per place), only these places."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32
    sums, found = hasher.sums(lower[data]), []
    useful = wanted.reshape(LEVELS, LEVEL_PLACES).any(0) if wanted is not None else None
    for length in LENGTHS:
        place = (hasher.windows(sums, length) % np.uint64(LEVEL_PLACES)).astype(np.int64)
        at = np.flatnonzero(useful[place]) if useful is not None else np.arange(len(place))
        row = np.searchsorted(starts, at, "right") - 1
        inside = at + length <= starts[row + 1]
        found.append(row[inside] * PLACES + place[at[inside]])
    first, times = np.unique(np.concatenate(found), return_counts=True)
    features = np.sort(np.concatenate([first[times >= 1 << level] + level * LEVEL_PLACES for level in range(LEVELS)]))
    return features[wanted[features % PLACES]] if wanted is not None else features


def place_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: for each place the number of documents of each class that contain it, and at place
    PLACES the number of all documents."""
    hasher, counts = RollingHash(), np.zeros((2, PLACES + 1), np.int64)
    for batch in batches:
        for rows, data, starts in text_pieces(batch.column("text")):
            found = present(hasher, data, starts)
            label = np.asarray(batch.column("label")[rows])
            counts[:, :-1] += np.bincount(label[found // PLACES] * PLACES + found % PLACES,
                                          minlength=2 * PLACES).reshape(2, PLACES)
            counts[:, -1] += np.bincount(label, minlength=2)
    used = np.flatnonzero(counts.any(0))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[0][used]),
                                      pa.array(counts[1][used])], ["place", "other", "toxic"])


def log_count_ratios(labelled: DataFrame) -> np.ndarray:
    """Naive Bayes ratio of each place that is clearly more frequent in toxic documents, zero elsewhere."""
    counts = np.zeros((2, PLACES + 1))
    summed = (labelled.mapInArrow(place_counts, "place int, other long, toxic long")
              .groupBy("place").agg(F.sum("other"), F.sum("toxic")))
    place, other, toxic = (column.to_numpy() for column in summed.toArrow().columns)
    counts[:, place] = other, toxic
    counts, total = counts[:, :-1], counts[:, -1:] + 2
    share, pooled = (counts + 1) / total, (counts.sum(0) + 2) / total.sum()
    evidence = (share[1] - share[0]) / np.sqrt(pooled * (1 - np.minimum(pooled, 0.999)) * (1 / total).sum())
    return np.where(evidence >= LEAST_EVIDENCE, np.log(share[1] / share[0]), 0.0)


def fitted(rows: np.ndarray, places: np.ndarray, labels: np.ndarray, ratios: np.ndarray,
           steps: int = 800) -> tuple[np.ndarray, float]:
    """Weight of each place (its ratio included) and intercept: logistic regression by Adam.

    No weight may turn its ratio around, so what speaks for toxicity in one document never excuses another."""
    weights, first, second = (np.zeros(len(ratios) + 1) for _ in range(3))
    scale = ratios[places]
    for step in range(1, steps + 1):
        logit = np.bincount(rows, weights[places] * scale, len(labels)) + weights[-1]
        error = (probability(logit) - labels) / len(labels)
        slope = np.append(np.bincount(places, error[rows] * scale, len(ratios)), error.sum()) + 1e-5 * weights
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        weights -= 0.02 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        np.maximum(weights[:-1], 0, out=weights[:-1])
    return weights[:-1] * ratios, weights[-1]


class ToxicityModel:
    """Learns from at most TRAINING_ROWS documents of each class.

    labels: (doc_id, label), 1 for toxic, one row per document. Without labels of both classes every
    score is the share of toxic documents (0 without labels)."""

    def __init__(self, docs: DataFrame, labels: DataFrame):
        drawn = saved(labelled_texts(docs, F.broadcast(sample(labels, TRAINING_ROWS))).repartition(TRAINING_TASKS))
        ratios = log_count_ratios(drawn)
        wanted = ratios != 0

        def telling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = RollingHash()
            for batch in batches:
                for rows, data, starts in text_pieces(batch.column("text")):
                    found = present(hasher, data, starts, wanted)
                    ends = np.searchsorted(found, np.arange(len(starts)) * PLACES)
                    places = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                                      pa.array((found % PLACES).astype(np.int32)))
                    yield pa.RecordBatch.from_arrays([places, batch.column("label")[rows]], ["places", "label"])

        table = drawn.mapInArrow(telling, "places array<int>, label int").toArrow()
        y = table.column("label").to_numpy()
        self.weights, self.bias = np.zeros(PLACES), -50.0
        if len(y) and 0 < y.mean() < 1:
            lists = table.column("places").combine_chunks()
            rows = np.repeat(np.arange(len(y)), np.asarray(lists.value_lengths()))
            used = np.flatnonzero(wanted)
            places = np.searchsorted(used, np.asarray(lists.flatten()))
            self.weights[used], self.bias = fitted(rows, places, y, ratios[used])
        elif len(y):
            self.bias = 50.0 if y[0] else -50.0

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1, higher: toxic likelier) of every row; empty texts too."""
        used = np.flatnonzero(self.weights)
        values, bias = self.weights[used], self.bias

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher, weights = RollingHash(), np.zeros(PLACES)
            weights[used] = values
            wanted = weights != 0
            for batch in batches:
                for rows, data, starts in text_pieces(batch.column("text")):
                    found = present(hasher, data, starts, wanted)
                    logit = np.bincount(found // PLACES, weights[found % PLACES], len(starts) - 1) + bias
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(probability(logit))],
                                                     ["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is toxic, for every document."""
    docs = read_documents(spark, data_dir)
    labels = training_labels(spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"), "toxic")
    scored = ToxicityModel(docs, labels).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
