"""Quality classifier: random-indexing word vectors, pooled per document, and a small neural network.

Random indexing gives every token a fixed sparse random vector and sums, over the whole corpus, the
vectors of the tokens around it: tokens used alike get alike vectors, without a matrix to factor.
Tokens share a fixed number of hashed rows, so the table has one size for any corpus. A document is
described by mean and spread of its tokens' vectors. A network with one hidden layer scores that, and a
temperature fitted on rows it was not trained on turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.llm.batches import RollingHash, runs, text_pieces
from radarlake.llm.labels import held_out, labelled_texts, sample, training_labels
from radarlake.llm.text import read_documents

ROWS = 8192
DIMENSIONS = 32
WINDOW = 2
# Most documents of each class that the network is trained on.
TRAINING_ROWS = 10_000
THRESHOLD = 0.3


def tokens(hasher: RollingHash, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hash, row) of every token: a run of letters and digits, or a run of other signs."""
    kinds = np.full(256, 2, np.uint8)
    kinds[[9, 10, 11, 12, 13, 32]] = 0
    kinds[np.r_[48:58, 65:91, 97:123, 128:256]] = 1
    start, end, row = runs(kinds[data], starts)
    return hasher.of(hasher.sums(data), start, end), row


def context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per task: for each hashed row the sum of the random vectors of all neighbouring tokens.

    A token's random vector has +1 or -1 in two places, read from its hash."""
    hasher, table = RollingHash(), np.zeros(ROWS * DIMENSIONS)
    for batch in batches:
        for _, data, starts in text_pieces(batch.column("text")):
            codes, row = tokens(hasher, data, starts)
            place = (codes % np.uint64(ROWS)).astype(np.int64) * DIMENSIONS
            signs = [(((codes >> np.uint64(shift)) % np.uint64(DIMENSIONS)).astype(np.int64),
                      1.0 - 2.0 * ((codes >> np.uint64(shift + 8)) & np.uint64(1))) for shift in (20, 40)]
            for away in range(1, WINDOW + 1):
                near = row[away:] == row[:-away]
                for at, sign in signs:
                    for one, other in ((slice(None, -away), slice(away, None)), (slice(away, None), slice(None, -away))):
                        table += np.bincount((place[one] + at[other])[near], sign[other][near], len(table))
    table = table.reshape(ROWS, DIMENSIONS)
    used = np.flatnonzero(table.any(1))
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *[pa.array(c) for c in table[used].T]],
                                     ["row", *[f"d{i}" for i in range(DIMENSIONS)]])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit word vectors of the corpus, ROWS x DIMENSIONS; sums run on Spark, over all documents."""
    names = [f"d{i}" for i in range(DIMENSIONS)]
    sums = docs.select("text").mapInArrow(context_sums, "row int, " + ", ".join(f"{n} double" for n in names))
    vectors = np.zeros((ROWS, DIMENSIONS), np.float32)
    for row in sums.groupBy("row").agg(*[F.sum(n).alias(n) for n in names]).toLocalIterator():
        vectors[row[0]] = row[1:]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(hasher: RollingHash, data: np.ndarray, starts: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Mean and standard deviation of the word vectors of each row; zeros for a row without tokens."""
    codes, row = tokens(hasher, data, starts)
    n = len(starts) - 1
    count = np.bincount(row, minlength=n)
    means = np.zeros((n, 2 * vectors.shape[1]), np.float32)
    if len(codes):
        found = vectors[(codes % np.uint64(ROWS)).astype(np.int64)]
        first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
        sums = np.concatenate([np.add.reduceat(found, first), np.add.reduceat(found * found, first)], axis=1)
        means[row[first]] = sums / count[row[first], None]
    half = vectors.shape[1]
    means[:, half:] = np.sqrt(np.maximum(means[:, half:] - means[:, :half] ** 2, 0))
    return means


class Network:
    """Logistic output over one hidden layer, trained by Adam on standardised features."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        self.temperature = 1.0
        order = rng.permutation(len(labels))
        aside, train = order[:len(order) // 5], order[len(order) // 5:]
        x, y = self.standard(features), labels.astype(np.float64)
        self.weights = [rng.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(train), max(len(train) // 128, 1)):
                step += 1
                for weight, moment, slope in zip(self.weights, moments, self.slopes(x[part], y[part]), strict=True):
                    moment[0] = 0.9 * moment[0] + 0.1 * slope
                    moment[1] = 0.999 * moment[1] + 0.001 * slope ** 2
                    weight -= 0.003 * (moment[0] / (1 - 0.9 ** step)) / (
                        np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
        self.calibrate(x[aside], y[aside])

    def standard(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.weights[0] + self.weights[1], 0) @ self.weights[2] + self.weights[3]

    def slopes(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        hidden = np.maximum(x @ self.weights[0] + self.weights[1], 0)
        error = (probability(hidden @ self.weights[2] + self.weights[3]) - y) / max(len(y), 1)
        back = np.outer(error, self.weights[2]) * (hidden > 0)
        return [x.T @ back + 1e-4 * self.weights[0], back.sum(0), hidden.T @ error, error.sum(keepdims=True)]

    def calibrate(self, x: np.ndarray, y: np.ndarray) -> None:
        """The temperature with the least log loss on rows that were not trained on."""
        if len(y):
            logits = self.logits(x)

            def loss(t: float) -> float:
                p = np.clip(probability(logits / t), 1e-9, 1 - 1e-9)
                return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

            self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return probability(self.logits(self.standard(features)) / self.temperature)


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -50, 50)))


class QualityModel:
    """Word vectors of a corpus and the network trained on its labelled documents."""

    def __init__(self, docs: DataFrame, labels: DataFrame):
        """labels: (doc_id, label 0 or 1), one row per document. Without both classes every score is
        the share of label 1 (0.5 without labels)."""
        vectors = word_vectors(docs)
        self.vectors, self.network = vectors, None

        def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = RollingHash()
            for batch in batches:
                for rows, data, starts in text_pieces(batch.column("text")):
                    found = pooled(hasher, data, starts, vectors)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([x.tobytes() for x in found], pa.binary()), batch.column("label")[rows]],
                        ["features", "label"])

        drawn = labelled_texts(docs, F.broadcast(sample(labels, TRAINING_ROWS)))
        rows = drawn.mapInArrow(features, "features binary, label int").collect()
        y = np.array([row.label for row in rows])
        self.share = float(y.mean()) if len(y) else 0.5
        if len(y) and 0 < self.share < 1:
            self.network = Network(np.array([np.frombuffer(row.features, np.float32) for row in rows]), y)

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1, higher: label 1 likelier) of every row; empty texts too."""
        vectors, network, share = self.vectors, self.network, self.share

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hasher = RollingHash()
            for batch in batches:
                for rows, data, starts in text_pieces(batch.column("text")):
                    n = len(starts) - 1
                    found = network.scores(pooled(hasher, data, starts, vectors)) if network else np.full(n, share)
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id")[rows], pa.array(found)], ["doc_id", "score"])

        return docs.select("doc_id", "text").mapInArrow(scores, "doc_id long, score double")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good, for every document."""
    docs = read_documents(spark, data_dir)
    labels = training_labels(spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"), "quality")
    scored = QualityModel(docs, labels).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
