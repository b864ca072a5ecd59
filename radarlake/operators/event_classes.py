"""Which of two trouble events happens, a loop or a go-around: a logistic regression on the event features.

Counts of nearby traffic and events are skewed, so they enter on a log scale. Missing inputs count as zero and are
marked as missing, so every event gets a probability.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strength of the penalty on weights: with few events or telling inputs the forecast stays near the overall share.
PENALTY = 0.1


def _inputs(events: DataFrame, counts: Sequence[str], measures: Sequence[str]) -> DataFrame:
    # Counts start at -1, for events that are not even counted themselves.
    columns = ([F.coalesce(F.log1p(F.col(name) + 1.0), F.lit(0.0)) for name in counts]
               + [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in measures]
               + [F.col(name).isNull().cast("double") for name in measures])
    named = events.select("*", *[column.alias(f"_input_{i}") for i, column in enumerate(columns)])
    names = [f"_input_{i}" for i in range(len(columns))]
    return VectorAssembler(inputCols=names, outputCol="_inputs").transform(named).drop(*names)


def class_probabilities(known: DataFrame, scored: DataFrame, label: str, counts: Sequence[str], measures: Sequence[str] = (),
                        penalty: float = PENALTY, name: str = "probability") -> DataFrame:
    """scored with the probability that `label` (boolean) is true, learned from known; scored's own labels are not read.

    Without known events it is 0.5. Where all known events have one class it is that class's share, corrected for
    the number of events seen: (true ones + 1) / (all + 2)."""
    seen = known.agg(F.count("*").alias("n"), F.count_if(label).alias("true")).first()
    if seen["true"] in (0, seen["n"]):
        return scored.withColumn(name, F.lit((seen["true"] + 1) / (seen["n"] + 2)))
    model = LogisticRegression(featuresCol="_inputs", labelCol="_label", regParam=penalty, rawPredictionCol="_raw",
                               probabilityCol="_probability", predictionCol="_predicted").fit(
        _inputs(known, counts, measures).select("_inputs", F.col(label).cast("double").alias("_label")))
    found = model.transform(_inputs(scored, counts, measures))
    return found.withColumn(name, vector_to_array("_probability")[1]).select(*scored.columns, name)
