"""Mixing sources to target weights, measured in words.

Every source gets a word budget. Whole passes over a source (epochs) come first; the rest of the
budget is a weighted sample without replacement after Efraimidis and Spirakis: each document draws an
exponential key, divided by its quality weight, and the smallest keys are taken until their words
fill the budget. Draws are hashes of the document, so reruns choose the same documents.

No source is ever sorted in one task: keys fall into slices of equal probability, word sums per slice
show in which slice a budget ends, and only that slice is ordered document by document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarlake.llm.text import read_documents, saved, unused_name, whole_text, word_count
from radarlake.operators.joins import broadcast_if_small

SLICES = 1 << 16
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def quality_weight(text: Column) -> Column:
    """Share of letters and white space among the characters, at least a tenth: clean prose is drawn
    before tables and symbol noise."""
    other = F.char_length(F.regexp_replace(text, r"[\p{L}\x20\x09-\x0D]+", ""))
    return F.greatest(1 - F.coalesce(F.try_divide(other.cast("double"), F.char_length(text)), F.lit(1.0)), F.lit(0.1))


def sampling_key(text: Column, seed: int) -> Column:
    """Exponential draw of the document over its quality weight; rows equal in id and text draw equally."""
    draw = (F.xxhash64(F.lit(seed), F.col("doc_id"), text).bitwiseAND(2**52 - 1) + F.lit(0.5)) / F.lit(2.0**52)
    return -F.log(draw) / quality_weight(text)


def slice_of(key: Column) -> Column:
    """Slice of a key; slices follow the order of the keys."""
    return F.floor((1 - F.exp(-key)) * SLICES).cast("int")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Word budget of each source: adds `target` to (source, source_size).

    Sources in code-point order, null last, weigh 5, 2, 1 and so on in turn, and share 150 % of all
    words. No budget exceeds two passes over its source; what is cut off is shared by weight among the
    others. The sources are ordered by how soon they reach that limit; up to some rank all are at
    it, and the rest split what remains. One row per source passes through the windows."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in SOURCE_WEIGHTS]), place % len(SOURCE_WEIGHTS))
    full_at = MAX_EPOCHS * F.col("source_size") / F.col("weight")
    order = Window.orderBy("full_at", "place")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (MIX_SHARE * F.sum("source_size").over(everything)
            - MAX_EPOCHS * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
    level = left / F.sum("weight").over(rest)
    return (sizes.withColumn("place", place).withColumn("weight", weight).withColumn("full_at", full_at)
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
            .withColumn("target", F.least(F.coalesce(F.col("level") * F.col("weight"), F.lit(float("inf"))),
                                          MAX_EPOCHS * F.col("source_size").cast("double")))
            .select("source", "source_size", "target"))


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """Narrow table (doc_id, source, size, key, slice), one row per document."""
    text = whole_text()
    return saved(docs.select("doc_id", "source", word_count(text).alias("size"), sampling_key(text, seed).alias("key"))
                 .withColumn("slice", slice_of(F.col("key"))))


def sampling_plan(sized: DataFrame) -> DataFrame:
    """Per source: source_size, target, whole `epochs`, and the largest key (`cutoff`) of the documents
    that are taken once more. The sample ends with the document that brings it nearest to the target."""
    sums = saved(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")))
    targets = (source_targets(sums.groupBy("source").agg(F.sum("words").alias("source_size")))
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long"))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    targets = saved(targets)
    by_slice = Window.partitionBy("source").orderBy("slice")
    reached = (sums.withColumn("until", F.sum("words").over(by_slice))
               .withColumn("before", F.col("until") - F.col("words")).withColumnRenamed("source", "of"))
    ends = saved(targets.join(reached, F.col("source").eqNullSafe(F.col("of")))
            .where((F.col("before") <= F.col("budget")) & (F.col("until") > F.col("budget")))
            .select("of", F.col("slice").alias("end_slice"), "before", "budget"))
    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    cutoffs = (sized.join(broadcast_if_small(ends), F.col("source").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("end_slice")))
               .withColumn("until", F.col("before") + F.sum("size").over(in_order))
               .where(F.col("until") - F.col("size") / 2 <= F.col("budget"))
               .groupBy("source").agg(F.max("key").alias("last_key")))
    lowest = ends.select("of", "end_slice")
    cutoffs = cutoffs.withColumnRenamed("source", "cut_source")
    return saved(targets.join(lowest, F.col("source").eqNullSafe(F.col("of")), "left")
                 .join(cutoffs, F.col("source").eqNullSafe(F.col("cut_source")), "left")
                 .select("source", "source_size", "target", "epochs", "end_slice", "last_key"))


def times_taken(key: Column, plan: Callable[[str], Column]) -> Column:
    """How often the mix takes a document with this key; plan names the columns of the sampling plan.

    Slices before the one in which the budget ends are taken whole."""
    ends = (slice_of(key) == plan("end_slice")) & (key <= plan("last_key"))
    return plan("epochs") + F.when((slice_of(key) < plan("end_slice")) | ends, 1).otherwise(0)


def mixed_sizes(docs: DataFrame, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target and taken, the words that the mix takes.

    Null texts have size 0 and a null source is a source of its own. Without any word, nothing is taken."""
    sized = sized_documents(docs, seed)
    plan = broadcast_if_small(sampling_plan(sized).withColumnRenamed("source", "of"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * times_taken(F.col("key"), F.col)).alias("taken")))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    return mixed_sizes(read_documents(spark, data_dir))


def mix_documents(docs: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: rows of docs, each as often as it is taken, with their columns as they were."""
    plan = sampling_plan(sized_documents(docs, seed))
    names = {name: unused_name(docs, f"mix_{name}") for name in (*plan.columns, "key", "copy")}
    renamed = plan.select(*[F.col(name).alias(names[name]) for name in plan.columns])
    times = times_taken(F.col(names["key"]), lambda name: F.col(names[name]))
    return (docs.withColumn(names["key"], sampling_key(whole_text(), seed))
            .join(broadcast_if_small(renamed), F.col("source").eqNullSafe(F.col(names["source"])))
            .withColumn(names["copy"], F.explode(F.array_repeat(F.lit(0), times.cast("int"))))
            .select(*docs.columns))
