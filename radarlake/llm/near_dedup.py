"""Near duplicates by weighted MinHash over multisets of five-word shingles.

Signatures follow BagMinHash. The count of a shingle is its weight, and the weight axis is cut into the
cells [0, 1), [1, 2), [2, 4), [4, 8) and so on. Each cell of each shingle throws random points at the
signature at a rate equal to the cell's width, in rising order; a component keeps its lowest point. Two texts
agree in a component with the probability of their weighted Jaccard similarity, and most points never
need to be drawn, since they lie above what the signature already holds.

Bands of components that agree bring texts into one bucket. Every text is first held against the most
central text of its buckets by the exact overlap of their multisets, and confirmed links merge texts into
classes. The texts of buckets that still hold more than one class are then settled exactly: two of them can
only be similar if they share one of their rarest shingles, and every such pair of different classes is compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radarlake.llm.batches import RollingHash, mixed, text_pieces, word_runs
from radarlake.llm.exact_dedup import LAST, text_digest
from radarlake.llm.text import read_documents, saved, stored, unused_name, whole_text

SHINGLE = 5
SIMILARITY = 0.8
# 25 bands of 5 components find a pair of similarity 0.8 with a chance of 0.99995.
BANDS, BAND_ROWS = 25, 5
TASK_PAIRS = 5_000
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(hasher: RollingHash, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, shingle, count) of each row's multiset, sorted; a text of fewer than five words is one shingle."""
    start, end, row = word_runs(data, starts)
    if not len(row):
        return row, np.zeros(0, np.uint64), row
    word = hasher.of(hasher.sums(data), start, end)
    left = np.bincount(row, minlength=len(starts) - 1)[row]
    first = np.r_[True, row[1:] != row[:-1]]
    at = np.arange(len(row)) - np.maximum.accumulate(np.where(first, np.arange(len(row)), 0))
    code, ahead = np.zeros(len(word), np.uint64), np.r_[word, np.zeros(SHINGLE, np.uint64)]
    for k in range(SHINGLE):
        code = mixed(code * STEP + np.where(at + k < left, ahead[k:k + len(word)], np.uint64(k)))
    whole = (at + SHINGLE <= left) | (at == 0)
    row, code = row[whole], code[whole]
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (code[1:] != code[:-1])])
    return row[new], code[new], np.diff(np.r_[new, len(row)])


def signatures(n: int, row: np.ndarray, code: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """n x components: the lowest point of each component; infinite for rows without shingles."""
    size = BANDS * BAND_ROWS
    lowest = np.full(n * size, np.inf)
    cells = np.where(weight > 1, np.ceil(np.log2(np.maximum(weight, 2))).astype(np.int64) + 1, 1)
    item = np.repeat(np.arange(len(row)), cells)
    cell = np.arange(len(item)) - np.repeat(np.cumsum(cells) - cells, cells)
    low = np.where(cell > 0, 2.0 ** (cell - 1), 0.0)
    width = np.maximum(low, 1.0)
    seed, doc, weight = mixed(code[item] + cell.astype(np.uint64) * STEP), row[item], weight[item]
    point, drawn, many = np.zeros(len(item)), 0, 1
    while len(item):
        number = np.arange(drawn + 1, drawn + many + 1, dtype=np.uint64)
        draw = mixed(seed[:, None] + number * STEP)
        gap = -np.log(((draw >> np.uint64(11)) + 0.5) / 2.0 ** 53) / width[:, None]
        points = point[:, None] + np.cumsum(gap, axis=1)
        more = mixed(draw)
        place = (more % np.uint64(size)).astype(np.int64) + doc[:, None] * size
        inside = low[:, None] + width[:, None] * ((more >> np.uint64(32)) / 2.0 ** 32) < weight[:, None]
        np.minimum.at(lowest, place[inside], points[inside])
        open_ = points[:, -1] < lowest.reshape(n, size).max(axis=1)[doc]
        point, seed, doc, weight, low, width = (x[open_] for x in (points[:, -1], seed, doc, weight, low, width))
        item, drawn, many = item[open_], drawn + many, min(2 * many, 64)
    return lowest.reshape(n, size)


def band_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: its id, digest, number of shingles and one hash per band; none for a text without words."""
    hasher = RollingHash()
    for batch in batches:
        for rows, data, starts in text_pieces(batch.column("text")):
            n = len(starts) - 1
            row, code, times = shingles(hasher, data, starts)
            total = np.bincount(row, times, n).astype(np.int64)
            lowest = signatures(n, row, code, times)
            bits, bands = lowest.view(np.uint64).reshape(n, BANDS, BAND_ROWS), np.arange(BANDS, dtype=np.uint64) * STEP
            for k in range(BAND_ROWS):
                bands = mixed(bands * STEP + bits[:, :, k])
            sizes = np.where(np.isinf(lowest[:, 0]), 0, BANDS)
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                                             pa.array(bands[sizes > 0].ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[rows], batch.column("digest")[rows], pa.array(total), lists],
                ["doc_id", "digest", "size", "bands"])


def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the pairs (node, leader, text, leader_text), those whose multisets overlap enough: the sum of the
    lesser counts over the sum of the greater ones."""
    hasher, step = RollingHash(), 128
    for batch in batches:
        for first in range(0, batch.num_rows, step):
            pairs = batch.slice(first, step)
            n = pairs.num_rows
            both = pa.concat_arrays([pairs.column("text"), pairs.column("leader_text")])
            (_, data, starts), = text_pieces(both, limit=1 << 62)
            row, code, times = shingles(hasher, data, starts)
            total = np.bincount(row % n, times, n)
            order = np.lexsort((code, row % n))
            pair, code, times = (row % n)[order], code[order], times[order]
            shared = np.flatnonzero((pair[1:] == pair[:-1]) & (code[1:] == code[:-1]))
            overlap = np.bincount(pair[shared], np.minimum(times[shared], times[shared + 1]), n)
            similar = overlap >= SIMILARITY * (total - overlap)
            yield pa.RecordBatch.from_arrays(
                [pairs.column("node"), pairs.column("leader")], ["node", "leader"]).filter(pa.array(similar))


def merged(classes: DataFrame, links: DataFrame) -> DataFrame:
    """classes (node, class) after joining the classes of linked nodes; a class is named by its least node.

    Each step gives every class the least name among its neighbours, and follows that name once more,
    so chains shrink by half and more."""
    edges = saved(links.join(classes, "node").withColumnRenamed("class", "a").select("a", "leader")
                  .join(classes.select(F.col("node").alias("leader"), F.col("class").alias("b")), "leader")
                  .select("a", "b").where("a != b").distinct())
    edges = edges.union(edges.select("b", "a")).toDF("name", "near")
    names = saved(edges.groupBy("name").agg(F.min("near").alias("near"))
                  .select("name", F.least("name", "near").alias("new")))
    while True:
        spread = (edges.join(names.toDF("near", "new"), "near").groupBy("name").agg(F.min("new").alias("least"))
                  .join(names, "name").select("name", "new", F.least("least", "new").alias("least")))
        jump = names.select(F.col("name").alias("least"), F.col("new").alias("next"))
        stepped = saved(spread.join(jump, "least", "left").select(
            "name", "new", F.least("least", F.coalesce("next", "least")).alias("least")))
        changed = stepped.where("new != least").limit(1).count()
        names = stepped.select("name", F.col("least").alias("new"))
        if not changed:
            return saved(classes.join(names.withColumnRenamed("name", "class"), "class", "left")
                         .select("node", F.coalesce("new", "class").alias("class")))


def shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The multiset of each text as rows (node, shingle, times)."""
    hasher = RollingHash()
    for batch in batches:
        for rows, data, starts in text_pieces(batch.column("text")):
            row, code, times = shingles(hasher, data, starts)
            node = batch.column("node")[rows].take(pa.array(row))
            yield pa.RecordBatch.from_arrays([node, pa.array(code.view(np.int64)), pa.array(times.astype(np.int64))],
                                             ["node", "shingle", "times"])


def first_pairs(members: DataFrame) -> DataFrame:
    """Every text with one other text: of its buckets' texts the one that shares buckets with most others.
    That is the text in the middle of a group of copies, so one pass joins most of a large group."""
    known = members.groupBy("node").agg(F.sum("n").alias("known"))
    central = (members.join(known, "node").groupBy("band").agg(F.max(F.struct("known", "node")).alias("leader")))
    return (members.join(central, "band").groupBy("node").agg(F.max("leader").alias("leader"))
            .select("node", F.col("leader.node").alias("leader")).where("node != leader"))


def open_buckets(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows of members, with their class, in buckets that hold several classes."""
    placed = members.join(classes, "node")
    several = placed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most"))
    return placed.join(several.where("least != most").select("band"), "band")


def possible_pairs(open_nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Every pair of texts of different classes among open_nodes (node, class, size) that may be similar enough.

    All shingles have one order, rarest first. Two texts can't share more than either of them has from their
    first common shingle on (`rest`), so similar texts meet in one of their rarest shingles. At each
    shingle, the texts of its most frequent class meet only those of other classes, never each other."""
    rows = texts.join(open_nodes.select("node"), "node").mapInArrow(
        shingle_rows, "node long, shingle long, times long")
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    onward = Window.partitionBy("node").orderBy(F.desc("n"), F.desc("shingle"))
    rare = saved(rows.join(shared, "shingle").withColumn("rest", F.sum("times").over(onward)).join(open_nodes, "node")
                 .where(F.col("rest") >= SIMILARITY * F.col("size")).select("shingle", "node", "class", "size", "rest"))
    main = (rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max(F.struct("n", "class")).alias("most"), F.count("*").alias("classes"))
            .where("classes > 1").select("shingle", F.col("most.class").alias("main")))
    placed = rare.join(main, "shingle")
    most = F.least("p.rest", "q.rest")
    met = placed.where("class != main").alias("p").join(placed.alias("q"), (
        F.col("p.shingle") == F.col("q.shingle")) & (F.col("p.class") != F.col("q.class"))
        & ((F.col("q.class") == F.col("q.main")) | (F.col("p.node") < F.col("q.node")))
        & (most >= SIMILARITY * (F.col("p.size") + F.col("q.size") - most)))
    return met.select(F.least("p.node", "q.node").alias("node"), F.greatest("p.node", "q.node").alias("leader")).distinct()


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (node, leader) whose texts are similar enough."""
    pairs = saved(pairs)
    # The rows of pairs are short but costly to compare, so their number decides how many tasks share them.
    dealt = pairs.repartition(pairs.count() // TASK_PAIRS + 1)
    return saved(dealt.join(texts, "node").join(texts.toDF("leader", "leader_text"), "leader")
                 .select("node", "leader", "text", "leader_text").mapInArrow(alike, "node long, leader long"))


def text_classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(digests, classes): doc_id and digest of every row of docs, and for each digest its number (`node`),
    least doc_id and class."""
    signed = saved(docs.select("doc_id", text_digest(whole_text()).alias("digest"), whole_text().alias("text"))
                   .mapInArrow(band_hashes, "doc_id long, digest binary, size long, bands array<long>"))
    # Numbers stand for digests from here on: the table of buckets has up to BANDS rows for each text.
    nodes = saved(signed.groupBy("digest").agg(
        F.min(F.coalesce("doc_id", F.lit(LAST))).alias("first_id"), F.first("size").alias("size"),
        F.first("bands").alias("bands")).withColumn("node", F.monotonically_increasing_id()))
    members = nodes.select("node", "size", F.explode("bands").alias("band"))
    members = saved(members.join(members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band"))
    involved = members.select("node").distinct().join(nodes.select("node", "digest", "first_id"), "node")
    texts = stored(docs.select(F.coalesce("doc_id", F.lit(LAST)).alias("first_id"), whole_text().alias("text"))
                   .join(involved, "first_id").where(text_digest(F.col("text")) == F.col("digest"))
                   .dropDuplicates(["node"]).select("node", "text"), "compared_texts")
    classes = saved(nodes.select("node", F.col("node").alias("class")))
    classes = merged(classes, similar_pairs(first_pairs(members), texts))
    open_nodes = saved(open_buckets(members, classes).select("node", "class", "size").distinct())
    classes = merged(classes, similar_pairs(possible_pairs(open_nodes, texts), texts))
    return signed.select("doc_id", "digest"), nodes.select("node", "digest", "first_id").join(classes, "node")


def class_members(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(digests, texts): per digest its class_id (least doc_id of the class) and the digest that stays."""
    digests, classes = text_classes(docs)
    classes = saved(classes)
    least = classes.groupBy("class").agg(F.min(F.struct("first_id", "digest")).alias("stays"))
    return digests, classes.join(least, "class").select(
        "digest", F.col("stays.first_id").alias("class_id"), (F.col("digest") == F.col("stays.digest")).alias("stays"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of docs: doc_id, class_id (least doc_id of its class of near and exact copies) and
    kept, true for one row of each class.

    Texts equal but for white space always share a class. Texts of fewer than five words match only as a
    whole; texts without words only exact copies. Documents without id come last within a class."""
    digests, texts = class_members(docs)
    rows = digests.groupBy("doc_id", "digest").agg(F.count("*").alias("n")).join(saved(texts), "digest")
    kept = F.col("stays") & (F.coalesce("doc_id", F.lit(LAST)) == F.col("class_id")) & (F.col("copy") == 1)
    return (rows.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
            .select("doc_id", F.nullif("class_id", F.lit(LAST)).alias("class_id"), kept.alias("kept")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return near_duplicate_classes(read_documents(spark, data_dir))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """docs with one document of each class, the one with the least doc_id."""
    digest, key = unused_name(docs, "digest"), unused_name(docs, "first_id")
    _, texts = class_members(docs)
    kept = texts.where("stays").select(F.col("digest").alias(digest), F.col("class_id").alias(key))
    keyed = docs.withColumns({digest: text_digest(whole_text()), key: F.coalesce("doc_id", F.lit(LAST))})
    return keyed.join(kept, [digest, key]).dropDuplicates([digest, key]).select(*docs.columns)
