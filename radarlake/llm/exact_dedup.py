"""Exact duplicates through a persistent index of text digests.

The index is a table with one row per distinct text: its SHA-256 digest and the document that stays
for it. It is bucketed and sorted by digest, so new documents are held against it by a sort-merge
anti-join that does not shuffle the index, however large it has grown; only unseen digests are
appended. Texts are equal when they match after every run of white space became one space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radarlake.llm.text import one_spaced, read_documents, saved, unused_name, whole_text
from radarlake.session import work_path

# Documents without an id come after all others.
LAST = 2**63 - 1


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(one_spaced(text), 256))


class DigestIndex:
    """A digest index kept as a Parquet table at `path`, registered in the catalog as `table`.

    The folder alone carries the data: opening the same path with the same number of buckets in a
    later session continues the index. The default number of buckets suits some 100 million texts;
    give more for a larger corpus."""

    def __init__(self, spark: SparkSession, path: str, table: str, buckets: int = 64):
        self.spark, self.path, self.table, self.buckets = spark, path, table, buckets
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'""")

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def unseen(self, texts: DataFrame) -> DataFrame:
        """The rows of texts (one per digest) whose digest is not in the index yet."""
        return texts.join(self.rows().hint("merge"), "digest", "left_anti")

    def add(self, texts: DataFrame) -> None:
        """Append the unseen rows of texts (digest, keep_id; one row per digest)."""
        new = saved(self.unseen(texts.select("digest", "keep_id")))  # a table can't be read while it is appended to
        (new.repartition(self.buckets, "digest").write.format("parquet").mode("append")
         .option("path", self.path).bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(self.table))
        self.spark.catalog.refreshTable(self.table)


def new_index(spark: SparkSession, buckets: int = 64) -> DigestIndex:
    """An empty index in a new folder below the shared checkpoint folder."""
    path = work_path(spark, "digest_index")
    return DigestIndex(spark, path, path.rsplit("/", 1)[1].replace("-", "_"), buckets)


def keepers(docs: DataFrame, index: DigestIndex) -> tuple[DataFrame, DataFrame]:
    """Add docs to the index and return (digests, texts).

    digests: doc_id and digest of every row. texts: per digest of docs the document that stays
    (keep_id, from the index, so an earlier batch wins) and the number of rows of docs with it."""
    digests = saved(docs.select("doc_id", text_digest(whole_text()).alias("digest")))
    groups = saved(digests.groupBy("digest").agg(F.min(F.coalesce("doc_id", F.lit(LAST))).alias("keep_id"),
                                                 F.count("*").alias("group_size")))
    index.add(groups)
    return digests, groups.drop("keep_id").join(index.rows(), "digest")


def duplicate_groups(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """One row per row of docs: doc_id, keep_id, group_size, kept, text_sha256.

    Null texts count as empty. Of rows with equal text and equal doc_id one is kept. A text whose
    copies all lack an id keeps one row without id."""
    digests, texts = keepers(docs, index)
    # Repeated (digest, doc_id) pairs are counted first and dealt out again, so one of them is kept.
    rows = digests.groupBy("digest", "doc_id").agg(F.count("*").alias("n"))
    joined = rows.join(texts, "digest").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n")))
    stays = (F.coalesce("doc_id", F.lit(LAST)) == F.col("keep_id")) & (F.col("copy") == 1)
    return joined.select("doc_id", F.nullif("keep_id", F.lit(LAST)).alias("keep_id"), "group_size", stays.alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate group and verdict of every document."""
    return duplicate_groups(read_documents(spark, data_dir), new_index(spark))


def drop_duplicates(docs: DataFrame, index: DigestIndex | None = None) -> DataFrame:
    """docs without rows whose text occurs earlier: in the index, or in docs under a smaller doc_id."""
    digest, key = unused_name(docs, "digest"), unused_name(docs, "keep_id")
    _, texts = keepers(docs, index or new_index(docs.sparkSession))
    kept = texts.select(F.col("digest").alias(digest), F.col("keep_id").alias(key))
    keyed = docs.withColumns({digest: text_digest(whole_text()), key: F.coalesce("doc_id", F.lit(LAST))})
    return keyed.join(kept, [digest, key]).dropDuplicates([digest, key]).select(*docs.columns)
