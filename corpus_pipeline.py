"""The corpus pipeline: from raw documents to token ids of a weighted mix.

Each stage takes the documents that the one before it kept, written as Parquet and read again, so a
stopped run can be followed up stage by stage and no plan grows across stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from radarlake.llm.bpe import encode_documents, vocabulary_path
from radarlake.llm.exact_dedup import drop_duplicates
from radarlake.llm.near_dedup import drop_near_duplicates
from radarlake.llm.quality_rules import keep_good_documents
from radarlake.llm.source_mixing import mix_documents
from radarlake.llm.text import read_documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mix_documents(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix with its token ids."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("token ids", tokenized_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of data_dir."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
