"""From raw documents to a tokenised training mix.

Each stage takes the Parquet table that the stage before it wrote.  Documents that fail the
quality rules go first, then exact and near duplicates; the rest is mixed by source and
encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ghgframe.llm import bpe, exact, jobs, mixing, quality, simhash
from ghgframe.llm.texts import read_table
from ghgframe.session import saved


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality.good_documents(docs, read_table(spark, sf_dir, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return exact.distinct_documents(docs, jobs.digest_index(spark, docs), sf_dir)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.distinct_documents(docs, jobs.SHINGLE_WORDS, jobs.MAX_BITS)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their packed token ids and token counts."""
    encoded = bpe.encode(docs, jobs.vocabulary("byte_bpe_50k.tiktoken"))
    return encoded.withColumn("n_tokens", bpe.n_tokens())


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mix", source_mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
