"""The text operators applied to the tables of a data folder.

Each job takes ``(spark, data_dir)``, works on a whole table and returns one row per document
with digests of what the operator made of it.  Settings are the ones used in production.
Vocabulary files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.llm import (bpe, chat, exact, importance, licenses, lines, mixing, quality, simhash,
                          substrings, token_counts, topk, whitening)
from ghgframe.llm.texts import read_table, text_of

SHINGLE_WORDS = 3
MAX_BITS = 3
CONTEXT_TOKENS = 512


def vocabulary(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document and the bytes they decode to, as digests."""
    ranks = vocabulary("byte_bpe_50k.tiktoken")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(docs, ranks), ranks).select(
        "doc_id", bpe.n_tokens().alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than one context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, vocabulary("byte_bpe_50k.json")).select(
        "doc_id", F.octet_length(text_of()).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = quality.saved(quality.measure(docs).drop("text"), "measures")
    cutoffs = quality.fit_cutoffs(measured, read_table(spark, data_dir, "labels"))
    return quality.judge(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept")


def digest_index(spark: SparkSession, docs: DataFrame) -> str:
    """The digest index in the folder that ``ghgframe.digestIndex.dir`` names, else a new one."""
    return exact.open_index(spark, spark.conf.get("ghgframe.digestIndex.dir", None), docs)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document that stays for every document, among all that the digest index has seen."""
    docs = read_table(spark, data_dir, "documents")
    return exact.mark_duplicates(docs, digest_index(spark, docs), data_dir).select(
        "doc_id", "keep_id", "group_size", "kept",
        F.lower(F.hex("digest")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    docs = read_table(spark, data_dir, "documents")
    return simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BITS).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.copy_numbers(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def unrepeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return substrings.without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or whose notices it holds."""
    found = licenses.scan(read_table(spark, data_dir, "documents"))
    base = F.array_distinct("places.label")

    def joined(labels):
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.at").cast("long").alias("first_word"),
        F.array_max("places.at").cast("long").alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, "met")).alias("labels"), "score")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that ten sources or more share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return lines.without_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "kept_text")


def conversation_texts(turns: DataFrame) -> DataFrame:
    """Training text of every conversation, as digests of what is read back from it."""
    shown = chat.rendered(chat.turn_events(turns)).withColumns({
        "turns": chat.read_turns(F.col("formatted")),
        "learned": chat.read_learned(F.col("formatted"), F.col("loss_spans"))})
    plain = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return shown.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(plain, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document looks like the benchmark texts, and the documents drawn for it."""
    return importance.resample(read_table(spark, data_dir, "documents"),
                               read_table(spark, data_dir, "benchmark")).drop("n_words")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors of largest inner product with every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return topk.top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the eight directions of most variance, each scaled to one."""
    return whitening.whitened(read_table(spark, data_dir, "embeddings"))
