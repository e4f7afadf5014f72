"""Exact duplicates by text digest, against an index that later runs extend.

Two texts are equal when they agree after all white space is deleted; a null text is an
empty one.  The index is a Parquet table with one row per distinct text ever seen, bucketed
and sorted by digest.  New documents are reduced to one row per digest, an anti-join against
the index finds the digests it lacks, and those are appended.  A text seen in an earlier run
keeps the document that the index names; of equal new texts the one with the most code
points stays, then the smallest id.

An index can serve several corpora whose ids overlap: it keeps the name of the corpus that
each id belongs to.  Documents that are marked again under their corpus's name get the same
answer, so a job that failed can be run again.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.llm.texts import KEY, row_key, take_copies, text_of
from ghgframe.session import run_folder, saved

#: Text for each bucket of a new index, whose digests then fill a small file.
BUCKET_BYTES = 4 << 30
FEWEST_BUCKETS, MOST_BUCKETS = 32, 100_000


def _buckets(spark: SparkSession, path: str, docs: DataFrame | None) -> int:
    """The number in the name of the index's folder, else one that suits the size of ``docs``."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for found in files.listStatus(root) if files.exists(root) else []:
        if number := re.fullmatch(r"buckets-(\d+)", found.getPath().getName()):
            return int(number[1])
    size = 0
    if docs is not None:
        size = int(str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return max(FEWEST_BUCKETS, min(size // BUCKET_BYTES, MOST_BUCKETS))


def open_index(spark: SparkSession, path: str | None = None, docs: DataFrame | None = None) -> str:
    """The name of the index table kept at ``path``, created if new.

    Without a path the index lies in a new folder of this run.  A new index gets as many
    buckets as suit the size of ``docs``, the first documents it will see; the number stays
    with it, so later joins run in as many tasks.
    """
    path = (path or run_folder(spark, "digest-index")).rstrip("/")
    name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()[:16]
    buckets = _buckets(spark, path, docs)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT, corpus STRING) "
              f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS "
              f"LOCATION '{path}/buckets-{buckets}'")
    return name


def mark_duplicates(docs: DataFrame, index: str, corpus: str = "") -> DataFrame:
    """One narrow row per row of ``docs``: its id, digest, the document that stays, group size
    within ``docs`` and whether it is the one that stays.  Extends the index.

    ``corpus`` names the collection that the ids belong to; ``keep_id`` may belong to another.
    """
    spark = docs.sparkSession
    text = text_of("text")
    bare = F.translate(text, " \t\n\x0b\f\r", "")
    prints = saved(docs.select(
        F.col("doc_id"), F.length(text).alias("n_chars"), F.unhex(F.sha2(bare, 256)).alias("digest"),
        *row_key(F.col("doc_id"), F.col("text"), F.col("source"))), "digests")
    groups = saved(
        prints.groupBy("digest", "n_chars")
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .groupBy("digest").agg(F.max_by("first_id", "n_chars").alias("first_id"),
                               F.max("n_chars").alias("most_chars"),
                               F.sum("n").alias("group_size")), "digest-groups")
    known = spark.table(index).hint("merge")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'")
                  .first()["data_type"])
    (groups.join(known, "digest", "left_anti")
     .select("digest", F.col("first_id").alias("keep_id"), F.lit(corpus).alias("corpus"))
     .repartition(buckets, "digest").write.insertInto(index))
    stays = groups.join(spark.table(index), "digest")
    return prints.join(stays, "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("corpus") == corpus) & F.col("doc_id").eqNullSafe(F.col("keep_id"))
         & (F.col("n_chars") == F.col("most_chars"))).alias("kept"), "digest", *KEY)


def distinct_documents(docs: DataFrame, index: str, corpus: str = "") -> DataFrame:
    """The rows of ``docs`` whose text is new to the index, one per text."""
    kept = mark_duplicates(docs, index, corpus).where("kept").dropDuplicates(["digest"])
    return take_copies(docs, kept.select(*KEY, F.lit(1).alias("copies")))
