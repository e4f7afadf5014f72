"""Importance resampling: draw the documents that look most like a target collection.

A document's features are its runs of one to three words.  Each feature falls into one of a
fixed number of buckets by its checksum.  A bucket's gain is how much more often, as a
logarithm, its features occur in the target than in the corpus; a document weighs the sum of
the gains of its features.  Random noise on the weights (Gumbel's distribution) turns the
highest scores into a draw without replacement in proportion to the weights.  The noise comes
from a hash of the document's id, so reruns draw the same documents.

Words are runs of letters, digits and non-ASCII characters; only A to Z are lower-cased.  All
texts of an Arrow batch are joined with separators between them, one pass of a pattern finds
their words, and runs that would cross from one text into the next are masked out before
counting.  The joined text is worked through in stretches, so that a very long text needs no
more memory than short ones.

A null or empty text has no features, weight 0 and is never drawn.  Equal rows are drawn
each on their own, and a null id counts as empty text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.texts import LOWER, UPPER
from ghgframe.operators.ranks import group_positions
from ghgframe.session import saved

BUCKETS = 10_000
LONGEST_RUN = 3
MIN_WORDS = 20
STRETCH = 1 << 20

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
NO_WORD = re.compile(rb"[^0-9a-z\x80-\xff]")
LOWER_CASE = bytes.maketrans(UPPER.encode(), LOWER.encode())
IS_WORD = np.array([WORD.fullmatch(bytes([b])) is not None for b in range(256)])


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(run length, text number, bucket) arrays of all features of a batch of texts."""
    parts = [t or b"" for t in texts.cast(pa.binary()).to_pylist()]
    joined = b"\0".join(parts).translate(LOWER_CASE)
    ends = np.cumsum([len(p) + 1 for p in parts])
    words, owners, start = [], np.zeros(0, np.int64), 0
    while start < len(joined):
        cut = NO_WORD.search(joined, min(start + STRETCH, len(joined)))
        end = cut.start() if cut else len(joined)
        # the last words of the stretch before begin the runs that reach into this one
        kept = min(len(words), LONGEST_RUN - 1)
        words = words[len(words) - kept:] + WORD.findall(joined, start, end)
        inside = IS_WORD[np.frombuffer(joined, np.uint8, end - start, start)]
        first = np.flatnonzero(np.diff(inside, prepend=False) & inside) + start
        owners = np.concatenate([owners[len(owners) - kept:],
                                 np.searchsorted(ends, first, "right")])
        following = list(map(b" ".__add__, words))
        sums = list(map(crc32, words))
        for length in range(1, LONGEST_RUN + 1):
            if length > 1:
                sums = list(map(crc32, following[length - 1:], sums))
            own, last = owners[:len(sums)], owners[length - 1:]
            whole = own == last
            whole[:max(kept - length + 1, 0)] = False
            yield length, own[whole], np.array(sums, np.int64)[whole] % BUCKETS
        start = end


def bucket_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """(bucket, n): how many features of all texts fall into each bucket that has any."""
    def counted(batches):
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets in features(batch.column(0)):
                totals += np.bincount(buckets, minlength=BUCKETS)
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])],
                                         ["bucket", "n"])

    return (docs.select(F.col(text).cast("string")).mapInArrow(counted, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(corpus: DataFrame, target: DataFrame) -> np.ndarray:
    """The gain of every bucket in thousandths, from the texts of both collections."""
    counts = (bucket_counts(corpus).select("bucket", F.col("n").alias("s"), F.lit(0).alias("t"))
              .union(bucket_counts(target).select("bucket", F.lit(0), "n"))
              .groupBy("bucket").agg(F.sum("s"), F.sum("t")))
    s, t = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for bucket, in_corpus, in_target in counts.collect():   # one row per bucket at most
        s[bucket], t[bucket] = in_corpus, in_target
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio))


def measured(docs: DataFrame, gains: np.ndarray, text: str = "text",
             into: str = "importance") -> DataFrame:
    """``docs`` with a struct of ``n_words``, ``n_features`` and ``weight`` in column ``into``."""
    kind = pa.struct([(name, pa.int64()) for name in ("n_words", "n_features", "weight")])

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        n_words, n_features, weight = np.zeros((3, len(texts)))
        for length, owners, buckets in features(texts):
            found = np.bincount(owners, minlength=len(texts))
            n_words += found * (length == 1)
            n_features += found
            weight += np.bincount(owners, gains[buckets], len(texts))
        columns = [pa.array(c.astype(np.int64)) for c in (n_words, n_features, weight)]
        return pa.StructArray.from_arrays(columns, fields=list(kind))

    return docs.withColumn(into, weighed(F.col(text).cast("string")))


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the seed and the id."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42) -> DataFrame:
    """One row per document: id, size, weight, score and its rank in the draw, else null.

    Drawn are ``percent`` per cent, rounded down, of the documents with at least 20 words,
    highest scores first and smaller ids first among equal scores.
    """
    docs = docs.select("doc_id", "text")
    weighed = measured(docs, bucket_gains(docs, target)).select("doc_id", "importance.*")
    scored = saved(weighed.withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed)),
                   "importance")
    placed = group_positions(
        scored.select("*", (F.col("n_words") >= MIN_WORDS).alias("long_enough"),
                      (-F.col("score")).alias("place")), ["long_enough"], ["place", "doc_id"])
    drawn = F.col("long_enough") & (F.col("_pos") < F.floor(F.col("_n") * percent / 100))
    return placed.select("doc_id", "n_words", "n_features", "weight", "score",
                         F.when(drawn, F.col("_pos") + 1).alias("rank"))
