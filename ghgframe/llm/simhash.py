"""Near duplicates by SimHash fingerprints within a few differing bits.

Fingerprints are compared by meeting in the middle.  A pair within three bits differs in at
most two once a block of bits that holds one of the differing ones is left out.  So for each
of three blocks, every distinct fingerprint emits itself without that block and all variants
of it within one bit; both fingerprints of such a pair then emit a common variant.  Pairs that
meet are checked on their true distance, and linked ones are grouped into components.

Shingles are runs of words of the text, A-Z in lower case; a text shorter than a shingle is
one shingle, and a text without words (null too) has fingerprint zero.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.texts import KEY, LOWER, UPPER, row_key, take_copies
from ghgframe.operators.components import connected_components
from ghgframe.operators.heavy import with_lowest
from ghgframe.session import saved

HASH_SEED = 42
TO_LOWER = bytes.maketrans(UPPER.encode(), LOWER.encode())


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64 majority bits of the text's shingle hashes."""
    found = text.encode().translate(TO_LOWER).split()
    if not found:
        return 0
    size = min(shingle_words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8",
                         len(found) - size + 1)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    most = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(most, bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, into: str = "fingerprint") -> DataFrame:
    """``docs`` with the signed 64-bit fingerprint of ``text`` in column ``into``."""
    @F.arrow_udf("long")
    def prints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or "", shingle_words) for t in texts], pa.int64())

    return docs.withColumn(into, prints(F.col("text")))


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def variant_masks(max_bits: int) -> list[tuple[int, int]]:
    """(keep, flip) masks: a variant of ``f`` is ``(f & keep) ^ flip``.

    With radius ``r = max_bits // 2`` both sides reach any pair within ``2 r`` bits; for an odd
    ``max_bits`` one differing bit is dropped with its block.
    """
    if max_bits not in (2, 3):
        raise ValueError("fingerprints can be linked within 2 or 3 bits")
    edges = [0, 21, 42, 64] if max_bits == 3 else [0, 0]
    masks = []
    for low, high in zip(edges, edges[1:]):
        kept = [b for b in range(64) if not low <= b < high]
        keep = sum(1 << b for b in kept)
        masks += [(_signed(keep), _signed(flip)) for flip in (0, *(1 << b for b in kept))]
    return masks


def linked_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b), a < b, of the distinct fingerprints in column ``fingerprint`` that differ
    in at most ``max_bits`` bits.

    Spark's size estimate does not count the rows that ``explode`` adds, so without the hint it
    would broadcast over a hundred variants of every fingerprint through the driver.
    """
    own = F.col("fingerprint")
    variants = prints.select("fingerprint", F.explode(F.array(*[
        own.bitwiseAND(keep).bitwiseXOR(flip) for keep, flip in variant_masks(max_bits)
    ])).alias("variant"))
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    met = F.col("a.variant") == F.col("b.variant")
    near = (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
    return (variants.alias("a").join(variants.alias("b").hint("merge"), met & near)
            .select(a.alias("a"), b.alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """One narrow row per row of ``docs``: id, fingerprint, the group that links within
    ``max_bits`` bits reach from it, and the group's smallest id (null if all its ids are null).

    ``component`` is a fingerprint of the group and names it; ids need not be unique.  Tables
    that grow with the documents are joined by a shuffle: even below Spark's broadcast limit
    their hash tables would take several times that limit on the driver."""
    prints = saved(with_fingerprints(docs, shingle_words).select(
        "doc_id", "fingerprint", *row_key(F.col("doc_id"), F.col("text"), F.col("source"))), "prints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "prints")
    groups = connected_components(linked_pairs(distinct, max_bits)).withColumnRenamed(
        "node", "fingerprint")
    grouped = saved(distinct.join(groups.hint("merge"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")), "groups")
    named = with_lowest(grouped, "component", "first_id", "component_id")
    return (prints.join(named.hint("merge"), "fingerprint")
            .select("doc_id", "fingerprint", "component", "component_id", *KEY))


def distinct_documents(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group its smallest id stays."""
    first = (near_duplicate_groups(docs, shingle_words, max_bits)
             .where(F.col("doc_id").eqNullSafe(F.col("component_id"))))
    one = first.groupBy("component").agg(
        F.min(F.struct(*KEY)).alias("key")).select("key.*", F.lit(1).alias("copies"))
    return take_copies(docs, one)
