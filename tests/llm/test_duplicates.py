"""Exact, near, line and substring duplicates against brute force on small made-up rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ghgframe.llm import exact, lines, simhash, substrings
from tests.llm.rows import ODD, documents, sentences

WHITE = " \t\n\x0b\f\r"


def without_white(text):
    return re.sub(f"[{WHITE}]", "", text or "")


def test_exact_duplicates_and_index_reuse(spark, tmp_path):
    texts = [*ODD, "a b", "ab", "a  b", "other"]
    index = exact.open_index(spark, f"file://{tmp_path}/index")
    got = {r.doc_id: r for r in exact.mark_duplicates(documents(spark, texts), index).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[without_white(t)].append((-len(t or ""), i))
    for text, members in groups.items():
        for _, i in members:
            assert (got[i].keep_id, got[i].group_size) == (min(members)[1], len(members))
            assert got[i].kept == (i == min(members)[1])
            assert bytes(got[i].digest) == hashlib.sha256(text.encode()).digest()
    # another corpus with the same ids, of which some stand for equal texts
    later = documents(spark, ["new", "one", "ab", "new", "one"])
    for _ in range(2):      # the second time as after a failed run
        kept = exact.distinct_documents(later, exact.open_index(spark, f"file://{tmp_path}/index"), "b")
        assert kept.columns == later.columns
        assert sorted(r.doc_id for r in kept.collect()) == [0]


def test_an_index_keeps_its_buckets(spark, tmp_path, monkeypatch):
    docs = documents(spark, sentences(4, 50, 30))
    monkeypatch.setattr(exact, "BUCKET_BYTES", 1)
    monkeypatch.setattr(exact, "FEWEST_BUCKETS", 3)
    monkeypatch.setattr(exact, "MOST_BUCKETS", 5)
    name = exact.open_index(spark, f"file://{tmp_path}/index", docs)
    assert exact.distinct_documents(docs, name).count() == 50
    spark.sql(f"DROP TABLE {name}")     # as in a new session; the files stay
    assert exact.open_index(spark, f"file://{tmp_path}/index") == name
    assert exact.distinct_documents(docs, name, "again").count() == 0
    assert spark.table(name).count() == 50
    assert [p.name for p in (tmp_path / "index").iterdir()] == ["buckets-5"]


def test_repeated_rows_leave_one(spark):
    docs = documents(spark, ["same text", None])
    kept = exact.distinct_documents(docs.union(docs).union(docs), exact.open_index(spark))
    assert sorted(r.doc_id for r in kept.collect()) == [0, 1]
    near = simhash.distinct_documents(docs.union(docs), 3, 3)
    assert sorted(r.doc_id for r in near.collect()) == [0, 1]
    assert exact.distinct_documents(docs.limit(0), exact.open_index(spark)).count() == 0
    assert simhash.near_duplicate_groups(docs.limit(0), 3, 3).count() == 0


def plain_fingerprint(text, size):
    found = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = [w for w in re.split(f"[{WHITE}]+", found) if w]
    if not found:
        return 0
    shingles = [" ".join(found[i:i + size]) for i in range(max(1, len(found) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(spark):
    texts = [*ODD, *sentences(1, 5, 40), "Two Words"]
    got = simhash.with_fingerprints(documents(spark, texts), 3).collect()
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == {
        i: plain_fingerprint(t, 3) for i, t in enumerate(texts)}


def test_unrelated_texts_with_equal_or_no_ids_stay(spark):
    texts = sentences(21, 6, 60)
    docs = documents(spark, [*texts, texts[0], texts[5]]).withColumn(
        "doc_id", F.when(F.col("row") % 6 < 3, F.lit(0)).cast("long"))
    kept = simhash.distinct_documents(docs, 3, 3)
    assert kept.columns == docs.columns
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


@pytest.mark.parametrize("max_bits", [2, 3])
def test_linked_pairs_are_all_within_distance(spark, max_bits):
    base = [0, (1 << 64) - 1, 0x123456789ABCDEF0]
    flips = [0, 1, 1 << 63 | 1, 1 << 20 | 1 << 21 | 1 << 42, 1 << 41 | 1 << 43 | 1 << 5,
             7 << 30, 15 << 40, 1 << 22]
    values = sorted({b ^ f for b in base for f in flips})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    got = {(r.a, r.b) for r in simhash.linked_pairs(df, max_bits).collect()}
    assert got == {(a, b) for a in signed for b in signed
                   if a < b and ((a ^ b) % (1 << 64)).bit_count() <= max_bits}


def test_variants_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(1000).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.linked_pairs(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_near_duplicates_broadcast_little(spark):
    docs = documents(spark, sentences(41, 3000, 8)).drop("copies")
    # the smallest hash table of several keys takes 4 MB, the variants of 3000 texts over 8
    spark.conf.set("spark.sql.maxBroadcastTableSize", "8m")
    try:
        assert simhash.near_duplicate_groups(docs, 3, 3).count() == 3000
        assert simhash.distinct_documents(docs, 3, 3).count() == 3000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")


def test_fingerprints_of_all_documents_are_not_broadcast(spark):
    docs = spark.range(60_000).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 10).alias("text"),
        F.lit("web").alias("source"))
    # the smallest hash table of one key takes 1 MB, that of all documents over 2
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1536k")
    try:
        found = simhash.near_duplicate_groups(docs, 3, 3).groupBy("component_id").count().collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert {tuple(r) for r in found} == {(i, 6000) for i in range(10)}


def without_repeated_windows(texts, size):
    found = [[w for w in re.split(f"[{WHITE}]+", t or "") if w] for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in found for i in range(len(w) - size + 1))
    out = []
    for w in found:
        gone = {k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1
                for k in range(i, i + size)}
        out.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return out


@pytest.mark.parametrize("one_in", [1, 300, 100_000])
def test_repeated_word_sequences(spark, one_in):
    shared = sentences(5, 3, 60)
    own = sentences(6, 12, 50)
    texts = [*ODD[:5], "Repeat " * 300, "a b " * 60, "Repeat " * 34, "Repeat " * 35, shared[0],
             own[0] + " " + shared[0], shared[0][10:] + "\n" + own[1], own[2] + " " + shared[1][:200],
             shared[1][:200] + " end " + own[3], shared[2] + " " + own[4] + " " + shared[2], *own[5:],
             " ".join(shared[1].split()[:34]), *sentences(7, 20, 80, vocabulary=2)]
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
           for r in substrings.without_repeats(documents(spark, texts), one_in=one_in).collect()}
    assert got == dict(enumerate(without_repeated_windows(texts, 35)))


def test_a_passage_that_all_texts_share_is_spread_over_symbols(spark):
    passage = sentences(31, 1, 60)[0]
    texts = [f"{a} {passage} {b}".encode() for a, b in zip(sentences(32, 400, 30), sentences(33, 400, 30))]
    keys = {"key_long": np.arange(400), "key_int": np.zeros(400, np.int32)}
    docs = documents(spark, [t.decode() for t in texts]).withColumn("n_bytes", F.lit(500))
    often = substrings.find_frequent(docs.select("text", "n_bytes"), 35, one_in=200)
    assert len(often.windows) == 26 and len(often.symbols)

    def most_places(*more):
        places = substrings.window_places(texts, keys, 35, *more)
        n = Counter()
        for symbol, owners in zip(places["symbol"].to_pylist(), places["owners"].to_pylist()):
            n[symbol] += len(owners) // substrings.OWNER.itemsize
        return max(n.values())
    assert most_places() >= 400 and most_places(often) <= 40


def test_repeats_of_repeated_rows_and_empty_tables(spark):
    docs = documents(spark, sentences(34, 3, 40))
    assert {r.n_removed for r in substrings.without_repeats(docs.union(docs)).collect()} == {40}
    assert substrings.without_repeats(docs.limit(0)).collect() == []


def test_symbols_bounds_are_ordered():
    texts = [t.encode() for t in [*sentences(9, 30, 90, vocabulary=3), "", "a " * 80]]
    symbols = substrings.Symbols.of_words(*substrings.word_hashes(texts)).runs()
    for number in range(6):
        symbols = symbols.pairs(number)
        assert (symbols.low[1:] >= symbols.low[:-1]).all()
        assert (symbols.high[1:] >= symbols.high[:-1]).all()


def test_boilerplate_lines(spark):
    sites = [f"s{i}" for i in range(12)] + [None]
    texts = [f"own {i}\n  Share this page \n\nmenu" if i % 13 < 9 else f"menu\t\nown {i}"
             for i in range(39)] + [None, "", "\n"]
    docs = documents(spark, texts, sites)
    where = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            where[line.strip(WHITE)].add(sites[i % 13])
    for least in (9, 10, 13):
        got = {r.doc_id: r for r in lines.without_boilerplate(docs, min_sites=least).collect()}
        for i, t in enumerate(texts):
            own = (t or "").split("\n")
            kept = [x for x in own if not x.strip(WHITE) or len(where[x.strip(WHITE)]) < least]
            assert got[i].kept_text == "\n".join(kept)
            assert got[i].n_removed == len(own) - len(kept)
            assert got[i].n_lines == sum(bool(x.strip(WHITE)) for x in own)
