"""Importance resampling against a plain-Python version, on texts with odd words."""

from __future__ import annotations

import hashlib
import math
import re
import string
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from ghgframe.llm import importance
from tests.llm.rows import ODD, documents, sentences

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def _features(text):
    words = WORDS.findall((text or "").translate(LOWER))
    return len(words), [" ".join(words[i:i + k]) for k in (1, 2, 3)
                        for i in range(len(words) - k + 1)]


def _expected(texts, target, percent):
    def counts(of):
        found = [0] * 10_000
        for text in of:
            for f in _features(text)[1]:
                found[zlib.crc32(f.encode()) % 10_000] += 1
        return found
    s, t = counts(texts), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + 10_000) / ((a + 1) * (sum(t) + 10_000))))
             for a, b in zip(s, t)]
    rows = {}
    for i, text in enumerate(texts):
        n, found = _features(text)
        drawn = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[zlib.crc32(f.encode()) % 10_000] for f in found)
        score = weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))
        rows[i] = [n, len(found), weight, score, None]
    fit = sorted((i for i in rows if rows[i][0] >= 20), key=lambda i: (-rows[i][3], i))
    for place, i in enumerate(fit[:percent * len(fit) // 100]):
        rows[i][4] = place + 1
    return rows


TEXTS = [*ODD, "É à Ab aB 1x½ " * 9, *sentences(1, 60, 30, 300), *sentences(2, 20, 19, 300)]
TARGET = [None, "", *sentences(3, 10, 40, 60)]


@pytest.mark.parametrize("stretch", [1, 50, importance.STRETCH])
def test_features_do_not_depend_on_the_stretches(monkeypatch, stretch):
    monkeypatch.setattr(importance, "STRETCH", stretch)
    got = Counter((int(i), int(b)) for _, own, buckets in importance.features(pa.array(TEXTS))
                  for i, b in zip(own, buckets))
    assert got == Counter((i, zlib.crc32(f.encode()) % 10_000)
                          for i, text in enumerate(TEXTS) for f in _features(text)[1])


def test_equals_plain_python(spark):
    got = importance.resample(documents(spark, TEXTS), documents(spark, TARGET), percent=30)
    assert {r[0]: list(r)[1:] for r in got.collect()} == _expected(TEXTS, TARGET, 30)


def test_draws_what_looks_like_the_target(spark):
    texts = [*sentences(4, 100, 40, 4000), *sentences(5, 10, 40, 60)]
    got = importance.resample(documents(spark, texts), documents(spark, sentences(6, 20, 40, 60)))
    assert {r.doc_id for r in got.where("rank is not null").collect()} <= set(range(100, 110))


def test_empty_tables_and_repeated_rows(spark):
    none, some = documents(spark, []), documents(spark, sentences(7, 3, 25))
    assert importance.resample(none, none).collect() == []
    assert all(r.rank is None for r in importance.resample(some, none).collect())
    twice = importance.resample(some.union(some), some, percent=50).where("rank is not null")
    got = sorted(twice.collect(), key=lambda r: r.rank)
    assert [r.rank for r in got] == [1, 2, 3] and got[0].doc_id == got[1].doc_id
