"""The jobs over whole tables, and the corpus pipeline, against plain-Python versions.

All texts are made up for the test: prose of random words with copies, near copies, repeated
passages, license lines and odd rows.
"""

from __future__ import annotations

import base64
import hashlib
import re

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ghgframe.llm import jobs, licenses
from ghgframe.llm.bpe import SPLIT_PATTERN
from tests.llm.rows import ODD, documents, sentences
from tests.llm.test_duplicates import plain_fingerprint, without_repeated_windows, without_white
from tests.llm.test_rules_and_mix import plain_words
from tests.llm.test_tokens import MODEL, RANKS

BASE = sentences(50, 30, 70)
TEXTS = [*ODD, *BASE, BASE[0], BASE[0] + " ", "  " + BASE[1].replace(" ", "\n"), BASE[2] + " more",
         BASE[3] + " " + BASE[4][:300], *sentences(51, 10, 12), "Released under the MIT License.",
         "the general\npublic license and mit license " * 3, "say it again and again " * 40]
SOURCES = ["web", "", None, "books", "web", "web", "ärzte"]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = documents(spark, TEXTS, SOURCES)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")
    return folder


def _rows(df):
    found = df.collect()
    rows = {r[0]: tuple(r)[1:] for r in found}
    assert len(rows) == len(found) == len(TEXTS)
    return rows


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_encoding(spark, data_dir):
    with open(RANKS, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids = [library.encode_ordinary(t or "") for t in TEXTS]
    assert _rows(jobs.encode_documents(spark, data_dir)) == {
        i: (len(own), _sha(b"".join(t.to_bytes(4, "little") for t in own)), _sha(TEXTS[i] or ""))
        for i, own in enumerate(ids)}


def test_token_counts(spark, data_dir):
    library = Tokenizer.from_file(MODEL)
    counts = [len(library.encode(t or "", add_special_tokens=False).ids) for t in TEXTS]
    assert _rows(jobs.document_token_counts(spark, data_dir)) == {
        i: (len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(TEXTS, counts))}


def test_unrepeated_words(spark, data_dir):
    want = without_repeated_windows(TEXTS, 35)
    assert _rows(jobs.unrepeated_words(spark, data_dir)) == {
        i: (n, gone, _sha(kept)) for i, (n, gone, kept) in enumerate(want)}


def test_license_places(spark, data_dir):
    got = _rows(jobs.license_notices(spark, data_dir))
    for i, text in enumerate(TEXTS):
        words = [w for w in re.split(licenses.BREAKS, (text or "").lower()) if w]
        places = [(at, label) for at in range(len(words)) for phrase, label in licenses.PHRASES.items()
                  if tuple(words[at:at + len(phrase)]) == phrase]
        starts = [at for at, _ in places]
        base = {label for _, label in places}
        n_words, n_base, first, last, base_labels, labels, score = got[i]
        assert (n_words, n_base, first, last) == (len(words), len(places), min(starts, default=None),
                                                  max(starts, default=None))
        assert base_labels == ",".join(sorted(base)) and base <= set(labels.split(",")) | {""}
        assert 0 <= score <= 1


def _targets(sizes):
    """The target of each source: weights share what is left until no source is over its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, found, open_sources = 1.5 * sum(sizes.values()), {}, set(order)
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        over = {s for s in open_sources if level * weights[s] > 2 * sizes[s]}
        for s in over or open_sources:
            found[s] = 2.0 * sizes[s] if over else level * weights[s]
        left -= sum(found[s] for s in over)
        open_sources -= over or set(open_sources)
    return found


def test_source_mix(spark, data_dir):
    got, sizes, taken, largest = _rows(jobs.source_mix(spark, data_dir)), {}, {}, {}
    for i, text in enumerate(TEXTS):
        source, size = SOURCES[i % len(SOURCES)], len(plain_words(text))
        assert got[i][0] == size and got[i][3] <= 2 * size
        sizes[source] = sizes.get(source, 0) + size
        taken[source] = taken.get(source, 0) + got[i][3]
        largest[source] = max(largest.get(source, 0), size)
    targets = _targets(sizes)
    for i in got:
        source = SOURCES[i % len(SOURCES)]
        assert got[i][1] == sizes[source] and got[i][2] == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= largest[s] for s in sizes)


def test_near_duplicates(spark, data_dir):
    prints = [plain_fingerprint(t, 3) for t in TEXTS]
    component = list(range(len(TEXTS)))
    for _ in TEXTS:      # each pass spreads the smallest id over one more link
        component = [min(component[j] for j in range(len(TEXTS))
                         if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(TEXTS))]
    assert len(set(component)) < len(TEXTS)
    assert _rows(jobs.near_duplicates(spark, data_dir)) == {
        i: (f"{p:016x}", component[i]) for i, p in enumerate(prints)}


def test_quality(spark, data_dir):
    got = _rows(jobs.document_quality(spark, data_dir))
    for i, text in enumerate(TEXTS):
        n_words, *_, n_repeat_words, base_failed, kept = got[i]
        assert n_words == len(plain_words(text))
        assert base_failed == (n_words < 20 or 100 * n_repeat_words > 30 * n_words)
        assert not (base_failed and kept)


def test_exact_duplicates(spark, data_dir):
    groups = {}
    for i, text in enumerate(TEXTS):
        groups.setdefault(without_white(text), []).append((-len(text or ""), i))
    assert _rows(jobs.exact_duplicates(spark, data_dir)) == {
        i: (min(members)[1], len(members), i == min(members)[1], _sha(text))
        for text, members in groups.items() for _, i in members}


def test_boilerplate_lines_of_few_sources_stay(spark, data_dir):
    rows = jobs.boilerplate_lines(spark, data_dir).collect()
    assert {r.doc_id: r.kept_text for r in rows} == {i: t or "" for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("job", [
    jobs.encode_documents, jobs.document_token_counts, jobs.unrepeated_words, jobs.license_notices,
    jobs.source_mix, jobs.near_duplicates, jobs.document_quality, jobs.exact_duplicates,
    jobs.boilerplate_lines, corpus_pipeline.run], ids=lambda f: f.__name__)
def test_empty_tables_give_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_pipeline_stages(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.union(docs)      # every row twice
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, data_dir).cache()
        kept[name] = sorted(r.doc_id for r in docs.select("doc_id").collect())
        if name != "encode":
            assert docs.columns == before.columns
    good = [i for i in range(len(TEXTS)) if i in kept["quality rules"]]
    assert kept["quality rules"] == sorted(good * 2)
    assert set(range(len(ODD), len(ODD) + len(BASE))) <= set(good)
    texts = {without_white(TEXTS[i]) for i in good}
    assert len(kept["exact dedup"]) == len(texts)
    near = {plain_fingerprint(TEXTS[i], 3) for i in kept["near dedup"]}
    assert len(near) == len(kept["near dedup"]) <= len(texts)
    assert all((a ^ b).bit_count() > 3 for a in near for b in near if a != b)
    assert set(kept["source mix"]) <= set(kept["near dedup"])
    assert kept["encode"] == kept["source mix"]
    tokens = {r.doc_id: r.n_tokens for r in docs.collect()}
    library = Tokenizer.from_file(MODEL)
    assert all(n == len(library.encode(TEXTS[i]).ids) for i, n in tokens.items())
