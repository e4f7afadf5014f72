"""BPE encoding, decoding and token counts against the tokenizer libraries."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ghgframe.llm import bpe, token_counts

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
MODEL = os.path.join(FOLDER, "byte_bpe_50k.json")

# made-up texts with spaces, symbols and scripts in awkward places
ODD = ["", " ", "\n", "a", "  a  b ", "it's we'll they'", "I'\nll 'r e", "中文没有空格" * 30,
       "x" * 500, "\x1c a\x1c \x85b", "tab\t\ttab \n\n x", "🙂🙂 é é", "<|endoftext|>",
       "one<|endoftext|> two <|endoftext|>", "aaaa aaa aa", "   wide　space  "]
texts = st.text(st.sampled_from(list("ab' \n\tsé中1!<|>🙂\x1c\x85 -")), max_size=80)


@pytest.fixture(scope="module")
def small_parts():
    with open(RANKS, "rb") as f:
        return bpe.TreeEncoder(f.read(), part_chars=3)


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, encoding="utf-8") as f:
        return token_counts.PieceCounter(f.read())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(MODEL)


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_tree_of_small_parts_encodes_as_a_whole(small_parts, text):
    ids = small_parts.encode(text)
    assert ids.tolist() == small_parts.bpe.encode_ordinary(text)
    assert small_parts.decode(ids) == text.encode()


@settings(max_examples=400, deadline=None)
@given(text=texts)
def test_counts_equal_the_library(counter, library, text):
    assert counter.count([text]) == [len(library.encode(text, add_special_tokens=False).ids)]


def test_counts_of_every_kind_of_character(counter, library):
    blocks = ["".join(f"a{chr(c)}b {chr(c)} " for c in range(s, s + 64) if not 0xD800 <= c < 0xE000)
              for s in range(0, 0x32000, 64)]
    got = counter.count(blocks)
    want = [len(e.ids) for e in library.encode_batch(blocks, add_special_tokens=False)]
    assert got == want


def test_odd_rows_through_spark(spark, small_parts, library):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([None, *ODD])],
                                 "doc_id long, text string, token_ids string")
    encoded = bpe.decode(bpe.encode(docs, RANKS), RANKS)
    counted = token_counts.with_token_counts(encoded, MODEL)
    rows = counted.withColumn("n", bpe.n_tokens()).collect()
    assert len(rows) == len(ODD) + 1
    for row in rows:
        text = row.text or ""
        assert bytes(row.decoded) == text.encode()
        assert row.n == len(small_parts.bpe.encode_ordinary(text))
        assert row.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
    assert bpe.encode(docs.limit(0), RANKS).count() == 0
