"""Token counts under a byte-level BPE vocabulary, without building the tokens.

Texts are cut before each space that starts a word; the pieces between such cuts are
encoded independently, so a short piece met before costs one look-up.  New pieces are split into
pre-tokens and merged together: all pre-tokens of a batch lie in one ragged NumPy array,
and each step applies every sequence's lowest-ranked pair at all its places at once.  Only
the number of symbols that survive is kept.

Special strings of the vocabulary count as one token each.  A null text has no tokens.
"""

from __future__ import annotations

import functools
import json
import re

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.bpe import SPLIT_PATTERN

#: Pieces whose counts a worker keeps, and the longest of them in characters.
KNOWN_PIECES = 400_000
KNOWN_CHARS = 40
WORD_START = re.compile(r" (?=\S)")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class PieceCounter:
    """Counts tokens of texts; one instance per worker process."""

    def __init__(self, tokenizer_file: str, known_pieces: int = KNOWN_PIECES):
        model = json.loads(tokenizer_file)
        vocabulary = model["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        self.size = max(vocabulary.values()) + 1
        self.of_byte = np.array([vocabulary[s] for s in byte_symbols()], np.int64)
        pairs = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks, self.joined = pairs[order], order, joined
        special = [re.escape(t["content"]) for t in model.get("added_tokens", [])]
        self.special = re.compile("|".join(sorted(special, key=len, reverse=True)) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN)
        self.known_pieces, self.known = known_pieces, {}

    def count(self, texts: list[str]) -> list[int]:
        counts, pieces = [], []
        for text in texts:
            parts = self.special.split(text)
            counts.append(len(parts) - 1)
            own = []
            for part in parts:
                first, *rest = WORD_START.split(part)
                own += [first, *map(" ".__add__, rest)]
            pieces.append(own)
        if len(self.known) > self.known_pieces:
            self.known.clear()
        new = list(set().union(*pieces) - self.known.keys()) if pieces else []
        self.known.update(zip(new, self._merged(new)))
        counts = [n + sum(map(self.known.__getitem__, own)) for n, own in zip(counts, pieces)]
        # a text without blanks is one piece, too long to keep and not likely to come again
        for piece in new:
            if len(piece) > KNOWN_CHARS:
                del self.known[piece]
        return counts

    def _merged(self, pieces: list[str]) -> list[int]:
        """The number of tokens of each piece."""
        found = [self.split.findall(p) for p in pieces]
        owner = np.repeat(np.arange(len(pieces)), [len(f) for f in found])
        coded = [t.encode() for f in found for t in f]
        left = self.surviving(coded) if coded else np.zeros(0, np.int64)
        return np.bincount(owner, left, minlength=len(pieces)).astype(int).tolist()

    def surviving(self, tokens: list[bytes]) -> np.ndarray:
        """The number of symbols left of each pre-token when no pair can be merged."""
        symbols = self.of_byte[np.frombuffer(b"".join(tokens), np.uint8)]
        sequence = np.repeat(np.arange(len(tokens)), [len(t) for t in tokens])
        left = np.bincount(sequence, minlength=len(tokens))
        while len(symbols) > 1:
            at, rank = self._ranked_pairs(symbols, sequence)
            if not len(at):
                break
            own = sequence[at]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff([*starts, len(own)]))
            at, rank = at[rank == lowest], rank[rank == lowest]
            # of overlapping places, as in "aaa", every other one counts, from the left
            run = np.cumsum(np.diff(at, prepend=-2) != 1)
            odd = (at - at[np.searchsorted(run, run)]) % 2 == 1
            at, rank = at[~odd], rank[~odd]
            symbols[at] = self.joined[rank]
            left -= np.bincount(sequence[at], minlength=len(left))
            # a sequence without a pair to merge is done and leaves the arrays
            live = np.zeros(len(left), bool)
            live[own] = True
            stays = live[sequence]
            stays[at + 1] = False
            symbols, sequence = symbols[stays], sequence[stays]
        return left

    def _ranked_pairs(self, symbols, sequence) -> tuple[np.ndarray, np.ndarray]:
        """Places of neighbours that the vocabulary merges, and the ranks of their merges."""
        pair = symbols[:-1] * self.size + symbols[1:]
        slot = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        at = np.flatnonzero((self.pairs[slot] == pair) & (sequence[:-1] == sequence[1:]))
        return at, self.ranks[slot[at]]


@functools.lru_cache(maxsize=2)
def piece_counter(tokenizer_file: str) -> PieceCounter:
    return PieceCounter(tokenizer_file)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text",
                      into: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of ``text`` in column ``into`` (replaced if there)."""
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def n_tokens(texts: pa.Array) -> pa.Array:
        counter, counts = piece_counter(model.value), []
        for start in range(0, len(texts), 200):
            block = [t or "" for t in texts.slice(start, 200).to_pylist()]
            counts += counter.count(block)
        return pa.array(counts, pa.int64())

    return docs.withColumn(into, n_tokens(F.col(text)))
