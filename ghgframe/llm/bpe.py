"""Byte-level BPE encoding and decoding of whole texts.

Token lists of neighbouring stretches of text form a monoid: a text is halved until its
parts are short, the parts are encoded, and neighbours are joined up the tree.  A join
encodes anew only a window round the seam.  The window grows on both sides until it ends
where white space follows another character: no match of the split pattern can cross such
a place or look past it, so the tokens outside the window are those of the joined text.  A
text without such a place, such as one long word, is encoded whole at each join.
Decoding concatenates the bytes of the parts.

Ids are packed as little-endian unsigned 32-bit integers in a binary column, four bytes
each.  A null text is encoded as an empty one.
"""

from __future__ import annotations

import base64
import functools
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of the vocabulary: contractions, letters, numbers, symbols, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: The longest leaf of the tree; ordinary documents have several.
PART_CHARS = 256
SETTLED = re.compile(r"(?<=\S)[ \n]")


class TreeEncoder:
    """Encodes and decodes single texts; one instance per worker process."""

    def __init__(self, rank_file: bytes, part_chars: int = PART_CHARS):
        lines = (line.split() for line in rank_file.splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.part_chars = part_chars
        self.bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens={})
        self.n_bytes = [0] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.n_bytes[rank] = len(token)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self._encode(text, 0, len(text)), "<u4")

    def _encode(self, text: str, start: int, end: int) -> array:
        if end - start <= self.part_chars:
            return array("I", self.bpe.encode_ordinary(text[start:end]))
        seam = (start + end) // 2
        left, right = self._encode(text, start, seam), self._encode(text, seam, end)
        first, last = self._window(text, start, seam, end)
        keep = len(left) - self._count(reversed(left), text[first:seam])
        skip = self._count(right, text[seam:last])
        middle = array("I", self.bpe.encode_ordinary(text[first:last]))
        return left[:keep] + middle + right[skip:]

    @staticmethod
    def _window(text: str, start: int, seam: int, end: int) -> tuple[int, int]:
        """The nearest settled places on both sides of the seam, else the ends of the stretch."""
        width, first = 32, start
        while True:
            low = max(start + 1, seam - width)
            places = [m.start() for m in SETTLED.finditer(text, low, min(seam + 1, end))]
            if places or low == start + 1:
                first = places[-1] if places else start
                break
            width *= 2
        found = SETTLED.search(text, seam, end)
        return first, found.start() if found else end

    def _count(self, ids: Iterable[int], text: str) -> int:
        """How many of the first ids spell ``text``, whose ends are token ends."""
        left, count, n_bytes, ids = len(text.encode()), 0, self.n_bytes, iter(ids)
        while left > 0:
            left -= n_bytes[next(ids)]
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.part_chars:
            return self.bpe.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


@functools.lru_cache(maxsize=2)
def tree_encoder(rank_file: bytes) -> TreeEncoder:
    return TreeEncoder(rank_file)


def _rank_file(df: DataFrame, path: str):
    """The vocabulary file for all executors; its size does not depend on the data."""
    with open(path, "rb") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, ranks_path: str, text: str = "text",
           into: str = "token_ids") -> DataFrame:
    """``docs`` with the packed token ids of ``text`` in column ``into`` (replaced if there)."""
    ranks = _rank_file(docs, ranks_path)

    @F.arrow_udf("binary")
    def token_ids(texts: pa.Array) -> pa.Array:
        encoder = tree_encoder(ranks.value)
        return pa.array([encoder.encode(t.as_py() or "").tobytes() for t in texts], pa.binary())

    return docs.withColumn(into, token_ids(F.col(text)))


def decode(encoded: DataFrame, ranks_path: str, ids: str = "token_ids",
           into: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes that its packed ids spell; null ids spell nothing."""
    ranks = _rank_file(encoded, ranks_path)

    @F.arrow_udf("binary")
    def spelled(packed: pa.Array) -> pa.Array:
        encoder = tree_encoder(ranks.value)
        return pa.array([encoder.decode(np.frombuffer(p.as_py() or b"", "<u4"))
                         for p in packed], pa.binary())

    return encoded.withColumn(into, spelled(F.col(ids)))


def n_tokens(ids: str = "token_ids") -> Column:
    return (F.octet_length(ids) / 4).cast("long")
