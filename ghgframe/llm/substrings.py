"""Remove word sequences that occur more than once anywhere in a corpus.

Every window of ``WINDOW_WORDS`` consecutive words whose sequence also starts at another place
is a repeat, and all words under repeats go.  Windows are found by recompression.  Words get
hash names; runs of one word are named by word and length; then, in rounds, the names are split
into two halves by a bit of their hash and each neighbouring pair of a first-half and a
second-half name gets a new name.  Names depend on content alone, so equal sequences get equal
names everywhere, but for the edges, where text outside the sequence took part.  Each symbol
therefore carries the range of words that decided it.  The symbols decided inside a window are
the same wherever the window stands, and the longest of them, of equals the one with the lowest
name, represents it: long symbols are rare.

A first pass finds what is frequent all the same.  A window that very many places share is known
to be a repeat from then on, and its places need not meet.  The windows of a frequent symbol are
told apart by the hash of their words, so they are spread over many tasks.

Spark brings the places of each representative together.  Windows at the same offset from equal
symbols are then verified by a hash of all their words.  Places whose symbol and windows agree
are joined before the shuffle, so a passage that very many documents share stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.texts import KEY, row_key
from ghgframe.session import saved

WINDOW_WORDS = 35
ROUNDS = 4
#: A symbol or window with more than one place in this many is frequent; so there are few.
ONE_IN = 2000
CHUNK_BYTES = 2_000_000
#: Bytes kept of a window's hash, beside the eight of its symbol's name.
HASH_BYTES = 6
PLACES = "symbol long, offset int, hashes binary, owners binary"
OWNER = np.dtype([("key_long", "<i8"), ("key_int", "<i4"), ("at", "<i4")])
SPANS = "key_long long, key_int int, start int, end int"
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A hash of each 64-bit integer."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each range, from running sums modulo 2**64."""
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    powers, inverses = np.ones((2, len(values) + 1), np.uint64)
    powers[1:], inverses[1:] = MULTIPLIER, inverse
    powers, inverses = np.cumprod(powers), np.cumprod(inverses)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


class Symbols:
    """The symbols of several documents laid end to end, with the words that decided each.

    ``low`` and ``high`` bound those words; what lies beyond a document's end counts as a word
    of the next one, so symbols that its end decided reach over it.
    """

    def __init__(self, names, starts, docs, low, high):
        self.names, self.starts, self.docs, self.low, self.high = names, starts, docs, low, high

    @classmethod
    def of_words(cls, words: np.ndarray, docs: np.ndarray) -> Symbols:
        at = np.arange(len(words))
        return cls(words, at, docs, at, at + 1)

    def runs(self) -> Symbols:
        """Name each maximal run of one name; the words beside it decide where it ends."""
        new = np.ones(len(self.names), bool)
        new[1:] = (self.names[1:] != self.names[:-1]) | (self.docs[1:] != self.docs[:-1])
        first = np.flatnonzero(new)
        length = np.diff(np.append(first, len(new)))
        names = np.where(length > 1, mixed(self.names[first] + length.astype(np.uint64)),
                         self.names[first])
        return Symbols(names, self.starts[first], self.docs[first], self.low[first] - 1,
                       self.high[first + length - 1] + 1)

    def pairs(self, number: int) -> Symbols:
        """Name the pairs of one round; an unpaired symbol was also decided by the neighbour
        that it might have joined."""
        second = (mixed(self.names + np.uint64(number)) & np.uint64(1)).astype(bool)
        joins = np.zeros(len(second), bool)
        joins[:-1] = ~second[:-1] & second[1:] & (self.docs[:-1] == self.docs[1:])
        joined = np.zeros(len(second), bool)
        joined[1:] = joins[:-1]
        low = np.where(second, np.append(self.low[:1] - 1, self.low[:-1]), self.low)
        high = np.where(second, self.high, np.append(self.high[1:], self.high[-1:] + 1))
        after = np.append(self.names[1:], self.names[-1:])
        names = np.where(joins, mixed(mixed(self.names) * MULTIPLIER + after), self.names)
        stays = ~joined
        return Symbols(names[stays], self.starts[stays], self.docs[stays], low[stays], high[stays])

    def representatives(self, starts: np.ndarray, size: int, n_words: int) -> np.ndarray:
        """For each window the longest symbol, of equals the one with the lowest name, among those
        that its words alone decided; -1 where there is none."""
        first = np.searchsorted(self.low, starts, "left")
        count = np.searchsorted(self.high, starts + size, "right") - first
        best = np.full(len(starts), -1)
        length = np.diff(np.append(self.starts, n_words)).clip(0, 63).astype(np.uint64)
        rank = (np.uint64(63) - length << np.uint64(58)) | (self.names >> np.uint64(6))
        lowest, width = np.arange(len(self.names)), 1
        while width <= max(count, default=0):
            fits = (count >= width) & (count < 2 * width)
            a, b = lowest[first[fits]], lowest[first[fits] + count[fits] - width]
            best[fits] = np.where(rank[a] <= rank[b], a, b)
            a, b = lowest[:-width], lowest[width:]
            lowest, width = np.where(rank[a] <= rank[b], a, b), 2 * width
        return best


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the text's number of every word."""
    joined = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    white = (joined == 32) | ((joined >= 9) & (joined <= 13))
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    first_bytes = np.cumsum([1, *(len(t) + 1 for t in texts)])
    codes = mixed(np.arange(1, 257, dtype=np.uint64))
    return (range_hashes(codes[joined], starts, ends),
            np.searchsorted(first_bytes, starts, "right") - 1)


class Windows:
    """All windows of several texts: where each starts, the hash of its words, and the name and
    start of the symbol that represents it."""

    def __init__(self, texts: list[bytes], size: int):
        words, self.docs = word_hashes(texts)
        starts = np.arange(max(0, len(words) - size + 1))
        self.starts = starts = starts[self.docs[starts] == self.docs[starts + size - 1]]
        self.hashes = range_hashes(words, starts, starts + size)
        symbols = Symbols.of_words(words, self.docs)
        if len(starts):
            symbols = symbols.runs()
            for number in range(ROUNDS):
                symbols = symbols.pairs(number)
        chosen = symbols.representatives(starts, size, len(words))
        # inside a long run no symbol is decided by the window alone: its first word stands for it
        self.none = chosen < 0
        self.names = np.where(self.none, words[starts], symbols.names[chosen] if len(starts) else 0)
        self.at = np.where(self.none, starts, symbols.starts[chosen] if len(starts) else 0)

    def run_starts(self) -> np.ndarray:
        """The first of each run of successive windows with the same symbol."""
        new = np.ones(len(self.starts), bool)
        new[1:] = ((self.at[1:] != self.at[:-1]) | (self.none[1:] != self.none[:-1])
                   | (self.names[1:] != self.names[:-1]) | (self.starts[1:] != self.starts[:-1] + 1))
        return np.flatnonzero(new)

    def tell_apart(self, often: Frequent, keys: np.ndarray) -> np.ndarray:
        """Spread the places of frequent symbols and windows; which windows are known repeats.

        A frequent window needs no other place to be a repeat, so its text stands for it.  Other
        windows of a frequent symbol are represented by the hash of all their words.
        """
        known = is_among(self.hashes, often.windows)
        begins = known.copy()
        begins[1:] &= ~known[:-1] | (self.starts[1:] != self.starts[:-1] + 1)
        run = np.maximum.accumulate(np.where(begins, np.arange(len(known)), 0))
        own = mixed(keys["key_long"].astype(np.int64).view(np.uint64))[self.docs[self.starts]]
        split = ~known & is_among(self.names, often.symbols)
        self.names = np.where(known, own, np.where(split, mixed(self.hashes), self.names))
        self.at = np.where(known, self.starts[run], np.where(split, self.starts, self.at))
        return known


class Frequent:
    """Hashes of the windows and names of the symbols that very many places share, sorted."""

    def __init__(self, windows=(), symbols=()):
        self.windows, self.symbols = (np.sort(np.array(v, np.int64).view(np.uint64))
                                      for v in (windows, symbols))


def is_among(values: np.ndarray, found: np.ndarray) -> np.ndarray:
    if not len(found):
        return np.zeros(len(values), bool)
    return found[np.searchsorted(found, values).clip(0, len(found) - 1)] == values


def frequent_here(texts: list[bytes], size: int, one_in: int) -> pa.RecordBatch:
    """What may be frequent in the corpus, as it is in these texts, with the number of runs."""
    windows = Windows(texts, size)
    runs = windows.run_starts()
    kinds, names, counts = [["runs"]], [np.zeros(1, np.uint64)], [np.array([len(runs)])]
    for kind, values in (("window", windows.hashes), ("symbol", windows.names[runs])):
        name, n = np.unique(values, return_counts=True)
        often = n >= max(2, len(runs) / (4 * one_in))
        kinds.append([kind] * int(often.sum()))
        names.append(name[often])
        counts.append(n[often])
    return pa.RecordBatch.from_arrays(
        [pa.array(sum(kinds, [])), pa.array(np.concatenate(names).view(np.int64)),
         pa.array(np.concatenate(counts).astype(np.int64))], ["kind", "name", "n"])


def window_places(texts: list[bytes], keys: np.ndarray, size: int, often: Frequent = Frequent()
                  ) -> pa.RecordBatch:
    """One row per run of windows with the same representative symbol, owners joined."""
    windows = Windows(texts, size)
    known = windows.tell_apart(often, keys)
    docs, starts, hashes, names, at = (windows.docs, windows.starts, windows.hashes,
                                       windows.names, windows.at)
    first = windows.run_starts()
    after = np.append(first[1:], len(starts))
    doc = docs[starts[first]]
    first_word = np.searchsorted(docs, np.arange(len(texts)))
    owners = np.zeros(len(first), OWNER)
    owners["key_long"], owners["key_int"] = keys["key_long"][doc], keys["key_int"][doc]
    owners["at"] = at[first] - first_word[doc]
    offset = starts[first] - at[first]
    same = mixed(names[first] + mixed(range_hashes(hashes, first, after)
                                      + offset.astype(np.uint64)))
    order = np.argsort(same, kind="stable")
    lead = np.flatnonzero(np.diff(same[order], prepend=~same[order[:1]]) != 0)
    row = order[lead]
    short = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]).tobytes()
    packed, ends = owners[order].tobytes(), np.append(lead[1:], len(order))
    # the text of a known repeat counts as two places
    times = np.where(known[first[row]], 2, 1).tolist()
    return pa.RecordBatch.from_arrays([
        pa.array(names[first[row]].view(np.int64)), pa.array(offset[row].astype(np.int32)),
        pa.array([short[a * HASH_BYTES:b * HASH_BYTES] for a, b in
                  zip(first[row].tolist(), after[row].tolist())], pa.binary()),
        pa.array([packed[a * OWNER.itemsize:b * OWNER.itemsize] * n for a, b, n in
                  zip(lead.tolist(), ends.tolist(), times)], pa.binary())],
        ["symbol", "offset", "hashes", "owners"])


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, int]]:
    start, size = 0, 0
    for i, n in enumerate(batch.column("n_bytes").to_pylist()):
        if size and size + n > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += n
    if start < batch.num_rows:
        yield start, batch.num_rows


def _flat(column: pa.ChunkedArray, dtype, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The packed values of a binary column end to end, and how many each row has."""
    values = column.to_pylist()
    return (np.frombuffer(b"".join(values), dtype),
            np.fromiter(map(len, values), np.int64, len(values)) // width)


def repeated_spans(places: pa.Table, size: int) -> pa.RecordBatch:
    """The word ranges of each owner under windows that stand at two places or more.

    ``places`` holds all rows of each of its symbols.
    """
    owners, n_owners = _flat(places.column("owners"), OWNER, OWNER.itemsize)
    raw, n_windows = _flat(places.column("hashes"), np.uint8, HASH_BYTES)
    row = np.repeat(np.arange(places.num_rows), n_windows)
    first = np.cumsum(n_windows) - n_windows
    offset = places.column("offset").to_numpy()[row] + np.arange(len(row)) - first[row]
    hashes = np.zeros((len(row), 8), np.uint8)
    hashes[:, :HASH_BYTES] = raw.reshape(-1, HASH_BYTES)
    names = places.column("symbol").to_numpy().view(np.uint64)[row]
    full = mixed(hashes.view(np.uint64).ravel() + mixed(names + mixed(offset.astype(np.uint64))))
    _, window = np.unique(full, return_inverse=True)
    found = np.bincount(window, n_owners[row])[window] >= 2
    begins = found.copy()
    begins[1:] &= ~found[:-1] | (row[1:] != row[:-1])
    ends = found.copy()
    ends[:-1] &= ~found[1:] | (row[1:] != row[:-1])
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    own = row[begins]
    span = np.repeat(np.arange(len(begins)), n_owners[own])
    nth = np.arange(len(span)) - np.repeat(np.cumsum(n_owners[own]) - n_owners[own], n_owners[own])
    owner = owners[(np.cumsum(n_owners) - n_owners)[own][span] + nth]
    return pa.RecordBatch.from_arrays([
        pa.array(owner["key_long"]), pa.array(owner["key_int"]),
        pa.array((owner["at"] + offset[begins][span]).astype(np.int32)),
        pa.array((owner["at"] + offset[ends][span] + size).astype(np.int32))],
        ["key_long", "key_int", "start", "end"])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for start, end in _chunks(batch):
            part = batch.slice(start, end - start)
            yield part, [(t or "").encode() for t in part.column("text").to_pylist()]


def find_frequent(text: DataFrame, size: int, one_in: int = ONE_IN) -> Frequent:
    """The windows and symbols with more than one in ``one_in`` of all places; these are at most
    a few thousand, whatever the size of the corpus."""
    def here(batches):
        for _, texts in _parts(batches):
            yield frequent_here(texts, size, one_in)

    counts = saved(text.mapInArrow(here, "kind string, name long, n long")
                   .groupBy("kind", "name").agg(F.sum("n").alias("n")), "frequent")
    runs = counts.where("kind = 'runs'").agg(F.sum("n")).first()[0] or 0
    found = counts.where((F.col("kind") != "runs") & (F.col("n") * one_in > runs)).collect()
    return Frequent(*([r["name"] for r in found if r["kind"] == k] for k in ("window", "symbol")))


def repeats(docs: DataFrame, size: int = WINDOW_WORDS, one_in: int = ONE_IN) -> DataFrame:
    """Spans of words (row key, start, end) under repeated windows of ``size`` words."""
    text = docs.select("text", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"),
                       *row_key(F.col("doc_id"), F.col("text"), F.col("source")))
    often = find_frequent(text.select("text", "n_bytes"), size, one_in)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in _parts(batches):
            yield window_places(texts, {k: part.column(k).to_numpy() for k in KEY}, size, often)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([*(held.to_batches() if held else []), batch])
            symbols = held.column("symbol").to_numpy()
            ready = int(np.searchsorted(symbols, symbols[-1])) if len(symbols) else 0
            if ready:
                yield repeated_spans(_shared(held.slice(0, ready)), size)
                held = held.slice(ready)
        if held:
            yield repeated_spans(_shared(held), size)

    return (text.mapInArrow(places, PLACES).repartition("symbol").sortWithinPartitions("symbol")
            .mapInArrow(spans, SPANS))


def _shared(places: pa.Table) -> pa.Table:
    """The rows, in symbol order, whose symbol stands at two places or more."""
    symbols = places.column("symbol").to_numpy()
    alike = symbols[1:] == symbols[:-1]
    several = np.fromiter((len(o) > OWNER.itemsize for o in places.column("owners").to_pylist()),
                          bool, len(symbols))
    several[1:] |= alike
    several[:-1] |= alike
    return places.filter(pa.array(several))


def without_repeats(docs: DataFrame, size: int = WINDOW_WORDS, one_in: int = ONE_IN) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``, the other words joined by one
    space (columns of these names are replaced).  A null text has no words."""
    found = repeats(docs, size, one_in).groupBy(*KEY).agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))

    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, own in zip(texts, spans):
            found = (text.as_py() or "").encode().split()
            keeps = np.ones(len(found), bool)
            for span in own.as_py() or []:
                keeps[span["start"]:span["end"]] = False
            kept = b" ".join(compress(found, keeps.tolist())).decode()
            rows.append((len(found), int(len(found) - keeps.sum()), kept))
        n_words, n_removed, kept_text = zip(*rows) if rows else ([], [], [])
        return pa.StructArray.from_arrays(
            [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
             pa.array(kept_text, pa.string())], ["n_words", "n_removed", "kept_text"])

    keyed = docs.select(F.struct("*").alias("row"), F.col("text").alias("body"),
                        *row_key(F.col("doc_id"), F.col("text"), F.col("source")))
    done = keyed.join(found, KEY, "left").select("row", cut("body", "spans").alias("cut"))
    new = ["n_words", "n_removed", "kept_text"]
    return done.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], "cut.*")
