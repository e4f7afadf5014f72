"""Quality rules for texts, with cutoffs that reject few good texts.

Fixed rules reject texts under 20 words and texts of which more than 30% of the words lie
in repeated eight-word windows.  Further rules compare measures of the text with cutoffs
chosen from labelled documents, separately for each language.

Cutoffs are certified together, as one set.  ``tightenings`` fixes a few orders in which sets
go from the most lenient to the strictest, each rejecting all that the one before rejects.  A
set may be used if an exact binomial test on the language's good labelled documents shows that
all its cutoffs together reject at most ``false_rejection`` of them.  Since sets of one order
are nested, the first wrong one to pass decides whether any does, so an order needs no
correction for its length; only the few orders share ``error``.  The guarantee holds for each
language by itself, however many there are, and about 100 good labels suffice.  Of the sets
that pass, the one that rejects most documents labelled as bad is taken, without the cutoffs
that add none.  A language with too few labels keeps the fixed rules alone.

A null text is an empty one and fails; null languages share one stratum with the empty name;
labels that are null or belong to no document are left out.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.llm.texts import WHITE, let, text_of, words
from ghgframe.session import saved

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
FALSE_REJECTION = 0.05
ERROR = 0.05
#: Each measure that is compared with a cutoff, and the cutoffs tried.
CUTOFFS = {
    "symbol_share": [0.02, 0.05, 0.1, 0.2, 0.3],
    "dup_line_share": [0.1, 0.2, 0.3, 0.5],
    "repeat_share": [0.05, 0.1, 0.2],
    "mean_word_chars": [12.0, 15.0, 20.0],
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
#: Strata tables up to this many rows are broadcast.
SMALL_TABLE_ROWS = 10_000


def _repeated_words(found: Column) -> Column:
    """How many words lie in windows whose words occur again in the text."""
    no_windows = F.array().cast("array<bigint>")

    def windows(hashes):
        starts = F.sequence(F.lit(1), F.size(hashes) - F.lit(WINDOW - 1))
        return F.when(F.size(hashes) >= WINDOW, F.transform(
            starts, lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))).otherwise(no_windows)

    def repeats(ordered):
        """Starts of the windows that have an equal neighbour in hash order."""
        def start(x, k):
            same = (x.h == F.get(ordered, k - 1).h) | (x.h == F.get(ordered, k + 1).h)
            return F.when(same, x.i)
        return F.sort_array(F.filter(F.transform(ordered, start), lambda i: i.isNotNull()))

    def covered(starts):
        until_next = F.transform(starts, lambda x, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - x, F.lit(WINDOW))))
        return F.aggregate(until_next, F.lit(0), lambda total, x: total + x)

    def count(hashes):
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(
            let(F.sort_array(placed), lambda ordered: let(repeats(ordered), covered)))

    hashed = F.transform(found, lambda w: F.xxhash64(w))
    return let(hashed, lambda h: let(windows(h), count))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` (replaced if there), all counts."""
    body = text_of(text)
    lines = F.filter(F.split(body, "\n"), lambda line: F.rlike(line, F.lit(f"[^{WHITE}]")))
    of_words = let(words(body), lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeated_words(w).alias("n_repeat_words")))
    of_lines = let(lines, lambda found: F.struct(
        F.size(found).alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).alias("n_dup_lines")))
    symbols = F.length(body) - F.length(F.translate(body, SYMBOLS, ""))
    counts = {"n_words": F.col("_w.n_words"), "word_chars": F.col("_w.word_chars"),
              "n_symbols": symbols, "n_dup_lines": F.col("_l.n_dup_lines"),
              "n_repeat_words": F.col("_w.n_repeat_words"), "n_lines": F.col("_l.n_lines")}
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    return (docs.withColumns({"_w": of_words, "_l": of_lines})
            .select(*kept, *[counts[c].cast("long").alias(c) for c in MEASURES]))


def _compared() -> dict[str, Column]:
    """The measures of ``CUTOFFS``; a text without words has none."""
    def share(a: str, b: str) -> Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))
    return {"symbol_share": share("n_symbols", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "mean_word_chars": share("word_chars", "n_words")}


def _stratum() -> Column:
    return F.coalesce(F.col("lang"), F.lit(""))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` trials; 1 where ``k`` is no less than
    the expected number, since no such cutoff can pass a test."""
    start = n.cast("double") * math.log1p(-p)
    odds = math.log(p) - math.log1p(-p)

    def add(state, j):
        term = state.term + F.log((n - j + F.lit(1)) / j) + F.lit(odds)
        high, low = F.greatest(state.total, term), F.least(state.total, term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    summed = F.aggregate(F.sequence(F.lit(1).cast("long"), k),
                         F.struct(start.alias("term"), start.alias("total")), add,
                         lambda state: F.exp(state.total))
    return F.when(k >= n * F.lit(p), 1.0).when(k < 1, F.exp(start)).otherwise(summed)


def tightenings() -> list[list[tuple[str, float]]]:
    """Orders of (measure, cutoff): each step sets or tightens one cutoff of the set so far.

    Every measure comes first in one order, so none can keep the others from being used.
    """
    steps = [[(rule, cutoff) for cutoff in sorted(cutoffs, reverse=True)]
             for rule, cutoffs in CUTOFFS.items()]
    return [sum(steps[i:] + steps[:i], []) for i in range(len(steps))]


def _base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def fit_cutoffs(measured: DataFrame, labels: DataFrame,
                false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """(stratum, cutoffs): for each language the certified cutoff of each measure, or null."""
    marks = (labels.where("quality is not null").groupBy("doc_id")
             .agg((F.min("quality") > 0).alias("good")))
    orders, compared = tightenings(), _compared()
    first_rejecting = F.array(*[
        F.struct(F.lit(n).alias("order"), F.coalesce(*[
            F.when(compared[rule] > cutoff, F.struct(
                F.lit(at).alias("at"), F.lit(rule).alias("rule"), F.lit(cutoff).alias("cutoff")))
            for at, (rule, cutoff) in enumerate(order)]).alias("step"))
        for n, order in enumerate(orders)])
    steps = (measured.select("doc_id", _stratum().alias("stratum"), _base_failed().alias("failed"),
                             first_rejecting.alias("first"))
             .join(marks, "doc_id").select("stratum", "good", "failed", F.inline("first"))
             .groupBy("stratum", "order", "step")
             .agg(F.count_if("good").alias("good"),
                  F.count_if(~F.col("good") & ~F.col("failed")).alias("bad")))
    # one row per step at most
    whole = Window.partitionBy("stratum", "order")
    so_far = whole.orderBy("step.at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    helps = F.when(F.col("bad") > 0, F.col("step"))
    sets = (steps.withColumn("n_good", F.sum("good").over(whole)).where("step is not null")
            .select("stratum", "order", "step.at", "n_good",
                    F.sum("good").over(so_far).alias("good_rejected"),
                    F.sum("bad").over(so_far).alias("bad_rejected"),
                    F.struct(*[F.min(F.when(helps["rule"] == rule, helps["cutoff"])).over(so_far)
                               .alias(rule) for rule in CUTOFFS]).alias("cutoffs")))
    chance = binomial_at_most(F.col("good_rejected"), F.col("n_good"), false_rejection)
    best = F.struct("bad_rejected", -F.col("good_rejected"), -F.col("at"), -F.col("order"))
    return (sets.where((chance <= error / len(orders)) & (F.col("bad_rejected") > 0))
            .groupBy("stratum").agg(F.max_by("cutoffs", best).alias("cutoffs")))


def judge(measured: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``."""
    cutoffs = saved(cutoffs, "cutoffs")
    if cutoffs.count() <= SMALL_TABLE_ROWS:
        cutoffs = F.broadcast(cutoffs)
    failed = _base_failed()
    over = [F.coalesce(value > F.get(F.array(F.col("_cut.cutoffs")[rule]), F.lit(0)), F.lit(False))
            for rule, value in _compared().items()]
    rejected = over[0]
    for one in over[1:]:
        rejected = rejected | one
    cutoffs = cutoffs.select(F.struct("stratum", "cutoffs").alias("_cut"))
    return (measured.join(cutoffs, _stratum() == F.col("_cut.stratum"), "left")
            .withColumns({"base_failed": failed, "kept": ~failed & ~rejected}).drop("_cut"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their own columns.

    Rows are saved with their measures, so that they can be filtered where they are read: no
    text is shuffled.
    """
    measured = saved(measure(docs.select(F.struct("*").alias("row"), "doc_id", "lang", "text"))
                     .drop("text"), "measures")
    cutoffs = fit_cutoffs(measured.drop("row"), labels)
    return judge(measured, cutoffs).where("kept").select("row.*")
