"""Mix sources to target weights by dependent rounding of copy numbers.

A source's target over its size is the number of copies that each of its documents should
get on average.  The whole part is given to every document; the fractional parts are rounded
in pairs.  Each pair moves words from one document to the other until one of the two has no
or a full copy, in the direction drawn at random so that no document is favoured; the sum of
words stays what it was.  Documents are dealt into groups of bounded size, by their source and
at random, that do this side by side.  Each group leaves at most one open document per source,
and the open ones are rounded in further rounds, with fewer groups for each source, until a
source has a single one, which is drawn alone.  The taken words of a source hence differ from
its target by less than its largest document.  Neither many sources nor a large one make a
group large.

A document's size is its number of words; null texts have none.  Null is a source of its own.
Draws depend on the document id and the round only, so reruns agree.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.llm.texts import KEY, row_key, take_copies, text_of, words
from ghgframe.operators.ranks import running_totals
from ghgframe.session import saved

WEIGHTS = [5, 2, 1]
TOTAL_SHARE = 1.5
MAX_COPIES = 2
GROUP_ROWS = 50_000
OPEN_GROUP_ROWS = 1_000
FIELDS = "source string, copies double, size long, draw double, row_no long, piece int"


def source_targets(sizes: DataFrame) -> DataFrame:
    """(source, source_size, target) from (source, size): one row per source.

    Sources in code-point order, null last, weigh 5, 2, 1, repeating, and share 150% of all
    sizes.  No target may exceed twice the source's size; the excess goes to the others by
    weight.  So a source gets its cap or ``level * weight`` with one level for all, found by
    running sums over the sources in the order in which they reach their caps.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "of", F.lit(0))
    places = running_totals(totals, ["of"], [F.col("source").asc_nulls_last()], [])
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    capped = places.select(
        "of", "source", "source_size",
        F.get(weights, ((F.col("_place") - 1) % len(WEIGHTS)).cast("int")).alias("weight"),
        (MAX_COPIES * F.col("source_size")).cast("double").alias("cap"))
    filled = running_totals(capped, ["of"], [F.col("cap") / F.col("weight"),
                                             F.col("source").asc_nulls_last()],
                            ["source_size", "cap", "weight"])
    level = ((TOTAL_SHARE * F.col("source_size_all") - (F.col("cap_so_far") - F.col("cap")))
             / (F.col("weight_all") - F.col("weight_so_far") + F.col("weight")))
    # levels rise up to the first source that stays under its cap and fall after it
    holds = F.when(level * F.col("weight") <= F.col("cap"), level)
    common = F.lit(filled.agg(F.max(holds)).first()[0]).cast("double")
    return filled.select("source", "source_size", F.coalesce(
        F.least("cap", common * F.col("weight")), "cap").alias("target"))


def round_pairs(rows: pd.DataFrame) -> pd.DataFrame:
    """Round the fractional copies of one group of documents, all but one per source.

    ``copies`` is the fraction of a copy wanted and becomes 0 or 1, or stays open.
    """
    rows = rows.sort_values(["source", "draw", "row_no"], na_position="last", ignore_index=True)
    copies, sizes = rows["copies"].tolist(), rows["size"].tolist()
    sources, draws = rows["source"].tolist(), rows["draw"].tolist()
    held = None
    for i, source in enumerate(sources):
        if not 0 < copies[i] < 1:
            continue
        if held is None or sources[held] != source:
            held = i
            continue
        a, b = held, i
        up = min((1 - copies[a]) * sizes[a], copies[b] * sizes[b])
        down = min(copies[a] * sizes[a], (1 - copies[b]) * sizes[b])
        grows, moved = (a, up) if draws[i] * (up + down) < down else (b, down)
        shrinks = b if grows == a else a
        full = (1 - copies[grows]) * sizes[grows] <= copies[shrinks] * sizes[shrinks]
        copies[grows] = 1.0 if full else copies[grows] + moved / sizes[grows]
        copies[shrinks] = copies[shrinks] - moved / sizes[shrinks] if full else 0.0
        held = next((k for k in (a, b) if 1e-12 < copies[k] < 1 - 1e-12), None)
        for k in (a, b):
            if k != held:
                copies[k] = float(round(copies[k]))
    rows["copies"] = copies
    return rows


def _round(rows: DataFrame, level: int, splits: int, n_groups: int) -> DataFrame:
    """One level of the tree: round within ``n_groups`` groups, ``splits`` for each source."""
    kinds = max(1, math.ceil(n_groups / splits))
    split = F.pmod(F.xxhash64("row_no", F.lit(level)), F.lit(splits))
    kind = F.pmod(F.xxhash64("source", F.lit(level)), F.lit(kinds))
    dealt = rows.withColumns({
        "draw": F.xxhash64(F.lit(level), "row_no").bitwiseAND((1 << 53) - 1) / float(1 << 53),
        "piece": (split * kinds + kind).cast("int")})
    return dealt.groupBy("piece").applyInPandas(round_pairs, FIELDS)


def copy_numbers(docs: DataFrame, group_rows: int = GROUP_ROWS,
                 open_rows: int = OPEN_GROUP_ROWS) -> DataFrame:
    """One narrow row per row of ``docs``: id, size, its source's size and target, and the whole
    number of copies to take."""
    rows = saved(docs.select("doc_id", "source", F.size(words(text_of("text"))).cast("long")
                             .alias("size"), *row_key(F.col("doc_id"), F.col("text"), F.col("source"))),
                 "mix")
    targets = saved(source_targets(rows), "mix")
    wanted = rows.join(targets.withColumnRenamed("source", "of"),
                       F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "average", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
        .otherwise(0.0))
    whole = F.floor("average")
    # rows with the same keys are alike, so their fractions are rounded as one and dealt out
    fractions = (wanted.where((F.col("size") > 0) & (F.col("average") > whole))
                 .select("source", (F.col("average") - whole).alias("copies"), "size",
                         F.col(KEY[0]).alias("row_no")))
    # a source with many rows is split over several groups, small ones share a group
    largest, n_rows = rows.groupBy("source").count().agg(
        F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
    splits, level, done = max(1, math.ceil(largest / group_rows)), 0, []
    state = saved(_round(fractions, level, splits, math.ceil(n_rows / group_rows)), "mix")
    while True:
        still_open = state.where("copies > 0 and copies < 1").select("source", "copies", "size",
                                                                     "row_no")
        done.append(state.where("copies = 1").select("row_no"))
        level += 1
        if splits == 1:
            break
        splits = math.ceil(splits / open_rows)
        state = saved(_round(still_open, level, splits, math.ceil(still_open.count() / open_rows)),
                      "mix")
    last = still_open.where(
        F.xxhash64(F.lit(level), "row_no").bitwiseAND((1 << 53) - 1) / float(1 << 53)
        < F.col("copies")).select("row_no")
    for part in done:
        last = last.union(part)
    extra = last.groupBy("row_no").agg(F.count(F.lit(1)).alias("extra"))
    nth = F.row_number().over(Window.partitionBy(KEY[0]).orderBy(KEY[1]))
    return (wanted.withColumn("nth", nth)
            .join(extra.withColumnRenamed("row_no", KEY[0]), KEY[0], "left")
            .withColumn("copies", whole + F.when(F.col("nth") <= F.coalesce("extra", F.lit(0)), 1)
                        .otherwise(0))
            .select("doc_id", "source", "size", "source_size", "target", "copies", *KEY))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    return take_copies(docs, copy_numbers(docs).select(*KEY, "copies"))
