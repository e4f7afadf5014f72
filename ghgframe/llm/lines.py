"""Remove boilerplate lines that many sites share.

Lines are compared by hash after outer white space is removed; blank lines stay.  For each line a
HyperLogLog sketch of its sites is built in every task and merged by aggregation, so a line on
every page costs one small sketch per task.  Lines whose estimate is too near the threshold to be
sure get an exact distinct count.  Every copy of a line on ``MIN_SITES`` sites or more is removed.

A null site counts as a site of its own, and a null text has no lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.texts import KEY, WHITE, row_key, text_of
from ghgframe.session import saved

MIN_SITES = 10
SKETCH_BITS = 12
#: Over five standard errors of a sketch of this size.
MARGIN = 0.1
LINE = ["line_long", "line_int"]


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The line hashes of ``lines`` (line hash, site) that stand on ``min_sites`` sites or more."""
    spread = saved(lines.groupBy(*LINE).agg(F.hll_sketch_estimate(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
        .where(F.col("sites") >= min_sites * (1 - MARGIN)), "line-spread")
    sure = spread.where(F.col("sites") > min_sites * (1 + MARGIN)).select(*LINE)
    near = spread.where(F.col("sites") <= min_sites * (1 + MARGIN)).select(*LINE)
    exact = (lines.join(near, LINE).groupBy(*LINE).agg(F.count_distinct("site").alias("sites"))
             .where(F.col("sites") >= min_sites).select(*LINE))
    return sure.union(exact)


def without_boilerplate(docs: DataFrame, site: str = "source",
                        min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` with ``n_lines`` (not blank), ``n_removed`` and ``kept_text`` (replaced if there)."""
    split = F.split(text_of("text"), "\n")
    keys = row_key(F.col("doc_id"), F.col("text"), F.col("source"))
    trimmed = F.btrim("line", F.lit(" \t\n\x0b\f\r"))
    lines = saved(
        docs.select(*keys, F.coalesce(F.concat(F.lit("="), F.col(site)), F.lit("")).alias("site"),
                    F.posexplode(split).alias("at", "line"))
        .where(F.rlike("line", F.lit(f"[^{WHITE}]")))
        .select(*KEY, "site", "at", F.xxhash64(trimmed).alias(LINE[0]), F.hash(trimmed).alias(LINE[1])),
        "lines")
    removed = (lines.join(shared_lines(lines, min_sites), LINE).groupBy(*KEY)
               .agg(F.collect_set("at").alias("removed")))
    row = docs.select(F.struct("*").alias("row"), split.alias("lines"), *keys)
    removes = F.coalesce("removed", F.array().cast("array<int>"))
    stays = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), removes)
    new = {"n_lines": F.size(F.filter("lines", lambda x: F.rlike(x, F.lit(f"[^{WHITE}]")))),
           "n_removed": F.size(removes),
           "kept_text": F.array_join(F.transform("stays", lambda i: F.get("lines", i)), "\n")}
    return (row.join(removed, KEY, "left").withColumn("stays", stays)
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new],
                    *[v.alias(k) for k, v in new.items()]))
