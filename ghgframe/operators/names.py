"""The most similar name by edit distance, exact at any distance.

Two names within ``r`` edits share most of their two-letter pieces: each edit spoils two of
them at most.  So if both names list their different pieces in one fixed order, such a pair has
a piece in common among the first ``2 r + 1`` of each.  Names are joined on these pieces, pairs
whose lengths differ too much are dropped, and the rest is measured.  A name whose nearest one
lies within the radius is settled; the others go on to the next, wider radius.  The few that are
far from every name are in the end compared with all distinct names of their group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgframe.session import saved

RADII = (3, 10)
PIECE = 2


def _pieces(name: Column, radius: int) -> Column:
    """Hashes of the different pieces to join on."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PIECE + 1, F.lit(1)))
    pieces = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.substring(name, i, PIECE))))
    # names with fewer pieces than that may have none in common, so they keep a 0 that all share
    return F.slice(F.array_append(F.sort_array(pieces), F.lit(0).cast("long")), 1, PIECE * radius + 1)


def _nearest(pairs: DataFrame, group: list[str], distance: Column) -> DataFrame:
    best = F.min(F.struct(distance.alias("distance"), F.col("id"))).alias("best")
    return pairs.groupBy(*group, "name").agg(best).select(*group, "name", "best.*")


def _within(names: DataFrame, known: DataFrame, group: list[str], radius: int) -> DataFrame:
    left = names.withColumn("pieces", _pieces(F.col("name"), radius))
    right = (known.withColumn("known_pieces", _pieces(F.col("known_name"), radius))
             .withColumn("piece", F.explode("known_pieces")))
    pairs = (left.withColumn("piece", F.explode("pieces")).join(right, [*group, "piece"])
             .where(F.abs(F.length("name") - F.length("known_name")) <= radius)
             # a pair with several pieces in common is measured once
             .where(F.col("piece") == F.array_min(F.array_intersect("pieces", "known_pieces"))))
    measured = pairs.withColumn("edits", F.levenshtein("name", "known_name", radius))
    return _nearest(measured.where("edits >= 0"), group, F.col("edits"))


def nearest_names(names: DataFrame, known: DataFrame, group: list[str],
                  radii: tuple[int, ...] = RADII) -> DataFrame:
    """(group columns, name, distance, id) for every name with a known name in its group.

    ``names`` has the group columns and ``name``; ``known`` has them, ``known_name`` and
    ``id``.  Of equally near names the smallest id counts.  Nulls match nothing.
    """
    known = saved(known.where(F.col("known_name").isNotNull()).groupBy(*group, "known_name")
                  .agg(F.min("id").alias("id")), "known-names")
    left = names.where(F.col("name").isNotNull()).select(*group, "name").distinct()
    equal = left.join(known.withColumnRenamed("known_name", "name"), [*group, "name"])
    found = [saved(equal.select(*group, "name", F.lit(0).alias("distance"), "id"), "nearest")]
    for radius in radii:
        left = saved(left.join(found[-1], [*group, "name"], "left_anti"), "names-left")
        found.append(saved(_within(left, known, group, radius), "nearest"))
    left = saved(left.join(found[-1], [*group, "name"], "left_anti"), "names-left")
    found.append(_nearest(left.join(known, group), group, F.levenshtein("name", "known_name")))
    result = found[0]
    for part in found[1:]:
        result = result.unionByName(part)
    return result
