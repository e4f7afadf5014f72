"""County boundaries: state selection, name matching, map values, areas and centroids.

Matching a county name to a boundary name is a containment test in either
direction.  Evaluated pair by pair it is a theta join of every county with
every boundary of its state.  Here containment becomes two equi-joins on
``(state code, text)``: a boundary name contained in a county name equals one
of the county's substrings of that name's length, and a county name contained
in a boundary name equals one of the boundary's substrings.  Boundary names
come from a fixed table and are short; counties are expanded only at the
lengths their state's names have.  The joins are ordinary hash joins.

Geometry is ``array<array<array<array<double>>>>``: polygons, rings, points,
``[x, y]`` with longitude as x.  Areas and centroids are planar, computed
per row with array functions; no row is exploded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgframe.functions.states import state_fips
from ghgframe.functions.text import state_code


def substrings(c: Column) -> Column:
    """All distinct substrings of a string, the empty string included."""
    n = F.length(c)
    nested = F.transform(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: F.transform(F.sequence(F.lit(1), F.greatest(n - i + 1, F.lit(1))),
                              lambda ln: F.substring(c, i, ln)))
    return F.array_distinct(F.array_union(F.flatten(nested), F.array(F.lit(""))))


def boundary_names(shapes: DataFrame) -> DataFrame:
    """Upper-cased boundary names per state code, one row per name.

    A name found twice in a state keeps its first position and the geoid of
    its last row.
    """
    return (shapes.select("statefp", "pos", "geoid", F.upper("name").alias("name"))
            .groupBy("statefp", "name")
            .agg(F.min("pos").alias("pos"), F.max_by("geoid", "pos").alias("geoid")))


def substrings_of_lengths(c: Column, lengths: Column) -> Column:
    """Distinct substrings of ``c`` whose length is one of ``lengths``."""
    n = F.length(c)
    per_length = F.transform(
        F.filter(lengths, lambda ln: ln <= n),
        lambda ln: F.transform(F.sequence(F.lit(1), n - ln + 1),
                               lambda i: F.substring(c, i, ln)))
    return F.array_distinct(F.flatten(per_length))


def match_counties(counties: DataFrame, shapes: DataFrame, prefer_exact: bool = False
                   ) -> DataFrame:
    """Match each ``(state, county)`` to the geoid of its first containing name.

    ``counties`` holds ``state`` and ``county`` (the county key).  A county
    matches a boundary name of its state when either contains the other; the
    name with the smallest file position wins, even over an exact match.
    Returns ``state, county, geoid`` with a null geoid where nothing matches.

    With ``prefer_exact``, a boundary name equal to the county wins over
    earlier names that merely contain it or are contained in it.

    For "boundary name inside county name", a county is expanded only into
    substrings whose lengths occur among its state's boundary names (a short
    list per state), so the work grows linearly with the county name.
    """
    keyed = counties.select("state", "county", state_fips(state_code("state")).alias("statefp"))
    names = boundary_names(shapes)
    lengths = names.groupBy("statefp").agg(
        F.array_distinct(F.collect_list(F.length("name"))).alias("_lengths"))
    # boundary name inside the county name
    county_parts = (keyed.where(F.col("statefp").isNotNull()).join(lengths, "statefp")
                    .select("state", "county", "statefp",
                            F.explode(substrings_of_lengths(F.col("county"), F.col("_lengths")))
                            .alias("text")))
    inner = (county_parts.join(names.withColumn("text", F.col("name")), ["statefp", "text"]))
    # county name inside the boundary name
    name_parts = names.select("statefp", "pos", "geoid", "name",
                              F.explode(substrings(F.col("name"))).alias("text"))
    outer = keyed.join(name_parts, (keyed.statefp == name_parts.statefp)
                       & (keyed.county == name_parts.text))
    hits = (inner.select("state", "county", "pos", "geoid", "name")
            .unionByName(outer.select("state", "county", "pos", "geoid", "name")))
    rank = (F.struct((F.col("name") != F.col("county")).alias("_inexact"), F.col("pos"))
            if prefer_exact else F.col("pos"))
    best = hits.groupBy("state", "county").agg(F.min_by("geoid", rank).alias("geoid"))
    return keyed.select("state", "county").join(best, ["state", "county"], "left")


def emitting_boundaries(emitter_states: DataFrame, shapes: DataFrame) -> DataFrame:
    """Boundaries whose state code belongs to a state in ``emitter_states``.

    ``emitter_states`` has a ``state`` column.  The codes are at most the 56
    known ones, so the side joined by broadcast has a fixed bound.
    """
    codes = (emitter_states.select(state_fips(state_code("state")).alias("statefp"))
             .where(F.col("statefp").isNotNull()).distinct())
    return shapes.join(F.broadcast(codes), "statefp", "left_semi")


def map_values(shapes: DataFrame, matches: DataFrame, totals: DataFrame,
               emitter_states: DataFrame, sum_collisions: bool = False) -> DataFrame:
    """Each boundary of an emitting state with its matched county total, else 0.

    When several counties match one geoid, the one whose key sorts last wins
    (as the map overwrites), or, with ``sum_collisions``, their totals add up.
    """
    matched = (matches.where(F.col("geoid").isNotNull())
               .join(totals.select("state", "county", "total_emissions"), ["state", "county"])
               .groupBy("geoid"))
    per_geoid = matched.agg((F.sum("total_emissions") if sum_collisions
                             else F.max_by("total_emissions", "county")).alias("emissions"))
    shown = emitting_boundaries(emitter_states, shapes)
    return (shown.join(per_geoid, "geoid", "left")
            .select("pos", "statefp", "geoid", "name",
                    F.coalesce("emissions", F.lit(0.0)).alias("emissions")))


def _ring_sums(ring: Column) -> tuple[Column, Column, Column]:
    """Shoelace sums of a closed ring: (sum c, sum (x0+x1) c, sum (y0+y1) c)."""
    idx = F.when(F.size(ring) >= 2, F.sequence(F.lit(0), F.size(ring) - 2)).otherwise(
        F.array().cast("array<int>"))

    def term(fn):
        return F.aggregate(F.transform(idx, fn), F.lit(0.0), lambda acc, t: acc + t)

    def cross(i):
        p0, p1 = ring[i], ring[i + 1]
        return p0[0] * p1[1] - p1[0] * p0[1]

    a = term(cross)
    mx = term(lambda i: (ring[i][0] + ring[i + 1][0]) * cross(i))
    my = term(lambda i: (ring[i][1] + ring[i + 1][1]) * cross(i))
    return a, mx, my


def _weighted_rings(geometry: Column) -> Column:
    """Per ring: struct(a, mx, my) with the sign that adds outer rings and subtracts holes."""
    def polygon(poly):
        def ring(r, j):
            a, mx, my = _ring_sums(r)
            k = F.when(F.size(r) < 4, F.lit(0.0)).otherwise(
                F.when(j == 0, F.signum(a)).otherwise(-F.signum(a)))
            return F.struct((k * a).alias("a"), (k * mx).alias("mx"), (k * my).alias("my"))
        return F.transform(poly, ring)
    return F.flatten(F.transform(geometry, polygon))


def _sum_field(rings: Column, field: str) -> Column:
    return F.aggregate(rings, F.lit(0.0), lambda acc, r: acc + r[field])


def planar_area(geometry: Column) -> Column:
    """Area of the geometry: outer rings minus holes, in squared coordinate units."""
    return _sum_field(_weighted_rings(geometry), "a") / 2.0


def planar_centroid(geometry: Column) -> Column:
    """Area-weighted planar centroid as struct(x, y); null for zero area."""
    rings = _weighted_rings(geometry)
    a = _sum_field(rings, "a")
    return F.struct(F.try_divide(_sum_field(rings, "mx"), 3.0 * a).alias("x"),
                    F.try_divide(_sum_field(rings, "my"), 3.0 * a).alias("y"))


def state_boundaries(emitters: DataFrame, shapes: DataFrame) -> DataFrame:
    """Boundaries of each state in the emitter rows, by its two-digit code."""
    codes = (emitters.select(state_code("state").alias("state")).distinct()
             .select("state", state_fips(F.col("state")).alias("statefp"))
             .where(F.col("statefp").isNotNull()))
    return (shapes.join(F.broadcast(codes), "statefp")
            .select("state", "pos", "statefp", "geoid", "name", "geometry"))
