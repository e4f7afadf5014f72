"""Which county boundary holds a point, by a grid index over boundary edges.

A point lies inside a ring when a line from it to the east crosses an odd number of the
ring's edges, and inside a polygon when that holds for the outer ring and for none of the
holes.  The plane is cut into square cells.  Each edge is listed in the cells of its rows
from the western end of its ring to its own eastern end: these are the cells of the points
whose eastward line can cross it.  A point is then joined with its own cell alone, so it
meets only the boundaries near it, with only the edges that count.

The index has one row per cell and polygon.  Its size depends on the boundaries and the
size of the cells, not on the points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Side of a cell in degrees, about a quarter of a county's width.
CELL = 0.25

CELL_KEYS = ["cell_x", "cell_y"]


def _cell(value: Column, cell: float) -> Column:
    return F.floor(value / F.lit(cell))


def _edges(shapes: DataFrame) -> DataFrame:
    """One row per edge that is not level, with the western end of its ring."""
    rings = (shapes.select("pos", "geoid", F.posexplode("geometry").alias("polygon", "rings"))
             .select("pos", "geoid", "polygon", F.posexplode("rings").alias("ring", "points")))
    points = F.col("points")
    ends = F.arrays_zip(F.slice(points, F.lit(1), F.greatest(F.size(points) - 1, F.lit(0))).alias("a"),
                        F.slice(points, F.lit(2), F.size(points)).alias("b"))
    edge = F.col("edge")
    return (rings.withColumn("west", F.array_min(F.transform(points, lambda p: p[0])))
            .select("pos", "geoid", "polygon", "ring", "west", F.explode(ends).alias("edge"))
            .select("pos", "geoid", "polygon", "ring", "west",
                    edge.a[0].alias("x0"), edge.a[1].alias("y0"),
                    edge.b[0].alias("x1"), edge.b[1].alias("y1"))
            .where("y0 <> y1"))


def boundary_cells(shapes: DataFrame, cell: float = CELL) -> DataFrame:
    """The index: per cell and polygon, the edges that an eastward line from the cell can
    cross, as one array per ring."""
    def between(low, high):
        return F.explode(F.sequence(_cell(low, cell), _cell(high, cell)))
    listed = (_edges(shapes)
              .withColumn("cell_y", between(F.least("y0", "y1"), F.greatest("y0", "y1")))
              .withColumn("cell_x", between(F.col("west"), F.greatest("x0", "x1"))))
    rings = (listed.groupBy(*CELL_KEYS, "pos", "geoid", "polygon", "ring")
             .agg(F.collect_list(F.struct("x0", "y0", "x1", "y1")).alias("edges")))
    return (rings.groupBy(*CELL_KEYS, "pos", "geoid", "polygon")
            .agg(F.collect_list(F.struct("ring", "edges")).alias("rings")))


def _is_inside(rings: Column, x: Column, y: Column) -> Column:
    def crossed(edge):
        # an end that lies level with the point belongs to the edge above it
        level = (edge.y0 > y) != (edge.y1 > y)
        return level & (x < edge.x0 + (y - edge.y0) / (edge.y1 - edge.y0) * (edge.x1 - edge.x0))

    odd = F.filter(rings, lambda r: F.size(F.filter(r.edges, crossed)) % 2 == 1)
    return (F.size(odd) == 1) & (F.get(odd, F.lit(0)).ring == 0)


def locate(points: DataFrame, shapes: DataFrame, x: str = "longitude", y: str = "latitude",
           cell: float = CELL) -> DataFrame:
    """``points`` with ``located_geoid``, the boundary that holds each of them.

    Of several boundaries the one first in file order counts; a point outside all has none.
    Every distinct place is looked up once.  Points without both coordinates have none.
    """
    places = (points.select(x, y).distinct().where(~F.isnan(x) & ~F.isnan(y))
              .withColumns({"cell_x": _cell(F.col(x), cell), "cell_y": _cell(F.col(y), cell)}))
    held = (places.join(boundary_cells(shapes, cell), CELL_KEYS)
            .where(_is_inside(F.col("rings"), F.col(x), F.col(y)))
            .groupBy(x, y).agg(F.min_by("geoid", "pos").alias("located_geoid")))
    return points.join(held, [x, y], "left")
