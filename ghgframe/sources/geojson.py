"""County boundaries from GeoJSON feature collections.

Each file is one JSON document, read whole (``multiLine``) under an explicit
schema; its features are exploded with their position in the file.  The
``coordinates`` of a geometry are read as raw JSON text because a Polygon
nests three levels deep and a MultiPolygon four; a Polygon is wrapped in one
more array so both parse to ``array<array<array<array<double>>>>`` (polygons,
rings, points, x/y).  A file is read by a single task, so the features are
repartitioned after the explode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES_SCHEMA = (
    "features array<struct<properties: map<string, string>, "
    "geometry: struct<type: string, coordinates: string>>>")
GEOMETRY_TYPE = "array<array<array<array<double>>>>"


def read_boundaries(spark: SparkSession, path: str, state_field: str = "STATEFP",
                    id_field: str = "GEOID", name_field: str = "NAME",
                    partitions: int | None = None) -> DataFrame:
    """Boundaries as ``pos, statefp, geoid, name, geometry`` (the county_shapes layout).

    ``pos`` is the feature's position in its file (0-based).  Features
    without a Polygon or MultiPolygon geometry get a null geometry.
    """
    raw = spark.read.schema(FEATURES_SCHEMA).option("multiLine", True).json(path)
    feats = raw.select(F.posexplode("features").alias("pos", "f"))
    gtype = F.col("f.geometry.type")
    text = F.col("f.geometry.coordinates")
    coords = (F.when(gtype == "Polygon", F.concat(F.lit("["), text, F.lit("]")))
              .when(gtype == "MultiPolygon", text))
    out = feats.select(
        F.col("pos").cast("int").alias("pos"),
        F.col("f.properties").getItem(state_field).alias("statefp"),
        F.col("f.properties").getItem(id_field).alias("geoid"),
        F.col("f.properties").getItem(name_field).alias("name"),
        F.from_json(coords, GEOMETRY_TYPE).alias("geometry"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return out.repartition(n)
