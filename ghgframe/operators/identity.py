"""Facility ids that probably describe one site, as connected components.

Two ids are linked when rows of each share a token: the state with the
normalised facility name, or the exact coordinates.  Rather than emitting
every pair of ids that share a token (quadratic for a generic name such as a
city landfill), each id is linked to the smallest id of each of its tokens,
which leaves the same components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.functions.text import is_ascii, name_key
from ghgframe.operators.components import connected_components
from ghgframe.operators.heavy import with_lowest
from ghgframe.session import saved


def identity_edges(emitters: DataFrame) -> DataFrame:
    """(facility_id, token) for every name and coordinate token of the emitter rows."""
    named = emitters.where(F.col("facility_name").isNotNull() & F.col("state").isNotNull())
    # only non-ASCII names can change under NFC, so only they go through Python
    plain = named.where(is_ascii("facility_name")).select(
        "facility_id", "state", name_key("facility_name", normalize=False).alias("k"))
    accented = named.where(~is_ascii("facility_name")).select(
        "facility_id", "state", name_key("facility_name").alias("k"))
    names = (plain.unionByName(accented)
             .select("facility_id", F.concat_ws("\u0001", F.lit("n"), "state", "k")
                     .alias("token")))
    lat, lon = F.col("latitude"), F.col("longitude")
    # adding 0.0 turns -0.0 into 0.0, so equal coordinates give equal text
    coords = (emitters.where(lat.isNotNull() & lon.isNotNull() & ~F.isnan(lat) & ~F.isnan(lon))
              .select("facility_id", F.concat_ws("\u0001", F.lit("c"),
                                                 (lat + 0.0).cast("string"),
                                                 (lon + 0.0).cast("string")).alias("token")))
    return names.unionByName(coords).distinct()


def facility_identity_groups(emitters: DataFrame) -> DataFrame:
    """Each facility id with its group id (smallest id of its group) and group size."""
    edges = saved(identity_edges(emitters), "identity-edges")
    hubs = with_lowest(edges, "token", "facility_id", into="hub")
    groups = connected_components(hubs.select("facility_id", "hub"))
    labels = (emitters.select("facility_id").distinct()
              .join(groups.withColumnRenamed("node", "facility_id"), "facility_id", "left")
              .select("facility_id", F.coalesce("component", "facility_id").alias("group_id")))
    sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "group_id").select("facility_id", "group_id", "group_size")
