"""County statistics over canonical emitter rows (see ``cleaning.emitter_rows``).

Every aggregate groups by ``(state, county)``: county names repeat across
states, so a county key alone would merge unrelated places.  All of them are
single ``groupBy`` plans with map-side partial aggregation, so a county that
holds a large share of the rows still leaves each map task with one partial
row per county.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total():
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum("emissions"), F.lit(0.0))


def county_statistics(rows: DataFrame) -> DataFrame:
    """Total, mean, distinct facility names and sectors, and emissions per facility."""
    stats = (rows.where(F.col("county").isNotNull())
             .groupBy("state", "county")
             .agg(total().alias("total_emissions"),
                  F.avg("emissions").alias("avg_emissions"),
                  F.count_distinct("facility_name").alias("facility_count"),
                  F.count_distinct("sector_name").alias("sector_count")))
    return stats.withColumn(
        "emissions_per_facility",
        F.when(F.col("facility_count") > 0, F.col("total_emissions") / F.col("facility_count")))


def top_counties(stats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` counties of each state with the largest totals (ties by county key).

    The window runs over the county statistics, one row per county, so each
    state's partition is as large as its number of counties.
    """
    w = Window.partitionBy("state").orderBy(F.desc("total_emissions"), F.asc("county"))
    return (stats.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("state", F.col("rank").cast("int"), "county", "total_emissions",
                    "facility_count"))


def county_year_totals(rows: DataFrame) -> DataFrame:
    """Total emissions, distinct facility ids and row count per state, county and year."""
    return (rows.where(F.col("county").isNotNull() & F.col("year").isNotNull())
            .groupBy("state", "county", "year")
            .agg(total().alias("total_emissions"),
                 F.count_distinct("facility_id").alias("facility_ids"),
                 F.count(F.lit(1)).alias("n_rows")))


def facility_rank_in_county(rows: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest-emitting facilities of each state and county over all years."""
    totals = (rows.where(F.col("county").isNotNull())
              .groupBy("state", "county", "facility_id")
              .agg(total().alias("total_emissions")))
    w = Window.partitionBy("state", "county").orderBy(F.desc("total_emissions"),
                                                      F.asc("facility_id"))
    return (totals.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("state", "county", F.col("rank").cast("int"), "facility_id",
                    "total_emissions"))
