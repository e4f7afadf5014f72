"""County statistics that grow year by year without reading earlier years again.

What a year contributes is kept in a form that can be combined with other years: the sum and
number of its emissions per county, and the names of its facilities and sectors, since a name
that occurs in several years counts once.  Statistics up to any year follow from these partial
results alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COUNTY = ["state", "county"]
PARTIAL_SCHEMA = ("state string, county string, year int, kind string, name string, "
                  "total double, n_emissions bigint, load bigint")


def yearly_partials(rows: DataFrame, years: list[int], load: int) -> DataFrame:
    """The partial results of canonical emitter rows of the given years.

    Each year has a row of its own besides, so that a year without emitters is known too.
    ``load`` numbers the runs that added years; the latest one of a year counts.
    """
    known = rows.where(F.col("county").isNotNull() & F.col("year").isNotNull())
    sums = known.groupBy(*COUNTY, "year").agg(F.sum("emissions").alias("total"),
                                              F.count("emissions").alias("n_emissions"))
    named = F.array(F.struct(F.lit("facility").alias("kind"), F.col("facility_name").alias("name")),
                    F.struct(F.lit("sector").alias("kind"), F.col("sector_name").alias("name")))
    names = known.select(*COUNTY, "year", F.inline(named)).where("name IS NOT NULL").distinct()
    marks = rows.sparkSession.createDataFrame([(y,) for y in years], "year int")
    parts = (sums.withColumn("kind", F.lit("sum")).unionByName(names, allowMissingColumns=True)
             .unionByName(marks.withColumn("kind", F.lit("year")), allowMissingColumns=True))
    return parts.withColumn("load", F.lit(load).cast("long")).select(
        *[c.split()[0] for c in PARTIAL_SCHEMA.split(", ")])


def latest_loads(partials: DataFrame) -> DataFrame:
    """The partial results of each year's latest load; one added again replaces the earlier."""
    latest = partials.groupBy("year").agg(F.max("load").alias("load"))
    return partials.join(F.broadcast(latest), ["year", "load"], "left_semi").select(
        *partials.columns)


def statistics_to_date(partials: DataFrame) -> DataFrame:
    """Per county and year with a row, its statistics over that year and all earlier ones."""
    so_far = Window.partitionBy(*COUNTY).orderBy("year")
    first_years = (partials.where(F.col("kind").isin("facility", "sector"))
                   .groupBy(*COUNTY, "kind", "name").agg(F.min("year").alias("year"))
                   .groupBy(*COUNTY, "year")
                   .agg(F.count_if(F.col("kind") == "facility").alias("new_facilities"),
                        F.count_if(F.col("kind") == "sector").alias("new_sectors")))
    years = partials.where("kind = 'sum'").select(*COUNTY, "year", "total", "n_emissions")

    def running(c: str):
        return F.coalesce(F.sum(c).over(so_far), F.lit(0))
    total, facilities = running("total").cast("double"), running("new_facilities")
    return (years.join(first_years, [*COUNTY, "year"], "left")
            .select(*COUNTY, "year", total.alias("total_emissions"),
                    running("n_emissions").alias("n"), facilities.alias("facility_count"),
                    running("new_sectors").alias("sector_count"))
            .select(*COUNTY, "year", "total_emissions",
                    F.when(F.col("n") > 0, F.col("total_emissions") / F.col("n"))
                    .alias("avg_emissions"), "facility_count", "sector_count",
                    F.when(F.col("facility_count") > 0,
                           F.col("total_emissions") / F.col("facility_count"))
                    .alias("emissions_per_facility")))
