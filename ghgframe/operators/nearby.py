"""What emitters within a given distance of each other emit, without comparing all pairs.

The globe is cut into bands of latitude as high as the distance, and each band into cells at
least as wide.  A place is joined with the cells that its circle reaches, so it meets only
places near it.  Facilities at one place are added up before the join, however many there are;
each then leaves itself out of the sums.  Sums are decimals, so that this is exact; emissions
up to 1e28 fit.

A facility may have several places in a year.  Such facilities are joined one by one, since one
that is near with two places counts once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ghgframe.session import saved

EARTH_KM = 6371.0
PLACE = ["year", "latitude", "longitude"]
EXACT = "decimal(38,9)"


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Along the great circle, by the haversine formula."""
    half = (F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1))
            * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


class Grid:
    """Cells at least ``radius_km`` high and wide."""

    def __init__(self, radius_km: float):
        self.half_angle = radius_km / EARTH_KM / 2
        self.height = max(math.degrees(2 * self.half_angle), 1e-4)

    def band(self, lat: Column) -> Column:
        return F.floor((lat + 90) / self.height)

    def _narrowest(self, band: Column) -> Column:
        """The cosine of the band's latitude that is nearest to a pole."""
        low = band * self.height - 90
        furthest = F.greatest(F.abs(low), F.abs(low + self.height))
        return F.cos(F.radians(F.least(furthest, F.lit(90.0))))

    def columns(self, band: Column) -> Column:
        return F.greatest(F.floor(360 * self._narrowest(band) / self.height), F.lit(1))

    def column(self, lon: Column, band: Column) -> Column:
        n = self.columns(band)
        return F.pmod(F.floor((lon + 180) / 360 * n), n)

    def reached(self, lat: Column, lon: Column) -> Column:
        """(band, column) of the cells that may hold places within the distance."""
        def cells(band):
            n, narrow = self.columns(band), self._narrowest(band) * F.cos(F.radians(lat))
            share = math.sin(self.half_angle) / F.sqrt(F.greatest(narrow, F.lit(1e-18)))
            width = F.degrees(2 * F.asin(F.least(share, F.lit(1.0)))) + 1e-6
            first, last = (F.floor((lon + 180 + side * width) / 360 * n) for side in (-1, 1))
            # a circle that reaches round the globe meets every cell once
            last = F.least(last, first + n - 1)
            return F.transform(F.sequence(first, last), lambda c: F.struct(
                band.alias("band"), F.pmod(c, n).alias("column")))
        here = self.band(lat)
        return F.flatten(F.transform(F.sequence(here - 1, here + 1), cells))


def _in_cells(rows: DataFrame, grid: Grid) -> DataFrame:
    return rows.withColumn("band", grid.band(F.col("latitude"))).withColumn(
        "column", grid.column(F.col("longitude"), F.col("band")))


def nearby_emissions(rows: DataFrame, radius_km: float = 10.0) -> DataFrame:
    """Per facility, year and place its own emissions, and the number and emissions of the other
    facilities within the distance in that year.  Rows without year or valid place are left out.
    """
    grid = Grid(radius_km)
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    value = F.coalesce("emissions", F.lit(0.0))
    n_places = F.count(F.lit(1)).over(Window.partitionBy("facility_id", "year"))
    sites = saved(
        rows.where(F.col("year").isNotNull() & valid).groupBy("facility_id", *PLACE)
        .agg(F.sum(value).alias("own_emissions"), F.sum(value.try_cast(EXACT)).alias("own"))
        .withColumn("roams", n_places > 1), "emitter-sites")
    places = saved(sites.groupBy(*PLACE).agg(
        F.count_if(~F.col("roams")).alias("n"),
        F.coalesce(F.sum(F.when(~F.col("roams"), F.col("own"))), F.lit(0).cast(EXACT)).alias("total")),
        "emitter-places")
    # Spark's size estimate counts a place once, not once per cell, and would broadcast the cells
    circles = places.select(*PLACE, F.inline(grid.reached(
        F.col("latitude"), F.col("longitude")))).hint("merge")

    def within(others: DataFrame) -> DataFrame:
        other = _in_cells(others, grid).withColumnsRenamed({"latitude": "lat", "longitude": "lon"})
        return circles.join(other, ["year", "band", "column"]).where(distance_km(
            F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= radius_km)

    settled = within(places.where("n > 0")).groupBy(*PLACE).agg(
        F.sum("n").alias("n_settled"), F.sum("total").alias("settled"))
    roaming = saved(within(sites.where("roams")).groupBy(*PLACE, "facility_id")
                    .agg(F.sum("own").cast(EXACT).alias("own_near")), "roaming-emitters")
    roamers = roaming.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("n_roaming"),
                                          F.sum("own_near").alias("roaming"))
    found = (sites.join(settled, PLACE, "left").join(roamers, PLACE, "left")
             .join(roaming, [*PLACE, "facility_id"], "left"))

    def known(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0).cast(EXACT))
    itself = F.when(F.col("roams"), known("own_near")).otherwise(F.col("own"))
    return found.select(
        "facility_id", *PLACE, "own_emissions",
        (F.coalesce("n_settled", F.lit(0)) + F.coalesce("n_roaming", F.lit(0)) - 1).alias("n_nearby"),
        (known("settled") + known("roaming") - itself).cast("double").alias("nearby_emissions"))
