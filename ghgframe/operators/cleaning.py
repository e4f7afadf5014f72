"""Canonical emitter rows and row-level clean-up steps.

Most statistics over the emitter-by-sector table share one preparation: exact
repeats are removed (rows equal in every column count once), the emission is
``co2e_emission`` with NaN treated as missing, and the county is reduced to
its key.  ``emitter_rows`` builds that once, lazily; the aggregates read it.

De-duplication needs every column, so it is the one step that cannot be
pruned.  Spark runs it as a hash aggregate on all columns with a map-side
partial step, so each partition drops its own repeats before the shuffle and
the shuffle itself is spread evenly by the hash of whole rows, whatever the
skew of any single key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.functions.text import county_key, nan_to_null
from ghgframe.session import saved

EMITTER_COLUMNS = [
    "facility_id", "facility_name", "state", "county", "sector_name", "sector_type",
    "subsector_name", "subsector_desc", "year", "latitude", "longitude", "co2e_emission",
]


def emitter_rows(emitters: DataFrame) -> DataFrame:
    """Distinct emitter rows with ``emissions`` (NaN as null) and the county key.

    Output columns: every input column, ``county`` replaced by its key, the raw
    county kept as ``county_raw``, plus ``emissions``.
    """
    distinct = emitters.dropDuplicates()
    return distinct.select(
        *[c for c in distinct.columns if c != "county"],
        F.col("county").alias("county_raw"),
        county_key("county").alias("county"),
        nan_to_null("co2e_emission").alias("emissions"),
    )


def distinct_emitter_rows(emitters: DataFrame) -> DataFrame:
    """Each distinct emitter row once, with ``n_copies``, the input rows it stands for.

    Grouping treats null as equal to null and NaN as equal to NaN, which is
    what "the same row" means here.
    """
    return emitters.groupBy(*EMITTER_COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))


def latest_year_rows(emitters: DataFrame) -> DataFrame:
    """Rows of each state's most recent reported year, repeats included.

    The per-state maxima are written first, so the planner knows their size: it
    broadcasts them when they are small and then never shuffles the rows.
    """
    latest = saved(emitters.where(F.col("year").isNotNull())
                   .groupBy("state").agg(F.max("year").alias("year")), "latest-years")
    return emitters.join(latest, ["state", "year"], "left_semi").select(*EMITTER_COLUMNS)
