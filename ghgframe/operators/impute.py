"""Estimates for missing or invalid emissions of emitter rows.

An emission is invalid when it is null, NaN, negative or above 1e9.  Each
invalid row gets the first estimate that exists, from the most specific
evidence to the least:

1. ``facility_history``: the median valid emission of the same facility,
   sector and subsector in its other rows (other years);
2. ``facility_scale``: the facility's typical size relative to its sectors
   (median of valid emission / sector median over its rows) times the median
   of the row's sector and subsector;

Medians rather than means keep one spike year from setting a facility's
estimate.
3. ``sector_median``: the median valid emission of the row's sector and
   subsector;
4. ``sector_only_median``: the median of the row's sector;
5. ``overall_median``: the median of all valid emissions.

Medians are ``percentile_approx`` sketches, which merge map-side and keep a
fixed size per group however large a sector is.  Every step is a grouped
aggregate joined back on its keys; the group tables are far smaller than the
rows and are broadcast at run time by adaptive execution when they fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ghgframe.operators.quality import EMISSION_MAX, EMISSION_MIN


def _valid(c: str = "emissions"):
    return F.col(c).isNotNull() & (F.col(c) >= EMISSION_MIN) & (F.col(c) <= EMISSION_MAX)


def _median(c: str = "emissions"):
    return F.percentile_approx(c, 0.5, 10000)


def impute_emissions(rows: DataFrame) -> DataFrame:
    """Rows with ``emissions`` filled where invalid, plus ``original_emission``,
    ``imputed`` and ``method``.  ``rows`` are canonical emitter rows."""
    base = rows.withColumn("_valid", _valid())
    valid = base.where("_valid")
    sub_keys = ["sector_name", "subsector_name"]
    history = (valid.groupBy("facility_id", *sub_keys)
               .agg(_median().alias("_history")))
    sector_sub = valid.groupBy(*sub_keys).agg(_median().alias("_sector_sub"))
    sector = valid.groupBy("sector_name").agg(_median().alias("_sector"))
    overall = valid.agg(_median()).scalar()
    scale = (valid.join(sector_sub, sub_keys)
             .where(F.col("_sector_sub") > 0)
             .withColumn("_ratio", F.col("emissions") / F.col("_sector_sub"))
             .groupBy("facility_id")
             .agg(_median("_ratio").alias("_scale")))
    joined = (base.join(history, ["facility_id", *sub_keys], "left")
              .join(sector_sub, sub_keys, "left")
              .join(sector, "sector_name", "left")
              .join(scale, "facility_id", "left")
              .withColumn("_overall", overall))
    estimates = [
        ("facility_history", F.col("_history")),
        ("facility_scale", F.col("_scale") * F.col("_sector_sub")),
        ("sector_median", F.col("_sector_sub")),
        ("sector_only_median", F.col("_sector")),
        ("overall_median", F.col("_overall")),
    ]
    value = F.coalesce(*[e for _, e in estimates])
    method = F.coalesce(*[F.when(e.isNotNull(), F.lit(name)) for name, e in estimates])
    out = joined.select(
        *[c for c in rows.columns if c != "emissions"],
        F.col("emissions").alias("original_emission"),
        F.when(F.col("_valid"), F.col("emissions")).otherwise(value).alias("emissions"),
        (~F.col("_valid")).alias("imputed"),
        F.when(F.col("_valid"), F.lit("reported")).otherwise(method).alias("method"))
    return out
