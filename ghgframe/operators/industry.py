"""Sector statistics and sector matrices over canonical emitter rows.

Matrices are returned in long form (one row per cell).  A wide pivot would need
its column list fixed up front and a column per sector; the long form has no
such limit and pivots cheaply on the reader's side when wanted.

The full matrix of a state pairs each of its counties with each of its
sectors.  Both lists are short (the sector list is a fixed catalogue) and are
taken after de-duplication, so the pairing is an equi-join on ``state`` of two
small tables; the emission sums are then joined onto it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def total():
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum("emissions"), F.lit(0.0))


def sector_statistics(rows: DataFrame) -> DataFrame:
    """Total, mean and count of non-null emissions per state and sector."""
    return (rows.where(F.col("sector_name").isNotNull())
            .groupBy("state", "sector_name")
            .agg(total().alias("total_emissions"),
                 F.avg("emissions").alias("mean_emissions"),
                 F.count("emissions").alias("n_emissions")))


def top_sectors(stats: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` sectors of each state with the largest totals (ties by name)."""
    w = Window.partitionBy("state").orderBy(F.desc("total_emissions"), F.asc("sector_name"))
    return (stats.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("state", F.col("rank").cast("int"), "sector_name", "total_emissions",
                    "mean_emissions", "n_emissions"))


def sector_ranking(stats: DataFrame) -> DataFrame:
    """Every sector of each state, position 1 for the smallest total (ties by name)."""
    w = Window.partitionBy("state").orderBy(F.asc("total_emissions"), F.asc("sector_name"))
    return stats.select("state", F.row_number().over(w).cast("int").alias("position"),
                        "sector_name", "total_emissions")


def sector_share_by_state(stats: DataFrame) -> DataFrame:
    """Each sector's share of its state's total."""
    state_total = F.sum("total_emissions").over(Window.partitionBy("state"))
    return (stats.select("state", "sector_name", "total_emissions",
                         state_total.alias("state_total"))
            .withColumn("share", F.when(F.col("state_total") != 0,
                                        F.col("total_emissions") / F.col("state_total"))))


def _cell_matrix(rows: DataFrame, row_key: str, col_key: str, fill_zero: bool) -> DataFrame:
    kept = rows.where(F.col(row_key).isNotNull() & F.col(col_key).isNotNull())
    sums = (kept.groupBy("state", row_key, col_key)
            .agg(F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("total_emissions")))
    row_keys = kept.select("state", row_key).distinct()
    col_keys = kept.select("state", col_key).distinct()
    cells = row_keys.join(col_keys, "state")
    out = cells.join(sums, ["state", row_key, col_key], "left")
    if fill_zero:
        out = out.withColumn("total_emissions", F.coalesce("total_emissions", F.lit(0.0)))
    return out.select("state", row_key, col_key, "total_emissions")


def sector_by_county(rows: DataFrame) -> DataFrame:
    """County-by-sector sums per state; cells without rows are 0."""
    return _cell_matrix(rows, "county", "sector_name", fill_zero=True)


def sector_composition(rows: DataFrame) -> DataFrame:
    """County-by-sector sums per state; cells without rows stay null."""
    return _cell_matrix(rows, "county", "sector_name", fill_zero=False)


def subsector_by_sector(rows: DataFrame) -> DataFrame:
    """Sector-by-subsector sums per state; cells without rows are 0."""
    return _cell_matrix(rows, "sector_name", "subsector_name", fill_zero=True)
