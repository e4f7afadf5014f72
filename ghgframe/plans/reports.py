"""Report bundles: the tables behind the state report and the charts, in one long table.

A report is many small statistics over the same cleaned rows.  Each bundle
here is one DataFrame in long form, ``(dataset, state, key, metric, value)``:
``dataset`` names the table, ``key`` holds that table's own key columns
joined with ' | ', and each numeric column becomes one ``(metric, value)``
row.  Every state is covered in one job.  The sums by county, sector and year
come from one aggregation over the de-duplicated rows (``Sums``).  Bundles whose
parts need the rows themselves (quantile numbering, rolling windows) save them
once in the checkpoint folder and read them from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ghgframe.functions.states import STATES
from ghgframe.operators import bootstrap, geo, industry, ranks, regional, temporal
from ghgframe.plans.emitters import emitter_rows
from ghgframe.plans.readings import monthly_boxes, readings
from ghgframe.session import checkpointed, saved
from ghgframe.sources.tables import read_table

LONG_SCHEMA = "dataset string, state string, key string, metric string, value double"


def to_long(df: DataFrame, dataset: str, keys: list[str], values: list[str],
            state: str | None = "state") -> DataFrame:
    """One row per (row of ``df``, value column): dataset, state, key, metric, value."""
    key = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]) \
        if keys else F.lit("")
    base = df.select(F.lit(dataset).alias("dataset"),
                     (F.col(state) if state else F.lit(None).cast("string")).alias("state"),
                     key.alias("key"), *[F.col(v).cast("double").alias(v) for v in values])
    return base.unpivot(["dataset", "state", "key"], values, "metric", "value")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class Sums:
    """Totals, means and counts of emitter rows by county, sector and year, from one pass.

    The rows are grouped in all ways at once (``GROUPING SETS``).  Grouping by the names of a
    county's facilities and sectors too makes its distinct counts a matter of counting groups.
    The saved result has one row per group and takes the place of the rows from then on.
    """

    SETS = [["state", "county"], ["state", "sector_name"], ["state", "year"],
            ["state", "county", "sector_name"], ["state", "sector_name", "subsector_name"],
            ["state", "county", "facility_name"]]
    KEYS = ["state", "county", "sector_name", "year", "subsector_name", "facility_name"]

    def __init__(self, rows: DataFrame):
        grouped = rows.groupingSets([[F.col(c) for c in s] for s in self.SETS], *self.KEYS)
        self.groups = saved(grouped.agg(
            F.grouping_id().alias("grouping"), regional.total().alias("total_emissions"),
            F.avg("emissions").alias("mean_emissions"), F.count("emissions").alias("n_emissions")),
            "report-sums")

    def by(self, *keys: str) -> DataFrame:
        """The groups of one way of grouping whose keys, but for the state, are all known."""
        rest = sum(1 << i for i, c in enumerate(reversed(self.KEYS)) if c not in keys)
        return self.groups.where(F.col("grouping") == rest).dropna(
            subset=[k for k in keys if k != "state"])

    def counties(self) -> DataFrame:
        """As ``regional.county_statistics``."""
        place, counts = ["state", "county"], []
        for name, count in (("facility_name", "facility_count"), ("sector_name", "sector_count")):
            found = self.by(*place, name).groupBy(*place).agg(F.count(F.lit(1)).alias(count))
            counts.append(found)
        stats = self.by(*place).select(*place, "total_emissions",
                                       F.col("mean_emissions").alias("avg_emissions"))
        for found in counts:
            stats = stats.join(found, place, "left")
        facilities = F.coalesce("facility_count", F.lit(0))
        return stats.withColumns({
            "facility_count": facilities, "sector_count": F.coalesce("sector_count", F.lit(0)),
            "emissions_per_facility": F.when(facilities > 0, F.col("total_emissions") / facilities)})

    def cells(self, *keys: str) -> DataFrame:
        """One row per group with its total as the emission, for the matrices of ``industry``."""
        return self.by("state", *keys).withColumnRenamed("total_emissions", "emissions")


def state_emissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state: county, sector and yearly statistics with the top five counties and sectors."""
    sums = Sums(emitter_rows(spark, data_dir))
    counties = sums.counties()
    sectors, years = sums.by("state", "sector_name"), sums.by("state", "year")
    return _union([
        to_long(counties, "county_statistics", ["county"],
                ["total_emissions", "avg_emissions", "facility_count", "sector_count",
                 "emissions_per_facility"]),
        to_long(regional.top_counties(counties), "top_counties", ["rank", "county"],
                ["total_emissions", "facility_count"]),
        to_long(sectors, "sector_statistics", ["sector_name"],
                ["total_emissions", "mean_emissions", "n_emissions"]),
        to_long(industry.top_sectors(sectors), "top_sectors", ["rank", "sector_name"],
                ["total_emissions", "mean_emissions", "n_emissions"]),
        to_long(industry.sector_by_county(sums.cells("county", "sector_name")), "sector_by_county",
                ["county", "sector_name"], ["total_emissions"]),
        to_long(industry.subsector_by_sector(sums.cells("sector_name", "subsector_name")),
                "subsector_by_sector", ["sector_name", "subsector_name"], ["total_emissions"]),
        to_long(years, "annual_total", ["year"], ["total_emissions"]),
        to_long(years, "annual_mean", ["year"], ["mean_emissions"]),
        to_long(temporal.state_year_over_year(years), "year_over_year", ["year"],
                ["change", "pct_change"]),
    ])


def _code_of_fips() -> F.Column:
    pairs = [F.lit(x) for code, _, fips in STATES for x in (fips, code)]
    return F.try_element_at(F.create_map(*pairs), F.col("statefp"))


def regional_map_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, the tables behind the map, sector, trend and facility figures.

    The county boxes need the de-duplicated rows, which are saved once; all other tables
    come from their sums.
    """
    rows = checkpointed(emitter_rows(spark, data_dir))
    shapes = read_table(spark, data_dir, "county_shapes")
    sums = Sums(rows)
    stats = sums.counties()
    values = geo.map_values(shapes, geo.match_counties(stats, shapes), stats,
                            sums.groups.select("state")).withColumn("state", _code_of_fips())
    shaped = values.join(shapes.select("pos", "geometry"), "pos")
    labels = (shaped.where(F.col("emissions") > 0)
              .select("state", "geoid", "name",
                      geo.planar_centroid(F.col("geometry")).alias("c"))
              .select("state", "geoid", "name", F.col("c.x").alias("x"), F.col("c.y").alias("y")))
    boxes = ranks.box_statistics(rows.where(F.col("county").isNotNull()), ["state", "county"],
                                 "emissions")
    return _union([
        to_long(values, "county_map", ["geoid", "name"], ["emissions"]),
        to_long(labels, "county_labels", ["geoid", "name"], ["x", "y"]),
        to_long(industry.sector_ranking(sums.by("state", "sector_name")), "sector_ranking",
                ["position", "sector_name"], ["total_emissions"]),
        to_long(industry.sector_composition(sums.cells("county", "sector_name")),
                "sector_composition", ["county", "sector_name"], ["total_emissions"]),
        to_long(sums.by("state", "year"), "annual_total", ["year"], ["total_emissions"]),
        to_long(stats, "facility_counts", ["county"], ["facility_count"]),
        to_long(boxes, "county_boxes", ["county"],
                ["n", "q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers"]),
    ])


def series_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tables behind the four time-series figures, per facility (or state for years).

    The de-duplicated readings feed three of the tables, so they are saved
    once in the checkpoint folder and read from there.
    """
    unique = checkpointed(readings(spark, data_dir).select(
        "reading_id", "facility_id", "unit_id", "reading_date", "emissions"))
    band = bootstrap.mean_band(unique, "facility_id", "reading_date", "emissions")
    rolled = ranks.rolling_mean(unique, ["facility_id", "unit_id"],
                                ["reading_date", "reading_id"], "emissions", size=6)
    rolling = (rolled.groupBy("facility_id", "reading_date")
               .agg(F.avg("emissions").alias("actual"), F.avg("rolling_avg").alias("rolling")))
    annual = temporal.annual_mean(emitter_rows(spark, data_dir))
    return _union([
        to_long(band, "daily_mean_band", ["facility_id", "reading_date"],
                ["n", "mean_emissions", "lower", "upper"], state=None),
        to_long(monthly_boxes(unique), "monthly_boxes", ["facility_id", "month"],
                ["n", "q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers"],
                state=None),
        to_long(annual, "annual_mean", ["year"], ["mean_emissions"]),
        to_long(rolling, "rolling_series", ["facility_id", "reading_date"],
                ["actual", "rolling"], state=None),
    ])
