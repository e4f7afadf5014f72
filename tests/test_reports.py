"""Report bundles hold exactly the rows of the tables they gather."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ghgframe.plans import emitters, geo, readings, reports
from tests.conftest import close

# dataset of a bundle: the job that gives the same table, its key and its values
STATE_REPORT = {
    "county_statistics": (emitters.county_statistics, ["county"],
                          ["total_emissions", "avg_emissions", "facility_count", "sector_count",
                           "emissions_per_facility"]),
    "top_counties": (emitters.top_counties, ["rank", "county"], ["total_emissions", "facility_count"]),
    "sector_statistics": (emitters.sector_statistics, ["sector_name"],
                          ["total_emissions", "mean_emissions", "n_emissions"]),
    "top_sectors": (emitters.top_sectors, ["rank", "sector_name"],
                    ["total_emissions", "mean_emissions", "n_emissions"]),
    "sector_by_county": (emitters.sector_by_county, ["county", "sector_name"], ["total_emissions"]),
    "subsector_by_sector": (emitters.subsector_by_sector, ["sector_name", "subsector_name"],
                            ["total_emissions"]),
    "annual_total": (emitters.annual_total, ["year"], ["total_emissions"]),
    "annual_mean": (emitters.annual_mean, ["year"], ["mean_emissions"]),
    "year_over_year": (emitters.state_year_over_year, ["year"], ["change", "pct_change"]),
}
REGIONAL = {
    "county_map": (geo.county_map_values, ["geoid", "name"], ["emissions"]),
    "county_labels": (geo.county_label_points, ["geoid", "name"], ["x", "y"]),
    "sector_ranking": (emitters.sector_ranking, ["position", "sector_name"], ["total_emissions"]),
    "sector_composition": (emitters.sector_composition, ["county", "sector_name"],
                           ["total_emissions"]),
    "annual_total": STATE_REPORT["annual_total"],
    "facility_counts": (emitters.county_statistics, ["county"], ["facility_count"]),
    "county_boxes": (emitters.county_distribution, ["county"],
                     ["q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers"]),
}
SERIES = {
    "daily_mean_band": (readings.daily_mean_band, ["facility_id", "reading_date"],
                        ["mean_emissions", "lower", "upper"]),
    "monthly_boxes": (readings.monthly_distribution, ["facility_id", "month"],
                      ["q1", "median", "q3", "low_whisker", "high_whisker", "n_outliers"]),
    "annual_mean": STATE_REPORT["annual_mean"],
    "rolling_series": (readings.rolling_series, ["facility_id", "reading_date"],
                       ["actual", "rolling"]),
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("bundle,tables", [(reports.state_emissions_report, STATE_REPORT),
                                           (reports.regional_map_datasets, REGIONAL),
                                           (reports.series_chart_datasets, SERIES)],
                         ids=["state report", "regional", "series"])
def test_bundles_hold_the_tables_of_the_single_jobs(spark, request, folder, bundle, tables):
    data_dir = request.getfixturevalue(folder)
    got = {}
    for r in bundle(spark, data_dir).where("metric <> 'n'").collect():
        state = None if r["dataset"] in ("county_map", "county_labels") else r["state"]
        got.setdefault(r["dataset"], {})[state, r["key"], r["metric"]] = r["value"]
    assert got.keys() == tables.keys()
    for dataset, (job, keys, values) in tables.items():
        rows = job(spark, data_dir)
        state = F.col("state") if "state" in rows.columns else F.lit(None).cast("string")
        want = {}
        for r in rows.select(state.alias("state"), F.struct(*keys).alias("key"), *values).collect():
            key = " | ".join("" if v is None else str(v) for v in r["key"])
            want.update({(r["state"], key, v): r[v] for v in values})
        assert got[dataset].keys() == want.keys(), dataset
        for k, value in want.items():
            assert close(got[dataset][k], None if value is None else float(value)), (dataset, k)
