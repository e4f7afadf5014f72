"""Emitter-table jobs against SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ghgframe.functions.states import state_name
from ghgframe.plans import emitters
from tests.conftest import assert_same_rows

CASES = [
    ("county_statistics", emitters.county_statistics, emitters.COUNTY_STATISTICS_SQL),
    ("state_change_drivers", emitters.state_change_drivers, emitters.STATE_CHANGE_DRIVERS_SQL),
    ("top_counties", emitters.top_counties, emitters.TOP_COUNTIES_SQL),
    ("county_year_totals", emitters.county_year_totals, emitters.COUNTY_YEAR_TOTALS_SQL),
    ("facility_rank_in_county", emitters.facility_rank_in_county,
     emitters.FACILITY_RANK_IN_COUNTY_SQL),
    ("sector_statistics", emitters.sector_statistics, emitters.SECTOR_STATISTICS_SQL),
    ("top_sectors", emitters.top_sectors, emitters.TOP_SECTORS_SQL),
    ("sector_ranking", emitters.sector_ranking, emitters.SECTOR_RANKING_SQL),
    ("sector_share_by_state", emitters.sector_share_by_state, emitters.SECTOR_SHARE_BY_STATE_SQL),
    ("sector_by_county", emitters.sector_by_county, emitters.SECTOR_BY_COUNTY_SQL),
    ("sector_composition", emitters.sector_composition, emitters.SECTOR_COMPOSITION_SQL),
    ("subsector_by_sector", emitters.subsector_by_sector, emitters.SUBSECTOR_BY_SECTOR_SQL),
    ("annual_total", emitters.annual_total, emitters.ANNUAL_TOTAL_SQL),
    ("annual_mean", emitters.annual_mean, emitters.ANNUAL_MEAN_SQL),
    ("state_year_over_year", emitters.state_year_over_year, emitters.STATE_YEAR_OVER_YEAR_SQL),
    ("state_trend_projection", emitters.state_trend_projection,
     emitters.STATE_TREND_PROJECTION_SQL),
    ("facility_year_change", emitters.facility_year_change, emitters.FACILITY_YEAR_CHANGE_SQL),
    ("state_totals_named", emitters.state_totals_named, emitters.STATE_TOTALS_NAMED_SQL),
    ("latest_year_rows", emitters.latest_year_rows, emitters.LATEST_YEAR_ROWS_SQL),
    ("distinct_emitter_rows", emitters.distinct_emitter_rows, emitters.DISTINCT_EMITTER_ROWS_SQL),
    ("county_distribution", emitters.county_distribution, emitters.COUNTY_DISTRIBUTION_SQL),
    ("county_outliers", emitters.county_outliers, emitters.COUNTY_OUTLIERS_SQL),
    ("emitter_sector_page", emitters.emitter_sector_page, emitters.EMITTER_SECTOR_PAGE_SQL),
    ("county_sector_share_by_year", emitters.county_sector_share_by_year,
     emitters.COUNTY_SECTOR_SHARE_BY_YEAR_SQL),
    ("facility_emission_jumps", emitters.facility_emission_jumps,
     emitters.FACILITY_EMISSION_JUMPS_SQL),
    ("national_emission_concentration", emitters.national_emission_concentration,
     emitters.NATIONAL_EMISSION_CONCENTRATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-6)


def test_state_names_are_upper_case(spark):
    codes = {"NJ": "NEW JERSEY", "DC": "DISTRICT OF COLUMBIA", "PR": "PUERTO RICO",
             "VI": "VIRGIN ISLANDS", "MP": "NORTHERN MARIANA ISLANDS", "ZZ": "ZZ"}
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    assert {r[0]: r[1] for r in df.select("code", state_name(F.col("code"))).collect()} == codes


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_quartiles_within_rank_error(spark, request, folder):
    import bisect
    from tests.conftest import duck
    data_dir = request.getfixturevalue(folder)
    rows = duck(data_dir).execute(emitters.EMITTER_ROWS_SQL + """
        SELECT state, ckey, em FROM rows WHERE ckey IS NOT NULL AND em IS NOT NULL""").fetchall()
    groups = {}
    for state, county, v in rows:
        groups.setdefault((state, county), []).append(v)
    got = {(r["state"], r["county"]): r
           for r in emitters.approx_county_quartiles(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row["n"] == n
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            v = row[name]
            assert v in values
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = p * n
            best = min(abs(r - target) for r in (lo, hi)) if not lo <= target <= hi else 0
            assert best <= 0.01 * n + 1, (key, name, v, lo, hi, target)


def test_latest_years_are_found_without_shuffling_the_rows(spark, sf_dir):
    plan = emitters.latest_year_rows(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
