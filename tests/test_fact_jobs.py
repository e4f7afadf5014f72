"""Facility and fact jobs against SQL statements of the same results, run in DuckDB."""

from __future__ import annotations

import pytest

from ghgframe.plans import facts
from tests.conftest import assert_same_rows

CASES = [
    ("facility_year_totals", facts.facility_year_totals, facts.FACILITY_YEAR_TOTALS_SQL),
    ("gas_totals", facts.gas_totals, facts.GAS_TOTALS_SQL),
    ("conflicting_facts", facts.conflicting_facts, facts.CONFLICTING_FACTS_SQL),
    ("orphan_facts", facts.orphan_facts, facts.ORPHAN_FACTS_SQL),
    ("missing_facts_by_state", facts.missing_facts_by_state, facts.MISSING_FACTS_BY_STATE_SQL),
    ("distinct_facilities", facts.distinct_facilities, facts.DISTINCT_FACILITIES_SQL),
    ("facility_profile", facts.facility_profile, facts.FACILITY_PROFILE_SQL),
    ("county_name_variants", facts.county_name_variants, facts.COUNTY_NAME_VARIANTS_SQL),
    ("out_of_range_emissions", facts.out_of_range_emissions, facts.OUT_OF_RANGE_EMISSIONS_SQL),
    ("non_numeric_emissions", facts.non_numeric_emissions, facts.NON_NUMERIC_EMISSIONS_SQL),
    ("validation_report", facts.validation_report, facts.VALIDATION_REPORT_SQL),
    ("facility_emissions", facts.facility_emissions, facts.FACILITY_EMISSIONS_SQL),
    ("facility_reporting_streaks", facts.facility_reporting_streaks,
     facts.FACILITY_REPORTING_STREAKS_SQL),
    ("gas_mix_by_sector", facts.gas_mix_by_sector, facts.GAS_MIX_BY_SECTOR_SQL),
    ("facility_sector_moves", facts.facility_sector_moves, facts.FACILITY_SECTOR_MOVES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-6)
