"""Statistics to date: added year by year, in any order and again, equal a full run."""

from __future__ import annotations

import pytest

from ghgframe.plans import emitters, outputs
from ghgframe.sources.tables import SCHEMAS, table_path
from tests.conftest import assert_same_rows, close


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_equals_a_full_run(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(outputs.county_statistics_to_date(spark, data_dir),
                     outputs.COUNTY_STATISTICS_TO_DATE_SQL, data_dir, ["state", "county", "year"],
                     rel=1e-6)


def test_years_in_any_order_and_again(spark, tmp_path):
    def row(name, year, county="Kent County", sector="Power", value=1.0):
        return (1, name, "TX", county, sector, "E", None, None, year, None, None, value)

    def save(folder, rows):
        spark.createDataFrame(rows, SCHEMAS["emitter_sector"]).write.parquet(
            table_path(f"{tmp_path}/{folder}", "emitter_sector"))
        return f"{tmp_path}/{folder}"

    def add(data, years):
        got = outputs.county_statistics_to_date(spark, data, f"{tmp_path}/table", years)
        return {(r.county, r.year): (r.total_emissions, r.facility_count, r.sector_count)
                for r in got.collect()}

    first = save("first", [row("A", 2015), row("B", 2015), row("B", 2016, value=3.0), row("C", 2016),
                           row("D", 2017, "Essex"), row(None, 2018, sector=None, value=None)])
    assert add(first, [2016]) == {("KENT", 2016): (4.0, 2, 1)}
    assert add(first, [2015]) == {("KENT", 2015): (2.0, 2, 1), ("KENT", 2016): (6.0, 3, 1)}
    assert add(first, [2018, 2017]) == {("KENT", 2015): (2.0, 2, 1), ("KENT", 2016): (6.0, 3, 1),
                                        ("KENT", 2018): (6.0, 3, 1), ("ESSEX", 2017): (1.0, 1, 1)}
    later = save("later", [row("E", 2015, sector="Waste", value=5.0)])
    # 2015 is replaced by its new rows, 2016 has none any more
    assert add(later, [2015, 2016]) == {("KENT", 2015): (5.0, 1, 1), ("KENT", 2018): (5.0, 1, 1),
                                        ("ESSEX", 2017): (1.0, 1, 1)}


def test_last_year_equals_the_statistics_over_all_years(spark, small_dir):
    whole = {(r.state, r.county): r for r in emitters.county_statistics(spark, small_dir).collect()}
    last = {}
    for r in outputs.county_statistics_to_date(spark, small_dir).collect():
        if (r.state, r.county) not in last or last[r.state, r.county].year < r.year:
            last[r.state, r.county] = r
    without_year = {(r.state, r.county) for r in emitters.emitter_rows(spark, small_dir)
                    .where("year IS NULL").select("state", "county").collect()}
    for place in last.keys() - without_year:
        for c in ("total_emissions", "avg_emissions", "facility_count", "sector_count"):
            assert close(last[place][c], whole[place][c])
