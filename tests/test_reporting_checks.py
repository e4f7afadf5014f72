"""Hand-worked cases of reporting streaks, gas shares, change drivers and agency file checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

from ghgframe.operators import facts, temporal
from ghgframe.sources import agency_csv
from ghgframe.sources.tables import SCHEMAS


def test_streaks_take_the_latest_of_equal_runs(spark):
    years = [(1, "2010"), (1, " 2011"), (1, "2013.0"), (1, "2014"), (1, "2014"), (1, "n/a"),
             (2, None), (2, "0"), (3, "1999")]
    rows = spark.createDataFrame(years, "facility_id bigint, year string")
    got = {r["facility_id"]: tuple(r)[1:] for r in facts.reporting_streaks(rows).collect()}
    assert got == {1: (4, 2010, 2014, 2013, 2014, 2, [2012]),
                   2: (0, None, None, None, None, 0, []),
                   3: (1, 1999, 1999, 1999, 1999, 1, [])}


def test_gas_shares_of_a_sector_add_up(spark):
    rows = spark.createDataFrame(
        [(1, "2020", 1, 1, "CO2", "30"), (1, "2020", 1, 1, "CO2", "30"),
         (2, "2020", 1, 2, "CH4", "10"), (3, "2020", 9, 1, "CO2", "1,200"),
         (3, "n/a", 1, 1, "CO2", "5")], SCHEMAS["sector_facts"])
    names = spark.createDataFrame([(2, 1, "Later"), (1, 1, "Power")],
                                  "subsector_id int, sector_id int, sector_name string")
    got = {(r["sector_name"], r["gas_code"]): (r["total_emissions"], r["share"])
           for r in facts.gas_mix(rows, names).collect()}
    assert got == {("Power", "CO2"): (30.0, 0.75), ("Power", "CH4"): (10.0, 0.25),
                   (None, "CO2"): (0.0, None)}


def test_change_is_explained_by_who_reports(spark):
    rows = spark.createDataFrame(
        [("TX", 2019, 1, 5.0), ("TX", 2019, 2, 7.0), ("TX", 2020, 2, 4.0), ("TX", 2020, 3, None),
         ("TX", 2022, 3, 1.0)], "state string, year int, facility_id bigint, emissions double")
    got = [tuple(r) for r in temporal.change_drivers(rows).collect()]
    assert got == [("TX", 2020, 12.0, 4.0, 0.0, 5.0, -3.0, 1, 1, 1)]


def test_file_checks_count_bad_emissions(spark):
    good = ["facility,county,sector,ghg_quantity", "A,X,P,5", "A,X,P,5d", "", 'A,X,P,"1,200"',
            "A,X,P,-1", "A,X,P,1e9", "A,X,P,NA", "A,X,P"]
    files = {"good.csv": good, "bare.csv": ["facility,county,sector,emissions"],
             "lacking.csv": ["county,ghg", "X,5"]}
    lines = [(0, name, "TX", i + 1, text) for name, texts in files.items()
             for i, text in enumerate(texts)]
    got = {tuple(r) for r in agency_csv.file_checks(
        spark.createDataFrame(lines, SCHEMAS["agency_lines"])).collect()}
    assert got == {("good.csv", 7, "", 2, 1), ("bare.csv", 0, "", None, None),
                   ("lacking.csv", 1, "emissions, facility_name, sector_name", None, None)}
