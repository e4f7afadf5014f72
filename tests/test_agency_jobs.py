"""Agency CSV jobs against Python's csv module over the same lines."""

from __future__ import annotations

import csv
import math
import os
import re
import tempfile

import duckdb
import pytest

from ghgframe.plans import agency
from ghgframe.sources import agency_csv
from tests.conftest import close

NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")
WS = re.compile(r"^[\s\u0085   -     　]+|"
                r"[\s\u0085   -     　]+$")


def _num(t):
    if t is None:
        return None
    s = WS.sub("", t)
    return float(s) if NUM.match(s) else None


def _expected(data_dir):
    rows = duckdb.sql(f"SELECT file_name, state, line_no, line FROM "
                      f"'{data_dir}/agency_lines.parquet'").fetchall()
    files = {}
    for f, st, no, line in rows:
        files.setdefault(f, {})[no] = (st, line)
    out = {}
    for f, lines in files.items():
        header = next(csv.reader([lines[1][1]]))

        def pick(names):
            return next((header.index(n) for n in names if n in header), None)
        pos = {r: pick(n) for r, n in agency_csv.ROLE_COLUMNS.items()}
        year = int(re.search(r"_co2e_(\d+)_", f).group(1))
        for no, (st, line) in lines.items():
            if no == 1 or line == "":
                continue
            fields = next(csv.reader([line]))

            def get(role):
                p = pos[role]
                v = fields[p] if p is not None and p < len(fields) else None
                return None if v in agency_csv.MISSING_TOKENS else v
            out[(f, no)] = (st, year, get("facility_name"), get("county"), get("sector_name"),
                            _num(get("emissions")))
    return out


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_load_agency_csv(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = _expected(data_dir)
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:]
           for r in agency.load_agency_csv(spark, data_dir,
                                           tempfile.mkdtemp() + "/report").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_quoted_fields(spark):
    # made-up lines for the test, including quotes, commas and missing tokens
    lines = spark.createDataFrame([
        (1, "tx_co2e_2021_00001.csv", "TX", 1, "facility,industry_type,county,ghg_quantity"),
        (2, "tx_co2e_2021_00001.csv", "TX", 2, '"Plant ""A"", North",Power,"Kelley, East","1,200"'),
        (3, "tx_co2e_2021_00001.csv", "TX", 3, 'Plant B,NA,,12.5'),
        (4, "tx_co2e_2021_00001.csv", "TX", 4, ''),
        (5, "tx_co2e_2021_00002.csv", "TX", 1, 'facility_name,emissions'),
        (6, "tx_co2e_2021_00002.csv", "TX", 2, 'Plant C, 7e3 '),
    ], "line_id long, file_name string, state string, line_no int, line string")
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:]
           for r in agency_csv.load_agency_lines(lines).collect()}
    assert got == {
        ("tx_co2e_2021_00001.csv", 2): ("TX", 2021, 'Plant "A", North', "Kelley, East", "Power",
                                        None),
        ("tx_co2e_2021_00001.csv", 3): ("TX", 2021, "Plant B", None, None, 12.5),
        ("tx_co2e_2021_00002.csv", 2): ("TX", 2021, "Plant C", None, None, 7000.0),
    }
    report = {(r["file_name"], r["role"]): r["column_name"]
              for r in agency_csv.column_report(lines).collect()}
    assert report[("tx_co2e_2021_00002.csv", "county")] is None
    assert report[("tx_co2e_2021_00001.csv", "sector_name")] == "industry_type"


def test_read_agency_files_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="agency-")
    with open(os.path.join(folder, "nj_co2e_2022_00001.csv"), "w") as fh:
        fh.write('facility_name,county,emissions\n"A, Inc",Essex County,10\nB,Union,n/a\n')
    lines = agency_csv.read_agency_files(spark, folder)
    rows = sorted(tuple(r) for r in agency_csv.load_agency_lines(lines).collect())
    assert rows == [("nj_co2e_2022_00001.csv", 2, "NJ", 2022, "A, Inc", "Essex County", None,
                     10.0),
                    ("nj_co2e_2022_00001.csv", 3, "NJ", 2022, "B", "Union", None, None)]


def test_reconcile_matches_brute_force(spark, sf_dir):
    combined = agency.combine_agency_federal(spark, sf_dir)
    rows = [tuple(r) for r in combined.collect()]
    federal = set(r for r in rows if r[0] == "federal")
    kept = [r for r in rows if r[0] == "agency"] + list(federal)
    kept = [r for r in kept if r[3] is not None and r[6] is not None]
    scope = {(r[2], r[6]) for r in kept if r[0] == "agency"}
    acc = {}
    for src, _, st, county, _, _, year, em in kept:
        if (st, year) not in scope:
            continue
        cell = acc.setdefault((st, county, year), {"agency": None, "federal": None})
        if cell[src] is None:
            cell[src] = 0.0
        if em is not None and not math.isnan(em):
            cell[src] += em
    got = {(r["state"], r["county"], r["year"]): r
           for r in agency.agency_federal_reconcile(spark, sf_dir).collect()}
    assert got.keys() == acc.keys()
    for k, cell in acc.items():
        assert close(got[k]["agency_total"], cell["agency"], rel=1e-9)
        assert close(got[k]["federal_total"], cell["federal"], rel=1e-9)


def test_column_choices_are_logged_per_file(spark, sf_dir, caplog):
    import logging
    with caplog.at_level(logging.INFO, logger="ghgframe.plans.agency"):
        agency.load_agency_csv(spark, sf_dir, tempfile.mkdtemp() + "/report")
    files = {r[0] for r in duckdb.sql(
        f"SELECT DISTINCT file_name FROM '{sf_dir}/agency_lines.parquet'").fetchall()}
    logged = [m for m in caplog.messages if m.startswith("agency file ")]
    assert len(logged) == len(files)
    assert all("facility_name=" in m and "emissions=" in m for m in logged)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_load_matches_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(agency.load_agency_csv(spark, data_dir, tempfile.mkdtemp() + "/r"),
                     agency.LOAD_AGENCY_CSV_SQL, data_dir, keys=["file_name", "line_no"])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_combine_and_reconcile_match_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(agency.combine_agency_federal(spark, data_dir),
                     agency.COMBINE_AGENCY_FEDERAL_SQL, data_dir)
    assert_same_rows(agency.agency_federal_reconcile(spark, data_dir),
                     agency.AGENCY_FEDERAL_RECONCILE_SQL, data_dir, rel=1e-9)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_checks_and_unmatched_rows_match_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(agency.agency_only_facilities(spark, data_dir),
                     agency.AGENCY_ONLY_FACILITIES_SQL, data_dir, keys=["file_name", "line_no"])
    assert_same_rows(agency.agency_file_validation(spark, data_dir),
                     agency.AGENCY_FILE_VALIDATION_SQL, data_dir)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_merged_inventory_counts_each_facility_once(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir, out = request.getfixturevalue(folder), tempfile.mkdtemp(prefix="inventory-")
    assert_same_rows(agency.merged_inventory(spark, data_dir, out), agency.MERGED_INVENTORY_SQL,
                     data_dir, ["state", "county", "year"], rel=1e-6)
    added = spark.read.parquet(f"{out}/rows").where("source = 'agency'")
    aside = spark.read.parquet(f"{out}/set_aside")
    assert added.count() + aside.count() == agency.agency_only_facilities(spark, data_dir).count()
    assert aside.where("facility_name IS NOT NULL AND county IS NOT NULL AND year IS NOT NULL").isEmpty()
