"""Writing jobs: what they return equals what was computed, and reruns replace partitions."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ghgframe.__main__ import run_job
from ghgframe.plans import emitters, facts, outputs, service
from ghgframe.sources.tables import SCHEMAS, table_path
from tests.conftest import assert_same_rows, close


def _multiset(df):
    out = {}
    for r in df.collect():
        k = tuple(r)
        out[k] = out.get(k, 0) + 1
    return out


def test_ingest_writes_cleaned_rows_and_reruns_replace(spark, sf_dir):
    folder = tempfile.mkdtemp(prefix="analysis-")
    written = outputs.ingest_state_emissions(spark, sf_dir, folder)
    expected = facts.facility_emissions(spark, sf_dir)
    assert _multiset(written) == _multiset(expected)
    # rerun one state and year: same rows, no duplicates, other partitions untouched
    again = outputs.ingest_state_emissions(spark, sf_dir, folder, state="tx", year=2020)
    assert _multiset(again) == _multiset(expected.where("state = 'TX' AND year = 2020"))
    whole = outputs.read_analysis_table(spark, f"{folder}/table")
    assert _multiset(whole) == _multiset(expected)
    assert os.path.isdir(f"{folder}/table/state=TX/year=2020")
    assert os.path.isdir(f"{folder}/table/_replaced")
    assert not [d for d in os.listdir(f"{folder}/table") if d.startswith("_staging")]
    report = spark.read.parquet(f"{folder}/validation_report")
    assert report.select("run_id").distinct().count() == 2


def test_export_round_trip_and_replace(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="export-")
    got = outputs.export_state_statistics(spark, odd_dir, folder)
    want = emitters.county_statistics(spark, odd_dir)
    g = sorted(tuple(r) for r in got.collect())
    w = sorted(tuple(r) for r in want.collect())
    assert len(g) == len(w)
    for a, b in zip(g, w):
        assert all(close(x, y) for x, y in zip(a, b)), (a, b)
    states = {r["state"].lower() for r in want.select("state").distinct().collect()}
    assert {d for d in os.listdir(folder) if not d.startswith("_")} == states
    for code in states:
        files = [f for f in os.listdir(os.path.join(folder, code)) if f.endswith(".csv")]
        with open(os.path.join(folder, code, files[0])) as fh:
            assert fh.readline().startswith("state,county,total_emissions")
    again = outputs.export_state_statistics(spark, odd_dir, folder)
    assert again.count() == len(w)
    assert {d for d in os.listdir(folder) if not d.startswith("_")} == states
    assert len(os.listdir(os.path.join(folder, "_replaced"))) == 1


def _tables(spark, facilities, facts):
    """A new data folder holding the given made-up raw records."""
    folder = tempfile.mkdtemp(prefix="raw-")
    for name, rows in (("facility_dim", facilities), ("sector_facts", facts)):
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(table_path(folder, name))
    return folder


def test_ingest_keeps_blank_states_and_drops_emptied_partitions(spark):
    def record(number, year, state):
        return (number, year, state, "Kent", "Plant", "Power", "1", "2")
    first = _tables(spark, [record(1, "2020", "TX"), record(2, "2021", "TX"),
                            record(3, "2020", " "), record(4, "2020", None)], [])
    out = tempfile.mkdtemp(prefix="analysis-")
    states = {r["facility_id"]: r["state"]
              for r in outputs.ingest_state_emissions(spark, first, out).collect()}
    assert states == {1: "TX", 2: "TX", 3: "", 4: None}
    later = _tables(spark, [record(2, "2021", "TX")], [])
    assert outputs.ingest_state_emissions(spark, later, out, state="TX", year=2020).count() == 0
    left = outputs.read_analysis_table(spark, f"{out}/table")
    assert sorted(r["facility_id"] for r in left.collect()) == [2, 3, 4]
    assert outputs.ingest_state_emissions(spark, later, out).count() == 1


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_service_pages_become_the_analysis_table(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="pages-")
    got = outputs.ingest_service_pages(spark, data_dir, out)
    assert_same_rows(got, service.SERVICE_EMISSIONS_SQL, data_dir)
    assert spark.read.parquet(f"{out}/quarantine").where("reason IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_all_sources_in_one_table_with_their_checks(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    out = tempfile.mkdtemp(prefix="sources-")
    report = outputs.ingest_all_sources(spark, data_dir, out)
    assert_same_rows(report, outputs.INGEST_ALL_SOURCES_SQL, data_dir)
    table = outputs.read_all_sources(spark, out)
    written = {r["source"]: r["count"] for r in table.groupBy("source").count().collect()}
    assert written == {r["source"]: r["rows_written"] for r in report.collect()}
    federal = facts.facility_emissions(spark, data_dir)
    assert _multiset(table.where("source = 'tables'").select(federal.columns)) == _multiset(federal)


def test_all_sources_of_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="empty-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    rows = outputs.ingest_all_sources(spark, folder).collect()
    assert sorted(r["source"] for r in rows) == ["emitters", "files", "pages", "tables"]
    assert all(v == 0 for r in rows for v in r[1:])


def test_command_line_jobs_run_for_one_state_and_year(spark, small_dir):
    whole = facts.facility_emissions(spark, small_dir)
    state, year = whole.where("state <> '' AND year IS NOT NULL").select("state", "year").first()
    want = _multiset(whole.where((F.col("state") == state) & (F.col("year") == year)))
    for job in (outputs.ingest_state_emissions, facts.facility_emissions):
        assert _multiset(run_job(job, spark, small_dir, state=state, year=year)) == want
    with pytest.raises(ValueError, match="has no state"):
        run_job(facts.distinct_facilities, spark, small_dir, state=state)
