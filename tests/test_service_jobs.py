"""Service-page jobs against a plain-Python reading of the same pages."""

from __future__ import annotations

import json
import re
import tempfile
from datetime import datetime

import duckdb
import pytest

from ghgframe.plans import service
from ghgframe.sources import store
from ghgframe.sources import service_pages as ops
from tests.conftest import assert_same_rows, close

NUM = re.compile(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$")


def _pages(data_dir):
    return duckdb.sql(f"SELECT * FROM '{data_dir}/service_responses.parquet'").fetchall(), \
        [d[0] for d in duckdb.sql(
            f"SELECT * FROM '{data_dir}/service_responses.parquet' LIMIT 0").description]


def _num(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    t = v.strip()
    return float(t) if NUM.match(t) else None


def _whole(v):
    x = _num(v)
    return int(x) if x is not None and x == int(x) else None


def _usable(row, resource):
    if row["resource"] != resource or row["status"] != 200 or row["body"] is None:
        return None
    try:
        data = json.loads(row["body"])
    except ValueError:
        return None
    if not isinstance(data, list) or not all(isinstance(o, dict) for o in data):
        return None
    return data


def _rows(data_dir):
    values, cols = _pages(data_dir)
    return [dict(zip(cols, v)) for v in values]


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_parse_facility_pages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {}
    for row in _rows(data_dir):
        data = _usable(row, "facility")
        for i, o in enumerate(data or []):
            want[(row["response_id"], i)] = (
                _whole(o.get("facility_id")), _whole(o.get("year")), o.get("state"),
                o.get("county"), o.get("facility_name"), o.get("reported_industry_types"),
                _num(o.get("latitude")), _num(o.get("longitude")))
    got = {(r["response_id"], r["record_pos"]): tuple(r)[3:]
           for r in ops.parse_facility_pages(spark.read.parquet(
               f"{data_dir}/service_responses.parquet")).collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_parse_fact_pages(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = {}
    for row in _rows(data_dir):
        data = _usable(row, "facts")
        for i, o in enumerate(data or []):
            want[(row["response_id"], i)] = (
                row["facility_id"], _whole(o.get("facility_id")), _whole(o.get("year")),
                _whole(o.get("sector_id")), _whole(o.get("subsector_id")), o.get("gas_code"),
                _num(o.get("co2e_emission")))
    got = {(r["response_id"], r["record_pos"]): tuple(r)[2:]
           for r in service.parse_fact_pages(spark, data_dir,
                                             tempfile.mkdtemp() + "/failed").collect()}
    assert got.keys() == want.keys()
    for k in want:
        assert all(close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_failed_requests(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    by_path = {}
    for row in _rows(data_dir):
        ok = _usable(row, row["resource"]) is not None if row["resource"] in (
            "facility", "facts") else False
        by_path.setdefault(row["request_path"], []).append((ok, row))
    want = {}
    for path, items in by_path.items():
        if any(ok for ok, _ in items):
            continue
        last = max((r for _, r in items), key=lambda r: (r["fetched_at"], r["response_id"]))
        want[path] = (last["resource"], len(items), last["status"], last["fetched_at"])
    got = {r["request_path"]: tuple(r)[1:]
           for r in service.failed_requests(spark, data_dir).collect()}
    assert got == want


def test_merge_facility_pages_is_idempotent(spark, sf_dir):
    table = tempfile.mkdtemp(prefix="facility-table-")
    first = {tuple(r) for r in service.merge_facility_pages(spark, sf_dir, table).collect()}
    again = {tuple(r) for r in service.merge_facility_pages(spark, sf_dir, table).collect()}
    assert first == again
    want = {}
    for row in _rows(sf_dir):
        for i, o in enumerate(_usable(row, "facility") or []):
            key = (_whole(o.get("facility_id")), _whole(o.get("year")))
            if None in key:
                continue
            order = (row["fetched_at"], row["response_id"], i)
            if key not in want or want[key][0] < order:
                want[key] = (order, o, row["response_id"])
    assert len(first) == len(want)
    got = {(r[0], r[1]): r for r in first}
    for key, (_, o, rid) in want.items():
        assert got[key][2:6] == (o.get("state"), o.get("county"), o.get("facility_name"),
                                 o.get("reported_industry_types"))
        assert got[key][8] == rid
    assert len(store.committed_versions(spark, table)) == 2


def test_failed_fact_requests_are_logged_one_by_one(spark, sf_dir, caplog):
    import logging
    failed_dir = tempfile.mkdtemp() + "/failed"
    with caplog.at_level(logging.WARNING, logger="ghgframe.plans.service"):
        service.parse_fact_pages(spark, sf_dir, failed_dir)
    ids = {r["facility_id"] for r in spark.read.parquet(failed_dir).collect()}
    logged = [m for m in caplog.messages if m.startswith("no usable fact page")]
    assert len(logged) == len(ids) > 0


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_failed_requests_match_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(service.failed_requests(spark, data_dir), service.FAILED_REQUESTS_SQL,
                     data_dir)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_parsed_pages_match_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(service.parse_facility_pages(spark, data_dir, tempfile.mkdtemp() + "/q"),
                     service.PARSE_FACILITY_PAGES_SQL, data_dir,
                     keys=["response_id", "record_pos"])
    assert_same_rows(service.parse_fact_pages(spark, data_dir, tempfile.mkdtemp() + "/f"),
                     service.PARSE_FACT_PAGES_SQL, data_dir, keys=["response_id", "record_pos"])


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_merged_pages_match_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(service.merge_facility_pages(spark, data_dir, tempfile.mkdtemp() + "/t"),
                     service.MERGE_FACILITY_PAGES_SQL, data_dir, keys=["facility_id", "year"])


def test_pages_are_judged_as_strict_json(spark):
    # made-up bodies: the first and the last are valid, the others are not quite JSON
    bodies = ['[{"facility_id": 3000000000, "year": 2015}]', '[{"facility_id": 1}] trailing',
              "[{'facility_id': 1}]", '[{"facility_id": NaN}]', '[{"facility_id": 1}',
              '[{"facility_id": "9007199254740993", "year": "2016.0"}]']
    pages = spark.createDataFrame(
        [(i, f"/p/{i}", "facility", None, None, None, 200, None, b) for i, b in enumerate(bodies)]
        + [(9, "/p/9", "other", None, None, None, 200, None, "[{}]")],
        "response_id long, request_path string, resource string, state string, year int, "
        "facility_id long, status int, fetched_at timestamp_ntz, body string")
    got = {(r.response_id, r.facility_id, r.year)
           for r in ops.parse_facility_pages(pages).collect()}
    assert got == {(0, 3000000000, 2015), (5, 9007199254740993, 2016)}
    failed = {r.request_path for r in ops.failed_requests(pages).collect()}
    assert failed == {"/p/1", "/p/2", "/p/3", "/p/4"}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_record_history_matches_sql_and_reruns_change_nothing(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = tempfile.mkdtemp(prefix="history-")
    for _ in range(2):
        assert_same_rows(service.facility_record_history(spark, data_dir, table),
                         service.FACILITY_RECORD_HISTORY_SQL, data_dir)


def test_returning_values_make_a_new_version(spark):
    # made-up observations: A, A, B, A
    rows = [(7, 2020, datetime(2024, 1, day), "TX", county, None, None, None, 1.0, day, 0)
            for day, county in ((1, "A"), (2, "A"), (3, "B"), (4, "A"))]
    seen = spark.createDataFrame(
        rows, "facility_id bigint, year int, fetched_at timestamp_ntz, state string, "
              "county string, facility_name string, reported_industry_types string, "
              "latitude double, longitude double, response_id bigint, record_pos int")
    got = [(r["version"], r["county"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day)
           for r in ops.record_versions(seen).orderBy("version").collect()]
    assert got == [(1, "A", 1, 3), (2, "B", 3, 4), (3, "A", 4, None)]
