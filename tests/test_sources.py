"""Readers: GeoJSON boundaries and the REST service connector through saved responses."""

from __future__ import annotations

import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from ghgframe.operators import geo
from ghgframe.sources import geojson, service_api


def test_geojson_polygon_and_multipolygon(spark):
    doc = {"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"STATEFP": "48", "GEOID": "48001", "NAME": "Alpha"},
         "geometry": {"type": "Polygon",
                      "coordinates": [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]}},
        {"type": "Feature", "properties": {"STATEFP": "48", "GEOID": "48003", "NAME": "Beta"},
         "geometry": {"type": "MultiPolygon", "coordinates": [
             [[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]],
             [[[4, 0], [5, 0], [5, 1], [4, 1], [4, 0]]]]}},
        {"type": "Feature", "properties": {"STATEFP": "48", "GEOID": "48005", "NAME": "Gamma"},
         "geometry": None},
    ]}
    folder = tempfile.mkdtemp(prefix="geo-")
    with open(os.path.join(folder, "counties.geojson"), "w") as fh:
        json.dump(doc, fh)
    shapes = geojson.read_boundaries(spark, os.path.join(folder, "counties.geojson"))
    rows = {r["pos"]: r for r in shapes.select(
        "*", geo.planar_centroid(F.col("geometry")).alias("c")).collect()}
    assert sorted(rows) == [0, 1, 2]
    assert (rows[0]["statefp"], rows[0]["geoid"], rows[0]["name"]) == ("48", "48001", "Alpha")
    assert len(rows[1]["geometry"]) == 2
    assert (rows[0]["c"]["x"], rows[0]["c"]["y"]) == pytest.approx((1.0, 1.0))
    assert (rows[1]["c"]["x"], rows[1]["c"]["y"]) == pytest.approx((1.7, 0.9))
    assert rows[2]["geometry"] is None


def _save_pages(data_dir, resource):
    folder = tempfile.mkdtemp(prefix="pages-")
    latest = {}
    for path, status, body, fetched, rid in duckdb.sql(
            f"SELECT request_path, status, body, fetched_at, response_id "
            f"FROM '{data_dir}/service_responses.parquet' WHERE resource = '{resource}'"
            ).fetchall():
        if status == 200 and body is not None:
            try:
                ok = isinstance(json.loads(body), list)
            except ValueError:
                ok = False
            if ok and (path not in latest or latest[path][0] < (fetched, rid)):
                latest[path] = ((fetched, rid), body)
    for path, (_, body) in latest.items():
        with open(service_api.folder_file(folder, path), "w") as fh:
            fh.write(body)
    return folder, latest


def test_service_scan_reads_saved_facility_pages(spark, sf_dir):
    folder, latest = _save_pages(sf_dir, "facility")
    combos, want = [], 0
    for path, (_, body) in latest.items():
        parts = path.split("/")
        combos.append([("state", parts[5]), ("year", parts[9])])
        want += len(json.loads(body))
    combos.append([("state", "ZZ"), ("year", "1999")])
    got = service_api.read_service_table(spark, "/svc", "facility_dim", combos,
                                         transport=f"folder:{folder}",
                                         service_table="facility_dim")
    assert got.where("error IS NULL").count() == want
    errors = got.where("error IS NOT NULL").collect()
    assert [(e["request_path"], e["error"]) for e in errors] == [
        ("/svc/facility_dim/state/equals/ZZ/and/year/equals/1999/0:1000/json", "status 404")]


def test_service_scan_pages_to_the_end(spark):
    folder = tempfile.mkdtemp(prefix="paged-")
    # made-up records for the test, two per page and a short last page
    table = "ghg.pub_dim_facility"
    pages = {0: [{"facility_id": 3000000000, "year": 2020}, {"facility_id": 2, "year": "2020"}],
             2: [{"facility_id": 3, "year": 2020.0}, {"facility_id": 4, "year": None}],
             4: [{"facility_id": "5", "year": "n/a"}]}
    for first, recs in pages.items():
        path = service_api.request_path("/svc", table, [("state", "TX")], first, first + 2)
        with open(service_api.folder_file(folder, path), "w") as fh:
            json.dump(recs, fh)
    got = service_api.read_service_table(spark, "/svc", "facility_dim", [[("state", "TX")]],
                                         transport=f"folder:{folder}", page_size=2)
    rows = sorted((r["row_number"], r["facility_id"], r["year"]) for r in got.collect())
    assert rows == [(0, 3000000000, 2020), (1, 2, 2020), (2, 3, 2020), (3, 4, None), (4, 5, None)]


def _requests(rows):
    return {json.dumps(json.loads(r["request"]), sort_keys=True) for r in rows}


def test_filters_on_the_result_change_the_requests(spark):
    folder = tempfile.mkdtemp(prefix="filtered-")
    # only the requests that name a state have a saved response
    for state in ("TX", "OK"):
        path = service_api.request_path("/svc", "t", [("year", "2020"), ("state", state)], 0, 1000)
        with open(service_api.folder_file(folder, path), "w") as fh:
            json.dump([{"facility_id": 1, "state": state, "county": "A"},
                       {"facility_id": 2, "state": state, "county": "B"}], fh)

    def scan(filters):
        return service_api.read_service_table(spark, "/svc", "facility_dim", filters,
                                              transport=f"folder:{folder}", service_table="t")
    by_year = scan([[("year", "2020")]])
    assert [r["error"] for r in by_year.collect()] == ["status 404"]
    texas = by_year.where("state = 'TX'").collect()
    assert _requests(texas) == {'{"state": "TX", "year": "2020"}'} and len(texas) == 2
    both = by_year.where("state IN ('TX', 'OK') AND facility_id > 1").collect()
    assert sorted(r["state"] for r in both) == ["OK", "TX"]
    # a filter that no combination can meet sends no request
    assert scan([[("year", "2020"), ("state", "TX")]]).where("state = 'OK'").collect() == []


def test_a_stopped_fetch_asks_only_for_what_is_missing(spark):
    folder, table = tempfile.mkdtemp(prefix="saved-"), tempfile.mkdtemp(prefix="facts-") + "/facts"

    def respond(fid, first, records):
        path = service_api.request_path("/svc", "t", [("facility_id", str(fid))], first, first + 2)
        with open(service_api.folder_file(folder, path), "w") as fh:
            fh.write(records if isinstance(records, str) else json.dumps(records))

    def fetched():
        ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 4, None)], "facility_id long")
        got = service_api.fetch_facts(spark, "/svc", ids, table, rounds=3, page_size=2,
                                      transport=f"folder:{folder}", service_table="t").collect()
        return (sorted((r["facility_id"], r["gas_code"]) for r in got if r["error"] is None),
                sorted(r["request"] for r in got if r["error"]))

    # made-up facts: one facility is complete, one has none, one breaks off after a full page
    respond(1, 0, [{"facility_id": 1, "gas_code": "a"}])
    respond(2, 0, [])
    respond(3, 0, [{"facility_id": 3, "gas_code": "b"}, {"facility_id": 3, "gas_code": "c"}])
    records, errors = fetched()
    assert records == [(1, "a")]
    assert errors == ['{"facility_id": "3"}', '{"facility_id": "4"}']
    # later answers: the finished requests would now fail, the others work
    respond(1, 0, "broken")
    respond(2, 0, "broken")
    respond(3, 2, [{"facility_id": 3, "gas_code": "d"}])
    respond(4, 0, [{"facility_id": 4, "gas_code": "e"}])
    assert fetched() == ([(1, "a"), (3, "b"), (3, "c"), (3, "d"), (4, "e")], [])
    assert fetched() == ([(1, "a"), (3, "b"), (3, "c"), (3, "d"), (4, "e")], [])


def test_facts_for_facilities_fetches_each_id(spark, sf_dir):
    folder, latest = _save_pages(sf_dir, "facts")
    ids = sorted({int(p.split("/")[5]) for p in latest})
    id_df = spark.createDataFrame([(i,) for i in ids + [999999999]], "facility_id long")
    got = service_api.facts_for_facilities(spark, "/svc", id_df, transport=f"folder:{folder}",
                                           partitions=3, service_table="sector_facts")
    want = sum(len(json.loads(b)) for _, b in latest.values())
    assert got.where("error IS NULL").count() == want
    assert got.where("error IS NOT NULL").count() == 1


def test_ingest_reads_csv_and_json_paths(spark):
    from ghgframe.sources import ingest
    folder = tempfile.mkdtemp(prefix="ingest-")
    csv_path = os.path.join(folder, "nj.csv")
    # invented rows: a quoted name with a doubled quote and comma, missing-value tokens
    with open(csv_path, "w") as fh:
        fh.write('facility,county,industry,ghg_quantity,year\n'
                 '"Plant ""A"", East",Essex County,Power, 12.5 ,2021\n'
                 'Plant B,NA,n/a,1,200,2021\n'
                 'Plant C,Union County,Waste,NULL,2021.0\n')
    rows = {r["facility_name"]: r for r in ingest.ingest(spark, csv_path).collect()}
    assert rows['Plant "A", East']["emissions"] == 12.5
    assert rows['Plant "A", East']["county"] == "ESSEX"
    assert rows["Plant C"]["year"] == 2021 and rows["Plant C"]["emissions"] is None
    assert rows["Plant B"]["county"] is None and rows["Plant B"]["sector_name"] is None
    json_path = os.path.join(folder, "rows.json")
    with open(json_path, "w") as fh:
        fh.write('{"facility_name": "D", "county": "Kent County", "emissions": 3.0, "year": 2020}\n'
                 '{"facility_name": "D", "county": "KENT", "emissions": 3.0, "year": 2020}\n')
    got = ingest.ingest(spark, json_path).collect()
    assert len(got) == 1 and got[0]["county"] == "KENT" and str(got[0]["date"]) == "2020-01-01"


def test_ingest_counts_failed_values_and_sorts(spark):
    from pyspark.sql import Observation

    from ghgframe.sources import ingest
    rows = [("A", "5", "2020", "x", "2020-02-03"), ("B", "n/a", "2021.5", "x", "3 March"),
            ("C", "-1", "2022", "y", None), ("D", "", None, "y", "2020-01-01"), ("D", "2e9", "?", "y", "")]
    raw = spark.createDataFrame(rows, "facility string, ghg_quantity string, year string, "
                                "county string, date string")
    checks = Observation()
    got = ingest.ingest(spark, ingest.Source(lambda s: raw), checks=checks, validate=False,
                        newest_first=True).collect()
    assert [r["year"] for r in got][:2] == [2022, 2020]
    assert {r["facility_name"]: str(r["date"]) for r in got if r["date"]} == {
        "A": "2020-02-03", "D": "2020-01-01"}
    assert checks.get == {"records_read": 5, "rows_written": 5, "type_errors": 1,
                          "value_errors": 2, "date_errors": 2}
