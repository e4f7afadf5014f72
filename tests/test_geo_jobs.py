"""Map jobs against SQL statements of the same results, and geometry against hand-worked shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ghgframe.operators import geo
from ghgframe.plans import geo as jobs
from tests.conftest import assert_same_rows, close

CASES = [
    ("county_match", jobs.county_match, jobs.COUNTY_MATCH_SQL),
    ("county_map_values", jobs.county_map_values, jobs.COUNTY_MAP_VALUES_SQL),
    ("state_boundaries", jobs.state_boundaries, jobs.STATE_BOUNDARIES_SQL),
    ("unmatched_counties", jobs.unmatched_counties, jobs.UNMATCHED_COUNTIES_SQL),
    ("county_label_points", jobs.county_label_points, jobs.COUNTY_LABEL_POINTS_SQL),
    ("county_emission_intensity", jobs.county_emission_intensity,
     jobs.COUNTY_EMISSION_INTENSITY_SQL),
    ("county_location_audit", jobs.county_location_audit, jobs.COUNTY_LOCATION_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-6)


def _square(x0, y0, x1, y1, clockwise=False):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ring[::-1] if clockwise else ring


SHAPES = [
    ([[_square(0, 0, 2, 2)]], 4.0, (1.0, 1.0)),
    ([[_square(0, 0, 4, 4), _square(1, 1, 2, 2, clockwise=True)]], 15.0, (61 / 30, 61 / 30)),
    ([[_square(0, 0, 2, 2)], [_square(4, 0, 5, 1)]], 5.0, (1.7, 0.9)),
    # a clockwise outer ring gives the same answer
    ([[_square(0, 0, 2, 2, clockwise=True)]], 4.0, (1.0, 1.0)),
]


@pytest.mark.parametrize("geometry,area,centroid", SHAPES)
def test_area_and_centroid(spark, geometry, area, centroid):
    df = spark.createDataFrame([(geometry,)], "geometry array<array<array<array<double>>>>")
    row = df.select(geo.planar_area(F.col("geometry")).alias("a"),
                    geo.planar_centroid(F.col("geometry")).alias("c")).first()
    assert row["a"] == pytest.approx(area)
    assert row["c"]["x"] == pytest.approx(centroid[0])
    assert row["c"]["y"] == pytest.approx(centroid[1])


def test_first_match_in_file_order_wins(spark):
    counties = spark.createDataFrame(
        [("TX", "HARRIS"), ("TX", "HARRISON"), ("TX", "PASO"), ("TX", "NOWHERE")],
        "state string, county string")
    shapes = spark.createDataFrame(
        [(0, "48", "48001", "Harrison", [[_square(0, 0, 1, 1)]]),
         (1, "48", "48003", "Harris", [[_square(0, 0, 1, 1)]]),
         (2, "48", "48005", "El Paso", [[_square(0, 0, 1, 1)]]),
         (3, "48", "48007", "Travis", [[_square(0, 0, 1, 1)]])],
        "pos int, statefp string, geoid string, name string, "
        "geometry array<array<array<array<double>>>>")
    got = {r["county"]: r["geoid"] for r in geo.match_counties(counties, shapes).collect()}
    assert got == {"HARRIS": "48001", "HARRISON": "48001", "PASO": "48005", "NOWHERE": None}
    totals = spark.createDataFrame([("TX", "HARRIS", 450.0), ("TX", "HARRISON", 70.0),
                                    ("TX", "PASO", 5.0), ("TX", "NOWHERE", 9.0)],
                                   "state string, county string, total_emissions double")
    values = geo.map_values(shapes, geo.match_counties(counties, shapes), totals,
                            counties.select("state"))
    assert {r["pos"]: r["emissions"] for r in values.collect()} == {0: 70.0, 1: 0.0, 2: 5.0,
                                                                    3: 0.0}


def test_prefer_exact_and_summed_collisions(spark):
    counties = spark.createDataFrame(
        [("TX", "HARRIS"), ("TX", "HARRISON"), ("TX", "PASO"), ("TX", "NOWHERE")],
        "state string, county string")
    shapes = spark.createDataFrame(
        [(0, "48", "48001", "Harrison", [[_square(0, 0, 1, 1)]]),
         (1, "48", "48003", "Harris", [[_square(0, 0, 1, 1)]]),
         (2, "48", "48005", "El Paso", [[_square(0, 0, 1, 1)]]),
         (3, "48", "48007", "Travis", [[_square(0, 0, 1, 1)]])],
        "pos int, statefp string, geoid string, name string, "
        "geometry array<array<array<array<double>>>>")
    matches = geo.match_counties(counties, shapes, prefer_exact=True)
    assert {r["county"]: r["geoid"] for r in matches.collect()} == {
        "HARRIS": "48003", "HARRISON": "48001", "PASO": "48005", "NOWHERE": None}
    totals = spark.createDataFrame([("TX", "HARRIS", 450.0), ("TX", "HARRISON", 70.0),
                                    ("TX", "PASO", 5.0), ("TX", "NOWHERE", 9.0)],
                                   "state string, county string, total_emissions double")
    values = geo.map_values(shapes, matches, totals, counties.select("state"),
                            sum_collisions=True)
    assert {r["pos"]: r["emissions"] for r in values.collect()} == {0: 70.0, 1: 450.0, 2: 5.0,
                                                                    3: 0.0}


def _shoelace(geometry):
    area = mx = my = 0.0
    for poly in geometry:
        for j, ring in enumerate(poly):
            a = sx = sy = 0.0
            for (x0, y0), (x1, y1) in zip(ring, ring[1:]):
                c = x0 * y1 - x1 * y0
                a += c
                sx += (x0 + x1) * c
                sy += (y0 + y1) * c
            k = (1 if a > 0 else -1 if a < 0 else 0) * (1 if j == 0 else -1)
            area, mx, my = area + k * a, mx + k * sx, my + k * sy
    return area / 2, (mx / (3 * area) if area else None), (my / (3 * area) if area else None)


def test_label_points_and_intensity_match_plain_shoelace(spark, sf_dir):
    import duckdb
    shapes = {r[0]: r[1] for r in duckdb.sql(
        f"SELECT pos, geometry FROM '{sf_dir}/county_shapes.parquet'").fetchall()}
    labels = jobs.county_label_points(spark, sf_dir).collect()
    assert labels
    for r in labels:
        _, x, y = _shoelace(shapes[r["pos"]])
        assert close(r["x"], x, rel=1e-9) and close(r["y"], y, rel=1e-9)
    for r in jobs.county_emission_intensity(spark, sf_dir).collect():
        area, _, _ = _shoelace(shapes[r["pos"]])
        assert close(r["area"], area, rel=1e-9)
        assert close(r["intensity"], r["emissions"] / area if area else None, rel=1e-9)
