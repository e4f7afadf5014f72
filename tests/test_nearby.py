"""Nearby emissions against a comparison of all pairs, near the poles and the date line too."""

from __future__ import annotations

import math
import random

import pytest

from ghgframe.operators.nearby import nearby_emissions
from ghgframe.plans import emitters
from tests.conftest import close


def _km(a, b):
    (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
    half = (math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(half)))


def _expected(rows, radius):
    own = {}
    for f, year, lat, lon, value in rows:
        if None not in (year, lat, lon) and abs(lat) <= 90 and abs(lon) <= 180:
            own[f, year, lat, lon] = own.get((f, year, lat, lon), 0) + (value or 0)
    out, years = {}, {}
    for k, v in own.items():
        years.setdefault(k[1], []).append((k, v))
    for k, v in own.items():
        near = [(o[0], w) for o, w in years[k[1]] if o[0] != k[0] and _km(k[2:], o[2:]) <= radius]
        out[k] = (v, len({f for f, _ in near}), sum(w for _, w in near))
    return out


def _compare(df, want):
    rows = df.collect()
    assert len(rows) == len(want)
    for r in rows:
        own, n, total = want[r.facility_id, r.year, r.latitude, r.longitude]
        assert close(r.own_emissions, own) and r.n_nearby == n
        assert close(r.nearby_emissions, float(total), abs_tol=1e-5), r
        assert n or r.nearby_emissions == 0


@pytest.mark.parametrize("radius", [0.0, 10.0, 300.0, 9000.0])
def test_equals_comparing_all_pairs(spark, radius):
    draw = random.Random(4)
    centres = [(40.0, -100.0), (89.99, 10.0), (-90.0, 0.0), (0.0, 180.0), (0.0, -180.0), (65.0, 179.99)]
    rows = []
    for i in range(400):
        lat, lon = draw.choice(centres)
        spread = draw.choice([0, 0.05, 0.5, 30])
        rows.append((draw.randrange(250), draw.choice([2020, 2021]), lat + draw.uniform(-1, 1) * spread,
                     lon + draw.uniform(-1, 1) * spread, draw.choice([1.5, -2.0, 1e12, None, 0.1])))
    rows += [(900, None, 1.0, 1.0, 1.0), (901, 2020, None, 1.0, 1.0), (902, 2020, math.nan, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "facility_id long, year int, latitude double, longitude double, "
                               "emissions double")
    _compare(nearby_emissions(df, radius), _expected(
        [r for r in rows if r[0] != 902], radius))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_whole_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = emitters.emitter_rows(spark, data_dir).select(
        "facility_id", "year", "latitude", "longitude", "emissions").collect()
    want = _expected([r for r in rows if r.latitude == r.latitude and r.longitude == r.longitude], 10)
    _compare(emitters.nearby_emissions(spark, data_dir), want)


def test_many_facilities_at_one_place(spark):
    df = spark.range(3000).selectExpr("id AS facility_id", "2020 AS year", "1.0D AS latitude",
                                      "2.0D AS longitude", "0.1D AS emissions")
    rows = nearby_emissions(df).collect()
    assert {(r.n_nearby, r.nearby_emissions) for r in rows} == {(2999, 299.9)}


def test_cells_of_circles_are_not_broadcast(spark):
    df = spark.range(4000).selectExpr("id AS facility_id", "2020 AS year", "89.0D AS latitude",
                                      "id * 0.05D - 100 AS longitude", "1.0D AS emissions")
    plan = nearby_emissions(df)._jdf.queryExecution().executedPlan().toString()
    cells = [line for line in plan.splitlines() if "Join" in line and "band" in line]
    assert len(cells) == 1 and "SortMergeJoin" in cells[0], cells
