"""Nearest names against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from ghgframe.operators.names import _pieces, nearest_names
from ghgframe.plans import agency
from ghgframe.sources.tables import read_table


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j + 1] + 1, row[j] + 1, last + (x != y))
    return row[-1]


def _nearest(name, known):
    return min(((_edits(name, k), i) for k, i in known), default=(None, None))


@pytest.mark.parametrize("radii", [(), (1,), (3, 10)])
def test_equals_comparing_all_pairs(spark, radii):
    draw = random.Random(11)

    def name():
        return "".join(draw.choice("AB É🙂") for _ in range(draw.choice([0, 1, 2, 4, 9, 20, 40])))

    def changed(text):
        for _ in range(draw.randrange(6)):
            at = draw.randrange(len(text) + 1)
            text = text[:at] + draw.choice(["", "A", "C"]) + text[at + draw.randrange(2):]
        return text

    known = [(draw.choice("xy"), name(), i) for i in range(150)] + [("x", "SAME", 7), ("x", "SAME", 5)]
    names = [(g, changed(n)) for g, n, _ in known] + [("x", name()) for _ in range(50)]
    names += [("z", "ALONE"), (None, "A"), ("x", None), ("x", "SAME"), ("x", "SAME")]
    got = nearest_names(spark.createDataFrame(names, "g string, name string"),
                        spark.createDataFrame([*known, (None, "A", 1), ("x", None, 2)],
                                              "g string, known_name string, id long"), ["g"], radii)
    rows = got.collect()
    found = {(r.g, r.name): (r.distance, r.id) for r in rows}
    assert len(rows) == len(found)
    assert found == {(g, n): _nearest(n, [(k, i) for h, k, i in known if h == g])
                     for g, n in names if g in ("x", "y") and n is not None}


def test_names_that_repeat_a_few_pieces(spark):
    known = [("A" * 30, 1), ("AB" * 15, 2), ("CD" * 12, 3), ("", 4), ("A", 5)]
    names = ["A" * 27, "B" + "AB" * 13, "DC" * 12, "AXA" * 8, "XY", "B", "CXD" * 8]
    got = nearest_names(spark.createDataFrame([("x", n) for n in names], "g string, name string"),
                        spark.createDataFrame([("x", *k) for k in known],
                                              "g string, known_name string, id long"), ["g"])
    assert {r.name: (r.distance, r.id) for r in got.collect()} == {
        n: _nearest(n, known) for n in names}


def test_a_name_is_cut_into_pieces_once(spark):
    cut = spark.range(1).select(F.col("id").cast("string").alias("name")).select(
        _pieces(F.col("name"), 3).alias("pieces"))
    plan = cut._jdf.queryExecution().analyzed().toString()
    assert plan.count("substring(") == 1, plan


def _key(text):
    return " ".join(unicodedata.normalize("NFC", text).upper().split())


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_agency_links_of_whole_tables(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    federal = {}
    for r in read_table(spark, data_dir, "emitter_sector").collect():
        if r.facility_name is not None and r.county is not None:
            county = r.county.upper().replace(" COUNTY", "").strip()
            federal.setdefault((r.state, county), set()).add((_key(r.facility_name), r.facility_id))
    wanted = {}
    for r in agency.load_agency_csv(spark, data_dir).collect():
        if None not in (r.state, r.county, r.facility_name):
            county = r.county.upper().replace(" COUNTY", "").strip()
            wanted[r.state, county, r.facility_name] = _nearest(
                _key(r.facility_name), federal.get((r.state, county), ()))
    rows = agency.agency_facility_links(spark, data_dir).collect()
    assert len(rows) == len(wanted)
    assert {(r.state, r.county, r.facility_name): (r.distance, r.facility_id)
            for r in rows} == wanted
