"""Facility identity groups against a union-find over the same rows."""

from __future__ import annotations

import math
import re
import unicodedata

import duckdb
import pytest

from ghgframe.plans import emitters


def _norm(name):
    s = unicodedata.normalize("NFC", name).upper()
    s = re.sub(r"[\s\u0085   -     　]+", " ", s)
    return s.strip(" ")


def _groups(data_dir):
    rows = duckdb.sql(f"SELECT facility_id, state, facility_name, latitude, longitude "
                      f"FROM '{data_dir}/emitter_sector.parquet'").fetchall()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for fid, state, name, lat, lon in rows:
        parent.setdefault(fid, fid)
        tokens = []
        if name is not None and state is not None and _norm(name) != "":
            tokens.append(("n", state, _norm(name)))
        if lat is not None and lon is not None and not math.isnan(lat) and not math.isnan(lon):
            tokens.append(("c", lat + 0.0, lon + 0.0))
        for t in tokens:
            if t in first:
                union(first[t], fid)
            else:
                first[t] = fid
    out = {f: find(f) for f in parent}
    sizes = {}
    for g in out.values():
        sizes[g] = sizes.get(g, 0) + 1
    return {f: (g, sizes[g]) for f, g in out.items()}


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_identity_groups_match_union_find(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    want = _groups(data_dir)
    got = {r["facility_id"]: (r["group_id"], r["group_size"])
           for r in emitters.facility_identity_groups(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_identity_groups_match_sql(spark, request, folder):
    from tests.conftest import assert_same_rows
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(emitters.facility_identity_groups(spark, data_dir),
                     emitters.FACILITY_IDENTITY_GROUPS_SQL, data_dir, keys=["facility_id"])
