"""Connected components on graphs built here, against a union-find."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ghgframe.operators import components
from ghgframe.operators.heavy import with_lowest


def _expected(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {x: find(x) for x in parent}


@pytest.mark.parametrize("edges", [
    [], [(1, 1), (None, 2)], [(5, 3), (3, 5), (3, 4), (9, 8)],
    [(0, i) for i in range(1, 40)] + [(100, i) for i in range(30, 60)],
])
def test_small_graphs(spark, edges):
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    assert got == _expected(edges)


def test_long_chain_settles_in_few_rounds(spark, monkeypatch):
    ids = list(range(1000))
    random.Random(7).shuffle(ids)
    rounds = []
    original = components._large_star
    monkeypatch.setattr(components, "_large_star", lambda e: rounds.append(1) or original(e))
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    assert set(got) == set(ids) and set(got.values()) == {0}
    assert len(rounds) <= 20


def test_a_node_with_a_third_of_all_links_is_spread_over_tasks(spark):
    draw = random.Random(5)
    edges = [(0, i) for i in range(1, 3000)]
    edges += [(draw.randrange(3000, 20_000), draw.randrange(3000, 20_000)) for _ in range(6000)]
    df = spark.createDataFrame(edges, "node long, near long").repartition(8)
    got = {r.node: r.component for r in components.connected_components(df).collect()}
    assert got == _expected(edges)
    spread = with_lowest(df, "node", "near")
    tasks = (spread.where("node = 0").groupBy(F.spark_partition_id()).count()).collect()
    assert len(tasks) == 8 and sum(t["count"] for t in tasks) == 2999


def test_lowest_value_of_frequent_rare_and_null_keys(spark):
    rows = [(i % 7 if i % 2 else 100 + i, i, "x") for i in range(4000)] + [(None, 1, "x")]
    df = spark.createDataFrame(rows, "k long, v long, more string")
    lowest = {}
    for k, v, _ in rows:
        lowest[k] = min(v, lowest.get(k, v))
    got = sorted(tuple(r) for r in with_lowest(df, "k", "v").collect())
    assert got == sorted((k, v, x, lowest[k]) for k, v, x in rows if k is not None)


def test_lowest_values_of_many_keys_are_not_broadcast(spark):
    rows = spark.range(120_000).select((F.col("id") % 60_000).alias("k"), F.col("id").alias("v"))
    # the smallest hash table takes 1 MB, that of all keys over 2
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1536k")
    try:
        found = with_lowest(rows, "k", "v")
        assert found.where("lowest = k").count() == 120_000
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
