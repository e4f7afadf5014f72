"""Properties that must hold whatever the data: skewed groups, partitioning and totals."""

from __future__ import annotations

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ghgframe.operators import industry, ranks, regional, temporal
from ghgframe.plans import emitters
from tests.conftest import close


def test_positions_of_a_hot_group_spread_over_many_partitions(spark):
    rng = random.Random(7)
    # invented rows: one group holds most of them, the rest are tiny groups
    rows = [("hot", rng.randint(0, 50)) for _ in range(3000)]
    rows += [(f"g{i}", rng.randint(0, 5)) for i in range(200) for _ in range(rng.randint(1, 4))]
    df = spark.createDataFrame([(g, float(v), i) for i, (g, v) in enumerate(rows)],
                               "g string, v double, i long")
    got = ranks.group_positions(df, ["g"], ["v", "i"], num_partitions=16)
    parts = got.select(F.spark_partition_id()).distinct().count()
    assert parts > 1
    want = {}
    for g in {r[0] for r in rows}:
        members = sorted((float(v), i) for i, (gg, v) in enumerate(rows) if gg == g)
        for pos, (_, i) in enumerate(members):
            want[i] = (pos, len(members))
    assert {r["i"]: (r["_pos"], r["_n"]) for r in got.collect()} == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=40),
       parts=st.integers(1, 7))
def test_quantiles_do_not_depend_on_partitioning(spark, values, parts):
    df = spark.createDataFrame([("a", None if v is None else float(v)) for v in values],
                               "g string, v double")
    got = ranks.box_statistics(df.repartition(parts), ["g"], "v", num_partitions=parts).collect()
    present = sorted(float(v) for v in values if v is not None)
    if not present:
        assert got == []
        return

    def q(p):
        h = p * (len(present) - 1)
        lo = int(h)
        hi = min(lo + 1, len(present) - 1)
        return present[lo] + (h - lo) * (present[hi] - present[lo])
    row = got[0]
    assert (row["n"], row["q1"], row["median"], row["q3"]) == pytest.approx(
        (len(present), q(0.25), q(0.5), q(0.75)))


def test_quantiles_of_a_hot_group_read_counted_values_in_pieces(spark):
    # invented rows: most belong to one group, and half of those hold one value
    values = [0.0] * 2000 + [float(i) for i in range(1, 2001)]
    rows = [("hot", v) for v in values] + [(None, 1.0), (None, 3.0), ("small", 5.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    counts, pieces = ranks._counted_values(df, ["g"], "v", 8)
    assert counts.count() == 2004
    assert pieces.where("_key.g = 'hot'").count() > 4
    got = {r["g"]: (r["n"], r["q1"], r["median"], r["q3"], r["high_whisker"], r["n_outliers"])
           for r in ranks.box_statistics(df, ["g"], "v", 8).collect()}
    assert got == {"hot": (4000, 0.0, 0.5, 1000.25, 2000.0, 0), None: (2, 1.5, 2.0, 2.5, 3.0, 0),
                   "small": (1, 5.0, 5.0, 5.0, 5.0, 0)}


def test_county_totals_add_up_and_matrices_agree(spark, sf_dir):
    rows = emitters.emitter_rows(spark, sf_dir)
    by_county = regional.county_statistics(rows).groupBy("state").agg(
        F.sum("total_emissions").alias("t"))
    direct = rows.where(F.col("county").isNotNull()).groupBy("state").agg(
        F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("t"))
    a = {r["state"]: r["t"] for r in by_county.collect()}
    b = {r["state"]: r["t"] for r in direct.collect()}
    assert a.keys() == b.keys() and all(close(a[k], b[k], rel=1e-9) for k in a)
    filled = {(r[0], r[1], r[2]): r[3] for r in industry.sector_by_county(rows).collect()}
    sparse = {(r[0], r[1], r[2]): r[3] for r in industry.sector_composition(rows).collect()}
    assert filled.keys() == sparse.keys()
    assert all(close(filled[k], 0.0 if sparse[k] is None else sparse[k]) for k in filled)


def test_monthly_totals_add_up_to_facility_totals(spark, sf_dir):
    from ghgframe.plans import readings
    unique = readings.readings(spark, sf_dir)
    monthly = temporal.monthly_trend(unique).groupBy("facility_id").agg(
        F.sum("total_emissions").alias("t"), F.sum("n_readings").alias("n"))
    direct = unique.groupBy("facility_id").agg(
        F.coalesce(F.sum("emissions"), F.lit(0.0)).alias("t"), F.count(F.lit(1)).alias("n"))
    a = {r[0]: (r[1], r[2]) for r in monthly.collect()}
    b = {r[0]: (r[1], r[2]) for r in direct.collect()}
    assert a.keys() == b.keys()
    assert all(close(a[k][0], b[k][0], rel=1e-9) and a[k][1] == b[k][1] for k in a)
