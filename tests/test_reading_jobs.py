"""Reading jobs against SQL statements of the same results, and error bounds of estimates."""

from __future__ import annotations

import itertools
import os
import tracemalloc

import numpy as np
import pytest

from ghgframe.operators import bootstrap
from ghgframe.plans import readings
from tests.conftest import assert_same_rows, data_root, duck

CASES = [
    ("monthly_trend", readings.monthly_trend, readings.MONTHLY_TREND_SQL),
    ("seasonal_pattern", readings.seasonal_pattern, readings.SEASONAL_PATTERN_SQL),
    ("daily_mean", readings.daily_mean, readings.DAILY_MEAN_SQL),
    ("monthly_distribution", readings.monthly_distribution, readings.MONTHLY_DISTRIBUTION_SQL),
    ("rolling_mean", readings.rolling_mean, readings.ROLLING_MEAN_SQL),
    ("rolling_series", readings.rolling_series, readings.ROLLING_SERIES_SQL),
    ("reading_spikes", readings.reading_spikes, readings.READING_SPIKES_SQL),
    ("unit_reading_completeness", readings.unit_reading_completeness,
     readings.UNIT_READING_COMPLETENESS_SQL),
    ("readings_reported_reconcile", readings.readings_reported_reconcile,
     readings.READINGS_REPORTED_RECONCILE_SQL),
    ("monthly_total_revisions", readings.monthly_total_revisions,
     readings.MONTHLY_TOTAL_REVISIONS_SQL),
    ("unit_reading_delays", readings.unit_reading_delays, readings.UNIT_READING_DELAYS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, name, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel=1e-6)


def test_approx_distinct_within_five_percent(spark, sf_dir):
    got = {r["month"]: r for r in readings.approx_distinct_facilities(spark, sf_dir).collect()}
    exact = duck(sf_dir).execute("""
        SELECT CAST(date_trunc('month', reading_date) AS DATE) AS m,
               count(DISTINCT facility_id), count(DISTINCT (facility_id, unit_id)), count(*)
        FROM facility_readings GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for m, fac, units, n in exact:
        row = got[m]
        assert row["n_rows"] == n
        assert abs(row["facilities"] - fac) <= 0.05 * fac
        assert abs(row["units"] - units) <= 0.05 * units


def _exact_bootstrap_quantiles(values, levels):
    n = len(values)
    means = sorted(np.mean([values[i] for i in idx])
                   for idx in itertools.product(range(n), repeat=n))
    return [np.quantile(means, q) for q in levels]


def test_bootstrap_band_within_bounds(spark, small_dir):
    band = readings.daily_mean_band(spark, small_dir)
    rows = band.where("n <= 5").orderBy("facility_id", "reading_date").limit(40).collect()
    again = {(r["facility_id"], r["reading_date"]): r
             for r in readings.daily_mean_band(spark, small_dir).where("n <= 5").collect()}
    values = {}
    for r in readings.readings(spark, small_dir).where("emissions IS NOT NULL").collect():
        values.setdefault((r["facility_id"], r["reading_date"]), []).append(r["emissions"])
    assert rows
    for r in rows:
        key = (r["facility_id"], r["reading_date"])
        assert again[key]["lower"] == r["lower"] and again[key]["upper"] == r["upper"]
        vals = values[key]
        if r["n"] == 1:
            assert r["lower"] == r["upper"] == vals[0]
            continue
        q01, q04, q96, q99 = _exact_bootstrap_quantiles(vals, [0.01, 0.04, 0.96, 0.99])
        assert q01 - 1e-9 <= r["lower"] <= q04 + 1e-9
        assert q96 - 1e-9 <= r["upper"] <= q99 + 1e-9


def test_bootstrap_band_of_many_units_within_bounds(spark):
    """Facility-days with 13 units or more, against the quantiles of 20,000 plain resamples."""
    big_dir = os.path.join(data_root(), "sf0.1")
    band = {(r["facility_id"], r["reading_date"]): r for r in
            readings.daily_mean_band(spark, big_dir).where("n >= 13").collect()}
    values = {key: [] for key in band}
    for r in readings.readings(spark, big_dir).where("emissions IS NOT NULL").collect():
        if (r["facility_id"], r["reading_date"]) in values:
            values[r["facility_id"], r["reading_date"]].append(r["emissions"])
    rng = np.random.default_rng(7)
    assert band
    for key, row in band.items():
        vals = np.array(values[key])
        assert len(vals) == row["n"]
        means = vals[rng.integers(0, len(vals), (20_000, len(vals)))].mean(axis=1)
        q01, q04, q96, q99 = np.quantile(means, [0.01, 0.04, 0.96, 0.99])
        assert q01 <= row["lower"] <= q04 and q96 <= row["upper"] <= q99, (key, row)


def test_bootstrap_of_one_long_group_is_resampled_in_chunks():
    values = np.arange(50_000, dtype=float)
    lower, upper = bootstrap._bands([values], np.array([1]), np.array([1]), 1, 200, 0.95)
    spread = values.std() / np.sqrt(len(values))
    assert abs((lower[0] - values.mean()) / spread + 1.96) < 0.5
    assert abs((upper[0] - values.mean()) / spread - 1.96) < 0.5


def test_resampling_works_in_small_arrays():
    values = [np.array([i, i + 1.5]) for i in range(2000)]
    days = np.arange(2000)
    tracemalloc.start()
    try:
        lower, upper = bootstrap._bands(values, days, days, 1, 1000, 0.95)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (lower == days).all() and (upper == days + 1.5).all()
    assert peak < 10_000_000
