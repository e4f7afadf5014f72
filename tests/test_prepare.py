"""Prepared tables give the same results as computing from the raw tables."""

from __future__ import annotations

import shutil
import tempfile

from ghgframe.plans import emitters, prepare, readings
from tests.conftest import close


def _rows(df, key):
    return {tuple(r[k] for k in key): tuple(r) for r in df.collect()}


def test_jobs_read_prepared_tables_with_the_same_results(spark, sf_dir):
    before = {
        "county": _rows(emitters.county_statistics(spark, sf_dir), ["state", "county"]),
        "monthly": _rows(readings.monthly_trend(spark, sf_dir), ["facility_id", "month"]),
        "rolling": _rows(readings.rolling_mean(spark, sf_dir), ["reading_id"]),
    }
    out = tempfile.mkdtemp(prefix="prepared-")
    paths = prepare.prepare_tables(spark, sf_dir, out)
    spark.conf.set(prepare.SETTING, out)
    try:
        plan = emitters.county_statistics(spark, sf_dir)._jdf.queryExecution().toString()
        assert "emitter_rows" in plan
        after = {
            "county": _rows(emitters.county_statistics(spark, sf_dir), ["state", "county"]),
            "monthly": _rows(readings.monthly_trend(spark, sf_dir), ["facility_id", "month"]),
            "rolling": _rows(readings.rolling_mean(spark, sf_dir), ["reading_id"]),
        }
    finally:
        spark.conf.unset(prepare.SETTING)
    for name in before:
        assert before[name].keys() == after[name].keys(), name
        for k in before[name]:
            assert all(close(a, b, rel=1e-9) for a, b in zip(before[name][k], after[name][k]))
    assert set(paths) == {"emitter_rows", "unique_readings"}


def test_changed_input_is_not_answered_from_prepared_tables(spark, small_dir, tmp_path):
    data, out = tmp_path / "data", str(tmp_path / "prepared")
    for name in ("emitter_sector", "facility_readings"):
        (data / f"{name}.parquet").mkdir(parents=True)
        shutil.copyfile(f"{small_dir}/{name}.parquet", data / f"{name}.parquet" / "a.parquet")
    prepare.prepare_tables(spark, str(data), out)
    added = spark.read.parquet(f"{small_dir}/emitter_sector.parquet").selectExpr(
        "* EXCEPT (state)", "'ZZ' AS state")
    added.write.mode("append").parquet(str(data / "emitter_sector.parquet"))
    spark.conf.set(prepare.SETTING, out)
    try:
        for _ in range(2):
            states = {r.state for r in emitters.county_statistics(spark, str(data)).collect()}
            assert "ZZ" in states
            prepare.prepare_tables(spark, str(data), out)
        read = emitters.county_statistics(spark, str(data)).inputFiles()
        assert read and all("/emitter_rows/" in file for file in read)
    finally:
        spark.conf.unset(prepare.SETTING)
