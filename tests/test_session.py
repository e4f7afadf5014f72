"""Session helpers: the shared checkpoint folder, run folders and saved plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from ghgframe import session
from ghgframe.session import checkpoint_root, checkpointed, run_folder


def test_checkpoint_root_reads_the_session_setting(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root
    assert spark.sparkContext.getCheckpointDir() is not None


def test_run_folders_are_unique_under_the_output_root(spark):
    spark.conf.set("ghgframe.output.dir", "/tmp/ghgframe-test-root")
    try:
        a, b = run_folder(spark, "x"), run_folder(spark, "x")
    finally:
        spark.conf.unset("ghgframe.output.dir")
    assert a != b and a.startswith("/tmp/ghgframe-test-root/x-")


def test_checkpointed_plan_reads_saved_rows(spark):
    df = spark.range(1000).withColumn("r", F.rand(seed=1))
    saved = checkpointed(df)
    first = [tuple(r) for r in saved.orderBy("id").collect()]
    again = [tuple(r) for r in saved.orderBy("id").collect()]
    assert first == again
    assert "ExistingRDD" in saved._jdf.queryExecution().toString() or "LogicalRDD" in \
        saved._jdf.queryExecution().toString()


def test_saved_tables_can_be_removed(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "_SAVED", {})
    (tmp_path / "other").mkdir()
    spark.conf.set("ghgframe.output.dir", str(tmp_path))
    try:
        tables = [session.saved(spark.range(5), "a"), session.saved(spark.range(7), "b")]
    finally:
        spark.conf.unset("ghgframe.output.dir")
    assert [t.count() for t in tables] == [5, 7]
    assert session.remove_saved(spark) == 2 and session.remove_saved(spark) == 0
    assert [p.name for p in tmp_path.iterdir()] == ["other"]
