"""Physical plans of every job: no pairwise joins and no row-at-a-time Python."""

from __future__ import annotations

import tempfile

import pytest

from ghgframe.__main__ import jobs

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


@pytest.mark.parametrize("name", sorted(jobs()))
def test_plan_has_no_pairwise_join_or_row_udf(spark, small_dir, name):
    spark.conf.set("ghgframe.output.dir", tempfile.mkdtemp(prefix="plan-out-"))
    df = jobs()[name](spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan], plan
