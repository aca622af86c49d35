"""Plan checks: no row-at-a-time Python, no Cartesian products, no forced broadcast of cards."""

import pytest

from grimoire.plans import design_queries as dq

NAMES = sorted(
    n for n in dir(dq)
    if not n.startswith("_") and callable(getattr(dq, n)) and getattr(getattr(dq, n), "__module__", "") == dq.__name__
)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_forbidden_operators(spark, tiny, name):
    df = getattr(dq, name)(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_parquet_scan_prunes_columns(spark, tiny):
    df = dq.filter_sets(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan or "FileScan" in plan
    entries = dq.slug_ids(spark, tiny)
    assert "faces" not in entries._jdf.queryExecution().executedPlan().toString()


def test_flags_read_only_their_own_field(sf001, spark):
    from grimoire.plans import design_queries

    plan = design_queries.flag_funny(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "isFunny" in plan and "rulings" not in plan and "text" not in plan
