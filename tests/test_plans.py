"""Plan shape: batch jobs stay on the JVM, never pair up facts, and push filters to the scan."""

import inspect

import pytest

from tillhouse.plans import alerts, catalog, forms, reports, stock, till

MODULES = [reports, catalog, till, stock, forms, alerts]
JOBS = [(m.__name__.rsplit(".", 1)[-1], name, fn) for m in MODULES
        for name, fn in inspect.getmembers(m, inspect.isfunction)
        if fn.__module__ == m.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "folder"]]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name,fn", JOBS, ids=[f"{m}.{n}" for m, n, _ in JOBS])
def test_batch_plan_has_no_python_and_no_pairing(spark, small_folder, module, name, fn):
    plan = _plan(fn(spark, small_folder))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{module}.{name} plans {bad}"


def test_period_filters_reach_the_scan(spark, small_folder):
    for df in (reports.sale_profit(spark, small_folder, "day"), reports.period_kpis(spark, small_folder),
               reports.month_profit_series(spark, small_folder)):
        plan = _plan(df)
        scans = [line for line in plan.splitlines() if "PushedFilters" in line]
        assert any("GreaterThanOrEqual(created_" in line for line in scans)
