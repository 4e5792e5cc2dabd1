"""Plan checks: the feature jobs stay inside the JVM (no Python UDFs), every window is
partitioned, and the cleaning filters reach the Parquet scan."""

from __future__ import annotations

import re

import pytest

from shopfloor.plans import customers, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "run",
    [stores.run_store_week_features, stores.run_clean_store_sales, customers.run_customer_rfm, customers.run_clean_transactions],
)
def test_no_python_and_partitioned_windows(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan):
        first = spec.split(",")[0]
        assert " ASC " not in first and " DESC " not in first, f"window without partition: {spec}"


def test_filters_reach_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    sales_plan = _plan(stores.run_clean_store_sales(spark, sf0001))
    assert "GreaterThan(Weekly_Sales,0.0)" in sales_plan
    lines_plan = _plan(customers.run_clean_transactions(spark, sf0001))
    assert "GreaterThan(Quantity,0)" in lines_plan and "GreaterThan(Price,0.0)" in lines_plan


def test_thresholds_are_broadcast_to_the_rows(spark, sf0001):
    plan = _plan(stores.run_store_week_features(spark, sf0001))
    assert "BroadcastHashJoin [Dept" in plan and "SortMergeJoin" not in plan


def test_repeated_lines_are_dealt_out_before_they_are_grouped(spark, sf0001):
    """A task that groups all lines it reads from a file would hold millions of them."""
    plan = customers.run_repeated_invoice_lines(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("RepartitionByExpression [line_no") < plan.index("Relation")
