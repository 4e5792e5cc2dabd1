"""Products bought together, and forecasts of department sales."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from shopfloor.plans import baskets, dept_forecast


def test_baskets_count_once_and_large_ones_are_shared_out(spark):
    lines = [("1", c) for c in "abcdeab"] + [("2", "a"), ("2", "b"), ("3", "z"), (None, "a"), ("3", None)]
    clean = spark.createDataFrame(lines, "Invoice string, StockCode string")
    whole = sorted(map(tuple, baskets.bought_together(clean).collect()))
    assert whole == sorted(map(tuple, baskets.bought_together(clean, share=2).collect()))
    assert whole[:2] == [("a", 1, "b", 2, 1.0, 1.5), ("a", 2, "c", 1, 0.5, 1.5)]
    assert {row[0] for row in whole} == set("abcde")  # z was always bought alone
    assert baskets.bought_together(clean.limit(0)).count() == 0


def test_tasks_that_count_pairs_follow_the_pairs(spark):
    """Ten baskets of 20 products form 1,900 pairs, far more than the 200 rows they come from."""
    items = spark.range(200).selectExpr("CAST(id DIV 20 AS string) AS Invoice", "CAST(id % 20 + id DIV 100 AS string) AS StockCode")
    counted = baskets.pair_counts(items, pairs_per_task=100)
    assert re.search(r"hashpartitioning\(Invoice#\d+, share#\d+, 19\)", counted._jdf.queryExecution().executedPlan().toString())
    assert sorted(map(tuple, counted.collect())) == sorted(map(tuple, baskets.pair_counts(items).collect()))
    assert sum(row.together for row in counted.collect()) == 1900


def test_companions_with_equal_counts_stand_in_byte_order(spark):
    codes = ["", " a", "10", "9", "B", "a", "a ", "b", "é", "\U0001f381"]
    lines = [("1", code) for code in reversed(codes)] + [(None, "a"), ("1", None), ("", "a"), ("", "b")]
    clean = spark.createDataFrame(lines, "Invoice string, StockCode string")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # so that the products lie in several ranges
    try:
        found = sorted(baskets.bought_together(clean).collect())
    finally:
        spark.conf.set(setting, before)
    assert [r.OtherCode for r in found if r.StockCode == "9"] == [c for c in codes if c != "9"]
    assert [(r.OtherCode, r.together) for r in found if r.StockCode == "a"][:2] == [("b", 2), ("", 1)]


@pytest.fixture(scope="module")
def forecast(spark):
    from tests.conftest import data_root

    return [r.asDict() for r in dept_forecast.run_dept_sales_forecast(spark, str(data_root() / "sf0.01")).collect()]


def test_forecast_covers_tested_and_coming_weeks(forecast):
    assert len({(r["Store"], r["Dept"], r["Date"]) for r in forecast}) == len(forecast)
    assert all(r["forecast"] >= 0 for r in forecast)
    last = max(r["Date"] for r in forecast if r["sales"] is not None)
    coming = [r for r in forecast if r["sales"] is None]
    assert {(r["Date"] - last).days for r in coming} == set(range(7, 57, 7))
    assert len(coming) == 8 * len({(r["Store"], r["Dept"]) for r in coming})


def test_forecast_is_closer_than_the_sales_of_a_year_ago(spark, forecast):
    from shopfloor.plans import stores
    from tests.conftest import data_root

    weekly = dept_forecast.weekly_sales(stores.run_store_week_features(spark, str(data_root() / "sf0.01"))).collect()
    known = {(r.Store, r.Dept, r.Date + dt.timedelta(364)): r.sales for r in weekly}
    tested = [(r, known.get((r["Store"], r["Dept"], r["Date"]))) for r in forecast if r["sales"] is not None]
    tested = [(r, before) for r, before in tested if before is not None]
    assert len(tested) >= 500
    error = sum(abs(r["forecast"] - r["sales"]) for r, _ in tested)
    assert error < 0.85 * sum(abs(before - r["sales"]) for r, before in tested)


def test_test_weeks_do_not_teach_their_own_forecast(spark):
    """Sales that only the tested weeks have leave those weeks' forecasts as they were."""
    first = dt.date(2021, 1, 8)
    rows = [(1, 1, first + dt.timedelta(7 * w), 100.0) for w in range(70)]
    changed = rows[:62] + [(s, d, day, 900.0) for s, d, day, _ in rows[62:]] + [(1, 2, rows[-1][2], 50.0)]
    schema = "Store long, Dept int, Date date, Weekly_Sales double"
    got = dept_forecast.dept_sales_forecast(spark.createDataFrame(changed, schema)).collect()
    tested = {(r.Dept, r.Date): r.forecast for r in got if r.sales is not None}
    assert len(tested) == 9
    assert all(value == pytest.approx(100.0) for value in tested.values())  # Dept 2 is new: as elsewhere
    assert dept_forecast.dept_sales_forecast(spark.createDataFrame([], schema)).count() == 0
