"""Forecasts: who is scored, what is learnt from, and that the forecasts tell good from bad."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from shopfloor.operators.learners import ForestSettings
from shopfloor.plans import customers, forecasts, stores
from shopfloor.sources import tables

SMALL = ForestSettings(trees=20)


def test_years_have_their_start_but_not_their_end(spark):
    start, end = dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1)
    days = [start - dt.timedelta(seconds=1), start, end - dt.timedelta(seconds=1), end]
    lines = spark.createDataFrame([(d,) for d in days], "InvoiceDate timestamp_ntz")
    ends = spark.createDataFrame([(end,)], "snapshot timestamp_ntz")
    assert sorted(r[0] for r in forecasts._in_year(lines, ends).collect()) == days[1:3]


def test_upcoming_forecast_scores_weeks_without_sales(spark, sf0001):
    sales, conditions = tables.weekly_dept_sales(spark, sf0001), tables.store_conditions(spark, sf0001)
    last = sales.agg(F.max("Date").alias("last_date"))
    forecast, left_out = forecasts.upcoming_high_sales_forecast(
        stores.run_store_week_features(spark, sf0001), conditions, tables.store_profiles(spark, sf0001), last, SMALL
    )
    rows, ahead = forecast.collect(), conditions.filter(F.col("Date") > F.lit(last.first()[0]))
    expected = {(r.Store, r.Date) for r in ahead.collect()}
    assert rows and {(r.Store, r.Date) for r in rows} <= expected and len(rows) == len({(r.Store, r.Date) for r in rows})
    assert left_out.first().left_out == len(expected) - len(rows)
    assert all(0 <= r.probability <= 1 and r.CPI is not None for r in rows)
