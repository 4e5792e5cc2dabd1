"""Hand-worked store cases: fill order, leading gaps, unmatched weeks, ISO weeks,
interpolated department thresholds and cancelling markdowns."""

from __future__ import annotations

import datetime as dt

from shopfloor import schemas
from shopfloor.plans import stores

D = dt.date.fromisoformat
NAN = float("nan")


def _tables(spark):
    sales = spark.createDataFrame(
        [
            (1, 1, D("2009-12-25"), 500.0, True),
            (1, 1, D("2010-01-01"), 10.0, False),
            (1, 1, D("2010-01-08"), -5.0, False),
            (1, 1, D("2010-01-15"), 20.0, False),
            (1, 1, D("2010-01-22"), 30.0, False),
            (2, 1, D("2010-01-01"), 40.0, False),
            (2, 2, D("2010-01-01"), 7.0, False),
            (2, 2, D("2010-01-08"), 0.0, False),
            (3, 1, D("2010-01-01"), 99.0, False),
            (3, 1, D("2010-01-29"), NAN, False),
        ],
        schemas.WEEKLY_DEPT_SALES,
    )
    profiles = spark.createDataFrame([(1, "A", 150000), (2, "B", 90000)], schemas.STORE_PROFILES)
    conditions = spark.createDataFrame(
        [
            (1, D("2009-12-25"), 30.0, 2.5, None, None, None, None, None, None, 9.0, True),
            (1, D("2010-01-01"), 31.0, 2.5, None, NAN, None, None, None, 100.0, 8.0, True),
            (1, D("2010-01-08"), 32.0, 2.5, None, None, None, None, None, 999.0, 8.0, False),
            (1, D("2010-01-15"), 33.0, 2.5, 5.0, -5.0, None, None, None, NAN, 7.0, False),
            (2, D("2010-01-01"), 50.0, 2.7, 3.0, None, None, None, None, 200.0, 5.0, False),
        ],
        schemas.STORE_CONDITIONS,
    )
    return stores.StoreTables(sales, profiles, conditions)


def test_store_week_features_golden(spark):
    rows = stores.store_week_features(_tables(spark)).orderBy("Store", "Dept", "Date").collect()
    got = [
        (r.Store, r.Dept, str(r.Date), r.IsHoliday, r.Temperature, r.CPI, r.Unemployment, r.Month, r.WeekOfYear,
         r.TotalMarkDown, r.HasPromotion, r.HighSales)
        for r in rows
    ]
    assert got == [
        (1, 1, "2010-01-01", False, 31.0, 100.0, 8.0, 1, 53, 0.0, 0, 0),
        (1, 1, "2010-01-15", False, 33.0, 100.0, 7.0, 1, 2, 0.0, 0, 0),
        (1, 1, "2010-01-22", False, None, 100.0, 7.0, 1, 3, 0.0, 0, 0),
        (2, 1, "2010-01-01", False, 50.0, 200.0, 5.0, 1, 53, 3.0, 1, 1),
        (2, 2, "2010-01-01", False, 50.0, 200.0, 5.0, 1, 53, 3.0, 1, 1),
    ]


def test_department_threshold_interpolates(spark):
    clean = stores.clean_store_sales(_tables(spark))
    q = {r.Dept: (r.rows, r.q75) for r in stores.dept_sales_threshold(clean).collect()}
    # Dept 1 keeps 10, 20, 30, 40: position 2.25 lies between 30 and 40.
    assert q == {1: (4, 32.5), 2: (1, 7.0)}


def test_forward_fill_keeps_filtered_rows_and_never_crosses_stores(spark):
    rows = stores.store_forward_fill(_tables(spark)).orderBy("Store", "Dept", "Date").collect()
    got = [(r.Store, str(r.Date), r.CPI, r.Unemployment) for r in rows]
    assert got == [
        (1, "2009-12-25", None, 9.0),
        (1, "2010-01-01", 100.0, 8.0),
        (1, "2010-01-15", 100.0, 7.0),
        (1, "2010-01-22", 100.0, 7.0),
        (2, "2010-01-01", 200.0, 5.0),
        (2, "2010-01-01", 200.0, 5.0),
        (3, "2010-01-01", None, None),
    ]


def test_enrich_keeps_nan_and_repeats_on_duplicate_conditions(spark):
    enriched = stores.enrich_store_sales(*_tables(spark))
    assert enriched.count() == 10
    assert [f.name for f in enriched.schema.fields] == [f.name for f in schemas.ENRICHED_STORE_SALES.fields]


def test_one_hot_drops_first_level(spark):
    df = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, None)], "Store long, Type string")
    out = stores.one_hot_drop_first(df, "Type", ["A", "B", "C"]).orderBy("Store").collect()
    assert [(r.Type_B, r.Type_C) for r in out] == [(0, 0), (1, 0), (0, 1), (0, 0)]
