"""Hand-worked customer cases: elapsed-day recency, snapshot from kept lines only,
repeated lines, lower-case and NULL invoices, first country in source order."""

from __future__ import annotations

import datetime as dt

from shopfloor import schemas
from shopfloor.plans import customers, reports

T = dt.datetime.fromisoformat


def _lines(spark):
    rows = [
        (1, "100", "A1", 2, "2011-12-01 10:00:00", 2.5, 1.0, None),
        (2, "100", "B2", 1, "2011-12-01 10:00:00", 3.0, 1.0, "France"),
        (3, "101", "A1", 1, "2011-12-08 18:00:00", 2.0, 1.0, "United Kingdom"),
        (4, "102", "A1", 4, "2011-12-09 12:50:00", 2.5, 2.0, "United Kingdom"),
        (5, "102", "A1", 4, "2011-12-09 12:50:00", 2.5, 2.0, "United Kingdom"),
        (6, "c103", "C3", 3, "2011-11-30 12:50:00", 10.0, 3.0, "Germany"),
        (7, "104", None, 1, "2011-11-10 13:00:00", 39.0, 4.0, None),
        (8, None, None, 1, "2011-11-10 13:00:00", 1.0, 4.0, None),
        (9, "C105", "A1", 1, "2011-12-20 09:00:00", 2.5, 1.0, "France"),
        (10, "106", "A1", 1, "2011-12-21 09:00:00", 2.5, None, "France"),
        (11, "107", "A1", 0, "2011-12-22 09:00:00", 2.5, 2.0, "United Kingdom"),
        (12, "108", "A1", 1, "2011-12-23 09:00:00", 0.0, 2.0, "United Kingdom"),
        (13, "109", "A1", 1, "2011-12-24 09:00:00", 2.5, float("nan"), "France"),
    ]
    return spark.createDataFrame(
        [(n, "S", inv, code, None, q, T(ts), p, c, country) for n, inv, code, q, ts, p, c, country in rows],
        schemas.INVOICE_LINES,
    )


def test_customer_rfm_golden(spark):
    rfm = customers.customer_rfm(customers.clean_transactions(_lines(spark)))
    got = [tuple(r) for r in rfm.orderBy("CustomerID").collect()]
    assert got == [
        (1, 1, 2, 10.0, 2, "France", 0),
        (2, 1, 1, 20.0, 1, "United Kingdom", 0),
        (3, 10, 1, 30.0, 1, "Germany", 0),
        (4, 29, 1, 40.0, 0, None, 1),
    ]
    model = customers.customer_model_input(rfm).orderBy("CustomerID").collect()
    assert [r.IsUK for r in model] == [0, 1, 0, 0]


def test_snapshot_ignores_dropped_lines(spark):
    snap = customers.rfm_snapshot(customers.clean_transactions(_lines(spark))).first()
    assert snap.clean_lines == 8
    assert snap.latest_purchase == T("2011-12-09 12:50:00")
    assert snap.snapshot == T("2011-12-10 12:50:00")


def test_rejected_lines_partition_the_input(spark):
    lines = _lines(spark)
    rejects = {r.line_no: r.reason for r in customers.rejected_lines(lines).collect()}
    assert rejects == {9: "cancellation", 10: "no_customer", 11: "quantity", 12: "price", 13: "no_customer"}
    kept = {r.line_no for r in customers.clean_transactions(lines).collect()}
    assert kept.isdisjoint(rejects) and len(kept) + len(rejects) == lines.count()


def test_summary_of_ten_twenty_thirty_forty(spark):
    from shopfloor.operators.profiling import describe

    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (40.0,)], "x double")
    stats = {r.statistic: r.x for r in describe(df, ["x"]).collect()}
    assert stats["count"] == 4 and stats["mean"] == 25 and stats["min"] == 10 and stats["max"] == 40
    assert abs(stats["std"] - 12.909944487358056) < 1e-12
    assert (stats["25%"], stats["50%"], stats["75%"]) == (17.5, 25.0, 32.5)


def test_reports_group_null_country_separately(spark):
    rfm = customers.customer_rfm(customers.clean_transactions(_lines(spark)))
    by_country = {r.Country: (r.customers, r.high_value) for r in reports.rfm_by_country(rfm).collect()}
    assert by_country == {"France": (1, 0), "United Kingdom": (1, 0), "Germany": (1, 0), None: (1, 1)}
