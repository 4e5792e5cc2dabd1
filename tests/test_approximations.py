"""Approximate queries stay within their rank and count error bounds of the exact ones."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from shopfloor.plans import customers, stores


def _window(values, fraction):
    v = sorted(values)
    n = len(v)
    p = fraction * (n - 1)
    return v[max(0, math.floor(p - 0.01 * n))], v[min(n - 1, math.ceil(p + 0.01 * n))]


def test_spend_threshold_and_labels_approx(spark, sf001):
    rfm = customers.run_customer_rfm(spark, sf001).collect()
    monetary = [r.Monetary for r in rfm]
    approx = customers.run_spend_threshold_approx(spark, sf001).first()
    lo, hi = _window(monetary, 0.75)
    assert approx.customers == len(rfm) and lo <= approx.threshold <= hi
    labels = {r.CustomerID: r.HighValue for r in customers.run_high_value_labels_approx(spark, sf001).collect()}
    for r in rfm:
        if not lo <= r.Monetary <= hi:
            assert labels[r.CustomerID] == r.HighValue


def test_dept_threshold_approx(spark, sf001):
    clean = stores.run_clean_store_sales(spark, sf001).select("Dept", "Weekly_Sales").collect()
    by_dept = {}
    for r in clean:
        by_dept.setdefault(r.Dept, []).append(r.Weekly_Sales)
    got = {r.Dept: (r.rows, r.q75) for r in stores.run_dept_sales_threshold_approx(spark, sf001).collect()}
    assert set(got) == set(by_dept)
    for dept, values in by_dept.items():
        lo, hi = _window(values, 0.75)
        assert got[dept][0] == len(values) and lo <= got[dept][1] <= hi


def test_distinct_counts_approx(spark, sf001):
    exact = {r.CustomerID: r for r in customers.run_customer_distinct_counts(spark, sf001).collect()}
    approx = customers.run_customer_distinct_counts_approx(spark, sf001).collect()
    assert {r.CustomerID for r in approx} == set(exact)
    within_two = 0
    for r in approx:
        e = exact[r.CustomerID]
        assert r.lines == e.lines and r.Frequency >= 1 and r.DistinctProducts >= 1
        for a, b in ((r.Frequency, e.Frequency), (r.DistinctProducts, e.DistinctProducts)):
            assert abs(a - b) <= 0.05 * b + 1
        within_two += all(abs(a - b) <= 0.02 * b + 1 for a, b in ((r.Frequency, e.Frequency), (r.DistinctProducts, e.DistinctProducts)))
    assert within_two >= 0.99 * len(approx)


def test_rfm_summary_approx(spark, sf001):
    rfm = customers.run_customer_rfm(spark, sf001).collect()
    exact = {r.statistic: r for r in customers.run_rfm_summary(spark, sf001).collect()}
    approx = {r.statistic: r for r in customers.run_rfm_summary_approx(spark, sf001).collect()}
    assert list(approx) == list(exact)
    for col in ("Recency", "Frequency", "Monetary"):
        values = [float(getattr(r, col)) for r in rfm]
        for stat in ("count", "mean", "std", "min", "max"):
            assert math.isclose(getattr(approx[stat], col), getattr(exact[stat], col), rel_tol=1e-9)
        for stat, f in (("25%", 0.25), ("50%", 0.5), ("75%", 0.75)):
            lo, hi = _window(values, f)
            assert lo <= getattr(approx[stat], col) <= hi


def test_rfm_segments_scores(spark, sf0001):
    seg = customers.run_rfm_segments(spark, sf0001)
    rows = seg.collect()
    assert all(1 <= r.R <= 4 and 1 <= r.F <= 4 and 1 <= r.M <= 4 for r in rows)
    assert all(r.segment == f"{r.R}{r.F}{r.M}" for r in rows)
    # the most recent customers score highest on recency
    best = min(r.Recency for r in rows)
    assert all(r.R == 4 for r in rows if r.Recency == best)
    assert seg.filter(F.col("M") == 4).count() <= len(rows) // 4 + 1


def test_sketches_merge_without_the_lines(spark, sf0001, tmp_path):
    clean = customers.run_clean_transactions(spark, sf0001)
    parts = []
    for k in range(3):  # the parts share customers, invoices and products
        customers.customer_sketches(clean.filter(F.col("line_no") % 3 == k)).write.parquet(f"{tmp_path}/{k}")
        parts.append(spark.read.parquet(f"{tmp_path}/{k}"))
    merged = customers.counts_from_sketches(customers.merge_sketches(*parts)).collect()
    assert sorted(merged) == sorted(customers.run_customer_distinct_counts_approx(spark, sf0001).collect())
    small = customers.customer_sketches(clean).filter("lines < 20").agg(F.max(F.length("products"))).first()[0]
    assert small < 1000  # bytes: a list of its products, not all registers
