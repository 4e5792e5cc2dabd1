"""The exact quantile agrees with a brute-force sort, however many ranges the values are split
into, including a group holding a large share of the rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.operators.quantiles import approx_quantile, exact_quantile
from shopfloor.operators.ranges import RANGE, in_ranges


def brute(values, fraction):
    v = sorted(values)
    p = fraction * (len(v) - 1)
    lo, hi = int(np.floor(p)), int(np.ceil(p))
    return v[lo] + (p - lo) * (v[hi] - v[lo])


@pytest.mark.parametrize("ranges", [1, 16])
@pytest.mark.parametrize("fraction", [0.0, 0.25, 0.75, 1.0])
def test_exact_quantile_matches_sort_with_hot_group(spark, ranges, fraction):
    rng = random.Random(7)
    rows = [(0, float(rng.randint(-50, 5000))) for _ in range(6000)]  # hot group with ties
    rows += [(g, rng.uniform(-10, 10)) for g in range(1, 30) for _ in range(rng.randint(1, 40))]
    rows += [(99, 5.0)]
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.rows, r.q) for r in exact_quantile(df, "v", ["g"], fraction, ranges=ranges).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(brute(vals, fraction), rel=1e-12, abs=1e-12)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60), st.sampled_from([0.1, 0.5, 0.75]))
def test_exact_quantile_ungrouped_property(spark, values, fraction):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    row = exact_quantile(df, "v", fraction=fraction, ranges=5).first()
    assert row.rows == len(values)
    assert row.q == pytest.approx(brute(values, fraction), rel=1e-9, abs=1e-9)


def test_nulls_are_not_counted(spark):
    df = spark.createDataFrame([(1, None), (1, 2.0), (1, 4.0)], "g int, v double")
    row = exact_quantile(df, "v", ["g"], 0.5).first()
    assert (row.rows, row.q) == (2, 3.0)


def test_approx_quantile_rank_error_bound(spark):
    rng = random.Random(3)
    values = [rng.random() for _ in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    q = approx_quantile(df, "v", fraction=0.75, accuracy=10_000).first().q
    v = sorted(values)
    n = len(v)
    p = 0.75 * (n - 1)
    lo, hi = max(0, int(np.floor(p - 0.01 * n))), min(n - 1, int(np.ceil(p + 0.01 * n)))
    assert v[lo] <= q <= v[hi]


def test_ties_are_ordered_as_one_value(spark):
    df = spark.range(20_000).selectExpr("IF(id % 2 = 0, 7.0D, CAST(id AS DOUBLE)) AS v")
    counted = in_ranges(df.groupBy("v").count(), ["v"], 8)
    assert counted.filter("v = 7").count() == 1
    most = counted.groupBy(RANGE).count().agg({"count": "max"}).first()[0]
    assert most < 4_000  # 10,000 distinct values over 8 ranges
    values = [r.v for r in df.collect()]
    for fraction in (0.25, 0.5, 0.75):
        assert exact_quantile(df, "v", fraction=fraction, ranges=8).first().q == pytest.approx(brute(values, fraction))
