"""Stratified split quotas, determinism and disjointness; training-only scaling; balanced
class weights."""

from __future__ import annotations

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopfloor.operators.encoding import standardize
from pyspark.sql import functions as F

from shopfloor.operators import split as splitting
from shopfloor.operators.learners import balanced_class_weights, training_rows
from shopfloor.operators.split import class_quotas, stratified_split


def expected_quotas(counts: dict[int, int], test_fraction=0.25):
    n = sum(counts.values())
    t = n - math.ceil(n * test_fraction)
    base = {c: t * k // n for c, k in counts.items()}
    rem = {c: t * k % n for c, k in counts.items()}
    extra = t - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:extra]:
        base[c] += 1
    return base


def test_seven_negatives_three_positives(spark):
    df = spark.createDataFrame([(i, 1 if i < 3 else 0) for i in range(10)], "id long, y int")
    rows = stratified_split(df, "y").collect()
    counts = {}
    for r in rows:
        counts[(r.y, r.split)] = counts.get((r.y, r.split), 0) + 1
    assert counts == {(0, "train"): 5, (0, "test"): 2, (1, "train"): 2, (1, "test"): 1}
    assert sorted(r.id for r in rows) == list(range(10))


@settings(max_examples=10, deadline=None)
@given(st.integers(0, 40), st.integers(0, 40), st.integers(0, 3))
def test_quotas_follow_largest_remainder(spark, neg, pos, copies):
    rows = [(i, 0) for i in range(neg)] + [(1000 + i, 1) for i in range(pos)]
    rows += rows[:copies]  # repeated rows are separate rows
    if not rows:
        return
    df = spark.createDataFrame(rows, "id long, y int")
    counts = {0: neg + sum(1 for r in rows[neg + pos:] if r[1] == 0), 1: pos + sum(1 for r in rows[neg + pos:] if r[1] == 1)}
    counts = {c: k for c, k in counts.items() if k}
    quotas = {r.y: r.train_quota for r in class_quotas(df, "y").collect()}
    assert quotas == expected_quotas(counts)
    split = stratified_split(df, "y", bucket_bits=2).collect()
    assert len(split) == len(rows)
    for c, q in quotas.items():
        assert sum(1 for r in split if r.y == c and r.split == "train") == q


def test_split_is_repeatable_and_seeded(spark):
    df = spark.createDataFrame([(i, i % 4 == 0) for i in range(400)], "id long, flag boolean").selectExpr(
        "id", "cast(flag as int) as y"
    )
    a = {r.id: r.split for r in stratified_split(df.repartition(5), "y").collect()}
    b = {r.id: r.split for r in stratified_split(df.repartition(2), "y").collect()}
    c = {r.id: r.split for r in stratified_split(df, "y", seed=7).collect()}
    assert a == b and a != c
    assert sum(1 for s in a.values() if s == "test") == 100


def test_standardize_uses_training_rows_only(spark):
    df = spark.createDataFrame(
        [(1, 1.0, 5.0, "train"), (2, 2.0, 5.0, "train"), (3, 3.0, 5.0, "train"), (4, 4.0, 7.0, "test")],
        "id int, a double, b double, split string",
    )
    out = {r.id: (r.z_a, r.z_b) for r in standardize(df, ["a", "b"], keep=["id"]).collect()}
    assert out[1][0] == pytest.approx(-1.224744871391589)
    assert out[2][0] == pytest.approx(0.0)
    assert out[4][0] == pytest.approx(2.449489742783178)
    assert [out[i][1] for i in (1, 2, 3, 4)] == [0.0, 0.0, 0.0, 2.0]


def test_balanced_weights(spark):
    df = spark.createDataFrame([(0,)] * 6 + [(1,)] * 2, "y int")
    w = {r.y: r.weight for r in balanced_class_weights(df, "y").collect()}
    assert w[0] == pytest.approx(8 / 12) and w[1] == pytest.approx(2.0)


def test_quotas_exact_with_a_large_group_of_copies(spark):
    # one row repeated 500 times among 300 distinct rows: its copies share one hash
    rows = [(7, 1)] * 500 + [(i, i % 2) for i in range(100, 400)]
    df = spark.createDataFrame(rows, "id long, y int")
    counts = {1: 500 + 150, 0: 150}
    split = stratified_split(df, "y", bucket_bits=4).collect()
    assert len(split) == len(rows)
    for c, q in expected_quotas(counts).items():
        assert sum(1 for r in split if r.y == c and r.split == "train") == q


def test_copies_are_counted_and_written_out_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(splitting, "COPIES_AT_ONCE", 7)
    copies = spark.range(1000).select(F.lit(7).alias("id"), F.lit(None).cast("string").alias("note"), F.lit(1).alias("y"))
    others = spark.range(60).select((100 + F.col("id")).cast("int").alias("id"), F.lit("x").alias("note"), (F.col("id") % 2).cast("int").alias("y"))
    df = copies.unionByName(others)
    split = stratified_split(df, "y")
    quotas = expected_quotas({1: 1030, 0: 30})
    assert {r.y: r["count"] for r in split.filter("split = 'train'").groupBy("y").count().collect()} == quotas
    counts = lambda table: sorted((r.id, r.note or "", r.y, r["count"]) for r in table.groupBy("id", "note", "y").count().collect())
    assert counts(split) == counts(df)


def test_models_learn_from_a_bounded_sample(spark):
    df = spark.range(5000).select("id", (F.col("id") % 5 == 0).cast("int").alias("y"))
    whole, parts = training_rows(df, "y", 5000, 42)
    assert (whole.count(), parts) == (5000, 2)
    found = []
    for arrived in (df, df.repartition(7)):
        sample, parts = training_rows(arrived, "y", 1000, 42)
        assert parts == 1
        found.append({(r.id, r.y) for r in sample.collect()})
    assert found[0] == found[1]
    assert len(found[0]) in (999, 1000) and abs(sum(y for _, y in found[0]) - 200) <= 1
