"""Model quality laws on the customer and store tables: metrics in [0, 1], AUC above the
agreed floors, importances non-negative and summing to 1, one shared split per dataset."""

from __future__ import annotations

import pytest

from shopfloor.operators.learners import ForestSettings, NetworkSettings
from shopfloor.plans import customers, modelling, stores


def _check(results, floor):
    for r in results:
        for m in ("accuracy", "precision", "recall", "f1", "roc_auc"):
            assert 0.0 <= r[m] <= 1.0
        assert r.roc_auc >= floor, r


def test_customer_models(spark, sf001):
    table = customers.run_customer_model_input(spark, sf001)
    results, importance = modelling.compare_models(table, modelling.CUSTOMERS)
    rows = results.collect()
    assert [(r.dataset, r.model) for r in rows] == [("customers", "Random Forest"), ("customers", "Neural Network")]
    _check(rows, 0.85)
    imp = importance.collect()
    assert sorted(r.feature for r in imp) == sorted(modelling.CUSTOMERS.features)
    assert all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert [r.rank for r in imp] == [1, 2, 3, 4]


def test_store_models(spark, sf0001):
    table = stores.run_store_model_input(spark, sf0001)
    results, importance = modelling.compare_models(
        table, modelling.STORE_SALES, ForestSettings(trees=50), NetworkSettings(max_iterations=100)
    )
    _check(results.collect(), 0.70)
    assert importance.count() == 12


def test_scored_rows_are_the_test_side(spark, sf001):
    split = modelling.split_table(customers.run_customer_model_input(spark, sf001), modelling.CUSTOMERS)
    model = modelling.fit_forest(split, modelling.CUSTOMERS, ForestSettings(trees=20))
    scores = modelling.forest_scores(split, modelling.CUSTOMERS, model)
    test_ids = {r.CustomerID for r in split.filter("split = 'test'").collect()}
    got = scores.collect()
    assert {r.CustomerID for r in got} == test_ids
    assert all(0.0 <= r.probability <= 1.0 and r.prediction == int(r.probability > 0.5) for r in got)


def test_early_stopping_keeps_best_round(spark, sf001):
    from pyspark.sql import functions as F

    from shopfloor.operators.learners import train_network

    ds = modelling.CUSTOMERS
    split = modelling.split_table(customers.run_customer_model_input(spark, sf001), ds)
    z = modelling.standardized(split, ds)
    settings = NetworkSettings(max_iterations=80, iterations_per_round=5, patience_rounds=2)
    fit = train_network(z.filter(F.col("split") == "train"), [f"z_{f}" for f in ds.features], ds.label, settings)
    rounds = [r for r, _, _ in fit.history]
    iterations = [i for _, i, _ in fit.history]
    scores = [s for _, _, s in fit.history]
    assert rounds == list(range(1, len(rounds) + 1))
    assert iterations == [5 * r for r in rounds] and iterations[-1] <= 80
    best = scores[fit.best_round - 1]
    assert all(s <= best + settings.min_gain for s in scores)
    # training stopped either at the limit or after `patience_rounds` rounds without gain
    assert iterations[-1] == 80 or len(rounds) - fit.best_round == settings.patience_rounds


def test_confusion_matrices_agree_with_the_metrics(spark, sf001):
    ds = modelling.CUSTOMERS
    table = customers.run_customer_model_input(spark, sf001)
    scores = modelling.score_test_rows(table, ds, ForestSettings(trees=15), NetworkSettings(max_iterations=20))
    cells = {(r.model, r.label, r.prediction): r.n for r in modelling.confusion_matrices(scores, ds).collect()}
    assert len(cells) == 8
    for model, scored in scores.items():
        n = {key[1:]: count for key, count in cells.items() if key[0] == model}
        metrics = modelling.report(scored, ds, model).first()
        assert sum(n.values()) == scored.count()
        assert metrics.accuracy == pytest.approx((n[0, 0] + n[1, 1]) / sum(n.values()), abs=1e-4)
        assert metrics.recall == pytest.approx(n[1, 1] / (n[1, 0] + n[1, 1]), abs=1e-4)


def test_calibration_matches_counting_smaller_probabilities(spark):
    rows = [((i * 37 % 100) / 100, int(i % 3 == 0)) for i in range(250)] + [(0.5, 1)] * 90 + [(1.0, 1), (0.0, 0)]
    got = {r.decile: r for r in modelling.calibration(spark.createDataFrame(rows, "probability double, y int"), "y").collect()}
    deciles: dict[int, list] = {}
    for p, y in rows:
        deciles.setdefault(10 * sum(q < p for q, _ in rows) // len(rows) + 1, []).append((p, y))
    assert set(got) == set(deciles)
    for decile, members in deciles.items():
        assert got[decile].rows == len(members)
        assert got[decile].mean_probability == pytest.approx(sum(p for p, _ in members) / len(members))
        assert got[decile].observed_rate == pytest.approx(sum(y for _, y in members) / len(members))


def test_models_are_repeatable(spark, sf0001):
    table = customers.run_customer_model_input(spark, sf0001)
    settings = (ForestSettings(trees=15), NetworkSettings(max_iterations=20))
    first = [tuple(r) for r in modelling.compare_models(table, modelling.CUSTOMERS, *settings)[0].collect()]
    second = [tuple(r) for r in modelling.compare_models(table.repartition(3), modelling.CUSTOMERS, *settings)[0].collect()]
    assert first == second


def test_cutoffs_match_flagging_row_by_row(spark):
    rows = [(c / 100, c % 3 == 0) for c in range(101)] + [(0.29, True), (0.57, False), (0.5800000001, True), (1.0, True), (0.0, True)]
    scored = spark.createDataFrame([(p, int(y)) for p, y in rows], "probability double, y int")
    got = {r.cutoff: tuple(r)[1:] for r in modelling.cutoffs(scored, "y").collect()}
    assert sorted(got) == list(range(1, 100))
    for c, found in got.items():
        flagged = [y for p, y in rows if p > c / 100]
        hits = sum(flagged)
        assert found == (len(flagged), hits, hits / len(flagged), hits / sum(y for _, y in rows))
    none = modelling.cutoffs(spark.createDataFrame([(0.2, 0)], "probability double, y int"), "y").collect()
    assert all(r.precision == r.recall == 0 for r in none)


def test_a_large_training_set_has_few_partitions(spark):
    from shopfloor.operators.learners import MOST_TRAINING_PARTITIONS, training_rows

    rows = spark.range(200_000).selectExpr("id AS x", "CAST(id % 2 AS int) AS y")
    kept, parts = training_rows(rows, "y", 1_000_000, 42)
    assert kept.count() == 200_000 and parts == MOST_TRAINING_PARTITIONS
    assert training_rows(rows.limit(9_000), "y", 1_000_000, 42)[1] == 3


def test_the_forest_splits_few_distinct_rows_with_many_copies(spark):
    from shopfloor.operators.learners import score_forest, train_random_forest

    rows = spark.range(4_000).selectExpr("CAST(id % 4 AS double) AS a", "CAST(id % 4 >= 2 AS int) AS y")
    model = train_random_forest(rows, ["a"], "y", ForestSettings(trees=5))
    scored = score_forest(model, rows.distinct(), ["a"]).collect()
    assert len(scored) == 4 and all(r.prediction == r.y for r in scored)


def test_a_forest_is_the_mean_of_trees_from_several_fits(spark, monkeypatch):
    from shopfloor.operators import learners

    monkeypatch.setattr(learners, "TREES_PER_FIT", 4)
    monkeypatch.setattr(learners, "ROWS_PER_TRAINING_PARTITION", 500)
    rows = spark.range(2_000).selectExpr("CAST(id % 50 AS double) AS a", "CAST(id % 7 AS double) AS b", "CAST(id % 50 + id % 7 > 30 AS int) AS y")
    model = learners.train_random_forest(rows, ["a", "b"], "y", ForestSettings(trees=10, max_depth=3))
    assert [part.getNumTrees for part in model.parts] == [4, 3, 3]
    trees = [tree for part in model.parts for tree in part.trees]
    assert len({tree.toDebugString.split("\n", 1)[1] for tree in trees}) > 4  # each fit grows trees of its own
    some = rows.distinct().limit(20)
    for r in learners.score_forest(model, some, ["a", "b"]).collect():
        votes = [tree.predictProbability(learners.Vectors.dense([r.a, r.b]))[1] for tree in trees]
        assert r.probability == pytest.approx(sum(votes) / 10) and r.prediction == int(r.probability > 0.5)
    assert sum(model.featureImportances.toArray()) == pytest.approx(1.0)


def test_both_models_are_trained_at_the_same_time(spark, monkeypatch):
    """Each training waits until the other one has begun."""
    from threading import Barrier

    both = Barrier(2, timeout=20)
    scores = spark.createDataFrame([(1.0, 0.5)], "y double, probability double")
    monkeypatch.setattr(modelling, "split_table", lambda table, ds: table)
    monkeypatch.setattr(modelling, "fit_forest", lambda *_: both.wait())
    monkeypatch.setattr(modelling, "fit_network", lambda *_: (both.wait(), None, None))
    monkeypatch.setattr(modelling, "forest_scores", lambda *_: scores)
    monkeypatch.setattr(modelling, "network_scores", lambda *_: scores)
    assert list(modelling.score_test_rows(scores, modelling.CUSTOMERS)) == [modelling.FOREST, modelling.NETWORK]


@pytest.mark.parametrize("run", ["run_model_calibration", "run_model_confusion_matrices", "run_model_cutoffs"])
def test_both_datasets_are_worked_on_at_the_same_time(spark, monkeypatch, run):
    from threading import Barrier

    both = Barrier(2, timeout=20)

    def scored(table, ds, *_):
        both.wait()
        rows = spark.createDataFrame([(1, 1, 0.7), (0, 0, 0.2)], f"{ds.label} int, prediction int, probability double")
        return {modelling.FOREST: rows}

    monkeypatch.setattr(modelling, "_store_input", lambda *_: None)
    monkeypatch.setattr(modelling, "_customer_input", lambda *_: None)
    monkeypatch.setattr(modelling, "score_test_rows", scored)
    assert {r.dataset for r in getattr(modelling, run)(spark, "").collect()} == {"store sales", "customers"}
