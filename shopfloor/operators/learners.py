"""Classifiers on Spark MLlib: a class-weighted random forest and a feed-forward network
trained with early stopping on a held-out tenth of the training rows."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.encoding import assemble
from shopfloor.operators.network import Descent, accuracy, first_weights, loss_and_slope, row_blocks
from shopfloor.operators.split import stratified_split
from shopfloor.session import at_once, materialize


@dataclass(frozen=True)
class ForestSettings:
    #: Rows the forest learns from at most; beyond that a stratified sample of them is drawn.
    most_rows: int = 1_000_000
    trees: int = 300
    max_depth: int = 12
    min_rows_per_leaf: int = 20
    max_bins: int = 64
    seed: int = 42
    # Node statistics are gathered for as many nodes per pass over the data as fit in
    # this much memory; more means fewer passes.
    max_memory_mb: int = 1024


@dataclass(frozen=True)
class NetworkSettings:
    #: Rows the network learns from and is checked on at most, as for the forest.
    most_rows: int = 1_000_000
    hidden: tuple[int, ...] = (64, 32)
    max_iterations: int = 500
    iterations_per_round: int = 10
    patience_rounds: int = 3
    min_gain: float = 1e-4
    validation_fraction: float = 0.1
    seed: int = 42
    #: Rows that are multiplied with the weights at once.
    block_size: int = 1024


ROWS_PER_TRAINING_PARTITION = 4_000

#: Each partition sends the statistics of every tree node in every pass, so more partitions than
#: a training set of bounded size needs cost more than they save.
MOST_TRAINING_PARTITIONS = 12

#: Trees that one fit grows at least. The statistics of few trees' nodes stay small, which makes a
#: pass over many rows much faster than one that serves all trees. Few rows need few fits.
TREES_PER_FIT = 25

#: Partitions of a fit, and fits at the same time: together they keep a cluster busy, while few
#: partitions send few node statistics.
FOREST_PARTITIONS = 4
FITS_AT_ONCE = 4

#: Equal rows that the forest takes as one row of their weight.
COPIES_AS_ONE = 5


def training_rows(rows: DataFrame, label: str, most: int, seed: int) -> tuple[DataFrame, int]:
    """What a model learns from, and the partitions for it.

    Models of this size gain nothing from more than ``most`` rows, while every pass of the
    training would read them all. So of a larger table a seeded sample of that many rows is
    drawn, in which each label keeps its share; a smaller table is used whole. The forest and
    the network depend on how rows are spread over partitions, so their count follows from the
    rows alone, not from the cluster.
    """
    total = rows.count()
    if total > most:
        drawn = stratified_split(rows, label, 1 - most / total, seed, "_drawn")
        rows, total = drawn.filter("_drawn = 'train'").drop("_drawn"), most
    return rows, max(1, min(MOST_TRAINING_PARTITIONS, math.ceil(total / ROWS_PER_TRAINING_PARTITION)))


def counted_rows(rows: DataFrame, parts: int) -> DataFrame:
    """Equal rows as one with their ``_count``, in ``parts`` partitions whose content and order
    follow from the rows alone."""
    columns = rows.columns
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_count"))
    return counted.repartition(parts, *columns).sortWithinPartitions(*columns)


def _cached(df: DataFrame) -> DataFrame:
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    df.count()
    return df


def _without_summary(model):
    """A copy of ``model`` without the summary of its training. The summary holds the session,
    which can't be sent to tasks once rows have been counted with ``observe``."""
    return model.copy()


def balanced_class_weights(train: DataFrame, label: str, copies: str | None = None) -> DataFrame:
    """One row per class: its training rows and weight ``n / (classes * n_c)``. A row of
    ``train`` stands for as many rows as its column ``copies`` says, by default for one."""
    rows = F.sum(copies) if copies else F.count(F.lit(1))
    counts = train.groupBy(label).agg(rows.alias("train_rows"))
    totals = counts.agg(F.sum("train_rows").alias("_n"), F.count(F.lit(1)).alias("_k"))
    return counts.crossJoin(F.broadcast(totals)).select(
        label, "train_rows", (F.col("_n") / (F.col("_k") * F.col("train_rows"))).alias("weight")
    )


def positive_probability(scored: DataFrame, probability: str = "probability") -> DataFrame:
    """Replace MLlib's output columns with the class-1 probability and the 0/1 prediction
    at 0.5."""
    prob = vector_to_array(F.col(probability))[1]
    return (
        scored.withColumn("_p1", prob)
        .drop("rawPrediction", "probability", "prediction", "features")
        .withColumn("prediction", (F.col("_p1") > 0.5).cast("int"))
        .withColumnRenamed("_p1", "probability")
    )


@dataclass(frozen=True)
class Forest:
    """A random forest whose trees were grown by several fits on the same rows."""

    parts: tuple[RandomForestClassificationModel, ...]

    @property
    def trees(self) -> int:
        return sum(part.getNumTrees for part in self.parts)

    @property
    def featureImportances(self) -> DenseVector:
        """The mean over all trees that split at all, as MLlib's forests have it."""
        total = sum(tree.featureImportances.toArray() for part in self.parts for tree in part.trees)
        return Vectors.dense(total / (total.sum() or 1.0))


def _trees_per_fit(trees: int, parts: int) -> list[int]:
    fits = min(math.ceil(trees / TREES_PER_FIT), parts)
    return [trees // fits + (i < trees % fits) for i in range(fits)]


def train_random_forest(
    train: DataFrame, features: Sequence[str], label: str, settings: ForestSettings = ForestSettings()
) -> Forest:
    """Fit a class-weighted forest (balanced weights) on unscaled features.

    Each split considers ``floor(sqrt(d))`` features. Up to ``COPIES_AS_ONE`` equal rows are
    learnt from as one row of their weight: the departments of a store share its weeks'
    features, and a pass takes as long as it has rows. Rows are partitioned and sorted by all
    their columns, so the same seed gives the same forest however the input arrived. The trees
    don't depend on each other, so several fits grow a share of them each, at the same time.
    """
    columns = [*features, label]
    train, parts = training_rows(train.select(*columns), label, settings.most_rows, settings.seed)
    counted = _cached(counted_rows(train, min(parts, FOREST_PARTITIONS)))
    weights = balanced_class_weights(counted, label, "_count").select(label, F.col("weight").alias("_class"))
    # A leaf of enough such rows has enough rows, and many copies still make a leaf of their own.
    pieces = F.least(F.ceil(F.col("_count") / COPIES_AS_ONE), F.lit(settings.min_rows_per_leaf)).cast("int")
    rows = assemble(counted, features).join(F.broadcast(weights), label).withColumn("_pieces", pieces).select(
        "features", F.col(label).cast("double").alias("_label"),
        (F.col("_class") * F.col("_count") / F.col("_pieces")).alias("_weight"),
        F.explode(F.sequence(F.lit(1), F.col("_pieces"))).alias("_piece"),
    ).drop("_piece")
    rows = _cached(rows)

    def grow(number: int, trees: int) -> RandomForestClassificationModel:
        forest = RandomForestClassifier(
            featuresCol="features",
            labelCol="_label",
            weightCol="_weight",
            numTrees=trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_rows_per_leaf,
            maxBins=settings.max_bins,
            featureSubsetStrategy=str(max(1, math.isqrt(len(features)))),
            impurity="gini",
            bootstrap=True,
            seed=settings.seed + number,
            maxMemoryInMB=settings.max_memory_mb,
            cacheNodeIds=True,
        )
        return _without_summary(forest.fit(rows))

    try:
        fits = [partial(grow, number, trees) for number, trees in enumerate(_trees_per_fit(settings.trees, parts))]
        return Forest(tuple(at_once(rows.sparkSession, fits, FITS_AT_ONCE)))
    finally:
        rows.unpersist()
        counted.unpersist()


def score_forest(model: Forest, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with ``probability`` of class 1, the mean over all trees, and ``prediction``."""
    scored, votes = assemble(rows, features), []
    for number, part in enumerate(model.parts):
        part = part.copy().setProbabilityCol(f"_part{number}").setRawPredictionCol("").setPredictionCol("")
        scored = part.transform(scored)
        votes.append(vector_to_array(F.col(f"_part{number}"))[1] * part.getNumTrees)
    probability = F.least(F.lit(1.0), reduce(Column.__add__, votes) / model.trees)
    return scored.select(*rows.columns, probability.alias("probability")).withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int")
    )


@dataclass
class NetworkFit:
    """The kept network and, per training round, the iterations so far and the held-out
    accuracy."""

    model: MultilayerPerceptronClassificationModel
    history: list[tuple[int, int, float]]
    best_round: int


def _network_model(
    weights: np.ndarray, layers: list[int], settings: NetworkSettings, spark: SparkSession
) -> MultilayerPerceptronClassificationModel:
    """MLlib's network with the given weights: a training of no iterations that starts from them."""
    trainer = MultilayerPerceptronClassifier(
        featuresCol="features", labelCol="_label", layers=layers, maxIter=0, seed=settings.seed,
        initialWeights=Vectors.dense(weights), solver="l-bfgs",
    )
    row = spark.createDataFrame([(Vectors.dense([0.0] * layers[0]), 0.0)], ["features", "_label"])
    return _without_summary(trainer.fit(row))


def train_network(
    train: DataFrame, features: Sequence[str], label: str, settings: NetworkSettings = NetworkSettings()
) -> NetworkFit:
    """Fit a feed-forward network with early stopping.

    A stratified tenth of the training rows is held out. Training runs in rounds of a few
    optimiser iterations; after each round the held-out accuracy is measured. Training stops
    once ``patience_rounds`` rounds pass without a gain of ``min_gain``, or at
    ``max_iterations``; the weights with the best held-out accuracy are kept.
    The network has sigmoid hidden layers and a softmax output, trained with L-BFGS.
    """
    # Scaling adds up in any order; its last digits must not decide which rows are held out.
    train = train.select(*[F.col(f).cast("float").alias(f) for f in features], label)
    train, parts = training_rows(train, label, settings.most_rows, settings.seed)
    parted = stratified_split(train, label, settings.validation_fraction, settings.seed, "_side")
    # Every iteration is a pass over the training rows, and a query: they are written down to give
    # it a short plan, and cached as matrices.
    parted = materialize(parted)
    blocks = {
        side: row_blocks(
            counted_rows(parted.filter(F.col("_side") == side).drop("_side"), parts),
            features, label, "_count", settings.block_size,
        )
        for side in ("train", "test")
    }
    try:
        fit_rows, check_rows = _cached(blocks["train"]), _cached(blocks["test"])
        layers = [len(features), *settings.hidden, 2]
        descent = Descent(partial(loss_and_slope, fit_rows, layers), first_weights(layers, settings.seed))
        best, best_score, stale, done, moving = descent.weights, -1.0, 0, 0, True
        history: list[tuple[int, int, float]] = []
        best_round = 0
        while done < settings.max_iterations and stale < settings.patience_rounds:
            steps = min(settings.iterations_per_round, settings.max_iterations - done)
            moving = moving and all(descent.step() for _ in range(steps))  # once settled, it stays so
            done += steps
            score = accuracy(check_rows, layers, descent.weights)
            history.append((len(history) + 1, done, score))
            if score > best_score + settings.min_gain:
                best, best_score, stale, best_round = descent.weights, score, 0, len(history)
            else:
                stale += 1
        return NetworkFit(_network_model(best, layers, settings, train.sparkSession), history, best_round)
    finally:
        for kept in blocks.values():
            kept.unpersist()


def score_network(model: MultilayerPerceptronClassificationModel, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return positive_probability(model.transform(assemble(rows, features)))


def feature_importances(model: Forest, features: Sequence[str], spark) -> DataFrame:
    """Named impurity importances (normalised to sum to 1), ranked from 1 with ties broken by
    name."""
    values = model.featureImportances.toArray().tolist()
    total = sum(values) or 1.0
    rows = sorted(((f, float(v) / total) for f, v in zip(features, values)), key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(
        [(f, v, i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int"
    )
