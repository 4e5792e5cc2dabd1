"""Model comparison: fit a class-weighted random forest and an early-stopped network on
the store-week table (label HighSales) and on the customer table (label HighValue), on
one seeded stratified split per dataset, and report five test metrics per model plus the
forests' feature importances.

Two limits of the set-up are kept on purpose and worth knowing: label thresholds are
computed over all rows before the split, and every department of a store-week shares
the same twelve features, so the scores describe separability rather than forecasting
skill.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor import schemas
from shopfloor.operators.encoding import standardize
from shopfloor.operators.evaluation import confusion_matrix, evaluation_report, roc_auc_exact
from shopfloor.operators.learners import (
    ForestSettings,
    NetworkSettings,
    balanced_class_weights,
    feature_importances,
    score_forest,
    score_network,
    train_network,
    train_random_forest,
)
from shopfloor.operators.profiling import RowCounts
from shopfloor.operators.split import stratified_split
from shopfloor.plans import customers, stores
from shopfloor.session import at_once, materialize, new_work_dir
from shopfloor.sources import csv_files

SEED = 42
TEST_FRACTION = 0.25
RESULT_COLUMNS = ["dataset", "model", "accuracy", "precision", "recall", "f1", "roc_auc"]


@dataclass(frozen=True)
class Dataset:
    name: str
    label: str
    keys: tuple[str, ...]
    features: tuple[str, ...]


STORE_SALES = Dataset("store sales", "HighSales", ("Store", "Dept", "Date"), tuple(schemas.STORE_FEATURE_COLUMNS))
CUSTOMERS = Dataset("customers", "HighValue", ("CustomerID",), tuple(schemas.CUSTOMER_FEATURE_COLUMNS))

FOREST = "Random Forest"
NETWORK = "Neural Network"


def split_table(model_input: DataFrame, ds: Dataset) -> DataFrame:
    """The model table with a ``split`` column, written to the checkpoint folder because
    both models, the scaler and the evaluation read it, and so that model fitting starts
    from a short lineage."""
    return materialize(stratified_split(model_input, ds.label, TEST_FRACTION, SEED))


def standardized(split: DataFrame, ds: Dataset) -> DataFrame:
    return standardize(split, ds.features, keep=[*ds.keys, ds.label])


def fit_forest(split: DataFrame, ds: Dataset, settings: ForestSettings = ForestSettings()):
    train = split.filter(F.col("split") == "train")
    return train_random_forest(train, ds.features, ds.label, settings)


def forest_scores(split: DataFrame, ds: Dataset, model) -> DataFrame:
    test = split.filter(F.col("split") == "test")
    return score_forest(model, test, ds.features).select(*ds.keys, ds.label, "prediction", "probability")


def fit_network(split: DataFrame, ds: Dataset, settings: NetworkSettings = NetworkSettings()):
    z = standardized(split, ds)
    zcols = [f"z_{f}" for f in ds.features]
    train = z.filter(F.col("split") == "train")
    return train_network(train, zcols, ds.label, settings).model, z, zcols


def network_scores(z: DataFrame, ds: Dataset, model, zcols) -> DataFrame:
    test = z.filter(F.col("split") == "test")
    return score_network(model, test, zcols).select(*ds.keys, ds.label, "prediction", "probability")


def report(scores: DataFrame, ds: Dataset, model_name: str) -> DataFrame:
    return evaluation_report(scores, ds.name, model_name, label=ds.label, score="probability")


def compare_models(
    model_input: DataFrame,
    ds: Dataset,
    forest: ForestSettings = ForestSettings(),
    network: NetworkSettings = NetworkSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Both models on one split: the two metric rows and the forest's importances."""
    spark, split = model_input.sparkSession, split_table(model_input, ds)
    rf, (nn, z, zcols) = at_once(
        spark, [lambda: fit_forest(split, ds, forest), lambda: fit_network(split, ds, network)], 2
    )
    results = report(forest_scores(split, ds, rf), ds, FOREST).unionByName(
        report(network_scores(z, ds, nn, zcols), ds, NETWORK)
    )
    return results, feature_importances(rf, ds.features, spark)


def score_test_rows(
    model_input: DataFrame,
    ds: Dataset,
    forest: ForestSettings = ForestSettings(),
    network: NetworkSettings = NetworkSettings(),
) -> dict[str, DataFrame]:
    """The scored test rows of both models, by model name, written down for several readers.
    The models don't depend on each other, so they are trained at the same time."""
    split = split_table(model_input, ds)

    def by_forest() -> DataFrame:
        return materialize(forest_scores(split, ds, fit_forest(split, ds, forest)))

    def by_network() -> DataFrame:
        nn, z, zcols = fit_network(split, ds, network)
        return materialize(network_scores(z, ds, nn, zcols))

    return dict(zip((FOREST, NETWORK), at_once(model_input.sparkSession, [by_forest, by_network], 2)))


def confusion_matrices(scores: dict[str, DataFrame], ds: Dataset) -> DataFrame:
    """Four rows per model: true label, prediction and how many test rows have both."""
    return reduce(DataFrame.unionByName, [
        confusion_matrix(scored, label=ds.label).select(
            F.lit(ds.name).alias("dataset"), F.lit(model).alias("model"), "label", "prediction", "n"
        )
        for model, scored in scores.items()
    ])


#: Equal parts of the range of probabilities, whose row counts are added up in one task.
PROBABILITY_RANGES = 1000


def calibration(scored: DataFrame, label: str) -> DataFrame:
    """Per decile of predicted probability: rows, mean probability and observed positive rate.

    A row's decile follows from the number of rows with a smaller probability, so equal
    probabilities share one. Rows are counted per probability, then per range of them, so
    no task ranks all rows.
    """
    counted = scored.groupBy("probability").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("positives"))
    counted = materialize(counted.withColumn("range", F.floor(F.col("probability") * PROBABILITY_RANGES)))
    earlier = lambda window: F.coalesce(F.sum("rows").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = counted.groupBy("range").agg(F.sum("rows").alias("rows"))
    ranges = ranges.select(
        "range", earlier(Window.partitionBy(F.lit(0)).orderBy("range")).alias("before"),
        F.sum("rows").over(Window.partitionBy(F.lit(0))).alias("total"),
    )
    within = earlier(Window.partitionBy("range").orderBy("probability"))
    placed = counted.withColumn("within", within).join(F.broadcast(ranges), "range")  # at most PROBABILITY_RANGES + 1 rows
    decile = F.expr("(10 * (before + within)) DIV total + 1").cast("int")
    return placed.groupBy(decile.alias("decile")).agg(
        F.sum("rows").alias("rows"),
        (F.sum(F.col("probability") * F.col("rows")) / F.sum("rows")).alias("mean_probability"),
        (F.sum("positives") / F.sum("rows")).alias("observed_rate"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _store_input(spark: SparkSession, tables_dir: str, counts: RowCounts | None = None) -> DataFrame:
    features = stores.run_store_week_features(spark, tables_dir)
    if counts:
        features = counts.taken("missing_feature", features, stores.missing_feature_rows())
    return stores.store_model_input(materialize(features))


def _customer_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.run_customer_model_input(spark, tables_dir)


def on_both_datasets(spark: SparkSession, tables_dir: str, job: Callable[[DataFrame, Dataset], object]) -> list[tuple]:
    """(dataset, what ``job`` makes of its model table) for store sales and customers, which are
    worked on at the same time: a training is many short Spark jobs, which leave cores idle."""
    read = {STORE_SALES: _store_input, CUSTOMERS: _customer_input}
    made = at_once(spark, [lambda ds=ds: job(read[ds](spark, tables_dir), ds) for ds in read], len(read))
    return list(zip(read, made))


def run_stratified_split_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split(_customer_input(spark, tables_dir), "HighValue", TEST_FRACTION, SEED).select(
        "CustomerID", "HighValue", "split"
    )


def run_stratified_split_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stratified_split(_store_input(spark, tables_dir), "HighSales", TEST_FRACTION, SEED).select(
        "Store", "Dept", "Date", "HighSales", "split"
    )


def run_standardize_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = stratified_split(_customer_input(spark, tables_dir), "HighValue", TEST_FRACTION, SEED)
    return standardize(split, CUSTOMERS.features, keep=["CustomerID"])


def run_standardize_store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = stratified_split(_store_input(spark, tables_dir), "HighSales", TEST_FRACTION, SEED)
    return standardize(split, STORE_SALES.features, keep=["Store", "Dept", "Date"])


def run_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = []
    for ds, table in ((STORE_SALES, _store_input(spark, tables_dir)), (CUSTOMERS, _customer_input(spark, tables_dir))):
        train = stratified_split(table, ds.label, TEST_FRACTION, SEED).filter(F.col("split") == "train")
        parts.append(
            balanced_class_weights(train, ds.label).select(
                F.lit(ds.name).alias("dataset"), F.col(ds.label).cast("int").alias("label"), "train_rows", "weight"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def run_train_random_forest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_table(_customer_input(spark, tables_dir), CUSTOMERS)
    return forest_scores(split, CUSTOMERS, fit_forest(split, CUSTOMERS))


def run_train_random_forest_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_table(_store_input(spark, tables_dir), STORE_SALES)
    return forest_scores(split, STORE_SALES, fit_forest(split, STORE_SALES))


def run_train_network_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_table(_customer_input(spark, tables_dir), CUSTOMERS)
    model, z, zcols = fit_network(split, CUSTOMERS)
    return network_scores(z, CUSTOMERS, model, zcols)


def run_train_network_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_table(_store_input(spark, tables_dir), STORE_SALES)
    model, z, zcols = fit_network(split, STORE_SALES)
    return network_scores(z, STORE_SALES, model, zcols)


def run_feature_importance_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_table(_customer_input(spark, tables_dir), CUSTOMERS)
    return feature_importances(fit_forest(split, CUSTOMERS), CUSTOMERS.features, spark)


def run_feature_importance_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = split_table(_store_input(spark, tables_dir), STORE_SALES)
    return feature_importances(fit_forest(split, STORE_SALES), STORE_SALES.features, spark)


def run_high_value_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(_customer_input(spark, tables_dir), CUSTOMERS)[0]


def run_high_sales_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return compare_models(_store_input(spark, tables_dir), STORE_SALES)[0]


def run_model_confusion_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where both models err on both datasets; prints the metrics of the same fits."""
    matrices, metrics = [], []
    for ds, scores in on_both_datasets(spark, tables_dir, score_test_rows):
        matrices.append(confusion_matrices(scores, ds))
        metrics += [report(scored, ds, model) for model, scored in scores.items()]
    reduce(DataFrame.unionByName, metrics).show(truncate=False)
    return reduce(DataFrame.unionByName, matrices)


def run_model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the predicted probabilities of both models can be trusted, on both datasets."""
    return reduce(DataFrame.unionByName, [
        calibration(scored, ds.label).select(F.lit(ds.name).alias("dataset"), F.lit(model).alias("model"), "*")
        for ds, scores in on_both_datasets(spark, tables_dir, score_test_rows)
        for model, scored in scores.items()
    ])


#: The cutoffs that are compared: whole percentages of the probability of class 1.
CUTOFFS = range(1, 100)


def cutoffs(scored: DataFrame, label: str) -> DataFrame:
    """One row per cutoff: the rows whose probability lies above it, how many of them are truly
    positive, and the precision and recall of flagging them; 0 where there is nothing to divide.

    Each row is counted once, at the highest cutoff it passes. What passes a cutoff is then a
    running total over a hundred rows.
    """
    passed = F.floor(100 * F.col("probability")).cast("int") + 1
    for _ in range(2):  # rounding puts it one too high, or two where the probability is a cutoff
        passed = F.when(F.col("probability") > passed / 100, passed).otherwise(passed - 1)
    counted = scored.groupBy(F.greatest(F.lit(0), F.least(passed, F.lit(max(CUTOFFS)))).alias("cutoff")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1).alias("positive")
    )
    every = scored.sparkSession.createDataFrame([(c,) for c in (0, *CUTOFFS)], "cutoff int")
    above = Window.partitionBy(F.lit(0)).orderBy(F.desc("cutoff"))
    total = lambda name: F.coalesce(F.sum(name).over(above), F.lit(0))
    table = every.join(counted, "cutoff", "left").select(
        "cutoff", total("n").alias("flagged"), total("positive").alias("hits"),
        F.sum("positive").over(Window.partitionBy(F.lit(0))).alias("positives"),
    )
    share = lambda of: F.coalesce(F.try_divide(F.col("hits"), F.col(of)), F.lit(0.0))
    return table.filter("cutoff > 0").select(
        "cutoff", "flagged", "hits", share("flagged").alias("precision"), share("positives").alias("recall")
    )


def run_model_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How both models trade precision for recall as their cutoff moves, on both datasets."""
    return reduce(DataFrame.unionByName, [
        cutoffs(scored, ds.label).select(F.lit(ds.name).alias("dataset"), F.lit(model).alias("model"), "*")
        for ds, scores in on_both_datasets(spark, tables_dir, score_test_rows)
        for model, scored in scores.items()
    ])


def run_network_early_stopping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The early-stopping trace of both networks: per training round, the optimiser
    iterations so far, the accuracy on the held-out tenth of the training rows, and
    whether that round's weights are the ones kept."""

    def trained(table: DataFrame, ds: Dataset):
        z = standardized(split_table(table, ds), ds)
        return train_network(z.filter(F.col("split") == "train"), [f"z_{f}" for f in ds.features], ds.label)

    rows = [
        (ds.name, r, it, acc, r == fit.best_round)
        for ds, fit in on_both_datasets(spark, tables_dir, trained)
        for r, it, acc in fit.history
    ]
    return spark.createDataFrame(
        rows, "dataset string, round int, iterations int, validation_accuracy double, kept boolean"
    )


def model_comparison(
    spark: SparkSession,
    tables_dir: str,
    forest: ForestSettings = ForestSettings(),
    network: NetworkSettings = NetworkSettings(),
    counts: RowCounts | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Four result rows (store sales first, then customers) and both importance tables. ``counts``
    gets the store rows that lack a feature, as ``missing_feature``."""
    store_results, store_importance = compare_models(_store_input(spark, tables_dir, counts), STORE_SALES, forest, network)
    customer_results, customer_importance = compare_models(_customer_input(spark, tables_dir), CUSTOMERS, forest, network)
    return store_results.unionByName(customer_results), store_importance, customer_importance


RESULTS_SCHEMA = T.StructType(
    [T.StructField("dataset", T.StringType()), T.StructField("model", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in RESULT_COLUMNS[2:]]
)


def run_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole comparison job into a fresh folder: results and both importance tables
    written; returns the results table as written."""
    from shopfloor.plans.jobs import model_comparison_job

    report = model_comparison_job(spark, tables_dir, new_work_dir(spark, "model-comparison"))
    return csv_files.read_csv(spark, report.outputs["results"], RESULTS_SCHEMA)


# ---------------------------------------------------------------------------
# A fixed, model-free scorer for the evaluation jobs
# ---------------------------------------------------------------------------


def baseline_scores(model_input: DataFrame) -> DataFrame:
    """Score = Frequency / (Frequency + 1); predicted 1 above 0.5."""
    score = F.col("Frequency") / (F.col("Frequency") + F.lit(1.0))
    return model_input.select(
        "CustomerID",
        F.col("HighValue").cast("int").alias("label"),
        score.alias("score"),
        (score > 0.5).cast("int").alias("prediction"),
    )


def run_baseline_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baseline_scores(_customer_input(spark, tables_dir))


def run_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return confusion_matrix(run_baseline_scores(spark, tables_dir))


def run_roc_auc_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roc_auc_exact(run_baseline_scores(spark, tables_dir))


def run_evaluation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation_report(run_baseline_scores(spark, tables_dir), "customers", "frequency baseline")
