"""Forecasts for planning: next year's best customers, and stores with strong weeks ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.functions.columns import exact_sum, flag
from shopfloor.operators.evaluation import roc_auc_exact
from shopfloor.operators.fill import forward_fill
from shopfloor.operators.learners import ForestSettings, score_forest, train_random_forest
from shopfloor.operators.quantiles import exact_quantile
from shopfloor.operators.split import stratified_split
from shopfloor.plans import customers, stores
from shopfloor.session import materialize
from shopfloor.sources import tables

SPENDER_FEATURES = ["Recency", "Frequency", "Monetary", "DistinctProducts", "IsUK"]
NEEDED_AHEAD = ["Size", "Temperature", "Fuel_Price", "CPI", "Unemployment"]


def _year_before(moment: str) -> Column:
    return F.col(moment) - F.expr("INTERVAL 365 DAY")


def _in_year(clean: DataFrame, ends: DataFrame) -> DataFrame:
    """The lines of the 365 days before the one-row ``ends``; a year has its start, not its end."""
    near = clean.crossJoin(F.broadcast(ends.select("snapshot")))
    return near.filter(
        (F.col("InvoiceDate") >= _year_before("snapshot")) & (F.col("InvoiceDate") < F.col("snapshot"))
    ).drop("snapshot")


def year_features(lines: DataFrame, ends: DataFrame) -> DataFrame:
    """One row per customer of a year: what its lines tell about the customer at the year's end."""
    rolled = customers.with_recency(customers.customer_rollup(lines), ends)
    return rolled.withColumn("IsUK", flag(F.col("Country") == F.lit(customers.HOME_COUNTRY))).select(
        "CustomerID", *SPENDER_FEATURES
    )


def spenders_to_learn_from(clean: DataFrame, today: DataFrame) -> DataFrame:
    """Customers of the year before last, labelled by whether they were top-quarter spenders
    in the last year; customers who did not come back spent 0."""
    year_ago = today.select(_year_before("snapshot").alias("snapshot"))
    spent = _in_year(clean, today).groupBy("CustomerID").agg(exact_sum("LineTotal").alias("next_spend"))
    known = materialize(
        year_features(_in_year(clean, year_ago), year_ago).join(spent, "CustomerID", "left").fillna(0.0, ["next_spend"])
    )
    threshold = exact_quantile(known, "next_spend", fraction=customers.TOP_FRACTION, out="threshold")
    labelled = customers.label_top(known, "next_spend", "label", threshold)
    return labelled.withColumn("label", flag((F.col("label") == 1) & (F.col("next_spend") > 0))).drop("next_spend")


def next_year_high_value_forecast(
    clean: DataFrame, settings: ForestSettings = ForestSettings()
) -> tuple[DataFrame, DataFrame]:
    """Per customer of the last year, the probability of being a top-quarter spender in the
    coming one; and the ROC-AUC of the same model on customers held out from learning."""
    today = materialize(customers.rfm_snapshot(clean))
    learning = materialize(stratified_split(spenders_to_learn_from(clean, today), "label", 0.25, settings.seed))
    trial = train_random_forest(learning.filter("split = 'train'"), SPENDER_FEATURES, "label", settings)
    held_out = score_forest(trial, learning.filter("split = 'test'"), SPENDER_FEATURES)
    model = train_random_forest(learning, SPENDER_FEATURES, "label", settings)
    now = year_features(_in_year(clean, today), today)
    return (
        score_forest(model, now, SPENDER_FEATURES).select("CustomerID", *SPENDER_FEATURES, "probability", "prediction"),
        roc_auc_exact(held_out, "label", "probability"),
    )


def weeks_ahead(
    conditions: DataFrame, profiles: DataFrame, last_sales: DataFrame, levels: list[str]
) -> DataFrame:
    """One row per store and week that has conditions but comes after ``last_sales`` (one
    row), with the features of the store models. CPI and unemployment carry forward."""
    known = stores.nan_as_null(conditions)
    weeks = known.groupBy("Store", "Date").agg(*[F.max(c).alias(c) for c in known.columns if c not in ("Store", "Date")])
    filled = forward_fill(weeks, "Store", "Date", stores.FILLED_FORWARD)
    ahead = filled.crossJoin(F.broadcast(last_sales)).filter(F.col("Date") > F.col("last_date")).drop("last_date")
    ahead = ahead.fillna(0.0, subset=stores.markdown_columns(ahead)).join(profiles, "Store", "left")
    return stores.encode_for_models(stores.add_calendar_and_promotion(ahead), levels)


def upcoming_high_sales_forecast(
    features: DataFrame,
    conditions: DataFrame,
    profiles: DataFrame,
    last_sales: DataFrame,
    settings: ForestSettings = ForestSettings(),
) -> tuple[DataFrame, DataFrame]:
    """Per store and coming week, the probability that a department has a top-quarter week;
    and how many store weeks are left out for a missing feature. ``features`` is the table
    of labelled store weeks, all of which the forest learns from."""
    model = train_random_forest(
        materialize(stores.store_model_input(features)), schemas.STORE_FEATURE_COLUMNS, "HighSales", settings
    )
    ahead = materialize(weeks_ahead(conditions, profiles, last_sales, stores.store_type_levels(features)))
    whole = ahead.dropna(how="any", subset=NEEDED_AHEAD)
    left_out = ahead.agg(F.count(F.lit(1)).alias("weeks")).crossJoin(whole.agg(F.count(F.lit(1)).alias("scored")))
    return (
        score_forest(model, whole, schemas.STORE_FEATURE_COLUMNS).select(
            "Store", "Date", "CPI", "Unemployment", "TotalMarkDown", "probability", "prediction"
        ),
        left_out.select("weeks", (F.col("weeks") - F.col("scored")).alias("left_out")),
    )


def run_next_year_high_value_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer forecast; prints the ROC-AUC on held-out customers."""
    clean = customers.clean_transactions(tables.invoice_lines(spark, tables_dir))
    forecast, quality = next_year_high_value_forecast(clean)
    quality.show()
    return forecast


def run_upcoming_high_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store forecast; prints how many store weeks could not be scored."""
    forecast, left_out = upcoming_high_sales_forecast(
        materialize(stores.run_store_week_features(spark, tables_dir)),
        tables.store_conditions(spark, tables_dir),
        tables.store_profiles(spark, tables_dir),
        tables.weekly_dept_sales(spark, tables_dir).agg(F.max("Date").alias("last_date")),
    )
    left_out.show()
    return forecast
