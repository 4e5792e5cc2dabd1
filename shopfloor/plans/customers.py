"""The customer job: clean invoice lines and roll them up to recency, frequency and
monetary (RFM) features per customer, labelled by the top quarter of spend.

Every function takes and returns DataFrames, so the steps compose with ``df.transform``;
the ``run_*`` functions read the raw table from a folder and return one result each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.functions.columns import (
    elapsed_whole_days,
    exact_sum,
    flag,
    nan_to_null,
    plus_one_day,
    starts_with,
)
from shopfloor.operators import profiling
from shopfloor.operators.quantiles import approx_quantile, exact_quantile, exact_quantiles
from shopfloor.session import materialize, new_work_dir
from shopfloor.sources import csv_files, tables

HOME_COUNTRY = "United Kingdom"
TOP_FRACTION = 0.75

# Cleaning rules for invoice lines, in the order they are tested; the first that fails
# names the reason a line is rejected.
REJECT_CANCELLATION = "cancellation"
REJECT_NO_CUSTOMER = "no_customer"
REJECT_QUANTITY = "quantity"
REJECT_PRICE = "price"


def reject_reason(lines: DataFrame | None = None):
    """The first cleaning rule a line fails, or NULL for a kept line.

    A cancellation is an invoice starting with upper-case ``C``; a NULL invoice is kept.
    A NaN customer counts as missing. Quantity and price must be positive (NaN is not).
    """
    return (
        F.when(starts_with("Invoice", "C"), F.lit(REJECT_CANCELLATION))
        .when(nan_to_null("CustomerID").isNull(), F.lit(REJECT_NO_CUSTOMER))
        .when(~F.coalesce(F.col("Quantity") > 0, F.lit(False)), F.lit(REJECT_QUANTITY))
        .when(~F.coalesce(nan_to_null("Price") > 0, F.lit(False)), F.lit(REJECT_PRICE))
    )


def keep_line():
    """The cleaning rules as one conjunction, which the Parquet scan can use to skip data.
    Equivalent to ``reject_reason().isNull()``."""
    return (
        (F.col("Invoice").isNull() | ~F.col("Invoice").startswith("C"))
        & F.col("CustomerID").isNotNull()
        & ~F.isnan("CustomerID")
        & (F.col("Quantity") > 0)
        & (F.col("Price") > 0)
        & ~F.isnan("Price")
    )


def clean_transactions(lines: DataFrame) -> DataFrame:
    """Real purchase lines, with an integer customer id and the line total.

    One narrow stage: a filter and two projections, no shuffle. Repeated lines stay.
    """
    kept = lines.filter(keep_line())
    return kept.select(
        *[
            F.col("CustomerID").cast("bigint").alias("CustomerID") if c == "CustomerID" else F.col(c)
            for c in lines.columns
        ],
        (F.col("Quantity") * F.col("Price")).cast("double").alias("LineTotal"),
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Every line the cleaning drops, with the first rule it fails."""
    return (
        lines.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select("line_no", "Invoice", "CustomerID", "Quantity", "Price", "reason")
    )


def rfm_snapshot(clean: DataFrame) -> DataFrame:
    """One row: clean line count, latest purchase, and the snapshot 24 hours later."""
    return clean.agg(
        F.count(F.lit(1)).alias("clean_lines"),
        F.max("InvoiceDate").alias("latest_purchase"),
    ).withColumn("snapshot", plus_one_day("latest_purchase"))


def first_country(clean: DataFrame) -> DataFrame:
    """Per customer: the first line (smallest ``line_no``) with a country, and that country.

    Lines are first reduced to (customer, country) pairs with their first line, in a hash
    aggregate; only those few pairs per customer reach the final pick.
    """
    return (
        clean.filter(F.col("Country").isNotNull())
        .groupBy("CustomerID", "Country")
        .agg(F.min("line_no").alias("first_line"))
        .groupBy("CustomerID")
        .agg(F.min("first_line").alias("first_line"), F.min_by("Country", "first_line").alias("Country"))
    )


def customer_rollup(clean: DataFrame) -> DataFrame:
    """Per customer: lines, latest purchase, distinct invoices and products, exact spend
    and the first non-NULL country in source order.

    The counts, maximum and sum run as one hash aggregate. Spark splits the two distinct
    counts into a shuffle on (customer, invoice) and (customer, product), so a customer
    with a large share of lines is spread over many tasks; the final per-customer step
    only adds up pre-aggregated counts. The country comes from a second, pre-aggregated
    pass and is joined on the customer key.
    """
    totals = clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("InvoiceDate").alias("last_purchase"),
        F.count_distinct("Invoice").alias("Frequency"),
        exact_sum("LineTotal").alias("Monetary"),
        F.count_distinct("StockCode").alias("DistinctProducts"),
    )
    return totals.join(first_country(clean), "CustomerID", "left").select(
        "CustomerID", "lines", "last_purchase", "Frequency", "Monetary", "DistinctProducts", "first_line", "Country"
    )


def with_recency(rollup: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Attach the one-row snapshot (broadcast) and compute Recency in whole days."""
    return rollup.crossJoin(F.broadcast(snapshot.select("snapshot"))).withColumn(
        "Recency", elapsed_whole_days("last_purchase", "snapshot")
    )


def label_top(df: DataFrame, value: str, label: str, threshold: DataFrame, threshold_col: str = "threshold") -> DataFrame:
    """``label`` = 1 where ``value`` reaches the one-row ``threshold`` (broadcast), else 0."""
    return df.crossJoin(F.broadcast(threshold.select(threshold_col))).withColumn(
        label, flag(F.col(value) >= F.col(threshold_col))
    ).drop(threshold_col)


def spend_threshold(rfm: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """One row: number of customers and the exact quantile of their spend."""
    return exact_quantile(rfm, "Monetary", fraction=fraction, out="threshold", rows="customers")


def customer_table(
    clean: DataFrame, materialize_rollup: bool = True, counts: profiling.RowCounts | None = None
) -> DataFrame:
    """One unlabelled row per customer (CustomerID, Recency, Frequency, Monetary,
    DistinctProducts, Country). ``counts`` gets the clean lines as ``rows_after``.

    The table is read by several passes (thresholds, labels, summaries), so by default it
    is written to the checkpoint folder once rather than recomputed.
    """
    snapshot = rfm_snapshot(clean)
    if counts:
        snapshot = counts.taken("rows_after", snapshot, F.max("clean_lines"))
    rollup = with_recency(customer_rollup(clean), snapshot).select(
        "CustomerID", "Recency", "Frequency", "Monetary", "DistinctProducts", "Country"
    )
    return materialize(rollup) if materialize_rollup else rollup


def customer_rfm(
    clean: DataFrame,
    fraction: float = TOP_FRACTION,
    materialize_rollup: bool = True,
    counts: profiling.RowCounts | None = None,
) -> DataFrame:
    """One labelled row per customer (CustomerID, Recency, Frequency, Monetary,
    DistinctProducts, Country, HighValue)."""
    rollup = customer_table(clean, materialize_rollup, counts)
    labelled = label_top(rollup, "Monetary", "HighValue", spend_threshold(rollup, fraction))
    return labelled.select(*[f.name for f in schemas.CUSTOMER_RFM.fields])


def customer_model_input(rfm: DataFrame) -> DataFrame:
    """The customer features for the models, with the home-country flag; spend is left
    out because it defines the label."""
    return rfm.select(
        "CustomerID",
        "Recency",
        "Frequency",
        "DistinctProducts",
        flag(F.col("Country") == F.lit(HOME_COUNTRY)).alias("IsUK"),
        "HighValue",
    )


QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def _quartile_score(value: str, higher_is_better: bool):
    """1-4 from the column's exact quartiles; a value on a boundary takes the lower band."""
    v = F.col(value)
    bands = (
        F.when(v <= F.col(f"{value}_q25"), 1)
        .when(v <= F.col(f"{value}_q50"), 2)
        .when(v <= F.col(f"{value}_q75"), 3)
        .otherwise(4)
    )
    return (bands if higher_is_better else F.lit(5) - bands).cast("int")


def rfm_segments(rfm: DataFrame) -> DataFrame:
    """Classic RFM scoring: each customer gets 1-4 for recency (recent is better),
    frequency and spend from the exact quartiles over all customers, and the three digits
    as a segment code ("444" for the best customers)."""
    cuts = None
    for column in ("Recency", "Frequency", "Monetary"):
        q = exact_quantiles(rfm, column, {f"{column}_{k}": f for k, f in QUARTILES.items()}).drop("rows")
        cuts = q if cuts is None else cuts.crossJoin(q)
    scored = rfm.crossJoin(F.broadcast(cuts)).select(
        "CustomerID",
        "Recency",
        "Frequency",
        "Monetary",
        _quartile_score("Recency", higher_is_better=False).alias("R"),
        _quartile_score("Frequency", higher_is_better=True).alias("F"),
        _quartile_score("Monetary", higher_is_better=True).alias("M"),
    )
    return scored.withColumn("segment", F.concat(F.col("R").cast("string"), F.col("F").cast("string"), F.col("M").cast("string")))


def run_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_segments(run_customer_rfm(spark, tables_dir))


def repeated_invoice_lines(lines: DataFrame) -> DataFrame:
    """Groups of lines equal in every column except ``line_no`` (NULL equals NULL and
    NaN equals NaN, as grouping does), with their first line and number of copies.

    One task may read ten million compressed lines, which grouping hardly makes fewer. So lines
    are dealt out before each task groups its share; by ``line_no``, as many copies of a line
    then stay spread over tasks.
    """
    keys = [c for c in lines.columns if c != "line_no"]
    return (
        lines.repartition("line_no")
        .groupBy(*keys)
        .agg(F.min("line_no").alias("first_line"), F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select("first_line", "copies", "Invoice", "StockCode", "Quantity", "InvoiceDate")
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_transactions(tables.invoice_lines(spark, tables_dir))


def run_clean_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _clean(spark, tables_dir)


def run_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_lines(tables.invoice_lines(spark, tables_dir))


def run_customer_rfm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rfm(_clean(spark, tables_dir))


def run_transaction_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tables.invoice_lines(spark, tables_dir)
    return profiling.cleaning_audit(lines, clean_transactions(lines))


def run_rfm_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_snapshot(_clean(spark, tables_dir))


def run_customer_recency(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir)
    return with_recency(customer_rollup(clean), rfm_snapshot(clean)).select(
        "CustomerID", "last_purchase", "Recency"
    )


def run_customer_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rollup(_clean(spark, tables_dir)).select("CustomerID", "lines", "Frequency", "DistinctProducts")


def run_customer_first_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_rollup(_clean(spark, tables_dir)).select("CustomerID", "first_line", "Country")


def run_spend_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spend_threshold(customer_table(_clean(spark, tables_dir)))


def run_customer_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_balance(run_customer_rfm(spark, tables_dir), "HighValue")


def run_rfm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(customer_table(_clean(spark, tables_dir)), ["Recency", "Frequency", "Monetary"])


def run_rfm_summary_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe(
        customer_table(_clean(spark, tables_dir)), ["Recency", "Frequency", "Monetary"], approximate=True
    )


def run_customer_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_model_input(run_customer_rfm(spark, tables_dir))


def run_preview_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(tables.invoice_lines(spark, tables_dir), ["line_no"])


def run_repeated_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_invoice_lines(tables.invoice_lines(spark, tables_dir))


def run_spend_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_quantile(
        customer_table(_clean(spark, tables_dir)), "Monetary", fraction=TOP_FRACTION, out="threshold", rows="customers"
    )


def run_high_value_labels_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    rfm = customer_table(_clean(spark, tables_dir)).select("CustomerID", "Monetary")
    threshold = approx_quantile(rfm, "Monetary", fraction=TOP_FRACTION, out="threshold", rows="customers")
    return label_top(rfm, "Monetary", "HighValue", threshold)


#: Sketches have 2**14 registers: a relative standard deviation of 0.8%. Those of customers with
#: few invoices or products list them, so they are small and exact.
SKETCH_BITS = 14


def customer_sketches(clean: DataFrame) -> DataFrame:
    """Per customer: lines, and sketches of its invoices and products. The table can be stored,
    and tables of different lines merged, without going back to the lines."""
    return clean.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("lines"),
        F.hll_sketch_agg("Invoice", SKETCH_BITS).alias("invoices"),
        F.hll_sketch_agg("StockCode", SKETCH_BITS).alias("products"),
    )


def merge_sketches(*tables_of_sketches: DataFrame) -> DataFrame:
    """One table of sketches for the lines of all."""
    return reduce(DataFrame.unionByName, tables_of_sketches).groupBy("CustomerID").agg(
        F.sum("lines").alias("lines"), *[F.hll_union_agg(c).alias(c) for c in ("invoices", "products")]
    )


def counts_from_sketches(sketches: DataFrame) -> DataFrame:
    """Per customer: lines, and estimates of its distinct invoices and products, at least 1."""
    estimate = lambda sketch: F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("bigint")
    return sketches.select(
        "CustomerID", "lines", estimate("invoices").alias("Frequency"), estimate("products").alias("DistinctProducts")
    )


def run_customer_distinct_counts_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_from_sketches(customer_sketches(_clean(spark, tables_dir)))


def rfm_csv_handoff(rfm: DataFrame, path: str) -> DataFrame:
    """Hand the customer table to the modelling stage as a headed CSV table and read it back
    with the 7 declared column types."""
    return csv_files.round_trip(rfm, path, schemas.CUSTOMER_RFM)


def run_rfm_csv_handoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_csv_handoff(run_customer_rfm(spark, tables_dir), new_work_dir(spark, "customer-rfm-csv"))


def run_customer_rfm_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the customer table sheet by sheet into fresh stored state."""
    from shopfloor.streaming.incremental import customer_rfm_incremental

    state = new_work_dir(spark, "customer-rfm-incremental")
    return customer_rfm_incremental(spark, tables.invoice_lines(spark, tables_dir), state)
