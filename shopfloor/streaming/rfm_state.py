"""Mergeable customer state for streaming and incremental RFM.

A batch of clean lines is reduced to three small tables:

- per customer: latest purchase, exact spend (decimal), line count, and the first line
  with a country (line number and country);
- distinct (customer, invoice) pairs;
- distinct (customer, product) pairs.

Merging any set of batches and re-aggregating gives exactly what a full rebuild gives:
maxima, sums and minima combine across batches, and distinct counts are counts over the
union of the pair sets. Spend stays decimal until the very end, so the result does not
depend on how lines were batched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.columns import EXACT_SUM_TYPE, elapsed_whole_days, flag, plus_one_day
from shopfloor.plans.customers import TOP_FRACTION, first_country, spend_threshold
from shopfloor import schemas

CUSTOMER_PART = "customers"
INVOICE_PAIRS = "invoice_pairs"
PRODUCT_PAIRS = "product_pairs"


def batch_partials(clean: DataFrame) -> dict[str, DataFrame]:
    per_customer = clean.groupBy("CustomerID").agg(
        F.max("InvoiceDate").alias("last_purchase"),
        F.sum(F.col("LineTotal").cast(EXACT_SUM_TYPE)).alias("spend"),
        F.count(F.lit(1)).alias("lines"),
    ).join(first_country(clean), "CustomerID", "left")
    invoices = clean.filter(F.col("Invoice").isNotNull()).select("CustomerID", "Invoice").distinct()
    products = clean.filter(F.col("StockCode").isNotNull()).select("CustomerID", "StockCode").distinct()
    return {CUSTOMER_PART: per_customer, INVOICE_PAIRS: invoices, PRODUCT_PAIRS: products}


def merge_customers(parts: DataFrame) -> DataFrame:
    """Combine per-customer partials from any number of batches."""
    return parts.groupBy("CustomerID").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("spend").alias("spend"),
        F.sum("lines").alias("lines"),
        F.min("first_line").alias("first_line"),
        F.min_by(F.col("Country"), F.col("first_line")).alias("Country"),
    )


def distinct_counts(pairs: DataFrame, value: str, out: str) -> DataFrame:
    return pairs.groupBy("CustomerID").agg(F.count_distinct(value).alias(out))


def rfm_from_state(customers: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """The labelled customer table from merged state: snapshot, Recency, distinct counts
    and the spend threshold are all computed over the whole state."""
    merged = merge_customers(customers)
    return labelled_customers(
        merged.join(distinct_counts(invoices, "Invoice", "Frequency"), "CustomerID", "left")
        .join(distinct_counts(products, "StockCode", "DistinctProducts"), "CustomerID", "left")
    )


def labelled_customers(totals: DataFrame) -> DataFrame:
    """The labelled customer table from one row of totals per customer: last_purchase, spend,
    Country, Frequency and DistinctProducts."""
    snapshot = totals.agg(plus_one_day(F.max("last_purchase")).alias("snapshot"))
    table = (
        totals.crossJoin(F.broadcast(snapshot))
        .select(
            "CustomerID",
            elapsed_whole_days("last_purchase", "snapshot").alias("Recency"),
            F.coalesce("Frequency", F.lit(0)).cast("bigint").alias("Frequency"),
            F.col("spend").cast("double").alias("Monetary"),
            F.coalesce("DistinctProducts", F.lit(0)).cast("bigint").alias("DistinctProducts"),
            "Country",
        )
    )
    threshold = spend_threshold(table, TOP_FRACTION).select("threshold")
    return (
        table.crossJoin(F.broadcast(threshold))
        .withColumn("HighValue", flag(F.col("Monetary") >= F.col("threshold")))
        .select(*[f.name for f in schemas.CUSTOMER_RFM.fields])
    )
