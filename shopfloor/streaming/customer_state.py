"""What a stream remembers of each customer, as keyed state.

The state of a customer holds the totals so far and which invoices and products have been seen,
so a batch of lines only touches the state of its own customers, however long the history is. A
customer is dealt into ``SHARES`` keys by invoice and product: their totals add up, and one with
a large part of all lines doesn't keep a single task busy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.columns import EXACT_SUM_TYPE

SHARES = 16

#: Keyed state needs the on-disk store. Space isn't reserved ahead, as most partitions are small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def updated_totals(clean: DataFrame) -> DataFrame:
    """From a stream of clean lines: the new totals of every share of a customer that has any.

    Each line comes once for its invoice and once for its product; dates, spend and countries
    are taken from the one for its invoice.
    """
    bought = F.explode(F.array(
        F.struct(F.lit("invoice").alias("kind"), F.col("Invoice").alias("value")),
        F.struct(F.lit("product").alias("kind"), F.col("StockCode").alias("value")),
    ))
    lines = clean.select(
        "CustomerID", "line_no", "InvoiceDate", F.col("LineTotal").cast(EXACT_SUM_TYPE).alias("spend"), "Country", bought.alias("b")
    ).select("*", "b.*").drop("b")
    lines = lines.withColumn("share", F.pmod(F.xxhash64("kind", "value"), F.lit(SHARES)).cast("int"))
    once = lambda column: F.when(F.col("kind") == "invoice", F.col(column))
    seen = lambda kind: F.size(F.collect_set(F.when(F.col("kind") == kind, F.col("value")))).cast("long")
    placed = F.when((F.col("kind") == "invoice") & F.col("Country").isNotNull(), F.struct("line_no", "Country"))
    return lines.groupBy("CustomerID", "share").agg(
        F.max(once("InvoiceDate")).alias("last_purchase"),
        F.coalesce(F.sum(once("spend")), F.lit(0)).cast(EXACT_SUM_TYPE).alias("spend"),
        F.min(placed).alias("first"),
        seen("invoice").alias("invoices"),
        seen("product").alias("products"),
    ).select(
        "CustomerID", "share", "last_purchase", "spend", F.col("first.line_no").alias("first_line"), "first.Country", "invoices", "products"
    )


def with_state_settings(spark: SparkSession, run) -> None:
    """Call ``run`` while the session uses the on-disk state store."""
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        run()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def merge_updates(before: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The totals of all shares: updated ones replace their earlier row."""
    if before is None:
        return updates
    return before.join(updates, ["CustomerID", "share"], "left_anti").unionByName(updates)


def add_up(parts: DataFrame) -> DataFrame:
    """One row per customer: last_purchase, spend, first_line, Country, Frequency, DistinctProducts."""
    return parts.groupBy("CustomerID").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("spend").cast(EXACT_SUM_TYPE).alias("spend"),
        F.min("first_line").alias("first_line"),
        F.min_by("Country", "first_line").alias("Country"),
        F.sum("invoices").alias("Frequency"),
        F.sum("products").alias("DistinctProducts"),
    ).filter("last_purchase IS NOT NULL")
