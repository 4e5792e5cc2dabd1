"""What customers are worth once their cancelled orders are taken off.

Spend counts purchases only, so a customer who orders much and sends it back looks as valuable
as one who keeps everything. Here cancellations are set against purchases, whether or not the
cancelled purchase is in the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.columns import EXACT_SUM_TYPE, starts_with
from shopfloor.operators.quantiles import exact_quantile
from shopfloor.plans.customers import TOP_FRACTION, clean_transactions, label_top
from shopfloor.session import materialize
from shopfloor.sources import tables


def cancellations(lines: DataFrame) -> DataFrame:
    """Lines of cancelled invoices that give money back to a known customer, and how much."""
    return lines.filter(
        starts_with("Invoice", "C") & (F.col("Quantity") < 0) & (F.col("Price") > 0)
        & F.col("CustomerID").isNotNull() & ~F.isnan("CustomerID")
    ).select(F.col("CustomerID").cast("long").alias("CustomerID"), (-F.col("Quantity") * F.col("Price")).alias("Refund"))


def customer_net_spend(lines: DataFrame) -> DataFrame:
    """One row per customer with purchases: Purchases, Refunds, Net, and whether purchases and
    net spend reach the top quarter of all customers (HighValue, NetHighValue).

    Both sums are exact, so neither they nor the labels depend on the order of the lines.
    """
    total = lambda column: F.sum(F.col(column).cast(EXACT_SUM_TYPE))
    bought = clean_transactions(lines).groupBy("CustomerID").agg(total("LineTotal").alias("bought"))
    returned = cancellations(lines).groupBy("CustomerID").agg(total("Refund").alias("returned"))
    returned = bought.join(returned, "CustomerID", "left").fillna(0, subset=["returned"])
    spend = materialize(returned.select(
        "CustomerID",
        F.col("bought").cast("double").alias("Purchases"),
        F.col("returned").cast("double").alias("Refunds"),
        (F.col("bought") - F.col("returned")).cast("double").alias("Net"),
    ))
    for value, label in (("Purchases", "HighValue"), ("Net", "NetHighValue")):
        spend = label_top(spend, value, label, exact_quantile(spend, value, fraction=TOP_FRACTION, out="threshold", rows="n"))
    return spend


def run_customer_net_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_net_spend(tables.invoice_lines(spark, tables_dir))
