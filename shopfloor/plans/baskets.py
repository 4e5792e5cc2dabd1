"""Which products are bought in the same invoices, for cross-selling and shelf placement."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.plans import customers
from shopfloor.session import materialize

#: Companions listed for each product.
COMPANIONS = 10
#: Products of a basket that one task pairs with the whole basket; larger baskets are shared out.
SHARE = 1000
#: Pairs that one task forms and counts, which bounds the counts it holds.
PAIRS_PER_TASK = 2_000_000


def baskets(clean: DataFrame) -> DataFrame:
    """Each product of each invoice once: Invoice, StockCode."""
    return clean.select("Invoice", "StockCode").dropna().distinct()


def numbered_products(items: DataFrame) -> DataFrame:
    """Each product with the number of baskets that hold it, and a number that rises with its code."""
    held = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("held"))
    in_order = held.repartitionByRange("StockCode").sortWithinPartitions("StockCode")
    return materialize(in_order.withColumn("product", F.monotonically_increasing_id()))


def pair_counts(items: DataFrame, share: int = SHARE, pairs_per_task: int = PAIRS_PER_TASK) -> DataFrame:
    """How many baskets hold both StockCode and OtherCode, where StockCode comes first.

    Pairs are counted in the tasks that form them, so only counts are shuffled. As a task holds
    a count for each different pair, the number of tasks follows the pairs to form, not the much
    smaller baskets. A basket of more than ``share`` products is dealt to several tasks, each with
    a part of its products.
    """
    sizes = materialize(items.groupBy("Invoice").agg(F.count(F.lit(1)).alias("size")))
    pairs = sizes.agg(F.sum(F.col("size") * (F.col("size") - 1) / 2)).first()[0] or 0
    tasks = max(1, math.ceil(pairs / pairs_per_task))
    items = items.join(sizes.select("Invoice", F.ceil(F.col("size") / share).cast("int").alias("shares")), "Invoice")
    first = items.select("Invoice", "StockCode", F.pmod(F.xxhash64("StockCode"), "shares").cast("int").alias("share"))
    other = items.select(
        "Invoice", F.col("StockCode").alias("OtherCode"), F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share")
    )
    first, other = (side.repartition(tasks, "Invoice", "share") for side in (first, other))
    pairs = first.join(other, ["Invoice", "share"]).filter(F.col("StockCode") < F.col("OtherCode"))
    return pairs.groupBy("StockCode", "OtherCode").agg(F.count(F.lit(1)).alias("together"))


def bought_together(clean: DataFrame, companions: int = COMPANIONS, share: int = SHARE) -> DataFrame:
    """Per product, the ``companions`` products that share most baskets with it.

    share: of the baskets with StockCode, how many also hold OtherCode. lift: that share
    against OtherCode's share of all baskets. Ties go to the first code in byte order, and a
    product that was always bought alone has no row. Pairs are counted and ranked by the
    products' numbers, which take less room than their codes.
    """
    items = materialize(baskets(clean))
    products = numbered_products(items)
    total = items.agg(F.count_distinct("Invoice").alias("baskets"))
    numbers = items.join(products, "StockCode").select("Invoice", F.col("product").alias("StockCode"))
    both_ways = pair_counts(numbers, share).selectExpr(
        "stack(2, StockCode, OtherCode, together, OtherCode, StockCode, together) AS (product, other, together)"
    )
    most = Window.partitionBy("product").orderBy(F.desc("together"), "other")
    best = both_ways.withColumn("position", F.row_number().over(most)).filter(F.col("position") <= companions)
    best = best.join(products, "product").join(products.toDF("OtherCode", "other_held", "other"), "other")
    part = F.col("together") / F.col("held")
    return best.crossJoin(F.broadcast(total)).select(  # one row
        "StockCode", "position", "OtherCode", "together",
        part.alias("share"), (part / (F.col("other_held") / F.col("baskets"))).alias("lift"),
    )


def run_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(customers.run_clean_transactions(spark, tables_dir))
