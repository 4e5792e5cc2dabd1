"""How sales and customers develop over time: each department against the year before, and
customers followed by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfloor.functions.columns import exact_sum
from shopfloor.plans import customers, stores
from shopfloor.session import materialize


def store_dept_weekly_trend(sales: DataFrame) -> DataFrame:
    """Per store, department and ISO week: mean sales, and the same week a year earlier.

    Repeated rows count in the mean, so a week sent twice doesn't double. The ISO year can
    differ from the calendar year around New Year. Without that week in the year before,
    the comparison is NULL; no neighbouring week takes its place.
    """
    weeks = sales.groupBy(
        "Store", "Dept",
        F.extract(F.lit("YEAROFWEEK"), F.col("Date")).cast("int").alias("iso_year"),
        F.weekofyear("Date").cast("int").alias("iso_week"),
    ).agg((exact_sum("Weekly_Sales") / F.count(F.lit(1))).alias("sales"))
    year_before = Window.partitionBy("Store", "Dept", "iso_week").orderBy("iso_year").rangeBetween(-1, -1)
    return weeks.withColumn("prior_sales", F.first("sales").over(year_before)).select(
        "*",
        (F.col("sales") - F.col("prior_sales")).alias("change"),
        (F.col("sales") / F.col("prior_sales")).alias("ratio"),
    )


def customer_cohort_retention(clean: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many customers came back, and spend.

    Every cohort has a row for each month up to the last with any purchase, also where
    nobody bought. Lines are reduced to one row per customer and month first.
    """
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month")
    active = materialize(clean.groupBy("CustomerID", month.alias("month")).agg(exact_sum("LineTotal").alias("spent")))
    first = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    bought = active.join(first, "CustomerID").groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), exact_sum("spent").alias("revenue")
    )
    last = active.agg(F.max("month").alias("last"))
    every = sizes.crossJoin(F.broadcast(last)).select(  # one row
        "cohort", "cohort_size", F.explode(F.expr("sequence(cohort, last, INTERVAL 1 MONTH)")).alias("month")
    )
    came = F.coalesce("active_customers", F.lit(0).cast("long"))
    return every.join(bought, ["cohort", "month"], "left").select(
        "cohort",
        F.months_between("month", "cohort").cast("int").alias("months_since"),
        "cohort_size",
        came.alias("active_customers"),
        (came / F.col("cohort_size")).alias("retention"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


def run_store_dept_weekly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_dept_weekly_trend(stores.run_clean_store_sales(spark, tables_dir))


def run_customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_cohort_retention(customers.run_clean_transactions(spark, tables_dir))
