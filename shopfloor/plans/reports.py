"""Reports over the two feature tables and the raw inputs: shapes, NULL/NaN profiles and
the sales and customer breakdowns an analyst reads next to the model results."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.operators import profiling
from shopfloor.plans import customers, stores
from shopfloor.sources import tables


def high_sales_by_store_type(features: DataFrame) -> DataFrame:
    """Per store type (NULL as its own group): rows, stores, top-quarter rate, mean sales."""
    return features.groupBy("Type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("Store").alias("stores"),
        F.avg("HighSales").alias("high_sales_rate"),
        F.avg("Weekly_Sales").alias("mean_sales"),
    )


def holiday_sales_lift(features: DataFrame) -> DataFrame:
    """Per department: mean weekly sales in holiday weeks against other weeks."""
    holiday = F.col("IsHoliday")
    return (
        features.groupBy("Dept")
        .agg(
            F.count_if(holiday).alias("holiday_rows"),
            F.count_if(~holiday).alias("other_rows"),
            F.avg(F.when(holiday, F.col("Weekly_Sales"))).alias("holiday_mean"),
            F.avg(F.when(~holiday, F.col("Weekly_Sales"))).alias("other_mean"),
        )
        .withColumn("lift", F.try_divide(F.col("holiday_mean"), F.col("other_mean")))
    )


def promotion_sales_effect(features: DataFrame) -> DataFrame:
    """Per store type and promotion flag: rows, mean sales, top-quarter rate, mean markdown."""
    return features.groupBy("Type", "HasPromotion").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("Weekly_Sales").alias("mean_sales"),
        F.avg("HighSales").alias("high_sales_rate"),
        F.avg("TotalMarkDown").alias("mean_markdown"),
    )


def rfm_by_country(rfm: DataFrame) -> DataFrame:
    """Per country exactly as stored (NULL as its own group): customers, high-value
    customers, total spend and mean frequency."""
    return rfm.groupBy("Country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("HighValue").cast("bigint").alias("high_value"),
        F.sum("Monetary").alias("monetary"),
        F.avg("Frequency").alias("mean_frequency"),
    )


def high_value_by_frequency(rfm: DataFrame) -> DataFrame:
    """Per purchase frequency: customers, high-value rate, mean recency and products."""
    return rfm.groupBy("Frequency").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("HighValue").alias("high_value_rate"),
        F.avg("Recency").alias("mean_recency"),
        F.avg("DistinctProducts").alias("mean_distinct_products"),
    )


def run_high_sales_by_store_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_sales_by_store_type(stores.run_store_week_features(spark, tables_dir))


def run_holiday_sales_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return holiday_sales_lift(stores.run_store_week_features(spark, tables_dir))


def run_promotion_sales_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotion_sales_effect(stores.run_store_week_features(spark, tables_dir))


def run_rfm_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_by_country(customers.run_customer_rfm(spark, tables_dir))


def run_high_value_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return high_value_by_frequency(customers.run_customer_rfm(spark, tables_dir))


def run_output_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the store-week feature table and the customer table."""
    return profiling.table_shape(stores.run_store_week_features(spark, tables_dir), "store_weeks").unionByName(
        profiling.table_shape(customers.run_customer_rfm(spark, tables_dir), "customers")
    )


def run_input_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and columns of the joined store rows and of the raw invoice lines (the eight
    columns of the source workbooks, without the source position and sheet)."""
    raw = tables.invoice_lines(spark, tables_dir).drop("line_no", "Sheet")
    return profiling.table_shape(stores.read_enriched(spark, tables_dir), "store_weeks_joined").unionByName(
        profiling.table_shape(raw, "invoice_lines_raw")
    )


def run_input_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, NULLs and NaNs per column of every raw input, one pass per table."""
    parts = [profiling.null_profile(tables.read_table(spark, tables_dir, name), name) for name in schemas.INPUTS]
    return reduce(DataFrame.unionByName, parts)
