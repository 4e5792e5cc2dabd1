"""What each department of each store will sell in the coming weeks, for ordering stock.

A department's usual sales in its store are multiplied by the season: how the same week went
a year earlier, against the usual, in that department over all stores. One store's single
week is noisy, while the season is shared, so this is closer than last year's sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.columns import exact_sum
from shopfloor.plans import stores
from shopfloor.session import materialize

WEEKS_AHEAD = 8
#: Whole years, so that each season counts equally in what is usual.
LEARNED_DAYS = 728
#: The same weekday and season one year on.
YEAR_DAYS = 364
#: A department's own season counts as much as that of all departments once so many stores show it.
EVEN_STORES = 10


def weekly_sales(features: DataFrame) -> DataFrame:
    """One row per Store, Dept and Date; repeats and corrections are averaged, not added."""
    return features.groupBy("Store", "Dept", "Date").agg((exact_sum("Weekly_Sales") / F.count(F.lit(1))).alias("sales"))


def expected_sales(known: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (Store, Dept, Date and more) with a column ``forecast`` learned from ``known``.

    A department new to its store is expected to sell what it does elsewhere, scaled by how
    the store's other departments compare. Without any known sales the forecast is 0.
    """
    usual = known.groupBy("Store", "Dept").agg(F.avg("sales").alias("usual"))
    elsewhere = usual.groupBy("Dept").agg(F.avg("usual").alias("elsewhere"))
    scale = usual.join(elsewhere, "Dept").groupBy("Store").agg(F.avg(F.col("usual") / F.col("elsewhere")).alias("scale"))
    anywhere = usual.agg(F.avg("usual").alias("anywhere"))

    rates = known.join(usual, ["Store", "Dept"]).groupBy("Dept", "Date").agg(
        F.sum(F.col("sales") / F.col("usual")).alias("rates"), F.count(F.lit(1)).alias("stores")
    )
    year_on = rates.withColumn("Date", F.date_add("Date", YEAR_DAYS))
    all_depts = year_on.groupBy("Date").agg((F.sum("rates") / F.sum("stores")).alias("season"))
    sales = (
        wanted.join(usual, ["Store", "Dept"], "left").join(elsewhere, "Dept", "left").join(scale, "Store", "left")
        .join(year_on, ["Dept", "Date"], "left").join(all_depts, "Date", "left")
        .crossJoin(F.broadcast(anywhere))  # one row
    )
    newcomer = F.coalesce("elsewhere", "anywhere") * F.coalesce("scale", F.lit(1.0))
    own_season = (F.col("rates") + EVEN_STORES * F.col("season")) / (F.col("stores") + EVEN_STORES)
    forecast = F.coalesce("usual", newcomer, F.lit(0.0)) * F.coalesce(own_season, "season", F.lit(1.0))
    return sales.select(*wanted.columns, forecast.alias("forecast"))


def dept_sales_forecast(features: DataFrame) -> DataFrame:
    """Store, Dept, Date, sales and forecast for the last and the coming ``WEEKS_AHEAD`` weeks.

    The last recorded weeks test the method: their forecast knows only what came before
    them. Coming weeks are learned from all sales, and their ``sales`` is null.
    """
    weekly = materialize(weekly_sales(features))
    last = F.lit(weekly.agg(F.max("Date")).first()[0]).cast("date")
    until = lambda day: weekly.filter((F.col("Date") <= day) & (F.col("Date") > F.date_sub(day, LEARNED_DAYS)))
    test_start = F.date_sub(last, 7 * WEEKS_AHEAD)
    tested = expected_sales(until(test_start), weekly.filter(F.col("Date") > test_start))
    weeks = F.explode(F.array(*[F.date_add(last, 7 * week) for week in range(1, WEEKS_AHEAD + 1)]))
    coming = weekly.select("Store", "Dept").distinct().select(
        "Store", "Dept", weeks.alias("Date"), F.lit(None).cast("double").alias("sales")
    )
    return tested.unionByName(expected_sales(until(last), coming))


def run_dept_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dept_sales_forecast(stores.run_store_week_features(spark, tables_dir))
