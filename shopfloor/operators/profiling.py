"""Profiling steps: audits, class balance, summaries, shapes, NULL/NaN profiles, previews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor.operators.quantiles import approx_quantiles, exact_quantiles

SUMMARY_STATISTICS = ["count", "mean", "std", "min", "25%", "50%", "75%", "max"]


def row_count(df: DataFrame, alias: str) -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))


class RowCounts:
    """Counts of rows, taken while a job writes its result, so that nothing runs a second time.

    A count belongs into the part of a plan that ends in the write: rows that are yet to be
    shuffled can be counted twice when an executor is lost.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._observed: dict[str, Observation] = {}

    def taken(self, name: str, df: DataFrame, rows: Column | None = None) -> DataFrame:
        """``df``, whose rows (or what ``rows`` aggregates) will be counted as ``name``."""
        self._observed[name] = Observation()
        return df.observe(self._observed[name], (F.count(F.lit(1)) if rows is None else rows).alias("rows"))

    def __getitem__(self, name: str) -> int:
        """The count; waits until something has run the plan that holds it."""
        return self._observed[name].get.get("rows") or 0

    def cleaning(self, before: int | None = None) -> DataFrame:
        """``rows_before`` and ``rows_after`` a cleaning step, and the difference."""
        before, after = self["rows_before"] if before is None else before, self["rows_after"]
        return self.spark.createDataFrame(
            [(before, after, before - after)], "rows_before long, rows_after long, rows_dropped long"
        )


def cleaning_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after a cleaning step, and the difference."""
    return (
        row_count(before, "rows_before")
        .crossJoin(row_count(after, "rows_after"))
        .withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))
    )


def class_balance(df: DataFrame, label: str, digits: int = 3) -> DataFrame:
    """Rows and share of rows per label value, the share rounded half-to-even."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(label, "rows", F.bround(F.col("rows") / F.col("_total"), digits).alias("share"))
        .orderBy(label)
    )


def table_shape(df: DataFrame, name: str, columns: int | None = None) -> DataFrame:
    """One row: a dataset name, its row count and its column count."""
    ncols = len(df.columns) if columns is None else columns
    return df.agg(
        F.lit(name).alias("dataset"),
        F.count(F.lit(1)).alias("rows"),
        F.lit(ncols).cast("int").alias("columns"),
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, NULLs and NaNs per column, in one pass over the table."""
    float_types = (T.DoubleType, T.FloatType)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_{f.name}"))
        if isinstance(f.dataType, float_types):
            aggs.append(F.count_if(F.isnan(F.col(f.name))).alias(f"x_{f.name}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x_{f.name}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n_{f.name}").alias("nulls"),
                F.col(f"x_{f.name}").alias("nans"),
            )
            for f in df.schema.fields
        ]
    )
    return wide.select(F.col("_rows").alias("rows"), F.inline(entries)).select(
        F.lit(table_name).alias("table_name"), "column_name", "rows", "nulls", "nans"
    )


def _long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot(
        [], list(columns), "_column", "_value"
    )


def describe(df: DataFrame, columns: Sequence[str], approximate: bool = False, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column, one row per statistic.

    Quartiles interpolate linearly between order statistics; with ``approximate`` they
    come from a sketch with rank error at most ``n / accuracy``.
    """
    long = _long(df, columns).filter(F.col("_value").isNotNull())
    moments = long.groupBy("_column").agg(
        F.count(F.lit(1)).cast("double").alias("count"),
        F.avg("_value").alias("mean"),
        F.stddev_samp("_value").alias("std"),
        F.min("_value").alias("min"),
        F.max("_value").alias("max"),
    )
    quartiles = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
    if approximate:
        q = approx_quantiles(long, "_value", quartiles, by=["_column"], accuracy=accuracy)
    else:
        q = exact_quantiles(long, "_value", quartiles, by=["_column"])
    stats = moments.join(q.drop("rows"), "_column", "left")
    tall = stats.unpivot(["_column"], SUMMARY_STATISTICS, "statistic", "_stat")
    order = F.array_position(F.array(*[F.lit(s) for s in SUMMARY_STATISTICS]), F.col("statistic"))
    return (
        tall.groupBy("statistic")
        .pivot("_column", list(columns))
        .agg(F.first("_stat"))
        .withColumn("_order", order)
        .orderBy("_order")
        .drop("_order")
    )


def preview(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)
