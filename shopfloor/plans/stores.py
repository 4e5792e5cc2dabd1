"""The store job: join weekly department sales to store profiles and weekly conditions,
clean them, add calendar and promotion features, and label the top quarter of weeks
within each department.

Every step takes and returns DataFrames; the ``run_*`` functions read the three raw
tables from a folder and return one result each.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.functions.columns import flag, nan_to_null, row_sum
from shopfloor.operators import profiling
from shopfloor.operators.fill import forward_fill
from shopfloor.operators.quantiles import approx_quantile, exact_quantile
from shopfloor.session import materialize, new_work_dir
from shopfloor.sources import csv_files, tables

TOP_FRACTION = 0.75
MARKDOWN_PREFIX = "MarkDown"
FILLED_FORWARD = ["CPI", "Unemployment"]


class StoreTables(NamedTuple):
    """The inputs of the store job."""

    sales: DataFrame
    profiles: DataFrame
    conditions: DataFrame


def enrich_store_sales(sales: DataFrame, profiles: DataFrame, conditions: DataFrame) -> DataFrame:
    """Left-join sales to the store profile on Store and to the week's conditions on
    (Store, Date), keeping the sales' own IsHoliday.

    Nothing is filtered or de-duplicated: a repeated conditions row repeats the sales row,
    and unmatched rows keep NULLs. Spark picks the join strategy from measured sizes:
    profiles (one row per store) and conditions (one per store-week) are broadcast while
    small and shuffled on the join key otherwise.
    """
    return (
        sales.join(profiles, "Store", "left")
        .join(conditions.drop("IsHoliday"), ["Store", "Date"], "left")
        .select(*[f.name for f in schemas.ENRICHED_STORE_SALES.fields])
    )


def markdown_columns(df: DataFrame) -> list[str]:
    """Every column whose name starts with ``MarkDown``."""
    return [c for c in df.columns if c.startswith(MARKDOWN_PREFIX)]


def nan_as_null(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in every double column."""
    doubles = {f.name for f in df.schema.fields if f.dataType.typeName() == "double"}
    return df.select(*[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns])


def positive_sales(rows: DataFrame) -> DataFrame:
    """Rows with positive weekly sales; zero, negative, NULL and NaN sales go. Written as a
    plain comparison (NaN compares above every number in Spark, hence the second test) so
    the Parquet scan can skip row groups with it."""
    return nan_as_null(rows.filter((F.col("Weekly_Sales") > 0) & ~F.isnan("Weekly_Sales")))


def sold_weeks(sales: DataFrame) -> DataFrame:
    """(Store, Date) of the weeks in which a store has positive sales."""
    return positive_sales(sales).select("Store", "Date").distinct()


def filled_conditions(conditions: DataFrame, sold: DataFrame) -> DataFrame:
    """The weekly conditions with CPI and unemployment carried forward per store over weeks.

    Only values of ``sold`` weeks are carried: the cleaning drops all others. A week with such
    sales but without conditions gets a row. The fill runs on this small table, which the
    sales then join once.
    """
    weeks = nan_as_null(conditions).join(sold.withColumn("_sold", F.lit(True)), ["Store", "Date"], "full")
    return forward_fill(weeks, "Store", "Date", FILLED_FORWARD, F.col("_sold")).drop("_sold")


def _filled_sales(inputs: StoreTables) -> DataFrame:
    filled = filled_conditions(inputs.conditions, sold_weeks(inputs.sales))
    return enrich_store_sales(inputs.sales, inputs.profiles, filled)


def keep_complete_sales(filled: DataFrame) -> DataFrame:
    """Of joined and filled rows those with positive sales, CPI and unemployment; missing
    markdowns become zero."""
    kept = positive_sales(filled)
    return kept.fillna(0.0, subset=markdown_columns(kept)).dropna(how="any", subset=FILLED_FORWARD)


def clean_store_sales(inputs: StoreTables, counts: profiling.RowCounts | None = None) -> DataFrame:
    """Join the tables, keep positive sales, zero-fill markdowns, carry CPI and unemployment
    forward, and drop the rows still missing either. ``counts`` gets ``rows_before`` and
    ``rows_after`` once the result is written."""
    joined = _filled_sales(inputs)
    if counts is None:
        return keep_complete_sales(joined)
    return counts.taken("rows_after", keep_complete_sales(counts.taken("rows_before", joined)))


def store_forward_fill(inputs: StoreTables) -> DataFrame:
    """The positive-sales rows with CPI and unemployment carried forward, before any drop."""
    return positive_sales(_filled_sales(inputs)).select("Store", "Dept", "Date", "Weekly_Sales", *FILLED_FORWARD)


def add_calendar_and_promotion(clean: DataFrame) -> DataFrame:
    """Month, ISO week, total markdown and the promotion flag."""
    return clean.withColumns({
        "Month": F.month("Date").cast("int"),
        "WeekOfYear": F.weekofyear("Date").cast("int"),
        "TotalMarkDown": row_sum(markdown_columns(clean)),
    }).withColumn("HasPromotion", flag(F.col("TotalMarkDown") > 0))


def dept_sales_threshold(clean: DataFrame, fraction: float = TOP_FRACTION) -> DataFrame:
    """Per department: row count and the exact quantile of weekly sales."""
    return exact_quantile(clean, "Weekly_Sales", by=["Dept"], fraction=fraction, out="q75", rows="rows")


def label_high_sales(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """HighSales = 1 where weekly sales reach the department's threshold.

    The threshold table has one row per department; adaptive execution broadcasts it
    when it is small, and a department without a threshold (a NULL Dept) is labelled 0.
    """
    return (
        features.join(thresholds.select("Dept", "q75"), "Dept", "left")
        .withColumn("HighSales", flag(F.col("Weekly_Sales") >= F.col("q75")))
        .select(*[f.name for f in schemas.STORE_WEEK_FEATURES.fields])
    )


def store_week_features(
    inputs: StoreTables, fraction: float = TOP_FRACTION, counts: profiling.RowCounts | None = None
) -> DataFrame:
    """The full feature table: cleaned rows, calendar and promotion features, HighSales.

    The cleaned table is read for the thresholds and again for the labels, so it is written
    to the checkpoint folder once instead of replaying the joins and the fill each time.
    The thresholds are written too: their size then lets Spark broadcast them to the rows.
    """
    clean = materialize(add_calendar_and_promotion(clean_store_sales(inputs, counts)))
    return label_high_sales(clean, materialize(dept_sales_threshold(clean, fraction)))


def store_type_levels(df: DataFrame) -> list[str]:
    """Sorted distinct non-NULL store types; each becomes a column, so the driver needs them."""
    return sorted(r[0] for r in df.select("Type").where(F.col("Type").isNotNull()).distinct().collect())


def one_hot_drop_first(df: DataFrame, column: str, levels: list[str]) -> DataFrame:
    """One 0/1 column ``<column>_<level>`` per level after the first; NULL gives zeros."""
    return df.withColumns({f"{column}_{lv}": flag(F.col(column) == F.lit(lv)) for lv in sorted(levels)[1:]})


def encode_for_models(rows: DataFrame, levels: list[str]) -> DataFrame:
    """``rows`` with IsHoliday as 0 or 1 and the flags Type_B and Type_C, given all ``levels``
    of Type."""
    encoded = one_hot_drop_first(rows, "Type", levels)
    absent = [name for name in ("Type_B", "Type_C") if name not in encoded.columns]
    return encoded.withColumns({name: F.lit(0) for name in absent} | {"IsHoliday": F.col("IsHoliday").cast("int")})


def store_model_input(features: DataFrame) -> DataFrame:
    """The twelve numeric features and HighSales per feature row, keyed by Store, Dept and
    Date. Rows missing Size, Temperature or Fuel_Price are dropped, never filled."""
    encoded = encode_for_models(features, store_type_levels(features))
    return encoded.dropna(how="any", subset=["Size", "Temperature", "Fuel_Price"]).select(
        "Store", "Dept", "Date", "Size", "Temperature", "Fuel_Price", "CPI", "Unemployment",
        "TotalMarkDown", "HasPromotion", "Month", "WeekOfYear", "IsHoliday", "Type_B", "Type_C", "HighSales",
    )


def missing_feature_rows() -> Column:
    """Aggregate: how many feature rows the model input drops for a missing feature."""
    return F.count_if(F.col("Size").isNull() | F.col("Temperature").isNull() | F.col("Fuel_Price").isNull())


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------


def read_inputs(spark: SparkSession, tables_dir: str) -> StoreTables:
    return StoreTables(
        tables.weekly_dept_sales(spark, tables_dir),
        tables.store_profiles(spark, tables_dir),
        tables.store_conditions(spark, tables_dir),
    )


def read_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_store_sales(*read_inputs(spark, tables_dir))


def run_enrich_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_enriched(spark, tables_dir)


def run_clean_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_store_sales(read_inputs(spark, tables_dir))


def run_store_forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_forward_fill(read_inputs(spark, tables_dir))


def run_store_week_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return store_week_features(read_inputs(spark, tables_dir))


def run_store_cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted in one run of the joins and the cleaning, whose rows are not kept."""
    counts = profiling.RowCounts(spark)
    clean_store_sales(read_inputs(spark, tables_dir), counts).write.format("noop").mode("overwrite").save()
    return counts.cleaning()


def run_dept_sales_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = materialize(clean_store_sales(read_inputs(spark, tables_dir)))
    return dept_sales_threshold(clean)


def run_dept_sales_threshold_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = clean_store_sales(read_inputs(spark, tables_dir))
    return approx_quantile(clean, "Weekly_Sales", by=["Dept"], fraction=TOP_FRACTION, out="q75", rows="rows")


def run_store_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.class_balance(run_store_week_features(spark, tables_dir), "HighSales")


def run_store_type_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    profiles = tables.store_profiles(spark, tables_dir)
    return one_hot_drop_first(profiles, "Type", store_type_levels(profiles)).drop("Size")


def run_store_model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table; prints how many rows a missing feature cost."""
    features = materialize(run_store_week_features(spark, tables_dir))
    features.agg(missing_feature_rows().alias("rows_dropped")).show()
    return store_model_input(features)


def run_preview_store_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(run_store_week_features(spark, tables_dir), ["Store", "Date", "Dept", "Weekly_Sales"])


def read_csv_inputs(spark: SparkSession, csv_dir: str, null_value: str = "NA") -> StoreTables:
    """The three tables from headed CSV folders or files (``<csv_dir>/<table>.csv``), read with
    the declared schemas; ``NA`` and empty fields are missing values."""
    return StoreTables(*[
        csv_files.read_csv(spark, f"{csv_dir.rstrip('/')}/{name}.csv", schemas.INPUTS[name], null_value)
        for name in ("weekly_dept_sales", "store_profiles", "store_conditions")
    ])


def read_store_csv(spark: SparkSession, csv_dir: str, null_value: str = "NA") -> DataFrame:
    """The joined store rows from CSV files."""
    return enrich_store_sales(*read_csv_inputs(spark, csv_dir, null_value))


def feature_csv_handoff(features: DataFrame, path: str) -> DataFrame:
    """Hand the feature table to the modelling stage as a headed CSV table and read it back
    with the 21 declared column types."""
    return csv_files.round_trip(features, path, schemas.STORE_WEEK_FEATURES)


def run_feature_csv_handoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "store-week-features-csv")
    return feature_csv_handoff(run_store_week_features(spark, tables_dir), path)
