"""Incremental jobs: merge new slices of input into stored state and keep the published
table equal to what a full rebuild would give.

- ``customer_rfm_incremental`` merges invoice lines one sheet at a time. Each sheet adds
  its partials to the stored state under its own name; a sheet already recorded is
  skipped, so rerunning after a stop neither loses nor double-counts lines. The snapshot
  and the spend threshold are recomputed over the merged state.
- ``store_week_features_incremental`` takes batches of new weeks (and late rows for
  earlier weeks). A row can change the forward fill of its store from its week on, so only
  those weeks of that store are written again. It can also move its department's threshold,
  which relabels earlier rows: thresholds are stored beside the rows, and labels are set on
  reading, so a moved threshold rewrites one row instead of a department.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor import schemas
from shopfloor.plans import stores
from shopfloor.plans.customers import clean_transactions
from shopfloor.streaming.store import BatchStore
from shopfloor.streaming.transactions import record_rfm_batch, rfm_from_store


def customer_rfm_incremental(
    spark: SparkSession, lines: DataFrame, state_dir: str, sheets: Iterable[str] | None = None
) -> DataFrame:
    """Merge ``lines`` sheet by sheet (ascending name) into the stored customer state and
    publish the labelled customer table after each sheet."""
    store = BatchStore(spark, f"{state_dir}/state")
    names = sorted(sheets) if sheets is not None else sorted(
        r.Sheet for r in lines.select("Sheet").distinct().collect()
    )
    for name in names:
        if name in store.done():
            continue
        record_rfm_batch(store, clean_transactions(lines.filter(F.col("Sheet") == name)), name)
        store.publish("customer_rfm", rfm_from_store(store))
    if names and not store.is_current("customer_rfm"):
        store.publish("customer_rfm", rfm_from_store(store))
    return store.published("customer_rfm") if names else rfm_from_store(store)


#: From which week on a batch has written the rows of a store again.
_REFILLED = T.StructType([
    T.StructField("Store", T.LongType()), T.StructField("since", T.DateType()), T.StructField("batch_no", T.IntegerType())
])
_SOLD = T.StructType([T.StructField("Store", T.LongType()), T.StructField("Date", T.DateType())])
_ROWS = T.StructType([f for f in schemas.STORE_WEEK_FEATURES.fields if f.name != "HighSales"] + [_REFILLED["batch_no"]])
_THRESHOLDS = T.StructType([schemas.STORE_WEEK_FEATURES["Dept"], T.StructField("q75", T.DoubleType()), _REFILLED["batch_no"]])


def _current_rows(store: BatchStore, running: str | None = None) -> DataFrame:
    """The stored rows that no later batch has written again."""
    later = Window.partitionBy("Store").orderBy("batch_no").rowsBetween(1, Window.unboundedFollowing)
    refilled = store.read("refilled", _REFILLED, running).select("Store", "batch_no", F.min("since").over(later).alias("until"))
    rows = store.read("rows", _ROWS, running).join(refilled, ["Store", "batch_no"])
    return rows.filter("until IS NULL OR Date < until").drop("until", "batch_no")


def _add_batch(store: BatchStore, batch: str, sales: DataFrame, conditions: DataFrame, profiles: DataFrame) -> None:
    number = F.lit(len(store.done())).alias("batch_no")
    store.write("weekly_dept_sales", batch, sales)
    store.write("store_conditions", batch, conditions)
    store.write("sold_weeks", batch, stores.sold_weeks(sales))
    touched = sales.select("Store", "Date").unionByName(conditions.select("Store", "Date")).dropna()
    store.write("refilled", batch, touched.groupBy("Store").agg(F.min("Date").alias("since")).select("Store", "since", number))

    since = store.read_batch("refilled", _REFILLED, batch).drop("batch_no")
    first = since.agg(F.min("since")).first()[0]  # lets the scan of the sales skip earlier weeks
    of_stores = lambda table, schema: store.read(table, schema, batch).join(since, "Store", "left_semi")
    filled = stores.filled_conditions(of_stores("store_conditions", schemas.STORE_CONDITIONS), of_stores("sold_weeks", _SOLD))
    again = store.read("weekly_dept_sales", schemas.WEEKLY_DEPT_SALES, batch).filter(F.col("Date") >= F.lit(first))
    again = again.join(since, "Store").filter(F.col("Date") >= F.col("since")).drop("since")
    rows = stores.keep_complete_sales(stores.enrich_store_sales(again, profiles, filled))
    store.write("rows", batch, stores.add_calendar_and_promotion(rows).select("*", number))

    departments = store.read_batch("rows", _ROWS, batch).select("Dept").distinct()
    moved = stores.dept_sales_threshold(_current_rows(store, batch).join(departments, "Dept", "left_semi"))
    store.write("thresholds", batch, moved.select("Dept", "q75", number))
    store.mark_done(batch)


def read_store_week_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The feature table as of the last recorded batch."""
    store = BatchStore(spark, f"{state_dir}/state")
    latest = store.read("thresholds", _THRESHOLDS).groupBy("Dept").agg(F.max_by("q75", "batch_no").alias("q75"))
    return stores.label_high_sales(_current_rows(store), latest)


def store_week_features_incremental(
    spark: SparkSession,
    batches: Iterable[tuple[str, DataFrame, DataFrame]],
    profiles: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Apply ``(batch_id, sales_rows, condition_rows)`` batches in order and return the stored
    feature table; batches already recorded are skipped.

    A batch rewrites the rows of its own stores from its earliest week on, and recomputes the
    thresholds of the departments among them, which reads two columns of their history. Rows
    keep the store profile they were written with, so ``profiles`` should stay the same.
    """
    store = BatchStore(spark, f"{state_dir}/state")
    for batch, sales, conditions in batches:
        if batch not in store.done():
            _add_batch(store, batch, sales, conditions, profiles)
    return read_store_week_features(spark, state_dir)
