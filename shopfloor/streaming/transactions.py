"""Streaming jobs over invoice lines arriving as Parquet files.

- ``clean_transactions_stream``: two exactly-once file-sink queries over the same source,
  one appending kept lines and one appending rejected lines with their reason. Each has
  its own checkpoint, so a restart resumes where the sink's commit log stops.
- ``daily_revenue_stream``: each micro-batch is reduced to small mergeable partials,
  written per batch id (a re-run batch replaces its own output), then the days it touched
  are republished from their partials.
- ``customer_rfm_stream``: keyed state holds what each customer has bought so far, and each
  micro-batch updates only the customers it has lines of.

Nothing is dropped for lateness, so lines of any age still update their day or customer; the
result after the whole input has arrived equals the batch job's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfloor import schemas
from shopfloor.functions.columns import EXACT_SUM_TYPE
from shopfloor.plans.customers import clean_transactions, reject_reason
from shopfloor.session import materialize
from shopfloor.sources import outputs
from shopfloor.sources.outputs import path_exists
from shopfloor.streaming import customer_state, rfm_state
from shopfloor.streaming.store import BatchStore


def read_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Invoice lines from Parquet files appearing in ``source_dir``, with the declared
    schema (a file of another shape fails the query)."""
    reader = spark.readStream.schema(schemas.INVOICE_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run(query_builder, available_now: bool = True):
    query = query_builder.trigger(availableNow=True).start() if available_now else query_builder.start()
    query.awaitTermination()
    return query


# ---------------------------------------------------------------------------
# Clean lines and rejects
# ---------------------------------------------------------------------------

REJECTS_SCHEMA = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("Invoice", T.StringType()),
    T.StructField("CustomerID", T.DoubleType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("reason", T.StringType()),
])


def clean_transactions_stream(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Process every file now in ``source_dir``; return the kept and rejected tables."""
    kept_path, rejects_path = f"{state_dir}/kept", f"{state_dir}/rejects"
    lines = read_line_stream(spark, source_dir, files_per_batch)
    kept = (
        clean_transactions(lines)
        .writeStream.format("parquet")
        .option("path", kept_path)
        .option("checkpointLocation", f"{state_dir}/_checkpoints/kept")
        .outputMode("append")
    )
    rejects = (
        lines.withColumn("reason", reject_reason())
        .filter(F.col("reason").isNotNull())
        .select(*[f.name for f in REJECTS_SCHEMA.fields])
        .writeStream.format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", f"{state_dir}/_checkpoints/rejects")
        .outputMode("append")
    )
    _run(kept)
    _run(rejects)
    return (
        spark.read.schema(schemas.CLEAN_TRANSACTIONS).parquet(kept_path),
        spark.read.schema(REJECTS_SCHEMA).parquet(rejects_path),
    )


# ---------------------------------------------------------------------------
# Revenue per day
# ---------------------------------------------------------------------------

_DAY_PARTS = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("Invoice", T.StringType()),
    T.StructField("CustomerID", T.LongType()),
    T.StructField("revenue", EXACT_SUM_TYPE),
    T.StructField("lines", T.LongType()),
    T.StructField("month", T.StringType()),
    T.StructField("batch", T.StringType()),
])
DAILY_REVENUE = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("lines", T.LongType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("customers", T.LongType()),
])


def daily_revenue(clean: DataFrame) -> DataFrame:
    """The same result as a batch job over clean lines."""
    return clean.groupBy(F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(F.col("LineTotal").cast(EXACT_SUM_TYPE)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("Invoice").alias("invoices"),
        F.count_distinct("CustomerID").alias("customers"),
    )


class DailyRevenueState:
    """Partials laid out by calendar month as ``parts/month=<m>/batch=<id>``.

    Lines are added up per day, invoice and customer, so one pass over a batch gives all that
    sums and distinct counts need. A batch writes only the months it holds (one file per month,
    replacing its own partitions if it runs again) and then recomputes and republishes only the
    days of those months, reading the partials of those months alone. The work per batch
    therefore follows the batch and the history of the months it touches, not the whole
    history; late lines simply touch an earlier month.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ledger = BatchStore(spark, f"{self.root}/ledger")

    def _write(self, table: str, df: DataFrame, *folders: str) -> None:
        (
            df.repartition("month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*folders)
            .parquet(f"{self.root}/{table}")
        )

    def record(self, clean: DataFrame, batch: str) -> None:
        parts = clean.groupBy(F.to_date("InvoiceDate").alias("day"), "Invoice", "CustomerID").agg(
            F.sum(F.col("LineTotal").cast(EXACT_SUM_TYPE)).alias("revenue"), F.count(F.lit(1)).alias("lines")
        )
        parts = parts.withColumn("month", F.date_format("day", "yyyy-MM")).withColumn("batch", F.lit(batch))
        self._write("parts", parts, "month", "batch")
        self.ledger.mark_done(batch)

    def refresh(self, batch: str) -> None:
        """Publish the days of all months that ``batch`` has lines of."""
        parts = self.spark.read.schema(_DAY_PARTS).parquet(f"{self.root}/parts")
        # A short list, as a batch spans a bounded range of dates.
        months = [r.month for r in parts.filter(F.col("batch") == batch).select("month").distinct().collect()]
        if not months:
            return
        known = parts.filter(F.col("month").isin(months) & F.col("batch").isin(self.ledger.done()))
        rows = known.groupBy("day").agg(
            F.sum("revenue").cast("double").alias("revenue"),
            F.sum("lines").alias("lines"),
            F.count_distinct("Invoice").alias("invoices"),
            F.count_distinct("CustomerID").alias("customers"),
        )
        self._write("published", rows.withColumn("month", F.date_format("day", "yyyy-MM")), "month")

    def published(self) -> DataFrame:
        schema = T.StructType(list(DAILY_REVENUE.fields) + [T.StructField("month", T.StringType())])
        if path_exists(self.spark, f"{self.root}/published"):
            df = self.spark.read.schema(schema).parquet(f"{self.root}/published")
        else:
            df = self.spark.createDataFrame([], schema)
        return df.select(*[f.name for f in DAILY_REVENUE.fields])


def daily_revenue_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Revenue, lines, invoices and customers per calendar day, kept current as lines
    arrive. Day partials are never dropped, so a line dated 30 days (or any time) before
    the latest seen line still updates its day; each batch refreshes only its own days."""
    state = DailyRevenueState(spark, f"{state_dir}/days")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        name = f"{batch_id:08d}"
        state.record(clean_transactions(batch), name)
        state.refresh(name)

    lines = read_line_stream(spark, source_dir, files_per_batch)
    _run(
        lines.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{state_dir}/_checkpoints/days")
    )
    return state.published()


# ---------------------------------------------------------------------------
# Customer RFM
# ---------------------------------------------------------------------------

_PART_SCHEMAS = {
    rfm_state.CUSTOMER_PART: T.StructType([
        T.StructField("CustomerID", T.LongType()),
        T.StructField("last_purchase", T.TimestampNTZType()),
        T.StructField("spend", EXACT_SUM_TYPE),
        T.StructField("lines", T.LongType()),
        T.StructField("first_line", T.LongType()),
        T.StructField("Country", T.StringType()),
    ]),
    rfm_state.INVOICE_PAIRS: T.StructType([
        T.StructField("CustomerID", T.LongType()), T.StructField("Invoice", T.StringType())
    ]),
    rfm_state.PRODUCT_PAIRS: T.StructType([
        T.StructField("CustomerID", T.LongType()), T.StructField("StockCode", T.StringType())
    ]),
}


def rfm_from_store(store: BatchStore) -> DataFrame:
    return rfm_state.rfm_from_state(*(store.read(name, schema) for name, schema in _PART_SCHEMAS.items()))


def record_rfm_batch(store: BatchStore, clean: DataFrame, batch: str) -> None:
    for name, part in rfm_state.batch_partials(clean).items():
        store.write(name, batch, part)
    store.mark_done(batch)


def customer_rfm_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    files_per_batch: int | None = None,
    publish_every_batch: bool = True,
) -> DataFrame:
    """Keep the labelled customer table current while lines arrive; returns the table
    after everything now in ``source_dir`` has been processed.

    The totals of all customers are published as ``<state_dir>/totals``: each batch replaces
    those of its own customers, which gives the same table if the batch runs again after a
    stop. Recency and HighValue depend on all customers, so ``<state_dir>/customer_rfm`` is
    labelled anew from the totals, never from lines or earlier batches.
    """
    totals, table = f"{state_dir}/totals", f"{state_dir}/customer_rfm"

    def labelled() -> DataFrame:
        parts = outputs.read_parquet(spark, totals)
        return rfm_state.labelled_customers(materialize(customer_state.add_up(parts)))

    def per_batch(updates: DataFrame, batch_id: int) -> None:
        before = outputs.read_parquet(spark, totals) if outputs.snapshots(spark, totals) else None
        merged = customer_state.merge_updates(before, materialize(updates))
        outputs.write_parquet(merged, totals, f"batch{batch_id}")
        if publish_every_batch:
            outputs.write_parquet(labelled(), table)

    lines = read_line_stream(spark, source_dir, files_per_batch)
    updated = customer_state.updated_totals(clean_transactions(lines)).writeStream.outputMode("update")
    updated = updated.foreachBatch(per_batch).option("checkpointLocation", f"{state_dir}/_checkpoints/customers")
    customer_state.with_state_settings(spark, lambda: _run(updated))
    if not outputs.snapshots(spark, totals):
        return spark.createDataFrame([], schemas.CUSTOMER_RFM)
    return outputs.read_parquet(spark, table) if publish_every_batch else labelled()
