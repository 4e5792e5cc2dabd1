"""Streaming and incremental jobs end equal to the batch jobs, across stops and restarts,
without double counting."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shopfloor import schemas
from shopfloor.plans import customers, stores
from shopfloor.sources import tables
from shopfloor.streaming import customer_state, incremental, transactions
from tests.compare import assert_same, spark_rows


def _lines(spark, tables_dir):
    return tables.invoice_lines(spark, tables_dir)


def _arrive(lines, lo, hi, source):
    lines.filter((F.col("line_no") >= lo) & (F.col("line_no") < hi)).repartition(2).write.mode("append").parquet(source)


def test_customer_rfm_stream_with_restart(spark, sf0001):
    lines = _lines(spark, sf0001)
    n = lines.agg(F.max("line_no")).first()[0] + 1
    work = tempfile.mkdtemp(prefix="stream-")
    source, state = f"{work}/source", f"{work}/state"
    _arrive(lines, 0, n // 3, source)
    transactions.customer_rfm_stream(spark, source, state, files_per_batch=1)
    _arrive(lines, n // 3, n, source)
    # second run resumes from the checkpoint; the first third is not counted again
    got = transactions.customer_rfm_stream(spark, source, state, files_per_batch=1)
    expected = customers.customer_rfm(customers.clean_transactions(lines))
    assert_same(spark_rows(got), spark_rows(expected))


def test_clean_and_revenue_streams(spark, sf0001):
    lines = _lines(spark, sf0001)
    n = lines.agg(F.max("line_no")).first()[0] + 1
    work = tempfile.mkdtemp(prefix="stream-")
    source = f"{work}/source"
    _arrive(lines, 0, n // 2, source)
    transactions.clean_transactions_stream(spark, source, f"{work}/clean", 1)
    transactions.daily_revenue_stream(spark, source, f"{work}/daily", 1)
    _arrive(lines, n // 2, n, source)
    kept, rejects = transactions.clean_transactions_stream(spark, source, f"{work}/clean", 1)
    daily = transactions.daily_revenue_stream(spark, source, f"{work}/daily", 1)
    clean = customers.clean_transactions(lines)
    assert_same(spark_rows(kept), spark_rows(clean))
    assert_same(spark_rows(rejects), spark_rows(customers.rejected_lines(lines)))
    assert_same(spark_rows(daily), spark_rows(transactions.daily_revenue(clean)), check_columns=False)


def test_rfm_incremental_skips_merged_sheets(spark, sf0001):
    lines = _lines(spark, sf0001)
    state = tempfile.mkdtemp(prefix="incremental-")
    first = sorted(r.Sheet for r in lines.select("Sheet").distinct().collect())[0]
    incremental.customer_rfm_incremental(spark, lines, state, sheets=[first])
    got = incremental.customer_rfm_incremental(spark, lines, state)
    again = incremental.customer_rfm_incremental(spark, lines, state)
    expected = customers.customer_rfm(customers.clean_transactions(lines))
    assert_same(spark_rows(got), spark_rows(expected))
    assert_same(spark_rows(again), spark_rows(expected))


def test_store_features_incremental_equals_rebuild(spark, sf0001):
    sales = tables.weekly_dept_sales(spark, sf0001)
    conditions = tables.store_conditions(spark, sf0001)
    profiles = tables.store_profiles(spark, sf0001)
    cut1, cut2 = "2022-01-01", "2023-01-01"

    def part(df, lo, hi):
        cond = F.lit(True)
        if lo:
            cond &= F.col("Date") >= F.lit(lo).cast("date")
        if hi:
            cond &= F.col("Date") < F.lit(hi).cast("date")
        return df.filter(cond)

    batches = [(f"b{i}", part(sales, lo, hi), part(conditions, lo, hi))
               for i, (lo, hi) in enumerate([(None, cut1), (cut1, cut2), (cut2, None)])]
    state = tempfile.mkdtemp(prefix="incremental-")
    incremental.store_week_features_incremental(spark, batches[:1], profiles, state)
    got = incremental.store_week_features_incremental(spark, batches, profiles, state)
    expected = stores.store_week_features(stores.StoreTables(sales, profiles, conditions))
    assert_same(spark_rows(got), spark_rows(expected))


def test_late_store_rows_rewrite_only_their_store_from_their_week_on(spark, sf0001, tmp_path):
    sales, conditions = tables.weekly_dept_sales(spark, sf0001), tables.store_conditions(spark, sf0001)
    profiles = tables.store_profiles(spark, sf0001)
    some = sales.agg(F.max("Store"), F.expr("percentile_approx(Date, 0.7)")).first()
    late = (F.col("Store") == some[0]) & (F.col("Date") == F.lit(some[1]))
    nothing = sales.limit(0), conditions.limit(0)
    batches = [("first", sales.filter(~late), conditions.filter(~late)), ("empty", *nothing), ("a late one", sales.filter(late), conditions.filter(late))]
    got = incremental.store_week_features_incremental(spark, batches, profiles, str(tmp_path))
    expected = stores.store_week_features(stores.StoreTables(sales, profiles, conditions))
    assert_same(spark_rows(got), spark_rows(expected))
    rewritten = spark.read.parquet(*map(str, (tmp_path / "state" / "rows").glob("a late one-*")))
    assert rewritten.count() == expected.filter((F.col("Store") == some[0]) & (F.col("Date") >= F.lit(some[1]))).count() > 0
    assert incremental.read_store_week_features(spark, str(tmp_path / "none")).count() == 0


def test_daily_revenue_of_lines_without_invoice(spark, sf0001):
    lines = _lines(spark, sf0001).withColumn("Invoice", F.lit(None).cast("string"))
    work = tempfile.mkdtemp(prefix="stream-")
    lines.write.parquet(f"{work}/source")
    daily = transactions.daily_revenue_stream(spark, f"{work}/source", f"{work}/daily")
    expected = transactions.daily_revenue(customers.clean_transactions(lines))
    assert_same(spark_rows(daily), spark_rows(expected), check_columns=False)


def test_daily_revenue_reads_each_line_once(spark, sf0001, tmp_path):
    raw = _lines(spark, sf0001)
    reads = spark.sparkContext.accumulator(0)

    def counted(rows):
        for row in rows:
            reads.add(1)
            yield row

    state = transactions.DailyRevenueState(spark, str(tmp_path))
    state.record(customers.clean_transactions(spark.createDataFrame(raw.rdd.mapPartitions(counted), raw.schema)), "1")
    state.refresh("1")
    assert reads.value == raw.count()
    assert_same(spark_rows(state.published()), spark_rows(transactions.daily_revenue(customers.clean_transactions(raw))), check_columns=False)


def test_daily_revenue_of_odd_batches(spark, tmp_path):
    """Nothing kept at first, then invoices of several customers and days, repeats, and late lines."""
    def line(number, invoice, day, customer, price=1.1):
        return (number, "s", invoice, "p", None, 2, dt.datetime(2023, *day, 23, 59), price, customer, None)

    batches = [
        [line(0, "C1", (3, 1), 1.0), line(1, "1", (3, 1), None), line(2, "1", (3, 1), float("nan"))],
        [line(3, "1", (3, 1), 1.0), line(3, "1", (3, 1), 1.0), line(4, "1", (3, 1), 2.0), line(5, "1", (4, 1), 2.0)],
        [line(6, None, (3, 1), 3.0), line(7, "1", (3, 1), 1.0), line(8, "", (3, 2), 1.0), line(9, None, (2, 28), 1.0)],
    ]
    source = str(tmp_path / "source")
    for lines in batches:
        spark.createDataFrame(lines, schemas.INVOICE_LINES).coalesce(1).write.mode("append").parquet(source)
        got = transactions.daily_revenue_stream(spark, source, str(tmp_path / "state"))
        expected = transactions.daily_revenue(customers.clean_transactions(spark.read.parquet(source)))
        assert_same(spark_rows(got), spark_rows(expected), check_columns=False)
    assert {r.day.isoformat(): tuple(r)[1:] for r in got.collect()} == {
        "2023-02-28": (2.2, 1, 0, 1), "2023-03-01": (11.0, 5, 1, 3), "2023-03-02": (2.2, 1, 1, 1), "2023-04-01": (2.2, 1, 1, 1),
    }


def test_a_batch_updates_only_its_own_customers(spark, sf0001, tmp_path):
    lines = customers.run_clean_transactions(spark, sf0001)
    some = [r.CustomerID for r in lines.select("CustomerID").distinct().orderBy("CustomerID").limit(3).collect()]
    source = str(tmp_path / "source")
    raw = _lines(spark, sf0001)

    def run():
        updated = customer_state.updated_totals(customers.clean_transactions(transactions.read_line_stream(spark, source)))
        query = updated.writeStream.outputMode("update").foreachBatch(
            lambda rows, number: rows.write.parquet(str(tmp_path / f"batch-{number}"))
        )
        query = query.option("checkpointLocation", str(tmp_path / "state"))
        customer_state.with_state_settings(spark, lambda: query.trigger(availableNow=True).start().awaitTermination())

    raw.write.mode("append").parquet(source)
    run()
    raw.filter(F.col("CustomerID").isin(some[:1])).write.mode("append").parquet(source)
    run()
    second = spark.read.parquet(str(tmp_path / "batch-1"))
    assert {r.CustomerID for r in second.select("CustomerID").distinct().collect()} == set(some[:1])
    # the same lines again: their invoices and products are known, their spend counts twice
    first = customer_state.add_up(spark.read.parquet(str(tmp_path / "batch-0"))).filter(F.col("CustomerID") == some[0]).first()
    again = customer_state.add_up(second).first()
    assert (again.Frequency, again.DistinctProducts, again.spend) == (first.Frequency, first.DistinctProducts, 2 * first.spend)


def test_customer_stream_stopped_between_its_two_tables(spark, sf0001, tmp_path, monkeypatch):
    lines = _lines(spark, sf0001)
    n = lines.agg(F.max("line_no")).first()[0] + 1
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    write, calls = transactions.outputs.write_parquet, []

    def stops(df, path, label=""):
        calls.append(path)
        if len(calls) == 4:  # the totals of the second batch are published, its table isn't
            raise RuntimeError("stopped")
        return write(df, path, label)

    _arrive(lines, 0, n // 2, source)
    monkeypatch.setattr(transactions.outputs, "write_parquet", stops)
    with pytest.raises(Exception, match="stopped"):
        transactions.customer_rfm_stream(spark, source, state, files_per_batch=1)
    _arrive(lines, n // 2, n, source)
    got = transactions.customer_rfm_stream(spark, source, state, files_per_batch=1)
    assert_same(spark_rows(got), spark_rows(customers.customer_rfm(customers.clean_transactions(lines))))


def test_customer_totals_are_kept_without_python(spark, sf0001, tmp_path):
    _lines(spark, sf0001).write.parquet(str(tmp_path / "source"))
    updated = customer_state.updated_totals(customers.clean_transactions(transactions.read_line_stream(spark, str(tmp_path / "source"))))
    assert "Py" not in updated._jdf.queryExecution().analyzed().toString()
