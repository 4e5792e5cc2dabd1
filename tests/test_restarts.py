"""Stops at awkward moments: the next run gives what an undisturbed one would."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shopfloor.functions.columns import elapsed_whole_days
from shopfloor.operators.learners import ForestSettings, train_random_forest
from shopfloor.plans.customers import run_customer_rfm
from shopfloor.sources import tables
from shopfloor.sources import outputs
from shopfloor.sources.outputs import OutputInUse, write_parquet
from shopfloor.streaming.incremental import customer_rfm_incremental
from shopfloor.streaming.store import BatchStore


def test_readers_see_the_last_whole_table_whatever_becomes_of_later_writes(spark, tmp_path):
    table = f"{tmp_path}/table"
    with pytest.raises(outputs.NotPublished):
        outputs.read_parquet(spark, table)
    first = outputs.write_parquet(spark.range(5), table)
    reader = outputs.read_parquet(spark, table)
    # the second partition fails after the first one is written
    bad = spark.range(0, 8, numPartitions=2).select(F.when(F.col("id") < 6, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        outputs.write_parquet(bad, table)
    assert outputs.read_parquet(spark, table).count() == 5

    def while_running(folder):
        spark.range(7).write.parquet(folder)
        assert outputs.read_parquet(spark, table).count() == 5

    second = outputs.publish(spark, table, while_running)
    assert outputs.read_parquet(spark, table).count() == 7
    assert reader.count() == 5  # who has begun to read can finish
    assert outputs.snapshots(spark, table) == [first, second]
    assert first in outputs.superseded(spark, table) and second not in outputs.superseded(spark, table)
    with pytest.raises(AnalysisException):  # nobody mixes snapshots by accident
        spark.read.parquet(table)


def test_folders_of_others_are_left_alone(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/other")
    with pytest.raises(OutputInUse):
        write_parquet(spark.range(5), f"{tmp_path}/other")


def test_stop_between_recording_and_publishing(spark, sf0001, tmp_path, monkeypatch):
    lines = tables.invoice_lines(spark, sf0001)
    publish, calls = BatchStore.publish, []

    def stops_at_the_last_sheet(self, name, df):
        calls.append(name)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return publish(self, name, df)

    monkeypatch.setattr(BatchStore, "publish", stops_at_the_last_sheet)
    with pytest.raises(RuntimeError, match="stopped"):
        customer_rfm_incremental(spark, lines, str(tmp_path))
    found = customer_rfm_incremental(spark, lines, str(tmp_path))
    expected = run_customer_rfm(spark, sf0001)
    assert sorted(map(tuple, found.select(expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_an_unreadable_ledger_is_an_error(spark, tmp_path):
    store = BatchStore(spark, str(tmp_path))
    assert store.done() == []
    os.makedirs(tmp_path / "_done")
    (tmp_path / "_done" / "part-0.parquet").write_bytes(b"deliberately not a table")
    with pytest.raises(Exception):
        store.done()


def test_elapsed_days_do_not_depend_on_the_session_zone(spark):
    row = [(dt.datetime(2024, 3, 9, 12), dt.datetime(2024, 3, 11, 12), dt.datetime(2024, 3, 11, 11, 59))]
    df = spark.createDataFrame(row, "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):  # clocks change on the 10th there
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert tuple(df.select(elapsed_whole_days("a", "b"), elapsed_whole_days("a", "c")).first()) == (2, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_forests_do_not_depend_on_how_rows_arrive(spark):
    rows = spark.range(6000).select(
        (F.xxhash64("id") % 97).cast("double").alias("a"), (F.xxhash64("id", F.lit(1)) % 31).cast("double").alias("b")
    ).withColumn("y", ((F.col("a") + F.col("b")) > 10).cast("int"))
    found = []
    for parts in (1, 3, 7):
        model = train_random_forest(rows.repartition(parts), ["a", "b"], "y", ForestSettings(trees=5, max_depth=4))
        found.append(list(model.featureImportances.toArray()))
    assert found[0] == found[1] == found[2]
