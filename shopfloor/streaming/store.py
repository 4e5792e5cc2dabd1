"""A small folder-based store for stream and incremental state.

What a batch writes goes into folders of its own, named ``<root>/<table>/<batch>-<attempt>``. A
batch is recorded in ``<root>/_done`` only after all its outputs are written, with the attempt
that wrote them, and readers take only those. If a batch runs again after a stop, its earlier
attempt is never looked at, so nothing is counted twice and nothing has to be deleted.
Everything lives under the shared checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shopfloor.sources import outputs

_DONE = T.StructType([T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())])


class BatchStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.attempt = uuid.uuid4().hex[:12]

    def write(self, table: str, batch: str, df: DataFrame) -> None:
        df.write.parquet(f"{self.root}/{table}/{batch}-{self.attempt}")

    def mark_done(self, batch: str) -> None:
        self.spark.createDataFrame([(batch, self.attempt)], _DONE).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_done"
        )

    def _ledger(self) -> list[tuple[str, str]]:
        """Only a missing ledger means that nothing is recorded; an unreadable one is an error."""
        if not outputs.path_exists(self.spark, f"{self.root}/_done"):
            return []
        return sorted({(r.batch, r.attempt) for r in self.spark.read.schema(_DONE).parquet(f"{self.root}/_done").collect()})

    def done(self) -> list[str]:
        """Recorded batches."""
        return [batch for batch, _ in self._ledger()]

    def read(self, table: str, schema: T.StructType, running: str | None = None) -> DataFrame:
        """All recorded batches of ``table`` (empty with ``schema`` if none), and what this
        store has written for the ``running`` batch, which isn't recorded yet."""
        batches = self._ledger() + ([(running, self.attempt)] if running is not None else [])
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[f"{self.root}/{table}/{batch}-{attempt}" for batch, attempt in batches])

    def read_batch(self, table: str, schema: T.StructType, running: str) -> DataFrame:
        """What this store has written for the ``running`` batch."""
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/{running}-{self.attempt}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the table ``name``, labelled with how many batches it holds."""
        folder = outputs.write_parquet(df, f"{self.root}/{name}", f"{len(self.done())}batches")
        return self.spark.read.parquet(folder)

    def is_current(self, name: str) -> bool:
        """Whether the published table holds all recorded batches; false after a stop between both."""
        published = outputs.snapshots(self.spark, f"{self.root}/{name}")
        return bool(published) and f"/{len(self.done())}batches-" in published[-1]

    def published(self, name: str) -> DataFrame:
        return outputs.read_parquet(self.spark, f"{self.root}/{name}")
