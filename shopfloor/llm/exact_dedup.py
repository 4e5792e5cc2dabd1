"""Exact duplicate documents, found by a keyed stream over their digests.

Every arriving document is reduced to the SHA-256 digest of its text. A streaming
aggregation keeps one state entry per digest, on disk (RocksDB) and without expiry: how
often the digest arrived, the largest id that carried it, and where that document's text
is stored. Documents whose digest was seen more than once are then read again, and their
full texts are compared, so equal digests alone decide nothing.

Copies are counted before they are shuffled, so a text that makes up a large share of the
corpus costs each task one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.tables import FILE, ROW, located, mark_likely, read_documents, stored, without
from shopfloor.session import new_work_dir

#: State on disk; without reserving space ahead, which would outweigh small partitions.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def update_digest_state(spark: SparkSession, arrivals_dir: str, state_dir: str) -> DataFrame:
    """Take what has newly arrived in ``arrivals_dir`` into the state kept in ``state_dir``.

    Arrivals are Parquet rows (digest, doc_id, file, row). Returns the whole state:
    digest, group_size, keep (the id, file and row of the copy that stays). A run that was
    stopped goes on from its last finished batch.
    """
    before = {name: spark.conf.get(name, None) for name in _STATE_SETTINGS}
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        arrivals = spark.readStream.schema(spark.read.parquet(arrivals_dir).schema).parquet(arrivals_dir)
        seen = arrivals.groupBy("digest").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", FILE, ROW)).alias("keep")
        )
        stream = seen.writeStream.format("noop").outputMode("update")
        stream.option("checkpointLocation", state_dir).trigger(availableNow=True).start().awaitTermination()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)
    state = spark.read.format("statestore").load(state_dir)
    return state.select("key.digest", F.col("value.count").alias("group_size"), F.col("value.max").alias("keep"))


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256, and its place.

    Of equal texts the row with the largest doc_id stays; rows that repeat an id and its
    text are told apart by where they are stored, so exactly one stays. A null text counts
    as empty; a null id is smaller than any other. An empty table gives no rows. Other
    columns of ``docs`` are not read.

    digest: from the SHA-256 column to the state's key, by default the whole of it. Where
    different texts share a key, their groups are formed anew from the texts themselves.
    """
    return _decide(located(docs), digest)


def _decide(placed: DataFrame, digest: Callable[[Column], Column] | None = None) -> DataFrame:
    spark = placed.sparkSession
    work = new_work_dir(spark, "exact-copies")
    rows = placed.select("doc.doc_id", F.coalesce("doc.text", F.lit("")).alias("text"), FILE, ROW)
    sha = F.unhex(F.sha2("text", 256))
    arrivals = stored(
        rows.select((digest or (lambda c: c))(sha).alias("digest"), sha.alias("sha"), "doc_id", FILE, ROW), work, "arrivals"
    )
    state = update_digest_state(spark, f"{work}/arrivals", f"{work}/state")
    repeated = stored(state.filter("group_size > 1"), work, "repeated")
    copies = arrivals.join(repeated.select("digest"), "digest").select(FILE, ROW, "doc_id", "digest")
    copies = stored(copies, work, "copies")

    texts = mark_likely(rows.select(FILE, ROW, "text"), [FILE, ROW], copies, "_likely").filter("_likely")
    texts = texts.join(copies, [FILE, ROW]).select(FILE, ROW, "doc_id", "digest", "text")
    differing = texts.groupBy("digest").agg((F.min("text") != F.max("text")).alias("differ")).filter("differ")
    differing = stored(differing.select("digest"), work, "differing")

    joined = arrivals.join(repeated, "digest", "left")
    if not differing.isEmpty():
        texts = texts.join(differing, "digest")
        groups = texts.groupBy("digest", "text").agg(
            F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", FILE, ROW)).alias("keep")
        )
        regrouped = texts.join(groups, ["digest", "text"]).select(FILE, ROW, "group_size", "keep")
        known = joined.join(differing, "digest", "left_anti")
        anew = arrivals.join(differing, "digest", "left_semi").join(regrouped, [FILE, ROW])
        joined = known.unionByName(anew.select(known.columns))
    alone = F.col("keep").isNull()
    return joined.select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        (alone | ((F.col(f"keep.{FILE}") == F.col(FILE)) & (F.col(f"keep.{ROW}") == F.col(ROW)))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
        FILE,
        ROW,
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, all columns as they were; see ``find_copies``."""
    rows = located(docs)
    dropped = _decide(rows).filter(~F.col("kept")).select(FILE, ROW)
    dropped = stored(dropped, new_work_dir(docs.sparkSession, "exact-copies"), "dropped")
    return without(rows, dropped, [FILE, ROW]).select("doc.*")


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stands for it."""
    return find_copies(read_documents(spark, tables_dir)).drop(FILE, ROW)


#: The same result as one aggregation over the texts.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
