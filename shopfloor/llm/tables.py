"""Reading document tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.session import bound_batches, new_work_dir
from shopfloor.sources.tables import table_path

#: Where a row is stored: the file, and the row's position in it.
FILE, ROW = "_stored_in", "_stored_at"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "documents"))


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "pages"))


def read_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "embeddings"))


def stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` into the job's work folder and go on from the written copy, so that a
    lost executor repeats no earlier step and later joins know the table's size."""
    path = f"{folder}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one column ``doc``. Operators that return the rows they were
    given carry them like this, so that no column can clash with one of their own."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")


def _read_as_stored(docs: DataFrame) -> bool:
    """Whether every row of ``docs`` is a row of a file by itself: steps that can repeat rows,
    such as joins, and steps that may differ when they run again make places ambiguous."""
    plan = docs._jdf.queryExecution().analyzed()
    if not plan.deterministic():
        return False
    while plan.nodeName() in ("Project", "Filter", "SubqueryAlias", "View"):
        plan = plan.children().head()
    return plan.nodeName() == "LogicalRelation"


def located(docs: DataFrame, work: str | None = None) -> DataFrame:
    """``docs`` as one column ``doc``, and the place where each row is stored, which names a
    row even where ids repeat. Rows that don't come straight from files are stored first."""
    place = [F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW)]
    if _read_as_stored(docs):
        try:
            return docs.select(whole(docs), *place)
        except AnalysisException:  # files of a format without row numbers
            pass
    copy = stored(docs, work or new_work_dir(docs.sparkSession, "documents"), "documents")
    return copy.select(whole(copy), *place)


#: Bits of the largest bitmap: 32 MB, whatever the size of the tables.
_MOST_BITS = 2**28
_BITS_A_ROW = 32768


def mark_likely(rows: DataFrame, keys: list[str], wanted: DataFrame, mark: str) -> DataFrame:
    """``rows`` with a boolean column ``mark``: false where the keys are surely not in ``wanted``.

    The keys of ``wanted`` are hashed into a bitmap of bounded size, which every task gets.
    Rows it rules out need not be shuffled to a join with ``wanted``; a few others are
    marked by chance, so the join still decides. ``wanted`` should be a stored table.
    """
    bits = _BITS_A_ROW
    while bits < min(_MOST_BITS, 16 * wanted.count()):
        bits *= 2
    slot = F.pmod(F.xxhash64(*keys), F.lit(bits))
    part, place = (slot / _BITS_A_ROW).cast("int"), F.pmod(slot, F.lit(_BITS_A_ROW))
    bitmap = wanted.select(part.alias("_part"), place.alias("_place")).groupBy("_part").agg(
        F.bitmap_construct_agg("_place").alias("_bitmap")
    )
    marked = rows.withColumns({"_part": part, "_place": place}).join(F.broadcast(bitmap), "_part", "left")
    byte = F.conv(F.hex(F.expr("substring(_bitmap, CAST(_place DIV 8 AS INT) + 1, 1)")), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, F.pmod("_place", F.lit(8)).cast("int")) == 1, F.lit(False))
    return marked.withColumn(mark, hit).drop("_part", "_place", "_bitmap")


def join_some(rows: DataFrame, some: DataFrame, keys: list[str]) -> DataFrame:
    """Left join with a stored table that few rows match; the others aren't moved."""
    marked = mark_likely(rows, keys, some, "_likely")
    met = marked.filter("_likely").join(some, keys, "left")
    return met.unionByName(marked.filter("NOT _likely"), allowMissingColumns=True).drop("_likely")


def without(rows: DataFrame, dropped: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` whose keys aren't in ``dropped``, a stored table; only rows that may be are moved."""
    marked = mark_likely(rows, keys, dropped, "_likely")
    doubtful = marked.filter("_likely").join(dropped, keys, "left_anti")
    return marked.filter("NOT _likely").unionByName(doubtful).select(*[f"`{c}`" for c in rows.columns])
