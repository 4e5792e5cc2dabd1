"""Seeded, exactly stratified train/test split.

Sizes follow the usual stratified rule: the test side has ``ceil(n * test_fraction)``
rows, the ``t`` training rows are shared between classes in proportion to class size,
rounding down, and the rows still missing go to the classes with the largest
remainders (ties to the smaller label). Which rows of a class are drawn is fixed by a
seeded 64-bit hash of the row's columns, so reruns give the same split.

Ranking a class by hash would put each class in one window task. Instead the hash range
is cut into buckets: a small table of row counts per (class, bucket) locates the bucket
where each class's quota runs out, rows below it are train, rows above are test, and only
the rows of that one bucket per class are ranked exactly. Equal rows are ranked as one row
with a count, so a row that is repeated very often is no more work than any other; its copies
are told apart only by how many of them go to either side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WIDE = T.DecimalType(38, 0)


def class_quotas(df: DataFrame, label: str, test_fraction: float = 0.25) -> DataFrame:
    """One row per class: its rows and its exact number of training rows."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    scaled = (
        counts.crossJoin(F.broadcast(total))
        .withColumn("_t", F.col("_n") - F.ceil(F.col("_n") * F.lit(test_fraction)).cast("long"))
        .withColumn("_prod", F.col("_t").cast(_WIDE) * F.col("_nc").cast(_WIDE))
        .withColumn("_base", (F.col("_prod") / F.col("_n")).cast("long"))
        .withColumn("_rem", F.col("_prod") - F.col("_base").cast(_WIDE) * F.col("_n").cast(_WIDE))
    )
    # The table has one row per class, so these windows run over a handful of rows.
    everything = Window.partitionBy(F.lit(0))
    by_remainder = Window.partitionBy(F.lit(0)).orderBy(F.col("_rem").desc(), F.col(label).asc())
    return (
        scaled.withColumn("_extra", F.col("_t") - F.sum("_base").over(everything))
        .withColumn("_order", F.row_number().over(by_remainder))
        .select(
            label,
            F.col("_nc").alias("class_rows"),
            (F.col("_base") + F.when(F.col("_order") <= F.col("_extra"), 1).otherwise(0)).alias("train_quota"),
        )
    )


#: Copies of a row that one step writes out.
COPIES_AT_ONCE = 10_000


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column ``times`` says, many copies of one in several tasks."""
    parts = rows.withColumn("_part", F.explode(F.sequence(F.lit(0), ((F.col(times) - 1) / COPIES_AT_ONCE).cast("int"))))
    size = F.least(F.lit(COPIES_AT_ONCE), F.col(times) - F.col("_part") * COPIES_AT_ONCE).cast("int")
    spread = parts.withColumn(times, size).repartition(F.xxhash64("_part", *[F.col(c) for c in rows.columns]))
    return spread.withColumn("_part", F.explode(F.sequence(F.lit(1), F.col(times)))).drop(times, "_part")


def stratified_split(
    df: DataFrame,
    label: str,
    test_fraction: float = 0.25,
    seed: int = 42,
    split_col: str = "split",
    hash_columns: Sequence[str] | None = None,
    bucket_bits: int = 16,
) -> DataFrame:
    """``df`` with ``split_col`` set to ``"train"`` or ``"test"`` on every row.

    Rows that are identical in ``hash_columns`` (all columns by default) are
    interchangeable, so repeated rows may fall on either side.
    """
    cols = list(hash_columns or df.columns)
    shift = 64 - bucket_bits
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])).withColumn(
        "_bucket", F.shiftrightunsigned(F.col("_h"), shift)
    )
    quotas = class_quotas(df, label, test_fraction)

    per_bucket = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    running = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cutoff = (
        per_bucket.withColumn("_upto", F.sum("_cnt").over(running))
        .join(F.broadcast(quotas), label)
        .filter(F.col("_upto") >= F.col("train_quota"))
        .groupBy(label)
        .agg(F.min_by(F.struct("_bucket", (F.col("_upto") - F.col("_cnt")).alias("_before")), F.col("_bucket")).alias("_c"))
        .select(label, F.col("_c._bucket").alias("_cut"), F.col("_c._before").alias("_before"))
    )
    # Classes with a quota of zero never reach it; mark everything as test for them.
    marked = hashed.join(F.broadcast(quotas.select(label, "train_quota")), label).join(
        F.broadcast(cutoff), label, "left"
    )
    decided = marked.withColumn(
        "_side",
        F.when(F.col("train_quota") <= 0, F.lit("test"))
        .when(F.col("_bucket") < F.col("_cut"), F.lit("train"))
        .when(F.col("_bucket") > F.col("_cut"), F.lit("test")),
    )
    settled = decided.filter(F.col("_side").isNotNull())
    boundary = decided.filter(F.col("_side").isNull()).groupBy("_h", *df.columns, "_before", "train_quota").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    so_far = Window.partitionBy(label).orderBy("_h", *cols, *df.columns).rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("train_quota") - F.col("_before") - F.coalesce(F.sum("_copies").over(so_far), F.lit(0))
    ranked = boundary.withColumn("_to_train", F.greatest(F.lit(0), F.least("_copies", left)))
    sides = F.explode(F.array(
        F.struct(F.lit("train").alias("_side"), F.col("_to_train").alias("_n")),
        F.struct(F.lit("test").alias("_side"), (F.col("_copies") - F.col("_to_train")).alias("_n")),
    ))
    ranked = ranked.select(*df.columns, sides.alias("_s")).select(*df.columns, "_s.*").filter("_n > 0")
    return settled.select(*df.columns, "_side").unionByName(_repeated(ranked, "_n")).withColumnRenamed("_side", split_col)
