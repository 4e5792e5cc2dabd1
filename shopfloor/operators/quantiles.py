"""Exact and approximate quantiles per group.

Spark's exact ``percentile`` aggregate holds all distinct values of a group in one task,
which fails when one group (a large department, or the single group of a whole-table
threshold) holds a large share of the rows. ``exact_quantiles`` avoids that:

1. rows are counted per distinct value, so ties collapse before anything is ordered;
2. the counted values are stored in ranges (``operators/ranges.py``), which split a large
   group over many tasks;
3. running counts of whole ranges tell which range holds a target rank, and only the
   values of those ranges are looked at again.

Quantiles follow the linear rule: with ``n`` sorted values and ``p = fraction * (n - 1)``,
interpolate between positions ``floor(p)`` and ``ceil(p)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.ranges import RANGE, in_ranges
from shopfloor.session import materialize

_GROUP = "_quantile_group"


def _values(df: DataFrame, value: str, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """The values that aren't NULL as ``_v``, and the columns to group them by."""
    data = df.select(*by, F.col(value).alias("_v")).filter(F.col("_v").isNotNull())
    return (data, list(by)) if by else (data.withColumn(_GROUP, F.lit(0)), [_GROUP])


def exact_quantiles(
    df: DataFrame,
    value: str,
    fractions: dict[str, float],
    by: Sequence[str] = (),
    rows: str = "rows",
    ranges: int | None = None,
) -> DataFrame:
    """One row per group: its row count and one exact linear quantile per entry of
    ``fractions`` (output column name -> fraction), all from the same passes.

    NULL values are not counted. ``ranges`` fixes the number of value ranges, which by
    default follows from the session's shuffle partitions.
    """
    if not all(0.0 <= f <= 1.0 for f in fractions.values()):
        raise ValueError("fractions must lie in [0, 1]")
    data, keys = _values(df, value, by)
    counted = in_ranges(data.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_count")), [*keys, "_v"], ranges)

    # One row per group and range: as many as there are groups and ranges together.
    group = Window.partitionBy(*keys)
    sizes = counted.groupBy(*keys, RANGE).agg(F.sum("_count").alias("_size")).select(
        *keys, RANGE, "_size", F.sum("_size").over(group).alias("_n"),
        (F.sum("_size").over(group.orderBy(RANGE)) - F.col("_size")).alias("_before"),
    )
    targets = {name: F.lit(fraction) * (F.col("_n") - 1) for name, fraction in fractions.items()}
    holds = lambda first, count, rank: (rank >= F.col(first)) & (rank < F.col(first) + F.col(count))
    ranks = [rule(target) for target in targets.values() for rule in (F.floor, F.ceil)]
    wanted = materialize(sizes.filter(reduce(or_, [holds("_before", "_size", rank) for rank in ranks])).drop("_size"))

    in_range = Window.partitionBy(*keys, RANGE).orderBy("_v")
    first = F.col("_before") + F.sum("_count").over(in_range) - F.col("_count")
    near = counted.join(wanted, [*keys, RANGE]).withColumn("_first", first)
    at = lambda rank: F.max(F.when(holds("_first", "_count", rank), F.col("_v")))
    found = near.groupBy(*keys, "_n").agg(*[
        F.struct(at(F.floor(target)).alias("low"), at(F.ceil(target)).alias("high")).alias(name)
        for name, target in targets.items()
    ])

    def between(name: str) -> Column:
        low, high = F.col(f"`{name}`.low"), F.col(f"`{name}`.high")
        return (low + (targets[name] - F.floor(targets[name])) * (high - low)).alias(name)

    return found.select(*by, F.col("_n").alias(rows), *map(between, fractions))


def exact_quantile(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    fraction: float = 0.75,
    out: str = "q",
    rows: str = "rows",
    ranges: int | None = None,
) -> DataFrame:
    """One row per group with the group's row count and its exact linear quantile."""
    return exact_quantiles(df, value, {out: fraction}, by, rows, ranges)


def approx_quantiles(
    df: DataFrame,
    value: str,
    fractions: dict[str, float],
    by: Sequence[str] = (),
    rows: str = "rows",
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group with its exact row count and sketch-based quantiles, all from one
    sketch per group.

    The rank error is at most ``n / accuracy``; one pass, bounded memory per group.
    """
    data, keys = _values(df, value, by)
    result = data.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(rows), F.percentile_approx("_v", list(fractions.values()), accuracy).alias("_q")
    )
    return result.select(*by, rows, *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(fractions)])


def approx_quantile(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    fraction: float = 0.75,
    out: str = "q",
    rows: str = "rows",
    accuracy: int = 10_000,
) -> DataFrame:
    """One row per group with its exact row count and one sketch-based quantile."""
    return approx_quantiles(df, value, {out: fraction}, by, rows, accuracy)
