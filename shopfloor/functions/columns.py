"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they run inside generated code.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Money is summed as exact decimals and only then turned back into a double, so that a
# total does not depend on the order in which partitions are added up.
EXACT_SUM_TYPE = T.DecimalType(38, 18)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value is kept."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def flag(condition: Column) -> Column:
    """1 where ``condition`` is true, 0 where it is false or NULL."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def starts_with(c: str | Column, prefix: str) -> Column:
    """Case-sensitive prefix test that is false (not NULL) for a NULL value."""
    return F.coalesce(col(c).startswith(prefix), F.lit(False))


def row_sum(columns: Iterable[str | Column]) -> Column:
    """Sum across columns, skipping NULLs; 0 when all are NULL."""
    total = F.lit(0.0)
    for c in columns:
        total = total + F.coalesce(col(c).cast("double"), F.lit(0.0))
    return total


def exact_sum(c: str | Column) -> Column:
    """Sum of doubles that does not depend on the order of addition."""
    return F.sum(col(c).cast(EXACT_SUM_TYPE)).cast("double")


def elapsed_whole_days(start: str | Column, end: str | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (elapsed time, not calendar days).

    Zone-free timestamps are subtracted as they are, so no clock change comes in between."""
    return F.extract(F.lit("DAY"), col(end) - col(start)).cast("long")


def plus_one_day(c: str | Column) -> Column:
    """The same time of day, 24 hours later."""
    return col(c) + F.expr("INTERVAL 1 DAY")


def round_half_even(c: str | Column, digits: int) -> Column:
    return F.bround(col(c), digits)
