"""Forward fill of sparse measures along time, per entity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def forward_fill(measures: DataFrame, entity: str, period: str, columns: Sequence[str], carried: Column | None = None) -> DataFrame:
    """Replace each value in ``columns`` with the latest non-NULL one of the same entity at an
    earlier or equal period, each column separately and without limit.

    ``measures`` is meant to hold the measures themselves, about one row per entity and period,
    and not the many rows that refer to them: those join the filled table once. Only values of
    rows for which ``carried`` holds are used. Of several values in one period the largest counts.
    """
    usable = F.lit(True) if carried is None else F.coalesce(carried, F.lit(False))
    so_far = Window.partitionBy(entity).orderBy(period)  # ends with all rows of the current period
    latest = lambda c: F.max(F.when(usable & F.col(c).isNotNull(), F.struct(period, c))).over(so_far)[c]
    return measures.select(*[latest(c).alias(c) if c in columns else F.col(c) for c in measures.columns])
