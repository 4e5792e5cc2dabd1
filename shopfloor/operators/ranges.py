"""Tables stored in ranges of an order, for running totals that no single task can hold."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import materialize

#: The number of the range a row lies in; it rises with the order.
RANGE = "_range"


def in_ranges(df: DataFrame, order: Sequence[str], ranges: int | None = None) -> DataFrame:
    """``df`` stored in ranges of the columns ``order``, with the number of each row's range.

    Totals of whole ranges and running totals inside each range then add up to running
    totals over all rows. Rows with equal ``order`` share a range, so reduce them first.
    """
    count = [] if ranges is None else [ranges]
    return materialize(df.repartitionByRange(*count, *order).withColumn(RANGE, F.spark_partition_id()))
