"""The end-to-end jobs write their tables and reports, replace their own earlier output on
a re-run, and refuse to replace a folder they did not write."""

from __future__ import annotations

import os
import tempfile

import pytest
from shopfloor.operators.profiling import RowCounts


def test_counts_of_nothing(spark):
    counts = RowCounts(spark)
    counts.taken("rows_after", counts.taken("rows_before", spark.range(0)).filter("id > 1")).collect()
    assert tuple(counts.cleaning().first()) == (0, 0, 0)
