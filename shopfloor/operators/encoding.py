"""Feature encodings: z-scores from training statistics and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def standardize(
    df: DataFrame,
    features: Sequence[str],
    split_col: str = "split",
    fit_on: str = "train",
    prefix: str = "z_",
    keep: Sequence[str] = (),
) -> DataFrame:
    """``z_f = (f - mean) / std`` with the mean and population standard deviation of the
    rows where ``split_col == fit_on``; a zero deviation is replaced by 1. Other rows use
    the same statistics, so held-out rows never influence the scaling."""
    fit_rows = df.filter(F.col(split_col) == F.lit(fit_on))
    stats = fit_rows.agg(
        *[F.avg(F.col(f).cast("double")).alias(f"_m_{f}") for f in features],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"_s_{f}") for f in features],
    )
    joined = df.crossJoin(F.broadcast(stats))
    z = []
    for f in features:
        scale = F.when(F.col(f"_s_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_s_{f}"))
        z.append(((F.col(f).cast("double") - F.col(f"_m_{f}")) / scale).alias(f"{prefix}{f}"))
    return joined.select(*keep, split_col, *z)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    """Pack the feature columns into one vector column; a NULL feature fails the job."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)
