"""Publishing tables so that readers always find a whole one.

A published table is a folder of snapshots. Each write makes a snapshot of its own, and only
when all its files are there does an empty marker file name it as the latest. Creating a file
is atomic on every file system, which renaming or replacing a folder isn't. So a write that is
running or was stopped changes nothing for readers, and whoever reads an earlier snapshot can
finish. ``latest`` finds the folder to read.

Nothing is ever deleted. ``superseded`` lists the snapshots that storage may expire. A folder
with files that were not published here is never written to, which guards against mistyped paths.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

#: Spark skips names that begin with an underscore, so reading the table's folder itself fails
#: instead of mixing snapshots.
SNAPSHOTS, MARKERS = "_snapshots", "_published"


class OutputInUse(RuntimeError):
    """The target folder holds files that this library didn't publish."""


class NotPublished(RuntimeError):
    """The folder holds no published table."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return fs.exists(hpath)


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hpath, _ = _fs(spark, path)
    fs.mkdirs(hpath)


def _names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath, _ = _fs(spark, path)
    return sorted(f.getPath().getName() for f in fs.listStatus(hpath)) if fs.exists(hpath) else []


def _markers(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(number, snapshot) of everything published at ``path``, oldest first."""
    found = (name.split("-", 1) for name in _names(spark, f"{path}/{MARKERS}") if not name.startswith("."))
    return [(int(number), snapshot) for number, snapshot in found]


def snapshots(spark: SparkSession, path: str) -> list[str]:
    """The folders of all published snapshots, oldest first."""
    return [f"{path}/{SNAPSHOTS}/{snapshot}" for _, snapshot in _markers(spark, path)]


def latest(spark: SparkSession, path: str) -> str:
    """The folder that holds the latest published snapshot of the table at ``path``."""
    published = snapshots(spark, path)
    if not published:
        raise NotPublished(f"{path} holds no published table")
    return published[-1]


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders that no new reader will use: earlier snapshots, and what stopped writes left.
    A write that is still running is listed too, so expire them by age."""
    every = [f"{path}/{SNAPSHOTS}/{name}" for name in _names(spark, f"{path}/{SNAPSHOTS}") if not name.startswith(".")]
    return [folder for folder in every if folder not in snapshots(spark, path)[-1:]]


def publish(spark: SparkSession, path: str, write: Callable[[str], None], label: str = "") -> str:
    """Let ``write`` fill a new folder, then make it the latest snapshot of the table at
    ``path``; returns the folder. A label of letters and digits is kept in its name."""
    path = path.rstrip("/")
    foreign = [name for name in _names(spark, path) if name not in (SNAPSHOTS, MARKERS)]
    if foreign:
        raise OutputInUse(f"{path} holds {foreign[0]}, which this library didn't publish; not writing there")
    snapshot = f"{label}-{uuid.uuid4().hex}" if label else uuid.uuid4().hex
    folder = f"{path}/{SNAPSHOTS}/{snapshot}"
    write(folder)
    number = max((n for n, _ in _markers(spark, path)), default=0) + 1
    fs, marker, _ = _fs(spark, f"{path}/{MARKERS}/{number:012d}-{snapshot}")
    fs.create(marker, False).close()
    return folder


def write_parquet(df: DataFrame, path: str, label: str = "") -> str:
    """Publish ``df`` as Parquet at ``path``; returns the folder of this snapshot."""
    return publish(df.sparkSession, path, df.write.parquet, label)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """The latest snapshot of the Parquet table published at ``path``."""
    return spark.read.parquet(latest(spark, path))
