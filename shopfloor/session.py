"""Session helpers: building a session and finding the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


#: Rows travel to Python tasks in batches of about this size, however long their texts or files are.
BATCH_BYTES = 4 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "shopfloor", **conf: str) -> SparkSession:
    """Return a session with settings that suit these jobs.

    Adaptive execution stays on so that shuffle partitions are coalesced or split at run
    time, and skewed joins are split. Timestamps are zone-free in the data, so the session
    zone is pinned to UTC to keep ``timestamp_ntz`` conversions stable.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, state and intermediate tables.

    Read from the session (``spark.checkpoint.dir`` or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder, since on a
    cluster a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running these jobs")
        configured = tempfile.mkdtemp(prefix="shopfloor-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    from shopfloor.sources.outputs import make_dir

    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    make_dir(spark, path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and continue from the copy.

    Used where a costly intermediate is read several times (the cleaned store table feeds
    the thresholds and the labels). Later passes read only the columns they need, Spark
    knows the table's size when it picks a join, and a lost executor replays no earlier step.
    """
    path = f"{new_work_dir(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound_batches(spark: SparkSession) -> None:
    """Limit Arrow batches by size: a count of rows alone would let long ones fill a worker."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def at_once(spark: SparkSession, jobs: Sequence[Callable[[], object]], most: int) -> list:
    """The results of ``jobs``, of which up to ``most`` run at the same time.

    For jobs that wait for many small Spark jobs in a row, such as model trainings: together they
    keep the cluster busy.
    """
    with ThreadPoolExecutor(most) as pool:
        return [started.result() for started in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
