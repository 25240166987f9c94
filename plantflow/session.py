"""Session settings and the shared working folder.

Jobs that cut lineage or keep tables and stream checkpoints write under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``). It is read
from the session; only a local session without one gets a fresh temporary
folder, so that tests and single-machine runs work out of the box.
"""

from __future__ import annotations

import tempfile
import uuid as _uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings a deployment should carry: adaptive execution re-plans joins and
# partition counts from the sizes it observes, splits skewed join
# partitions, and session time is UTC so minute and hour buckets are stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app_name: str = "plantflow", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings, for tests and single machines."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a temporary one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "tables, checkpoints and stream positions are kept there"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantflow-"))
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run of a job."""
    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/{label}-{_uuid.uuid4().hex[:12]}"


def read_if_present(spark: SparkSession, path: str, schema: str):
    """The Parquet table at ``path``, or None where no such path exists; any other failure is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def materialize(df, label: str, path: str | None = None):
    """Write ``df`` as a Parquet table in a shared folder and read it back.

    This cuts lineage like ``checkpoint()`` but computes the input once and
    keeps it columnar; the table outlives any executor. Without ``path`` a
    fresh folder is used; a long-running stream passes one fixed ``path``
    that each micro-batch overwrites, so its disk use stays bounded.
    """
    spark = df.sparkSession
    path = path or new_workspace(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """``materialize`` for tables that are needed only within the ``with`` block.

    They share one fresh folder, which is removed at the end of the block, so
    that a job's working tables don't take up disk while later jobs run. For
    the same reason each query in the block deletes its shuffle files when it
    ends; Spark else leaves them until the driver collects garbage.
    """
    folder = new_workspace(spark, label)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield lambda df, name: materialize(df, name, f"{folder}/{name}-{_uuid.uuid4().hex[:12]}")
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
