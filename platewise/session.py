"""Session settings and the shared working folder.

Jobs never create their own session; callers pass one. Intermediate tables
and job outputs that have no caller-given path go under the folder the
cluster names in ``spark.checkpoint.dir``, which is shared by all executors.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` from the session. Only a local-mode
    session without the setting gets a fresh private folder, since a
    machine-local folder is meaningless on a cluster.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        existing = spark.sparkContext.getCheckpointDir()
        if existing:
            root = os.path.dirname(existing.rstrip("/"))
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="platewise-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared root for one run of a job.

    All folders of an application lie in one, named after its id. It can be
    removed when the application has ended and its results are read or moved.
    """
    run = f"run-{spark.sparkContext.applicationId}"
    return os.path.join(shared_root(spark), "platewise", run, f"{name}-{uuid.uuid4().hex}")


def recommended_conf(shuffle_partitions: int = 8) -> dict[str, str]:
    """Settings the jobs are tuned for; a cluster raises the partition count."""
    return {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state (per-code records, hourly counts) lives in RocksDB
        # on local disk, checkpointed to the shared folder, not on the heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(master: str = "local[*]", app: str = "platewise", **extra: str) -> SparkSession:
    """A session for command-line runs; on a cluster use the platform's session."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in {**recommended_conf(), **extra}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    shared_root(spark)
    return spark


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


_CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has the shuffle files of every table written inside removed as soon as it is written, not when the driver collects garbage."""
    before = spark.conf.get(_CLEAN_SHUFFLES, "false")
    spark.conf.set(_CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEAN_SHUFFLES, before)


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return it read back.

    Cuts the lineage like ``checkpoint()`` but stores columnar, compressed
    files that later scans prune and filter; the folder is fresh per call. The
    shuffle files behind the table are removed once it is written: jobs of many
    short rounds would fill the executors' disks with them.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with shuffles_removed(spark):
        df.write.mode("overwrite").options(**options).parquet(path)
    table = spark.read.parquet(path)
    # On the table itself: a registry here would keep functions that use this module from being sent to executors.
    table._stored_at = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`materialize` returned, once nothing reads them any more; leaves others alone."""
    for table in tables:
        if path := vars(table).pop("_stored_at", None):
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
