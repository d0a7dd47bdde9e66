"""Session settings and the shared work folder.

Every job calls :func:`prepare` first: hours and dates in this library are
UTC, whatever the caller's session zone is.  Stored tables written by the
ready-made jobs live under the folder the cluster names in
``spark.checkpoint.dir``; only a local-mode session without one gets a
temporary folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


# A task sorts the rows it has read before it writes or shuffles them.  Status
# snapshots take about 25 times their file size in memory then.
SPLIT_BYTES = 16 * 2**20


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC so hour and date arithmetic is UTC, keep
    the share of a table that one task reads small enough to sort in memory,
    and make sure checkpoints have a folder."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    jvm = spark.sparkContext._jvm
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    if jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(split) > SPLIT_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(SPLIT_BYTES))
    shared_dir(spark)
    return spark


@contextmanager
def partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Shuffle to one partition per core at most while this is open.

    A stateful stream keeps the number it was started with for all of its
    triggers, and adaptive execution does not merge its partitions.  With
    Spark's 200, a trigger over few rows spends its time on empty tasks.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder of this session.

    Read from ``spark.checkpoint.dir`` or from ``SparkContext.setCheckpointDir``.
    When neither is set, a session in local mode (one machine, so a local
    folder is shared by all of its tasks) gets a fresh temporary folder;
    on a cluster this raises instead, because tasks on other machines could
    not see a local folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="dockwise-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
    )


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/dockwise/{label}-{uuid.uuid4().hex[:12]}"
