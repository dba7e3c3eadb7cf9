"""Session settings and shared storage locations.

Jobs that write intermediate or result tables put them under the shared folder the cluster
names in ``spark.checkpoint.dir``. That setting is read from the session; a folder under the
warehouse is used only when it is unset (as in local runs and tests).
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UI off, UTC, Arrow enabled, and
    checkpoint files cleaned when no longer referenced."""
    builder = (
        SparkSession.builder.master(master)
        .appName("caseload")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Checkpointed tables are removed once the job no longer references them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as given; where it is unset, a folder
    under the warehouse."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or context.getConf().get(CHECKPOINT_KEY)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        root = warehouse.rstrip("/") + "/_caseload_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared root, for tables that one run of a job writes."""
    return f"{shared_root(spark)}/caseload/{job}-{uuid.uuid4().hex}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared root without a ``file:`` scheme."""
    return _strip_file_scheme(shared_root(spark))


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def _full_address(path: str) -> str:
    """An absolute path; addresses with a scheme, such as ``s3a://``, are complete as they are."""
    return path if re.match(r"[A-Za-z][\w+.-]*:", path) else os.path.abspath(path)


def workspace(spark: SparkSession, job: str, *inputs: str, fresh: bool = False) -> str:
    """A folder for one job's stored tables, under the checkpoint root.

    The folder is keyed by the job and its inputs, so that rerunning a job on the same inputs
    finds its own earlier tables (which idempotence needs). ``fresh`` gives a new folder per
    call instead.
    """
    key = hashlib.sha1("\x00".join(map(_full_address, inputs)).encode()).hexdigest()[:12]
    if fresh:
        key += "-" + uuid.uuid4().hex[:8]
    return os.path.join(checkpoint_root(spark), "caseload", job, key)
