"""Session helpers: the shared work folder and per-run subfolders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Checkpoints, written intermediate tables, model artifacts and stream
    checkpoints all live below this folder, which must be visible to every
    executor.  When the setting is absent on a local-mode session (tests,
    notebooks) a fresh temporary folder is created and registered; on a
    cluster the setting is required.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if path:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
        return path.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} must name a shared folder on a cluster session"
        )
    path = tempfile.mkdtemp(prefix="velocitas-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def artifact_dir(spark: SparkSession, name: str, source: str) -> str:
    """A stable folder below the shared folder for artifacts derived from ``source``.

    The same source always maps to the same folder, so a model trained on one
    table is found again by the jobs that score with it.
    """
    key = uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip("/")).hex[:16]
    return f"{shared_dir(spark)}/{name}-{key}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
