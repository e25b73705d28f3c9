"""Session settings the jobs rely on, and where jobs keep their files."""

from __future__ import annotations

import getpass
import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that must write (clean tables, exports, stream checkpoints) keep
    their files under it.  On a local master with no folder configured they
    use one fixed folder of this user, the same in every session; on a cluster
    the setting is required, because a machine-local folder is not shared.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "").startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_DIR_KEY} is not set; a shared folder is needed on a cluster")
    return os.path.join(tempfile.gettempdir(), f"isobar-{getpass.getuser()}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a directory to write to."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """Stable output folder for one job over one input folder.

    Reruns over the same input land in the same place, so an interrupted run
    is replaced rather than doubled; different inputs never share state.
    """
    place = source.rstrip("/") if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/isobar/{job}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place))
