"""Session helpers: shared working folders and lineage cuts.

Jobs that reuse an expensive intermediate (the parsed syntax rows) write it as
Parquet below the folder named by ``spark.checkpoint.dir`` and read that. On a
cluster the setting must name shared storage; only a local-mode session without
it gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; on a cluster it must name "
                "storage that every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="codegraph-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint folder for a job's outputs."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "codegraph", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str = "stage", compression: str | None = None) -> DataFrame:
    """Compute ``df`` once, as Parquet below the checkpoint folder, and read it back.

    Later reads prune columns and push filters into the files, survive lost
    executors, and carry none of the plan that made the rows. The folder stays
    until the job's work folder is cleared; see the README. ``compression``: the
    files' codec, if not the session's.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    """Hadoop's file system for ``path``, which Spark's own readers and writers use, and the path for it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none if it doesn't exist."""
    files, at = _file_system(spark, folder)
    return [entry.getPath().getName() for entry in files.listStatus(at)] if files.exists(at) else []


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file in one step."""
    files, at = _file_system(spark, path)
    files.create(at).close()


def share_package(spark: SparkSession) -> None:
    """Let Python workers started from this folder import the library.

    Executors on other machines need it installed or sent with ``--py-files``.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([root, *paths])
