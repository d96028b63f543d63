"""Tables that a job writes on the way to its result.

They live under the session's checkpoint folder, the one place that all
executors of a cluster share.  Writing one cuts the plan's lineage, so a lost
executor repeats at most the step that reads it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def require_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``); jobs that
    checkpoint or write work tables refuse to run without one."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder


def _file_system(spark: SparkSession, path: str) -> tuple:
    """The Hadoop file system of ``path``, and ``path`` as its Path object."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint folder, removed when the
    application ends."""
    path = f"{require_checkpoint_dir(spark).rstrip('/')}/cadastra-work/{name}-{uuid.uuid4().hex}"
    files, target = _file_system(spark, path)
    files.mkdirs(target)
    files.deleteOnExit(target)
    return path


@dataclass(frozen=True)
class WorkTable:
    """A written step of a job.  ``drop`` removes it once nothing reads it any more."""

    frame: DataFrame
    path: str

    def drop(self) -> None:
        files, target = _file_system(self.frame.sparkSession, self.path)
        files.delete(target, True)


def save_work(df: DataFrame, name: str) -> WorkTable:
    """Write ``df`` to a new work folder and read it from there."""
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return WorkTable(spark.read.schema(df.schema).parquet(path), path)
