"""Parquet writers for the layers and marts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession


def overwrite_parquet(df: DataFrame, path: str, *, cluster_by: Sequence[str] = (),
                      partition_by: Sequence[str] = ()) -> None:
    """Replace the table at ``path``.

    ``cluster_by`` groups rows by those columns before writing, so files hold
    few distinct values of them; ``partition_by`` writes one folder per value,
    which lets readers prune on it.  Both use Spark's ``rebalance`` hint:
    rows of a value stay together, and adaptive execution splits a value that
    holds a large share of the rows over several tasks instead of writing it
    from one.
    """
    keys = list(cluster_by) or list(partition_by)
    out = df.hint("rebalance", *keys) if keys else df
    writer = out.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_single_sorted_file(df: DataFrame, path: str, order: Sequence[Column]) -> None:
    """Replace ``path`` with exactly one Parquet file sorted by ``order``.

    Meant for small aggregated marts: the upstream aggregation stays parallel,
    one shuffle gathers the rows into a single task, and the sort runs inside
    it, so no global sort exchange precedes the gather.
    """
    df.repartition(1).sortWithinPartitions(*order).write.mode("overwrite").parquet(path)


def write_partitioned_by(df: DataFrame, path: str, column: str) -> None:
    """Replace ``path`` with one folder per value of ``column``.

    Rows are rebalanced by the column first, so a folder gets files from few
    tasks rather than one from every input partition, and a value holding a
    large share of the rows is still written by several tasks.
    """
    overwrite_parquet(df, path, partition_by=[column])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable Parquet table."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def publish_staged(spark: SparkSession, staged: str, path: str) -> None:
    """Replace the table at ``path`` with the finished one at ``staged``, and
    remove the latter."""
    overwrite_parquet(spark.read.parquet(staged), path)
    discard_staged(spark, staged)


def discard_staged(spark: SparkSession, staged: str) -> None:
    """Remove a staged table, which the same run wrote."""
    target = spark._jvm.org.apache.hadoop.fs.Path(staged)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def append_once(df: DataFrame, path: str, label: str) -> None:
    """Add ``df`` to the table at ``path``, but only once for each ``label``.

    The rows are written beside the table's files, in a folder that readers pass
    over, and then moved among them.  The folder stays as the record of what has
    been added, so a repeated call moves what is left of it, if anything.
    """
    spark = df.sparkSession
    paths = spark._jvm.org.apache.hadoop.fs.Path
    staged = paths(f"{path.rstrip('/')}/_added-{label}")
    files = staged.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(paths(staged, "_SUCCESS")):
        df.write.mode("overwrite").parquet(staged.toString())
    for found in files.listStatus(staged):
        name = found.getPath().getName()
        if name.startswith("part-") and not files.rename(found.getPath(), paths(path, name)):
            raise OSError(f"could not move {found.getPath()} into {path}")
