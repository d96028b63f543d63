"""Addressing tables by layer and name under one root URI."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class LayerStore:
    """Tables live at ``<root>/<layer>/<name>``.

    The root may be any Hadoop file system URI (``s3a://bucket/registry``,
    ``hdfs:///registry`` or a local folder); readers and writers share it.
    """

    root: str

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def read(self, spark: SparkSession, layer: str, name: str) -> DataFrame:
        return spark.read.parquet(self.path(layer, name))
