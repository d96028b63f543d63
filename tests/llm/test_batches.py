"""Texts reach row-by-row functions in small runs.  All texts are made up for the tests."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.types import LongType, StructField, StructType

from cadastra.llm.batches import with_text_columns


def test_row_by_row_work_gets_about_a_megabyte_of_text_at_once(spark):
    docs = spark.createDataFrame([(i,) for i in range(12)], "id long").coalesce(1).selectExpr("id", "repeat(id % 10, 300000) AS text")

    def make(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([sum(map(len, texts.to_pylist()))] * len(texts), pa.int64())]

    found = with_text_columns(docs, StructType([StructField("held", LongType())]), make, keep=["id"]).collect()
    assert sorted(r["id"] for r in found) == list(range(12))
    assert max(r["held"] for r in found) <= 1 << 20
