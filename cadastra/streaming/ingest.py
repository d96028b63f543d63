"""Ingest raw establishment shards into bronze as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadastra.sources.text import RAW_TEXT_OPTIONS, raw_text_schema, shard_glob
from cadastra.tables import ESTABLISHMENTS, TableSpec


def raw_text_stream(spark: SparkSession, folder: str, spec: TableSpec = ESTABLISHMENTS,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """New shards of ``spec`` in ``folder`` as a stream of named text rows.

    The file source lists the folder each trigger and records the files it
    has read in the query's checkpoint, so a file is read exactly once.
    Lines of another width fail the query.
    """
    reader = (spark.readStream.options(**RAW_TEXT_OPTIONS).option("mode", "FAILFAST")
              .schema(raw_text_schema(spec.width)))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.csv(shard_glob(folder, spec.suffix)).toDF(*spec.columns)


def start_incremental_ingest(spark: SparkSession, folder: str, bronze_path: str, checkpoint: str,
                             available_now: bool = True, max_files_per_trigger: int | None = None
                             ) -> StreamingQuery:
    """Append new establishment shards from ``folder`` to the bronze table.

    The Parquet file sink commits each micro-batch in its own log, and the
    checkpoint records both the files read and the batches written, so a
    restart neither loses nor repeats a file.  With ``available_now`` the
    query processes what has arrived and stops.
    """
    stream = raw_text_stream(spark, folder, max_files_per_trigger=max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(bronze_path)
