"""Running count of valid establishments per stored state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cadastra.plans import gold, silver


def count_by_state_stream(raw_rows: DataFrame) -> DataFrame:
    """The per-state count of valid rows over a stream of raw establishments.

    Validation is row by row, so it runs unchanged on a stream; the count is
    a streaming aggregation whose state lives in the checkpoint's state store.
    """
    return gold.count_by_state(silver.clean_establishments(raw_rows))


def start_count_by_state(spark: SparkSession, raw_rows: DataFrame, output_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``output_path`` holding the full current count after every batch.

    Complete mode emits every state's count each batch; writing it with
    overwrite makes a replayed batch rewrite the same table.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    writer = (count_by_state_stream(raw_rows).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
