"""Status events counted per week while a later extract streams in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.plans.silver import clean_establishments
from cadastra.tables import ESTABLISHMENT_KEY

EVENT = (*ESTABLISHMENT_KEY, "st_cadastral", "dt_st_cadastral")


def _on_time(last_day: str, days: int) -> Column:
    day, last = F.col("dt_st_cadastral"), F.lit(last_day).cast("date")
    return day.between(F.date_sub(last, days), last)


def weekly_events(raw_rows: DataFrame, last_day: str, days: int = 30) -> DataFrame:
    """Distinct events dated on ``last_day`` or up to ``days`` days earlier, per
    ``week`` (its Monday) and status.

    Other dates are left out before the watermark is taken from the events, so a
    date far in the future makes no event late.  The watermark stays behind all
    days that count, and bounds what the stream remembers of earlier extracts.
    """
    events = clean_establishments(raw_rows).select(*EVENT).where(_on_time(last_day, days))
    timed = events.withColumn("time", F.col("dt_st_cadastral").cast("timestamp")).withWatermark("time", f"{days + 1} days")
    week = F.date_trunc("week", "time").cast("date")
    return timed.dropDuplicates([*EVENT, "time"]).groupBy(week.alias("week"), "st_cadastral").agg(F.count(F.lit(1)).alias("events"))


def start_weekly_events(raw_rows: DataFrame, output_path: str, late_path: str, checkpoint: str, last_day: str,
                        days: int = 30) -> list[StreamingQuery]:
    """Process what has arrived: keep ``output_path`` holding the counts so far and
    add each event that isn't on time to ``late_path``, once.

    Both queries record their progress and what they have seen under
    ``checkpoint``, so a restart neither loses nor repeats an event.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(output_path)

    late = clean_establishments(raw_rows).select(*EVENT).where(~_on_time(last_day, days)).dropDuplicates(list(EVENT))
    return [
        weekly_events(raw_rows, last_day, days).writeStream.outputMode("complete").trigger(availableNow=True)
        .option("checkpointLocation", f"{checkpoint}/counts").foreachBatch(publish).start(),
        late.writeStream.outputMode("append").trigger(availableNow=True).format("parquet")
        .option("checkpointLocation", f"{checkpoint}/late").start(late_path)]
