"""Merge later-extract rows into silver establishments as they stream in.

The merge state is the validated raw text of each establishment's winning
row, with the source it came from (base or update), stored in hash buckets
of the key.  A micro-batch adds its rows to the state's changes, where readers
find them at once, so it costs no more than its own size.  Now and then the
changes are merged into the buckets that their keys fall in, from a complete
copy stored beside them, so a merge that stops halfway is finished by the next
one.
Winning is a maximum under a total order (latest status date, then update
over base, then the smallest remaining raw columns), so merging is
associative and idempotent: arrival order and batch boundaries do not
matter, a replayed batch changes nothing, and stale rows never win.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadastra.operators.cleaning import ascending_nulls_last, first_per_key
from cadastra.sources.parquet import path_exists
from cadastra.sources.work import require_checkpoint_dir
from cadastra.plans.silver import type_establishments, validate_establishments
from cadastra.plans.versions import outcome_counts
from cadastra.tables import ESTABLISHMENT_COLUMNS, ESTABLISHMENT_KEY

log = logging.getLogger(__name__)

SOURCE, BUCKET = "source", "bucket"
BASE, UPDATE = 0, 1
DEFAULT_BUCKETS = 64
#: Changes are merged into the buckets when they have more than this share of the buckets' rows.
MOST_CHANGES = 0.25

_REST = [c for c in ESTABLISHMENT_COLUMNS if c not in ESTABLISHMENT_KEY and c != "dt_st_cadastral"]


def _winner_order() -> list:
    return [F.col("dt_st_cadastral").desc(), F.col(SOURCE).desc(), *ascending_nulls_last(_REST)]


def _bucket(buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*ESTABLISHMENT_KEY), F.lit(buckets)).cast("int")


def _winners(rows: DataFrame) -> DataFrame:
    """The winning row of each key, a bucket's rows together.  One shuffle
    serves both, as a key lies in one bucket."""
    return first_per_key(rows.repartition(BUCKET), [BUCKET, *ESTABLISHMENT_KEY], _winner_order())


def _write_buckets(rows: DataFrame, state_path: str, replace_all: bool = False) -> None:
    """Write rows, a bucket's rows together, into their bucket folders.  Only
    the buckets present are replaced unless ``replace_all``."""
    writer = rows.write.mode("overwrite")
    if not replace_all:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(BUCKET).parquet(state_path)


def _meta_path(state_path: str) -> str:
    # A leading underscore keeps the folder out of reads of the state itself.
    return f"{state_path.rstrip('/')}/_meta"


def state_buckets(spark: SparkSession, state_path: str) -> int:
    """The bucket count the state was created with."""
    return int(spark.read.parquet(_meta_path(state_path)).first()["buckets"])


def _publish_pending(spark: SparkSession, state_path: str) -> None:
    """Replace buckets with their merged rows if a merge has stored these in
    full and has not been seen to replace all of them."""
    paths = spark._jvm.org.apache.hadoop.fs.Path
    pending = paths(f"{state_path.rstrip('/')}/_pending")
    files = pending.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(paths(pending, "_SUCCESS")) and not files.exists(paths(pending, "_PUBLISHED")):
        _write_buckets(spark.read.parquet(pending.toString()), state_path)
        files.createNewFile(paths(pending, "_PUBLISHED"))


def initialise_state(base_validated: DataFrame, state_path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Start the merge state from the latest version of each base row.

    Choose ``buckets`` so that one bucket holds a few hundred megabytes: a
    micro-batch rewrites whole buckets, and each is written by one task.  The
    count is stored with the state, and every merge reads it from there.
    """
    spark = base_validated.sparkSession
    tagged = base_validated.withColumn(SOURCE, F.lit(BASE)).withColumn(BUCKET, _bucket(buckets))
    _write_buckets(_winners(tagged), state_path, replace_all=True)
    spark.createDataFrame([(buckets,)], "buckets int").coalesce(1).write.mode("overwrite").parquet(
        _meta_path(state_path))


def _changes_path(state_path: str) -> str:
    return f"{state_path.rstrip('/')}/_changes"


def _read_changes(spark: SparkSession, state_path: str) -> DataFrame | None:
    """Rows of batches that are not merged into the buckets yet, if any."""
    path = _changes_path(state_path)
    changes = spark.read.parquet(path) if path_exists(spark, path) else None
    return None if changes is None or changes.isEmpty() else changes


def _read_winners(spark: SparkSession, state_path: str) -> DataFrame:
    """The winning row of each key in the buckets and the changes."""
    state, changes = spark.read.parquet(state_path), _read_changes(spark, state_path)
    return state if changes is None else _winners(state.unionByName(changes))


def _tagged_updates(raw_updates: DataFrame, buckets: int) -> DataFrame:
    return (validate_establishments(raw_updates).withColumn(SOURCE, F.lit(UPDATE))
            .withColumn(BUCKET, _bucket(buckets)))


def add_batch(spark: SparkSession, raw_updates: DataFrame, state_path: str,
              buckets: int | None = None) -> None:
    """Add one batch of raw update rows to the state's changes.

    A batch that is added twice, or once in part and then again, leaves the same
    winners.  ``buckets`` defaults to the state's own count.
    """
    _publish_pending(spark, state_path)
    rows = _tagged_updates(raw_updates, buckets or state_buckets(spark, state_path))
    rows.write.mode("append").parquet(_changes_path(state_path))


def merge_changes(spark: SparkSession, state_path: str) -> None:
    """Merge all changes into the buckets.

    Only the buckets holding the changes' keys are read and rewritten; the
    bucket list is at most as many integers as there are buckets.  The merged
    rows are stored in the state's ``_pending`` folder before their buckets are
    replaced, and stay there until the next merge: if the job stops while it
    replaces buckets, the next merge first replaces them all.
    """
    _publish_pending(spark, state_path)
    changes = _read_changes(spark, state_path)
    if changes is None:
        return
    touched = [r[BUCKET] for r in changes.select(BUCKET).distinct().collect()]
    current = spark.read.parquet(state_path).where(F.col(BUCKET).isin(touched))
    _winners(current.unionByName(changes)).write.mode("overwrite").parquet(f"{state_path.rstrip('/')}/_pending")
    _publish_pending(spark, state_path)
    spark.createDataFrame([], changes.schema).write.mode("overwrite").parquet(_changes_path(state_path))


def merge_batch(spark: SparkSession, raw_updates: DataFrame, state_path: str,
                buckets: int | None = None) -> None:
    """Merge one batch of raw update rows, and all earlier changes, into the buckets."""
    add_batch(spark, raw_updates, state_path, buckets)
    merge_changes(spark, state_path)


def upsert_extract(spark: SparkSession, raw_updates: DataFrame, state_path: str) -> dict:
    """Merge a whole later extract into the state in one batch and log how
    many keys it inserts and replaces and how many update rows it ignores.

    The counts are taken against the state before the merge; rerunning the
    same extract then replaces nothing and ignores every row, and leaves the
    table as it was.
    """
    _publish_pending(spark, state_path)
    buckets = state_buckets(spark, state_path)
    rows = _tagged_updates(raw_updates, buckets).withColumn("__incoming", F.lit(True))
    current = _read_winners(spark, state_path).withColumn("__incoming", F.lit(False))
    winners = _winners(current.unionByName(rows)).withColumnRenamed("__incoming", "winner_incoming")
    c = outcome_counts(current, rows, winners).first()
    counts = {k: int(c[k] or 0) for k in ("inserted", "replaced", "ignored")}
    merge_batch(spark, raw_updates, state_path, buckets)
    log.info("upsert: %(inserted)d inserted, %(replaced)d replaced, %(ignored)d ignored", counts)
    return counts


def read_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The merged silver establishments, typed and in source column order."""
    return type_establishments(_read_winners(spark, state_path).select(*ESTABLISHMENT_COLUMNS))


def start_streaming_upsert(spark: SparkSession, raw_updates: DataFrame, state_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of the ``raw_updates`` stream to the state.

    The changes are merged into the buckets once they are many, so all merges
    together rewrite a few times as much as has streamed in.
    """
    require_checkpoint_dir(spark)
    buckets = state_buckets(spark, state_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_batch(spark, batch, state_path, buckets)
        if spark.read.parquet(_changes_path(state_path)).count() > MOST_CHANGES * spark.read.parquet(state_path).count():
            merge_changes(spark, state_path)

    writer = raw_updates.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
