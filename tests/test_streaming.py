"""Streams stopped and restarted between batches give the batch results."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cadastra.plans import gold, silver, versions
from cadastra.plans.registry import RawTables
from cadastra.streaming import upsert
from cadastra.streaming.counts import start_count_by_state
from cadastra.streaming.ingest import start_incremental_ingest
from cadastra.streaming.upsert import initialise_state, merge_batch, read_state, start_streaming_upsert
from cadastra.tables import ESTABLISHMENT_COLUMNS

WRITE = {"sep": ";", "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "quoteAll": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _split(df, folder, parts, fmt):
    getattr(df.repartition(parts).write, fmt)(folder) if fmt == "parquet" else \
        df.repartition(parts).write.options(**WRITE).csv(folder)
    return sorted(glob.glob(os.path.join(folder, "part-*")))


def _release(files, folder, suffix=""):
    for f in files:
        os.replace(f, os.path.join(folder, os.path.basename(f) + suffix))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_ingest_reads_each_file_once(spark, sf001, scratch_dir):
    t = RawTables(spark, sf001)
    base, upd = t.establishments(), t.updates()
    files = _split(base, os.path.join(scratch_dir, "p1"), 3, "csv") + _split(upd, os.path.join(scratch_dir, "p2"), 2, "csv")
    watched, bronze, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "bronze", "ckpt"))
    os.makedirs(watched)
    with open(os.path.join(watched, "skip.TXT"), "w") as f:
        f.write('"x"\n')
    for batch in (files[:1], files[1:3], files[3:]):
        _release(batch, watched, ".ESTABELE")
        start_incremental_ingest(spark, watched, bronze, ckpt, max_files_per_trigger=1).awaitTermination()
    # A restart with no new file adds nothing.
    start_incremental_ingest(spark, watched, bronze, ckpt).awaitTermination()
    out = spark.read.parquet(bronze)
    assert out.columns == list(ESTABLISHMENT_COLUMNS)
    assert _same(out, base.unionByName(upd))


def test_streaming_count_by_state_survives_restarts(spark, sf001, scratch_dir):
    raw = RawTables(spark, sf001).establishments()
    files = _split(raw, os.path.join(scratch_dir, "p"), 4, "parquet")
    watched, out, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "out", "ckpt"))
    os.makedirs(watched)
    for batch in (files[:1], files[1:3], files[3:]):
        _release(batch, watched)
        stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1").parquet(watched)
        start_count_by_state(spark, stream, out, ckpt).awaitTermination()
    assert _same(spark.read.parquet(out), gold.count_by_state(silver.clean_establishments(raw)))


def test_streaming_upsert_matches_batch_merge(spark, sf001, scratch_dir):
    t = RawTables(spark, sf001)
    base, upd = t.validated_establishments(), t.updates()
    state, ckpt, watched = (os.path.join(scratch_dir, d) for d in ("state", "ckpt", "in"))
    initialise_state(base, state, buckets=8)
    assert _same(read_state(spark, state), versions.latest_version(base))
    files = _split(upd.orderBy(F.rand(3)), os.path.join(scratch_dir, "p"), 3, "parquet")
    os.makedirs(watched)
    for batch in (files[2:], files[:2]):
        _release(batch, watched)
        stream = spark.readStream.schema(upd.schema).option("maxFilesPerTrigger", "1").parquet(watched)
        start_streaming_upsert(spark, stream, state, ckpt).awaitTermination()
    expected = versions.merge_updates(base, t.validated_updates())
    assert _same(read_state(spark, state), expected)
    # Replaying a batch, as after a crash before its commit, changes nothing.
    merge_batch(spark, upd, state)
    assert _same(read_state(spark, state), expected)


def test_merge_that_stops_halfway_is_finished_by_the_next(spark, sf001, scratch_dir, monkeypatch):
    t = RawTables(spark, sf001)
    base, upd = t.validated_establishments(), t.updates()
    state = os.path.join(scratch_dir, "state")
    initialise_state(base, state, buckets=4)
    write = upsert._write_buckets

    def stop_halfway(rows, path):
        # Buckets left with a part of their rows, as after a lost write.
        write(rows.where(F.pmod(F.xxhash64("cnpj"), F.lit(3)) == 0), path)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(upsert, "_write_buckets", stop_halfway)
        with pytest.raises(OSError):
            merge_batch(spark, upd, state)
    expected = versions.merge_updates(base, t.validated_updates())
    assert not _same(read_state(spark, state), expected)
    merge_batch(spark, upd, state)
    assert _same(read_state(spark, state), expected)


def test_small_batches_leave_the_buckets_alone(spark, sf001, scratch_dir):
    t = RawTables(spark, sf001)
    base, upd = t.validated_establishments(), t.updates()
    state = os.path.join(scratch_dir, "state")
    initialise_state(base, state, buckets=4)
    files = set(glob.glob(os.path.join(state, "bucket=*", "*.parquet")))
    small = upd.where(F.pmod(F.xxhash64("cnpj"), F.lit(3)) == 0)
    stream_from, ckpt = (os.path.join(scratch_dir, d) for d in ("in", "ckpt"))
    small.write.parquet(stream_from)
    start_streaming_upsert(spark, spark.readStream.schema(upd.schema).parquet(stream_from), state, ckpt).awaitTermination()
    expected = versions.merge_updates(base, silver.validate_establishments(small))
    assert set(glob.glob(os.path.join(state, "bucket=*", "*.parquet"))) == files
    assert _same(read_state(spark, state), expected)
    # Merging the changes later gives the same table, once and for all.
    upsert.merge_changes(spark, state)
    assert set(glob.glob(os.path.join(state, "bucket=*", "*.parquet"))) != files
    assert _same(read_state(spark, state), expected)


def test_batch_upsert_counts_and_rerun_is_a_no_op(spark, sf001, scratch_dir):
    from cadastra.streaming.upsert import upsert_extract
    t = RawTables(spark, sf001)
    base, upd = t.validated_establishments(), t.updates()
    state = os.path.join(scratch_dir, "state")
    initialise_state(base, state, buckets=4)
    first = upsert_extract(spark, upd, state)
    expected_counts = versions.merge_outcome_counts(base, t.validated_updates()).first().asDict()
    assert first == expected_counts
    assert _same(read_state(spark, state), versions.merge_updates(base, t.validated_updates()))
    before = sorted(map(tuple, read_state(spark, state).collect()), key=str)
    again = upsert_extract(spark, upd, state)
    assert again["inserted"] == 0 and again["replaced"] == 0
    assert sorted(map(tuple, read_state(spark, state).collect()), key=str) == before
