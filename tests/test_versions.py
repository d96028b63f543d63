"""Laws of version choice and update merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra.plans import versions
from cadastra.plans.registry import RawTables
from cadastra.tables import ESTABLISHMENT_KEY


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merge_laws(spark, sf001):
    t = RawTables(spark, sf001)
    base, upd = t.validated_establishments(), t.validated_updates()
    merged = versions.merge_updates(base, upd)
    assert merged.groupBy(*ESTABLISHMENT_KEY).count().where("count > 1").count() == 0
    # Applying the same extract twice changes nothing.
    twice = versions.merge_updates(base, upd.unionByName(upd))
    assert _same(merged, twice)
    # An update older than every base row of its key changes nothing.
    stale = upd.withColumn("dt_st_cadastral", F.lit("19000101"))
    assert _same(versions.merge_updates(base, stale).where(F.col("cnpj").isin(
        [r["cnpj"] for r in base.select("cnpj").distinct().collect()])),
        versions.latest_version(base))
    counts = versions.merge_outcome_counts(base, upd).first()
    keys_before = versions.latest_version(base).count()
    assert merged.count() == keys_before + counts["inserted"]


def test_status_history_intervals(spark, sf001):
    t = RawTables(spark, sf001)
    hist = versions.status_history(t.validated_establishments(), t.validated_updates())
    per_key = hist.groupBy(*ESTABLISHMENT_KEY).agg(F.sum(F.col("is_current").cast("int")).alias("current"))
    assert per_key.where("current <> 1").count() == 0
    assert hist.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0


def test_transitions_sum_to_changes(spark, sf001):
    t = RawTables(spark, sf001)
    changes = versions.status_changes(t.validated_establishments(), t.validated_updates())
    matrix = versions.status_transition_matrix(changes)
    assert matrix.agg(F.sum("establishments")).first()[0] == changes.count()
