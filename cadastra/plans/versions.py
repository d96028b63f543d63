"""Versions of establishments across the base extract and a later one.

The key is (cnpj, cnpj_ordem, cnpj_verificador).  Versions are chosen on the
validated raw text and typed afterwards, so ties are broken on the text as it
was delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import month_label, state_of
from cadastra.operators.cleaning import ascending_nulls_last, first_per_key
from cadastra.plans.silver import type_establishments
from cadastra.tables import ESTABLISHMENT_COLUMNS, ESTABLISHMENT_KEY

_REST = [c for c in ESTABLISHMENT_COLUMNS if c not in ESTABLISHMENT_KEY and c != "dt_st_cadastral"]
_SOURCE = "__source"
BASE, UPDATE = 0, 1


def _latest_first(extra=()) -> list:
    # yyyyMMdd text orders like the date it holds.
    return [F.col("dt_st_cadastral").desc(), *extra, *ascending_nulls_last(_REST)]


def latest_version(validated: DataFrame) -> DataFrame:
    """One row per key: the latest status date, then the smallest remaining
    raw columns in source order, NULLs last; typed as silver."""
    return type_establishments(first_per_key(validated, list(ESTABLISHMENT_KEY), _latest_first()))


def _tagged(base: DataFrame, updates: DataFrame) -> DataFrame:
    return base.withColumn(_SOURCE, F.lit(BASE)).unionByName(updates.withColumn(_SOURCE, F.lit(UPDATE)))


def merge_updates(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge validated update rows into validated base rows.

    Per key the row with the latest status date wins; on equal dates an
    update beats a base row; then the smallest remaining raw columns.  Stale
    updates therefore never replace a newer row, and applying the same
    extract twice changes nothing.
    """
    winners = first_per_key(_tagged(base, updates), list(ESTABLISHMENT_KEY),
                            _latest_first([F.col(_SOURCE).desc()]))
    return type_establishments(winners.drop(_SOURCE))


def outcome_counts(stored: DataFrame, incoming: DataFrame, winners: DataFrame) -> DataFrame:
    """Keys inserted and replaced, and incoming rows ignored, when ``incoming``
    rows are merged into ``stored`` rows and ``winners`` holds the winning
    row of every key with a ``winner_incoming`` flag.

    Each input is reduced per key by a partial aggregation or a partial
    group limit before it is shuffled, and the per-key results are joined on
    the key they are already partitioned by.
    """
    key = list(ESTABLISHMENT_KEY)
    stored_keys = stored.select(*key).distinct().withColumn("in_stored", F.lit(True))
    arrivals = incoming.groupBy(*key).agg(F.count(F.lit(1)).alias("arrived"))
    per_key = (winners.select(*key, "winner_incoming").join(arrivals, key, "left")
               .join(stored_keys, key, "left"))
    won = F.col("winner_incoming")
    stored_flag = F.col("in_stored").isNotNull()
    return per_key.agg(
        F.sum(F.when(~stored_flag & won, 1).otherwise(0)).cast("bigint").alias("inserted"),
        F.sum(F.when(stored_flag & won, 1).otherwise(0)).cast("bigint").alias("replaced"),
        F.sum(F.coalesce(F.col("arrived"), F.lit(0)) - F.when(won, 1).otherwise(0)).cast("bigint").alias("ignored"))


def merge_outcome_counts(base: DataFrame, updates: DataFrame) -> DataFrame:
    """How merging validated updates into validated base rows treats them:
    keys inserted (absent from the base), keys replaced (an update row won
    over the base) and update rows ignored (stale, or beaten by another row
    of their key)."""
    winners = first_per_key(_tagged(base, updates), list(ESTABLISHMENT_KEY),
                            _latest_first([F.col(_SOURCE).desc()]))
    flagged = winners.withColumn("winner_incoming", F.col(_SOURCE) == F.lit(UPDATE))
    return outcome_counts(base, updates, flagged)


def status_changes(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Keys whose latest update version is newer than and differs in status
    from their latest base version.

    Only base rows of keys that the later extract carries can change, so the
    base is semi-joined to the update keys before its versions are chosen;
    both sides then leave their version window partitioned by the key, and
    the final join needs no further shuffle.
    """
    key = list(ESTABLISHMENT_KEY)
    base = base.join(updates.select(*key).distinct(), key, "left_semi")
    b = latest_version(base).select(*ESTABLISHMENT_KEY, F.col("st_cadastral").alias("old_status"),
                                    F.col("dt_st_cadastral").alias("old_date"))
    u = latest_version(updates).select(*ESTABLISHMENT_KEY, F.col("st_cadastral").alias("new_status"),
                                       F.col("dt_st_cadastral").alias("new_date"))
    j = b.join(u, list(ESTABLISHMENT_KEY))
    changed = j.where((F.col("new_date") > F.col("old_date")) & (F.col("new_status") != F.col("old_status")))
    return changed.select(*ESTABLISHMENT_KEY, "old_status", "new_status", "old_date", "new_date")


def status_transition_matrix(changes: DataFrame) -> DataFrame:
    """Keys per (old status, new status) among the status changes."""
    return changes.groupBy("old_status", "new_status").agg(F.count(F.lit(1)).alias("establishments"))


def new_establishments_in_update(raw_base: DataFrame, updates: DataFrame) -> DataFrame:
    """Keys of valid update rows absent from every raw base row, per state and
    opening month.

    The base is first reduced to the keys that the later extract carries, so
    its other keys are not shuffled when those fit a broadcast.
    """
    key = list(ESTABLISHMENT_KEY)
    known = raw_base.select(*key).join(updates.select(*key).distinct(), key, "left_semi").distinct()
    fresh = type_establishments(updates).join(known, key, "left_anti")
    return fresh.groupBy(state_of().alias("uf"), month_label("dt_inicio").alias("ano_mes")).agg(
        F.count_distinct(*ESTABLISHMENT_KEY).alias("establishments"))


def status_history(base: DataFrame, updates: DataFrame) -> DataFrame:
    """Status intervals per key: one row per distinct status date, valid until
    the key's next later status date; the last one is current."""
    per_date = first_per_key(_tagged(base, updates), [*ESTABLISHMENT_KEY, "dt_st_cadastral"],
                             [F.col(_SOURCE).desc(), *ascending_nulls_last(_REST)])
    typed = type_establishments(per_date.drop(_SOURCE))
    w = Window.partitionBy(*ESTABLISHMENT_KEY).orderBy("dt_st_cadastral")
    nxt = F.lead("dt_st_cadastral").over(w)
    return typed.select(*ESTABLISHMENT_KEY, "st_cadastral", "cod_motivo",
                        F.col("dt_st_cadastral").alias("valid_from"), nxt.alias("valid_to"),
                        nxt.isNull().alias("is_current"))


def write_status_history(base: DataFrame, updates: DataFrame, path: str) -> None:
    """Replace the history table at ``path``; the same extracts give the same rows."""
    status_history(base, updates).write.mode("overwrite").parquet(path)
