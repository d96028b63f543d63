"""Counting, lookup joins and mart ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def grouped_count(df: DataFrame, keys: Sequence[str | Column], name: str = "Total") -> DataFrame:
    """Rows per group as a bigint column ``name``; partial counts are combined
    map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join a fact table to a lookup with one row per ``key``.

    No join strategy is forced: Spark broadcasts the lookup only when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold``, and adaptive
    execution re-plans on measured sizes, so a lookup that grows falls back to
    a shuffled join instead of overflowing executor memory.  Callers aggregate
    the facts to the lookup key first where the result allows it, so the join
    sees one row per group rather than one per fact.
    """
    return facts.join(lookup, on=key, how=how)


def share(part: Column | str, whole: Column | str) -> Column:
    """``part / whole`` as a double."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    return p.cast("double") / w.cast("double")
