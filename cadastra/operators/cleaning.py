"""Naming, validation and deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name columns by position; a table of another width is an error."""
    if len(df.columns) != len(names):
        raise ValueError(
            f"expected {len(names)} columns, found {len(df.columns)}: {df.columns}")
    return df.toDF(*names)


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort order on raw text, ascending by code point, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under a total ``order``.

    A NULL key is one ordinary key.  ``row_number() = 1`` lets Spark place a
    partial group limit before the shuffle, so each map task sends at most one
    row per key even when one key holds a large share of the rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__first_per_key"
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def first_per_code(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a lookup: per code, the row with the smallest raw remaining
    columns, NULLs last.  Identical rows collapse to one."""
    rest = [c for c in df.columns if c != key]
    return first_per_key(df, [key], ascending_nulls_last(rest))


@dataclass(frozen=True)
class Rule:
    """A named validation rule; ``passes`` must be TRUE for a row to stay.

    A NULL outcome counts as a failure.
    """

    name: str
    passes: Column

    @property
    def holds(self) -> Column:
        return F.coalesce(self.passes, F.lit(False))


def all_rules_hold(rules: Sequence[Rule]) -> Column:
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.holds
    return cond


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """The name of the first rule a row fails, NULL when it passes them all."""
    expr = None
    for rule in rules:
        fails = ~rule.holds
        expr = F.when(fails, F.lit(rule.name)) if expr is None else expr.when(fails, F.lit(rule.name))
    return expr


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows passing every rule."""
    return df.where(all_rules_hold(rules))


def rule_counts(df: DataFrame, rules: Sequence[Rule], kept_label: str = "kept") -> DataFrame:
    """Count rows by the first rule they fail, plus ``kept_label`` for the rest.

    Every rule gets a row, zero included: the counts are a single partial and
    final aggregation of conditional sums, so no label can go missing.
    """
    labels = [r.name for r in rules] + [kept_label]
    # The rule chain is evaluated once per row in a projection; the counters
    # then compare a short string.
    tagged = df.select(F.coalesce(first_failed_rule(rules), F.lit(kept_label)).alias("__rule"))
    sums = [F.sum(F.when(F.col("__rule") == F.lit(name), 1).otherwise(0)).alias(name) for name in labels]
    totals = tagged.agg(*sums)
    stack = ", ".join(f"'{name}', `{name}`" for name in labels)
    return totals.selectExpr(f"stack({len(labels)}, {stack}) as (rule, rows)").select(
        "rule", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
