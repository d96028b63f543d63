"""The five gold count marts over silver establishments and two lookups.

Each mart is aggregated to its grouping keys before any lookup join, so a join
sees one row per group; lookup codes are unique in silver, which makes this
equal to joining first.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadastra.functions import month_label, status_description
from cadastra.operators.aggregates import grouped_count, join_lookup
from cadastra.plans.concurrent import run_together
from cadastra.sources.parquet import write_single_sorted_file

log = logging.getLogger(__name__)


def count_by_status(est: DataFrame) -> DataFrame:
    """Establishments per registration status and raw municipality code."""
    counts = grouped_count(est, ["st_cadastral", "cod_municipio"])
    return counts.select(
        "st_cadastral",
        status_description("st_cadastral").alias("descricao_st_cadastral"),
        "cod_municipio",
        "Total",
    )


def openings_by_month(est: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Establishments per opening month and municipality with its name;
    codes missing from the lookup are left out."""
    counts = grouped_count(est.select(month_label("dt_inicio").alias("ano_mes"), "cod_municipio"),
                           ["ano_mes", "cod_municipio"])
    joined = join_lookup(counts, municipalities.select("cod_municipio", "descricao"), "cod_municipio")
    return joined.select("ano_mes", "cod_municipio", F.col("descricao").alias("municipio"), "Total")


def count_by_activity(est: DataFrame, activities: DataFrame) -> DataFrame:
    """Establishments per main activity and municipality with the folded
    activity description; unknown activities are left out."""
    counts = grouped_count(est, ["cod_cnaes", "cod_municipio"])
    joined = join_lookup(counts, activities.select("cod_cnaes", "descricao"), "cod_cnaes")
    return joined.select("cod_cnaes", "cod_municipio", "descricao", "Total")


def count_by_state(est: DataFrame) -> DataFrame:
    """Establishments per ``uf`` as stored, so ``sp`` and ``SP`` are two rows."""
    return grouped_count(est, ["uf"])


def count_by_municipality(est: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Establishments per stored state and municipality with its name."""
    counts = grouped_count(est, ["uf", "cod_municipio"], "Total_estabelecimentos")
    joined = join_lookup(counts, municipalities.select("cod_municipio", "descricao"), "cod_municipio")
    return joined.select("uf", "cod_municipio", F.col("descricao").alias("municipio"),
                         "Total_estabelecimentos")


@dataclass(frozen=True)
class Mart:
    """A published mart: its file name, how to build it from (establishments,
    municipalities, activities), its count column and its sort order."""

    name: str
    build: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    count: str
    keys: tuple[str, ...]
    newest_first: str | None = None

    def order(self) -> list[Column]:
        lead = F.col(self.newest_first).desc() if self.newest_first else F.col(self.count).desc()
        return [lead] + [F.col(k).asc() for k in self.keys if k != self.newest_first]


MARTS = (
    Mart("estabelecimentos_por_st_cadastral", lambda e, m, a: count_by_status(e), "Total",
         ("st_cadastral", "cod_municipio")),
    Mart("novos_estabelecimentos_por_periodo", lambda e, m, a: openings_by_month(e, m), "Total",
         ("ano_mes", "cod_municipio"), newest_first="ano_mes"),
    Mart("principais_atividades_economicas", lambda e, m, a: count_by_activity(e, a), "Total",
         ("cod_cnaes", "cod_municipio")),
    Mart("estabelecimentos_por_estado", lambda e, m, a: count_by_state(e), "Total", ("uf",)),
    Mart("estabelecimentos_por_municipio", lambda e, m, a: count_by_municipality(e, m),
         "Total_estabelecimentos", ("uf", "cod_municipio")),
)


def publish_marts(spark, est: DataFrame, municipalities: DataFrame, activities: DataFrame,
                  gold_root: str, max_concurrent: int = 5) -> DataFrame:
    """Write the five marts under ``gold_root``, each as one sorted file that
    replaces its earlier version, and return (mart, rows, total) per mart,
    read back from the small written files.

    A rerun rewrites all five, so after a stop the marts again come from one
    run.  The marts are independent and are written up to ``max_concurrent``
    at a time.
    """
    def write(mart: Mart):
        path = f"{gold_root.rstrip('/')}/{mart.name}"
        return lambda: write_single_sorted_file(mart.build(est, municipalities, activities), path, mart.order())

    run_together([write(m) for m in MARTS], max_concurrent)
    summaries = []
    for mart in MARTS:
        path = f"{gold_root.rstrip('/')}/{mart.name}"
        summaries.append(spark.read.parquet(path).agg(
            F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(mart.count), F.lit(0)).cast("bigint").alias("total"),
        ).select(F.lit(mart.name).alias("mart"), "rows", "total"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    for r in out.collect():
        log.info("gold %s: %d rows, total %d", r["mart"], r["rows"], r["total"])
    return out
