"""Reports per state over valid establishments.

The state of a row is its ``uf`` upper-cased and not trimmed.  Each report
aggregates the fact rows first (partial counts combine map-side, so the one
state holding a large share of rows costs no more than any other), and only
the small per-group results meet windows or lookups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import all_digits, days_between, fixed_digits, has_valid_email, state_of
from cadastra.operators.aggregates import join_lookup, share
from cadastra.tables import STATUS_ACTIVE

EXTRACT_DATE = "2026-11-30"


def _active() -> F.Column:
    return F.col("st_cadastral") == F.lit(STATUS_ACTIVE)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def active_establishments_by_state(est: DataFrame) -> DataFrame:
    """Active establishments per state and their share of the state's rows."""
    g = est.groupBy(state_of().alias("uf")).agg(
        _count_if(_active()).alias("active"), F.count(F.lit(1)).alias("total"))
    return g.select("uf", "active", "total", share("active", "total").alias("active_share"))


def active_companies_by_state(est: DataFrame) -> DataFrame:
    """Distinct company roots with an active establishment, per state."""
    return (est.where(_active()).groupBy(state_of().alias("uf"))
            .agg(F.count_distinct("cnpj").alias("companies")))


def companies_in_operation(est: DataFrame) -> DataFrame:
    """One row: distinct companies, those with an active establishment, and
    the row counts behind them.  Companies are aggregated first, so the final
    step sums one row per company."""
    per_company = est.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("rows"), _count_if(_active()).alias("active_rows"))
    totals = per_company.agg(
        F.count(F.lit(1)).alias("companies"),
        _count_if(F.col("active_rows") > 0).alias("in_operation"),
        F.sum("rows").cast("bigint").alias("establishments"),
        F.sum("active_rows").cast("bigint").alias("active"))
    return totals.select("companies", "in_operation", share("in_operation", "companies").alias("share"),
                         F.coalesce("establishments", F.lit(0)).alias("establishments"),
                         F.coalesce("active", F.lit(0)).alias("active"))


def top_activities_by_state(est: DataFrame, activities: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` main activities with most active establishments per state."""
    counts = est.where(_active()).groupBy(state_of().alias("uf"), "cod_cnaes").agg(
        F.count(F.lit(1)).alias("active"))
    w = Window.partitionBy("uf").orderBy(F.col("active").desc(), F.col("cod_cnaes").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    named = join_lookup(ranked, activities.select("cod_cnaes", "descricao"), "cod_cnaes", "left")
    return named.select("uf", F.col("rank").cast("int").alias("rank"), "cod_cnaes", "descricao", "active")


def municipality_rank_in_state(est: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Municipalities ranked by valid establishments within their state, ties
    sharing a rank, with each one's share of the state."""
    counts = est.groupBy(state_of().alias("uf"), "cod_municipio").agg(
        F.count(F.lit(1)).alias("establishments"))
    in_state = Window.partitionBy("uf")
    ranked = counts.select(
        "uf", "cod_municipio", "establishments",
        F.rank().over(in_state.orderBy(F.col("establishments").desc())).cast("int").alias("rank"),
        share(F.col("establishments"), F.sum("establishments").over(in_state)).alias("share_of_state"))
    named = join_lookup(ranked, municipalities.select("cod_municipio", "descricao"), "cod_municipio", "left")
    return named.select("uf", "cod_municipio", F.col("descricao").alias("municipio"),
                        "establishments", "rank", "share_of_state")


STATUS_COLUMNS = (("nula", 1), ("ativa", 2), ("suspensa", 3), ("inapta", 4))


def status_by_state_pivot(est: DataFrame) -> DataFrame:
    """One column per status description, counts per state; unknown statuses
    count as closed (``baixada``)."""
    st = F.col("st_cadastral")
    known = [c for _, c in STATUS_COLUMNS]
    aggs = [_count_if(st == F.lit(code)).alias(name) for name, code in STATUS_COLUMNS]
    aggs.append(_count_if(~st.isin(*known)).alias("baixada"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return est.groupBy(state_of().alias("uf")).agg(*aggs)


CUBE_LEVELS = {0: "pair", 1: "state", 2: "status", 3: "all"}


def establishments_cube_state_status(est: DataFrame) -> DataFrame:
    """Counts per (state, status) with subtotals per state, per status and overall."""
    cubed = est.select(state_of().alias("uf"), "st_cadastral").cube("uf", "st_cadastral").agg(
        F.count(F.lit(1)).alias("establishments"), F.grouping_id().alias("gid"))
    level = None
    for gid, name in CUBE_LEVELS.items():
        cond = F.col("gid") == F.lit(gid)
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return cubed.select(level.alias("level"), "uf", "st_cadastral", "establishments")


def activity_share_by_state(est: DataFrame) -> DataFrame:
    """Each main activity's share of its state's valid establishments."""
    counts = est.groupBy(state_of().alias("uf"), "cod_cnaes").agg(
        F.count(F.lit(1)).alias("establishments"))
    return counts.withColumn(
        "share", share(F.col("establishments"), F.sum("establishments").over(Window.partitionBy("uf"))))


def state_concentration(est: DataFrame) -> DataFrame:
    """Herfindahl index of each state's establishments over its municipalities,
    the top municipality's share and its code (smallest code on ties)."""
    counts = est.groupBy(state_of().alias("uf"), "cod_municipio").agg(F.count(F.lit(1)).alias("c"))
    with_total = counts.withColumn("t", F.sum("c").over(Window.partitionBy("uf")))
    p = share("c", "t")
    return with_total.groupBy("uf").agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.sum(p * p).alias("hhi"),
        F.max(p).alias("top_share"),
        F.min_by("cod_municipio", F.struct((-F.col("c")).alias("neg"), F.col("cod_municipio"))).alias(
            "top_cod_municipio"))


def contact_quality_by_state(est: DataFrame) -> DataFrame:
    """Rows per state with a usable postal code, phone and e-mail."""
    cep_ok = fixed_digits("cep", 8) & (F.col("cep") != F.lit("00000000"))
    phone_ok = all_digits("ddd1") & all_digits("telefone1")
    return est.groupBy(state_of().alias("uf")).agg(
        F.count(F.lit(1)).alias("rows"),
        _count_if(F.coalesce(cep_ok, F.lit(False))).alias("cep_ok"),
        _count_if(F.coalesce(phone_ok, F.lit(False))).alias("phone_ok"),
        _count_if(has_valid_email("email")).alias("email_ok"))


def special_status_by_state(est: DataFrame) -> DataFrame:
    """Establishments under a special status per state, how many carry a
    parsed date for it, and the latest such date."""
    return (est.where(F.col("st_especial").isNotNull())
            .groupBy(state_of().alias("uf"), F.trim("st_especial").alias("st_especial"))
            .agg(F.count(F.lit(1)).alias("establishments"),
                 F.count("dt_st_especial").alias("dated"),
                 F.max("dt_st_especial").alias("latest")))


def approx_distinct_companies_by_state(est: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Exact rows and approximate distinct company roots per state.

    A DataSketches HLL sketch per state with ``2**lg_config_k`` buckets has a
    relative standard error of about ``1.04 / sqrt(2**lg_config_k)``: 0.4% at
    16, so a 2% error lies about five standard deviations away.  Sketches are
    built per partition and merged, at most tens of kilobytes per state.
    """
    return est.groupBy(state_of().alias("uf")).agg(
        F.count(F.lit(1)).alias("establishments"),
        F.hll_sketch_estimate(F.hll_sketch_agg("cnpj", lg_config_k)).alias("companies"))


def age_quantiles_by_state(est: DataFrame, extract_date: str = EXTRACT_DATE,
                           accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of active establishments' age in days per state.

    ``percentile_approx`` returns observed values within ``1/accuracy`` of the
    requested rank, using a bounded sketch per group.
    """
    aged = est.where(_active()).select(
        state_of().alias("uf"), days_between(F.lit(extract_date).cast("date"), "dt_inicio").alias("age"))
    g = aged.groupBy("uf").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("age", [0.25, 0.5, 0.75], accuracy).alias("q"))
    return g.select("uf", "n", *[F.col("q")[i].cast("double").alias(n)
                                 for i, n in enumerate(("p25", "p50", "p75"))])



def active_establishments_by_municipality(est: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Establishments in operation per stored state and municipality, with the
    municipality's name (NULL for codes missing from the lookup) and the
    active share of the municipality's valid establishments."""
    counts = est.groupBy("uf", "cod_municipio").agg(
        _count_if(_active()).alias("active"), F.count(F.lit(1)).alias("total"))
    named = join_lookup(counts.where(F.col("active") > 0),
                        municipalities.select("cod_municipio", "descricao"), "cod_municipio", "left")
    return named.select("uf", "cod_municipio", F.col("descricao").alias("municipio"), "active", "total",
                        share("active", "total").alias("active_share"))
