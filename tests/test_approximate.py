"""Approximate aggregates stay within their stated error against exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from cadastra.functions import state_of
from cadastra.plans import companies, states
from cadastra.plans.registry import RawTables


def test_approx_distinct_within_two_percent(spark, sf01):
    est = RawTables(spark, sf01).valid_establishments()
    exact = dict(map(tuple, est.groupBy(state_of().alias("uf")).agg(F.count_distinct("cnpj")).collect()))
    for r in states.approx_distinct_companies_by_state(est).collect():
        assert abs(r["companies"] - exact[r["uf"]]) <= 0.02 * exact[r["uf"]]


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
    assert lo < hi, "returned value must be an observed value"
    return lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_age_quartiles_rank_error(spark, sf01):
    est = RawTables(spark, sf01).valid_establishments()
    ages = {}
    for r in est.where("st_cadastral = 2").select(
            state_of().alias("uf"), F.datediff(F.lit("2026-11-30").cast("date"), "dt_inicio").alias("a")).collect():
        ages.setdefault(r["uf"], []).append(r["a"])
    for r in states.age_quantiles_by_state(est).collect():
        assert r["n"] == len(ages[r["uf"]])
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(ages[r["uf"]], r[col], q)


def test_capital_quantiles_rank_error(spark, sf01):
    comp = RawTables(spark, sf01).silver_companies()
    caps = {}
    for r in comp.where("capital_social IS NOT NULL").collect():
        caps.setdefault(r["cod_natureza_juridica"], []).append(r["capital_social"])
    for r in companies.capital_quantiles_by_legal_nature(comp).collect():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(caps[r["cod_natureza_juridica"]], r[col], q)
