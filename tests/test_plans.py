"""Plan shape: no Python evaluation, pruned scans, map-side aggregation."""

from __future__ import annotations

import inspect
import re

import pytest

from cadastra import jobs
from cadastra.plans import companies
from plan_text import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
LAZY_JOBS = [name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
             if fn.__module__ == jobs.__name__
             and name not in {"refresh_gold", "write_establishments_by_state", "closure_risk_model",
                              "company_groups", "ownership_chains", "ownership_circles", "closure_within_a_year"}]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_in_plan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def _read_schemas(text):
    return re.findall(r"ReadSchema: struct<([^>]*)>", text)


def test_state_count_reads_only_rule_columns(spark, sf001):
    text = plan_text(jobs.count_by_state(spark, sf001))
    (schema,) = _read_schemas(text)
    cols = {c.split(":")[0] for c in schema.split(",")}
    assert cols == {"st_cadastral", "dt_st_cadastral", "dt_inicio", "cod_cnaes", "uf", "cod_municipio"}
    assert "PushedFilters: [IsNotNull(dt_inicio), IsNotNull(cod_cnaes), IsNotNull(cod_municipio)]" in text
    assert text.count("HashAggregate") >= 2  # partial and final


def test_marts_aggregate_before_joining_lookups(spark, sf001):
    text = plan_text(jobs.count_by_municipality(spark, sf001))
    # The fact side reaches the join only through its final aggregation.
    join = text.index("BroadcastHashJoin") if "BroadcastHashJoin" in text else text.index("Join")
    assert "HashAggregate" in text[join:]


def test_dedup_limits_before_shuffle(spark, sf001):
    text = plan_text(jobs.refresh_silver_companies(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_join_to_silver_company_keeps_partial_aggregation(spark, sf001):
    text = plan_text(jobs.establishments_without_company(spark, sf001))
    assert "LeftAnti" in text
    assert "partial_count" in text


def test_forms_of_company_names_are_never_collected(spark):
    rows = [(f"{i:08d}", f"PADARIA DO MOINHO {chr(65 + i)}") for i in range(3)]
    pairs = companies.near_equal_company_names(spark.createDataFrame(rows, "cnpj string, razao_social string"))
    assert pairs.count() == 3
    assert "Broadcast" not in plan_text(pairs)
