"""Every job with SQL stating its result returns the same rows as DuckDB over the raw tables."""

from __future__ import annotations

import glob
import inspect
import math
import os

import duckdb
import pytest

from cadastra import jobs
from cadastra.plans import (
    activities_sql,
    companies_sql,
    gold_sql,
    partners_sql,
    quality_sql,
    silver_sql,
    states_sql,
    survival_sql,
    timeline_sql,
    versions_sql,
)

SQL_MODULES = (activities_sql, companies_sql, gold_sql, partners_sql, quality_sql, states_sql, survival_sql,
               timeline_sql, versions_sql)
SILVER = {
    "refresh_silver_establishments": silver_sql.VALID,
    "refresh_silver_companies": silver_sql.SILVER_COMPANIES_SQL,
    "refresh_silver_activities": silver_sql.SILVER_ACTIVITIES_SQL,
    "refresh_silver_municipalities": silver_sql.SILVER_MUNICIPALITIES_SQL,
    "refresh_silver_reasons": silver_sql.SILVER_REASONS_SQL,
    "refresh_silver_countries": silver_sql.SILVER_COUNTRIES_SQL,
    "refresh_silver_roles": silver_sql.SILVER_ROLES_SQL,
    "refresh_silver_legal_natures": silver_sql.SILVER_LEGAL_NATURES_SQL,
    "refresh_silver_partners": silver_sql.SILVER_PARTNERS_SQL,
}


def _cases():
    out = dict(SILVER)
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ != jobs.__name__:
            continue
        for mod in SQL_MODULES:
            sql = getattr(mod, name.upper() + "_SQL", None)
            if sql is not None:
                out[name] = sql
    return sorted(out.items())


CASES = _cases()


def norm(v):
    return tuple(v) if isinstance(v, list) else v


def canon(rows):
    def key(t):
        return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in t)
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, expected):
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(same(x, y) for x, y in zip(g, e)), (g, e)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    root = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        con.execute(f"CREATE VIEW {os.path.basename(path)[:-8]} AS SELECT * FROM read_parquet('{path}')")
    return root, con


def test_every_sql_case_is_a_job():
    assert len(CASES) >= 70


@pytest.mark.parametrize("name,sql", CASES, ids=[n for n, _ in CASES])
def test_job_matches_sql(spark, tables, name, sql):
    root, con = tables
    df = getattr(jobs, name)(spark, root)
    got = canon(df.collect())
    cur = con.execute(sql)
    assert [d[0] for d in cur.description] == df.columns
    assert_same_rows(got, canon(cur.fetchall()))
