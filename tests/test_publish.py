"""Jobs that write their tables return what is stored, and a rerun leaves one copy."""

from __future__ import annotations

import glob
import os

import pytest

from cadastra import jobs, publish

WRITERS = {
    "refresh_silver_establishments": "silver/establishments", "refresh_silver_companies": "silver/companies",
    "refresh_silver_partners": "silver/partners", "refresh_silver_activities": "silver/activity_codes",
    "refresh_silver_municipalities": "silver/municipalities", "refresh_silver_reasons": "silver/status_reasons",
    "refresh_silver_countries": "silver/countries", "refresh_silver_roles": "silver/qualifications",
    "refresh_silver_legal_natures": "silver/legal_natures",
    "quarantine_rejected_establishments": "silver/establishments_rejected",
    "status_history": "silver/establishment_status_history", "upsert_establishment_updates": "silver/establishments",
    "count_by_status": "gold/estabelecimentos_por_st_cadastral", "openings_by_month": "gold/novos_estabelecimentos_por_periodo",
    "count_by_activity": "gold/principais_atividades_economicas", "count_by_state": "gold/estabelecimentos_por_estado",
    "count_by_municipality": "gold/estabelecimentos_por_municipio",
}


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.fixture()
def stored(spark, scratch_dir):
    spark.conf.set("spark.cadastra.root", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.cadastra.root")


@pytest.mark.parametrize("name", WRITERS)
def test_writer_stores_the_rows_of_its_report(spark, sf001, stored, name):
    expected = _rows(getattr(jobs, name)(spark, sf001))
    for _ in range(2):
        got = getattr(publish, name)(spark, sf001)
        assert _rows(got) == expected
    assert _rows(spark.read.parquet(os.path.join(stored, WRITERS[name]))) == expected
    if WRITERS[name].startswith("gold"):
        assert len(glob.glob(os.path.join(stored, WRITERS[name], "part-*"))) == 1


def test_refresh_gold_replaces_all_marts(spark, sf001, stored):
    expected = _rows(jobs.refresh_gold(spark, sf001))
    assert _rows(publish.refresh_gold(spark, sf001)) == _rows(publish.refresh_gold(spark, sf001)) == expected


def test_states_are_replaced_together(spark, sf001, stored):
    expected = _rows(jobs.write_establishments_by_state(spark, sf001))
    leftover = os.path.join(stored, "silver", "establishments_by_state", "uf=ZZ")
    os.makedirs(leftover)
    assert _rows(publish.write_establishments_by_state(spark, sf001)) == expected
    assert not os.path.exists(leftover)
