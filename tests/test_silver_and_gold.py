"""Silver rules and gold marts on hand-written rows with known results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

import registry_rows as R
from registry_rows import rows
from cadastra.plans import gold, quality, silver
from cadastra.tables import ACTIVITY_CODES, MUNICIPALITIES


def test_clean_establishments_keeps_exactly_the_valid_rows(spark):
    clean = silver.clean_establishments(R.establishments(spark))
    kept = sorted(r["nome"] for r in clean.collect())
    expected = sorted(f"LOJA {c[0]}" if c[0] != "e08" else "LOJA e01" for c in R.ESTABLISHMENT_CASES if c[-1])
    assert kept == expected
    assert clean.count() == 8  # e08 repeats e01 and stays


def test_clean_establishments_types(spark):
    clean = silver.clean_establishments(R.establishments(spark))
    assert dict(clean.dtypes)["st_cadastral"] == "int"
    assert dict(clean.dtypes)["dt_inicio"] == "date"
    e03 = clean.where(F.col("nome") == "LOJA e03").first()
    assert e03["dt_st_especial"] is None and e03["dt_inicio"] == dt.date(2019, 3, 20)
    e02 = clean.where(F.col("nome") == "LOJA e02").first()
    assert e02["dt_st_especial"] == dt.date(2021, 3, 1)
    assert clean.where(F.col("uf") == "sp").count() == 1


def test_rejection_counts_and_quarantine(spark):
    raw = R.establishments(spark)
    counts = dict(rows(quality.establishment_rejection_counts(raw)))
    expected = {}
    for ident, rule in R.FIRST_RULE.items():
        expected[rule] = expected.get(rule, 0) + 1
    expected["kept"] = 8
    assert counts == {**{r.name: 0 for r in silver.establishment_rules()}, **expected}
    q = quality.quarantine_rejected_establishments(raw)
    assert {(r["nome"][5:], r["rule"]) for r in q.collect()} == set(R.FIRST_RULE.items())
    assert q.count() + silver.clean_establishments(raw).count() == raw.count()


def _marts(spark):
    est = silver.clean_establishments(R.establishments(spark))
    mun = silver.clean_lookup(R.municipalities(spark), MUNICIPALITIES)
    act = silver.clean_activities(R.activities(spark), ACTIVITY_CODES)
    return est, mun, act


def test_gold_marts(spark):
    est, mun, act = _marts(spark)
    assert rows(gold.count_by_status(est)) == sorted([
        (1, "Nula", "6001", 1), (2, "Ativa", "7107", 3), (3, "Suspensa", "7107", 1),
        (4, "Inapta", "4123", 1), (8, "Baixada", "6001", 1), (99, "Baixada", "9999", 1)])
    assert rows(gold.openings_by_month(est, mun)) == sorted([
        ("2020-01", "4123", "BELO HORIZONTE", 1), ("2020-01", "7107", "SAO PAULO", 4),
        ("2019-03", "6001", "RIO DE JANEIRO", 1), ("1900-01", "6001", "RIO DE JANEIRO", 1)])
    assert rows(gold.count_by_activity(est, act)) == sorted([
        ("0111301", "7107", "Arroz", 3), ("4711302", "6001", "Mercado", 2),
        ("0111301", "9999", "Arroz", 1), ("4711302", "7107", "Mercado", 1)])
    assert rows(gold.count_by_state(est)) == sorted([("SP", 3), ("MG", 2), ("RJ", 2), ("sp", 1)])
    assert rows(gold.count_by_municipality(est, mun)) == sorted([
        ("SP", "7107", "SAO PAULO", 3), ("RJ", "6001", "RIO DE JANEIRO", 2),
        ("MG", "4123", "BELO HORIZONTE", 1), ("sp", "7107", "SAO PAULO", 1)])


def test_mart_column_order(spark):
    est, mun, act = _marts(spark)
    assert gold.count_by_status(est).columns == ["st_cadastral", "descricao_st_cadastral", "cod_municipio", "Total"]
    assert gold.openings_by_month(est, mun).columns == ["ano_mes", "cod_municipio", "municipio", "Total"]
    assert gold.count_by_activity(est, act).columns == ["cod_cnaes", "cod_municipio", "descricao", "Total"]
    assert gold.count_by_state(est).columns == ["uf", "Total"]
    assert gold.count_by_municipality(est, mun).columns == ["uf", "cod_municipio", "municipio",
                                                          "Total_estabelecimentos"]


def test_clean_companies(spark):
    got = rows(silver.clean_companies(R.companies(spark)).select("cnpj", "razao_social", "capital_social"))
    assert got == rows(spark.createDataFrame([
        ("00000001", "ALFA", 1000.5), ("00000002", "GAMA", 0.0), ("00000006", "TETA", None),
        (None, "IOTA", 2.0)], "cnpj string, razao_social string, capital_social double"))


def test_company_rejection_counts(spark):
    got = dict(rows(quality.company_rejection_counts(R.companies(spark))))
    assert got == {"name_null": 1, "legal_form_format": 3, "duplicate": 2, "kept": 4, "capital_null": 1}


def test_lookup_dedup_is_deterministic_and_keeps_raw_values(spark):
    # Made-up country codes for the test.
    raw = spark.createDataFrame([("01", "b"), ("01", "a"), ("01", None), ("02", None), ("02", None),
                                 ("03", " Padded "), (None, "x"), (None, "w")], "cod_pais string, descricao string")
    from cadastra.tables import COUNTRIES
    got = rows(silver.clean_lookup(raw, COUNTRIES))
    assert got == rows(spark.createDataFrame([("01", "a"), ("02", None), ("03", " Padded "), (None, "w")],
                                             raw.schema))
    doubled = silver.clean_lookup(raw.unionByName(raw), COUNTRIES)
    assert rows(doubled) == got


def test_activities_fold_after_choosing(spark):
    raw = spark.createDataFrame([("1", "Água"), ("1", "Agua mineral"), ("2", "Comércio de açúcar")],
                                "cod_cnaes string, descricao string")
    # 'A' (0x41) sorts before 'Á' (0xC1), so the unaccented text is chosen.
    got = rows(silver.clean_activities(raw, ACTIVITY_CODES))
    assert got == [("1", "Agua mineral"), ("2", "Comercio de acucar")]


def test_partners_drop_exact_repeats(spark):
    from cadastra.tables import PARTNER_COLUMNS
    # A made-up partner row for the test, with a masked person number.
    base = ("00000001", "2", "FULANO", "***123456**", "49", "20200101", None, "***000000**", None, "00", "5")
    rows_in = [base, base, base[:5] + ("0",) + base[6:10] + ("X",), base[:2] + (None,) + base[3:]]
    df = spark.createDataFrame(rows_in, ", ".join(f"{c} string" for c in PARTNER_COLUMNS))
    out = silver.clean_partners(df)
    assert out.count() == 3
    typed = {(r["nome_socio"], r["data_entrada_sociedade"], r["faixa_etaria"]) for r in out.collect()}
    assert typed == {("FULANO", dt.date(2020, 1, 1), 5), ("FULANO", None, None), (None, dt.date(2020, 1, 1), 5)}


def test_activities_accept_another_character_map(spark):
    raw = spark.createDataFrame([("1", "ação")], "cod_cnaes string, descricao string")
    got = silver.clean_activities(raw, ACTIVITY_CODES, accented="çã", plain="cx").first()["descricao"]
    assert got == "acxo"
