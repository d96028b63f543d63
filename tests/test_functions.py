"""Column helpers on hand-written values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadastra.functions import (
    check_digits,
    code_list,
    compact_date,
    decimal_comma_number,
    email_domain,
    fixed_digits,
    fold_accents,
    has_valid_email,
    normalised_company_name,
    status_description,
)


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {typ}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


FOLDING = [
    ("Comércio", "Comercio"), ("Construção", "Construcao"), ("açúcar", "acucar"),
    ("cerâmica", "ceramica"), ("ciências", "ciencias"), ("ônibus", "onibus"),
    ("flûte", "flute"), ("instalações", "instalacoes"), ("Água", "Agua"),
    ("ÀÉÎÕÜÇÑ àéîõüçñ", "AEIOUCN aeioucn"), (None, None),
]


def test_fold_accents(spark):
    got = one_col(spark, [a for a, _ in FOLDING], fold_accents)
    assert got == [b for _, b in FOLDING]


def test_fold_accents_is_idempotent(spark):
    once = one_col(spark, [a for a, _ in FOLDING], fold_accents)
    twice = one_col(spark, once, fold_accents)
    assert once == twice


def test_fixed_digits_anchors_whole_text(spark):
    got = one_col(spark, ["02", "2", " 02", "02\n", "XX", None, "123"], lambda c: fixed_digits(c, 2))
    assert got == [True, False, False, False, False, None, False]


def test_compact_date(spark):
    values = ["20200110", "00000000", "20230230", "2019011", "18991231", "0", None, " 20200110", "20240229"]
    got = one_col(spark, values, compact_date)
    assert got == [dt.date(2020, 1, 10), None, None, None, dt.date(1899, 12, 31), None, None, None,
                   dt.date(2024, 2, 29)]


def test_decimal_comma_number(spark):
    values = ["1866,75", "-1,00", "0,00", "1.000,50", "N/D", None, "1e5", "Infinity", "12d", "+3,5"]
    got = one_col(spark, values, decimal_comma_number)
    assert got == [1866.75, -1.0, 0.0, None, None, None, None, None, None, 3.5]


def test_check_digits(spark):
    # Made-up establishment numbers for the test; 11222333/0001 has check digits 81.
    df = spark.createDataFrame([("11222333", "0001"), ("00000000", "0001"), ("1122233", "0001"),
                                ("11222333", "01"), (None, "0001")], "r string, n string")
    got = [r[0] for r in df.select(check_digits("r", "n")).collect()]
    assert got == ["81", "91", None, None, None]


def test_status_description(spark):
    got = one_col(spark, [1, 2, 3, 4, 8, 99, None], status_description, "int")
    assert got == ["Nula", "Ativa", "Suspensa", "Inapta", "Baixada", "Baixada", "Baixada"]


def test_code_list(spark):
    got = one_col(spark, ["1,2, 3,,2", None, "", " ,", "4711302"], code_list)
    assert got == [["1", "2", "3"], [], [], [], ["4711302"]]


def test_email_domain(spark):
    got = one_col(spark, ["a@B.com ", "x@y@Z.org", "no-at", "a@ ", None], email_domain)
    assert got == ["b.com", "z.org", None, None, None]


def test_has_valid_email(spark):
    got = one_col(spark, ["a@b.com", "a@@b", "a b@c", "@b", "a@", None, "A@B.COM"], has_valid_email)
    assert got == [True, False, False, False, False, False, True]


@pytest.mark.parametrize("name,key", [
    ("Padaria São João Ltda.", "PADARIA SAO JOAO"),
    ("PADARIA SAO JOAO LTDA ME", "PADARIA SAO JOAO"),
    ("padaria  são-joão", "PADARIA SAO JOAO"),
    ("A/B Comércio S.A.", "AB COMERCIO"),
    ("LTDA", None),
    ("   ", None),
    ("ACMESA", "ACMESA"),
])
def test_normalised_company_name(spark, name, key):
    assert one_col(spark, [name], normalised_company_name) == [key]


def test_edit_distance_counts_slips(spark):
    from cadastra.functions import edit_distance
    # A swap of neighbours is one edit, but a swapped pair can't be edited again.
    cases = [("", "", 0), ("", "ab", 2), ("abc", "", 3), ("abcd", "abcd", 0), ("abcd", "abdc", 1), ("abcd", "bacd", 1),
             ("abcd", "abxd", 1), ("abcd", "abd", 1), ("abcd", "xabcd", 1), ("ca", "abc", 3), ("abcdef", "badcfe", 3)]
    df = spark.createDataFrame([(a, b, n) for a, b, n in cases], "a string, b string, n int")
    assert df.where(edit_distance("a", "b") != F.col("n")).collect() == []
    assert df.where(edit_distance("b", "a") != F.col("n")).collect() == []
