"""Column helpers against plain-Python versions on random text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadastra.functions import (
    ACCENTED,
    UNACCENTED,
    check_digits,
    compact_date,
    decimal_comma_number,
    fold_accents,
    normalised_company_name,
)
from cadastra.functions.codes import FIRST_DIGIT_WEIGHTS, SECOND_DIGIT_WEIGHTS

LATIN1 = st.characters(min_codepoint=32, max_codepoint=255)
SETTINGS = settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))


def spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[1] for r in df.select("i", expr(F.col("v"))).orderBy("i").collect()]


def py_date(s):
    if s is None or not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return dt.date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


digits8 = st.from_regex(r"\A[0-9]{8}\Z")
date_text = st.one_of(digits8, st.dates(dt.date(1, 1, 1), dt.date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d").zfill(8)),
                      st.text(LATIN1, max_size=9), st.none())


@SETTINGS
@given(st.lists(date_text, min_size=50, max_size=200))
def test_compact_date_matches_python(spark, values):
    assert spark_values(spark, values, compact_date) == [py_date(v) for v in values]


def py_amount(s):
    if s is None:
        return None
    t = s.replace(",", ".")
    return float(t) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t) else None


amount_text = st.one_of(st.from_regex(r"\A-?[0-9]{1,9},[0-9]{2}\Z"), st.from_regex(r"\A[0-9]{1,3}\.[0-9]{3},[0-9]{2}\Z"),
                        st.text(st.sampled_from("0123456789,.-+eE N/D"), max_size=8), st.none())


@SETTINGS
@given(st.lists(amount_text, min_size=50, max_size=200))
def test_decimal_comma_matches_python(spark, values):
    assert spark_values(spark, values, decimal_comma_number) == [py_amount(v) for v in values]


FOLD = str.maketrans(ACCENTED, UNACCENTED)


@SETTINGS
@given(st.lists(st.one_of(st.text(LATIN1, max_size=30), st.none()), min_size=50, max_size=200))
def test_fold_accents_matches_python(spark, values):
    assert spark_values(spark, values, fold_accents) == [None if v is None else v.translate(FOLD) for v in values]


def py_check_digits(root, number):
    if not (re.fullmatch(r"[0-9]{8}", root or "") and re.fullmatch(r"[0-9]{4}", number or "")):
        return None
    d = [int(c) for c in root + number]

    def digit(ds, ws):
        r = sum(a * b for a, b in zip(ds, ws)) % 11
        return 0 if r < 2 else 11 - r
    first = digit(d, FIRST_DIGIT_WEIGHTS)
    return f"{first}{digit(d + [first], SECOND_DIGIT_WEIGHTS)}"


@SETTINGS
@given(st.lists(st.tuples(st.one_of(digits8, st.text("0123456789a", max_size=9)),
                          st.one_of(st.from_regex(r"\A[0-9]{4}\Z"), st.text("0123456789", max_size=5))),
                min_size=50, max_size=200))
def test_check_digits_match_python(spark, pairs):
    df = spark.createDataFrame([(i, r, n) for i, (r, n) in enumerate(pairs)], "i int, r string, n string")
    got = [row[1] for row in df.select("i", check_digits("r", "n")).orderBy("i").collect()]
    assert got == [py_check_digits(r, n) for r, n in pairs]


SUFFIX = re.compile(r"(^| )((LTDA|ME|EPP|EIRELI|SA)( |$))+$")


def py_name_key(s):
    if s is None:
        return None
    t = s.upper().translate(FOLD)
    t = re.sub(r"[./]", "", t)
    t = re.sub(r"[^A-Z0-9]", " ", t)
    t = re.sub(r" +", " ", t).strip(" ")
    t = SUFFIX.sub("", t)
    return t or None


name_text = st.lists(st.one_of(st.sampled_from(["LTDA", "ME", "EPP", "EIRELI", "SA", "S.A.", "Ltda.", "Comércio",
                                                 "ÁGUA", "a/b", "-", "  "]),
                               st.text(st.characters(min_codepoint=48, max_codepoint=122), max_size=6)),
                     max_size=6).map(" ".join)


@SETTINGS
@given(st.lists(st.one_of(name_text, st.none()), min_size=50, max_size=200))
def test_name_key_matches_python(spark, values):
    assert spark_values(spark, values, normalised_company_name) == [py_name_key(v) for v in values]
