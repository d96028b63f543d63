"""One key holding a third of all rows: results stay exact and the per-key
choice is cut down before the shuffle."""

from __future__ import annotations

from pyspark.sql import functions as F

from cadastra.plans import quality, silver, versions
from cadastra.tables import COMPANY_COLUMNS
from plan_text import plan_text


def _skewed_companies(spark):
    # Made-up companies for the test: root 00000007 holds a third of the rows.
    rows = []
    for i in range(3000):
        root = "00000007" if i % 3 == 0 else "%08d" % (100 + i)
        rows.append((root, f"NOME {i % 50:02d}", "2062" if i % 11 else "20A2", "49", f"{i},00", "01", None))
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPANY_COLUMNS))


def test_hot_root_dedup_is_exact(spark):
    raw = _skewed_companies(spark)
    clean = silver.clean_companies(raw)
    hot = clean.where(F.col("cnpj") == "00000007").collect()
    assert len(hot) == 1
    valid_hot = sorted((r["razao_social"], r["capital_social"]) for r in raw.collect()
                       if r["cnpj"] == "00000007" and r["cod_natureza_juridica"] == "2062")
    assert hot[0]["razao_social"] == valid_hot[0][0]
    assert clean.count() == 1 + len({r["cnpj"] for r in raw.collect()
                                     if r["cnpj"] != "00000007" and r["cod_natureza_juridica"] == "2062"})
    counts = dict(map(tuple, quality.company_rejection_counts(raw).collect()))
    assert counts["kept"] + counts["duplicate"] + counts["legal_form_format"] + counts["name_null"] == 3000


def test_per_key_choices_limit_before_the_shuffle(spark):
    raw = _skewed_companies(spark)
    for df in (silver.clean_companies(raw), quality.company_rejection_counts(raw)):
        text = plan_text(df)
        assert "WindowGroupLimit" in text and "Partial" in text


def test_version_choice_limits_before_the_shuffle(spark, sf001):
    from cadastra.plans.registry import RawTables
    t = RawTables(spark, sf001)
    for df in (versions.latest_version(t.validated_establishments()),
               versions.merge_outcome_counts(t.validated_establishments(), t.validated_updates())):
        text = plan_text(df)
        assert "Partial" in text and "WindowGroupLimit" in text
