"""Data-quality reports: rejected rows, repeated keys, check digits and orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import check_digits, fixed_digits
from cadastra.operators.aggregates import join_lookup
from cadastra.operators.cleaning import (
    first_failed_rule,
    name_columns,
    rule_counts,
)
from cadastra.plans.silver import clean_companies, company_rules, establishment_rules
from cadastra.sources.work import save_work
from cadastra.tables import COMPANY_COLUMNS, ESTABLISHMENT_COLUMNS, ESTABLISHMENT_KEY, STATUS_ACTIVE


def establishment_rejection_counts(raw: DataFrame) -> DataFrame:
    """Raw establishment rows by the first silver rule they fail, plus 'kept'."""
    return rule_counts(name_columns(raw, ESTABLISHMENT_COLUMNS), establishment_rules())


def quarantine_rejected_establishments(raw: DataFrame) -> DataFrame:
    """Every raw establishment row the silver rules reject, unchanged, with
    the first rule it fails."""
    named = name_columns(raw, ESTABLISHMENT_COLUMNS)
    tagged = named.withColumn("rule", first_failed_rule(establishment_rules()))
    return tagged.where(F.col("rule").isNotNull())


COMPANY_LABELS = ("name_null", "legal_form_format", "duplicate", "kept", "capital_null")


def company_rejection_counts(raw: DataFrame) -> DataFrame:
    """Raw company rows rejected by each rule, lost as duplicates and kept,
    plus kept rows whose capital does not parse.

    Rule failures are one aggregation over the raw rows.  Kept rows are the
    silver companies, whose per-root choice runs a partial group limit before
    its shuffle, so a root holding a large share of the rows is reduced map-side;
    duplicates are the valid rows not kept.
    """
    named = name_columns(raw, COMPANY_COLUMNS)
    rules = company_rules()
    failed = named.select(first_failed_rule(rules).alias("failed"))
    rejected = failed.agg(
        F.sum(F.when(F.col("failed") == F.lit("name_null"), 1).otherwise(0)).alias("name_null"),
        F.sum(F.when(F.col("failed") == F.lit("legal_form_format"), 1).otherwise(0)).alias("legal_form_format"),
        F.sum(F.when(F.col("failed").isNull(), 1).otherwise(0)).alias("valid"))
    chosen = clean_companies(raw).agg(
        F.count(F.lit(1)).alias("kept"),
        F.sum(F.when(F.col("capital_social").isNull(), 1).otherwise(0)).alias("capital_null"))
    parts = rejected.selectExpr("stack(3, 'name_null', name_null, 'legal_form_format', legal_form_format, "
                                "'valid', valid) as (rule, rows)").unionByName(
        chosen.selectExpr("stack(2, 'kept', kept, 'capital_null', capital_null) as (rule, rows)"))
    totals = parts.agg(*[F.sum(F.when(F.col("rule") == F.lit(n), F.col("rows")).otherwise(0)).alias(n)
                         for n in ("name_null", "legal_form_format", "valid", "kept", "capital_null")])
    totals = totals.withColumn("duplicate", F.col("valid") - F.col("kept"))
    stack = ", ".join(f"'{n}', `{n}`" for n in COMPANY_LABELS)
    return totals.selectExpr(f"stack({len(COMPANY_LABELS)}, {stack}) as (rule, rows)").select(
        "rule", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def check_digit_errors(raw: DataFrame) -> DataFrame:
    """Establishment numbers whose check digits break the modulo-11 rule or
    whose parts are not 8, 4 and 2 digits, with the expected digits."""
    keys = name_columns(raw, ESTABLISHMENT_COLUMNS).groupBy(*ESTABLISHMENT_KEY).agg(
        F.count(F.lit(1)).alias("rows"))
    expected = check_digits("cnpj", "cnpj_ordem")
    ok = fixed_digits("cnpj_verificador", 2) & (F.col("cnpj_verificador") == expected)
    return keys.where(~F.coalesce(ok, F.lit(False))).select(*ESTABLISHMENT_KEY, expected.alias("expected"), "rows")


def repeated_establishment_keys(raw: DataFrame) -> DataFrame:
    """Establishment keys held by several raw rows, with the number of
    distinct versions among them (NULL equal to NULL).

    Repeated keys are found first by counting rows per key, which shuffles
    only the three key columns.  Only the rows of those keys are then grouped
    by all 30 columns to count versions; when the repeated keys are few
    enough, Spark broadcasts them and the other rows never leave their scan.
    They are stored first, so that otherwise Spark can split the rows of a key
    that repeats very often over several tasks.
    """
    named = name_columns(raw, ESTABLISHMENT_COLUMNS)
    key = list(ESTABLISHMENT_KEY)
    counts = named.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = save_work(counts.where(F.col("rows") >= 2), "repeated-keys").frame
    rows_of_repeated = named.join(repeated.select(*key), key, "left_semi")
    versions = rows_of_repeated.groupBy(*ESTABLISHMENT_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    counted = versions.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"))
    return repeated.join(counted, key).select(*key, "rows", "versions")


def orphan_codes(est: DataFrame, lookup_raw: DataFrame, key: str) -> DataFrame:
    """Codes used by valid establishments that the raw lookup lacks, with the
    rows using them; the facts are counted per code before the anti-join."""
    counts = est.groupBy(key).agg(F.count(F.lit(1)).alias("establishments"))
    return counts.join(lookup_raw.select(key).distinct(), key, "left_anti")


def establishments_without_company(est: DataFrame, companies: DataFrame) -> DataFrame:
    """Company roots with valid establishments but no silver company."""
    counts = est.groupBy("cnpj").agg(F.count(F.lit(1)).alias("establishments"))
    return counts.join(companies.select("cnpj"), "cnpj", "left_anti")


def companies_without_establishment(companies: DataFrame, raw_est: DataFrame) -> DataFrame:
    """Silver companies whose root occurs in no raw establishment row."""
    roots = name_columns(raw_est, ESTABLISHMENT_COLUMNS).select("cnpj").distinct()
    return companies.select("cnpj", "razao_social").join(roots, "cnpj", "left_anti")


def municipality_name_collisions(municipalities: DataFrame) -> DataFrame:
    """Municipality names held by two or more codes, with the codes ascending."""
    named = municipalities.where(F.col("descricao").isNotNull())
    g = named.groupBy(F.col("descricao").alias("municipio")).agg(
        F.count_distinct("cod_municipio").alias("codes"),
        F.sort_array(F.collect_set("cod_municipio")).alias("cod_list"))
    return g.where(F.col("codes") >= 2)


def foreign_establishments_by_country(raw_est: DataFrame, countries: DataFrame) -> DataFrame:
    """Establishments registered abroad (state ``EX``) per country, by raw rows
    since the silver rules reject them."""
    named = name_columns(raw_est, ESTABLISHMENT_COLUMNS)
    abroad = named.where(F.upper(F.trim("uf")) == F.lit("EX"))
    g = abroad.groupBy("cod_pais").agg(F.count_distinct(*ESTABLISHMENT_KEY).alias("establishments"))
    names = countries.select("cod_pais", F.col("descricao").alias("pais"))
    return join_lookup(g, names, "cod_pais", "left").select("cod_pais", "pais", "establishments")


def status_reason_distribution(est: DataFrame, reasons: DataFrame) -> DataFrame:
    """Valid establishments that are not active, per status and reason, with
    the reason's description."""
    g = est.where(F.col("st_cadastral") != F.lit(STATUS_ACTIVE)).groupBy("st_cadastral", "cod_motivo").agg(
        F.count(F.lit(1)).alias("establishments"))
    named = join_lookup(g, reasons.select("cod_motivo", "descricao"), "cod_motivo", "left")
    return named.select("st_cadastral", "cod_motivo", "descricao", "establishments")


def layer_row_counts(pairs: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """Raw rows, silver rows and rows dropped per table, from (name, raw,
    silver) triples.  Each count is one aggregation; the union of the
    single-row results is tiny."""
    parts = []
    for name, raw, clean in pairs:
        parts.append(raw.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table"), F.col("n").alias("raw_rows"), F.lit(0).cast("bigint").alias("silver_rows")))
        parts.append(clean.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table"), F.lit(0).cast("bigint").alias("raw_rows"), F.col("n").alias("silver_rows")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    g = union.groupBy("table").agg(F.sum("raw_rows").cast("bigint").alias("raw_rows"),
                                   F.sum("silver_rows").cast("bigint").alias("silver_rows"))
    return g.withColumn("dropped", F.col("raw_rows") - F.col("silver_rows"))
