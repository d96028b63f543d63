"""Silver cleaning: name, validate, type and deduplicate the raw tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadastra.functions import (
    ACCENTED,
    UNACCENTED,
    compact_date,
    decimal_comma_number,
    fixed_digits,
    fold_accents,
)
from cadastra.operators.cleaning import (
    Rule,
    apply_rules,
    ascending_nulls_last,
    first_per_code,
    first_per_key,
    name_columns,
)
from cadastra.tables import (
    COMPANIES,
    ESTABLISHMENT_COLUMNS,
    PARTNER_COLUMNS,
    STATES,
    TableSpec,
)

log = logging.getLogger(__name__)

MIN_YEAR = 1900


def _valid_date_from(c: str, min_year: int = MIN_YEAR):
    d = compact_date(c)
    return d.isNotNull() & (F.year(d) >= F.lit(min_year))


def establishment_rules() -> list[Rule]:
    """The silver rules for establishments, in the order they are reported.

    They apply to the raw text: the status must be exactly two digits; the
    opening date, main activity and municipality must be present; the state,
    upper-cased but not trimmed, must be one of the 27; both the status date
    and the opening date must be real ``yyyyMMdd`` dates in 1900 or later.
    """
    return [
        Rule("status_format", fixed_digits("st_cadastral", 2)),
        Rule("opening_date_null", F.col("dt_inicio").isNotNull()),
        Rule("activity_null", F.col("cod_cnaes").isNotNull()),
        Rule("municipality_null", F.col("cod_municipio").isNotNull()),
        Rule("state", F.upper(F.col("uf")).isin(*STATES)),
        Rule("status_date", _valid_date_from("dt_st_cadastral")),
        Rule("opening_date", _valid_date_from("dt_inicio")),
    ]


def type_establishments(named: DataFrame) -> DataFrame:
    """Type the validated raw text: integer status and three dates."""
    return named.withColumns({
        "st_cadastral": F.col("st_cadastral").try_cast("int"),
        "dt_st_cadastral": compact_date("dt_st_cadastral"),
        "dt_inicio": compact_date("dt_inicio"),
        "dt_st_especial": compact_date("dt_st_especial"),
    })


def validate_establishments(raw: DataFrame) -> DataFrame:
    """Raw establishments passing every rule, columns named but still text.

    Jobs that choose between versions of a row order on this raw text.
    """
    return apply_rules(name_columns(raw, ESTABLISHMENT_COLUMNS), establishment_rules())


def clean_establishments(raw: DataFrame) -> DataFrame:
    """Silver establishments: one row per raw row passing every rule.

    Repeated rows stay repeated and ``uf`` keeps its stored case.  The plan is
    a single filter and projection over the scan; null checks reach the
    Parquet reader.
    """
    return type_establishments(validate_establishments(raw))


def company_rules() -> list[Rule]:
    """Silver rules for companies: a legal name (blank allowed) and a legal
    form of exactly four digits."""
    return [
        Rule("name_null", F.col("razao_social").isNotNull()),
        Rule("legal_form_format", fixed_digits("cod_natureza_juridica", 4)),
    ]


def validate_companies(raw: DataFrame) -> DataFrame:
    """Raw companies passing every rule, columns named but still text."""
    return apply_rules(name_columns(raw, COMPANIES.columns), company_rules())


def company_roots(raw: DataFrame) -> DataFrame:
    """The root of every silver company, once; cheaper than the whole rows when
    only their number matters."""
    return validate_companies(raw).select("cnpj").distinct()


def clean_companies(raw: DataFrame) -> DataFrame:
    """Silver companies: validate, keep one row per root, parse share capital.

    Validation comes first so an invalid duplicate never displaces a valid
    row.  Per ``cnpj`` (NULL being one key) the kept row is the first by the
    raw text of the other columns, ascending, NULLs last.
    """
    rest = [c for c in COMPANIES.columns if c != "cnpj"]
    chosen = first_per_key(validate_companies(raw), ["cnpj"], ascending_nulls_last(rest))
    return chosen.withColumn("capital_social", decimal_comma_number("capital_social"))


def clean_lookup(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """A silver lookup: one row per code, the smallest raw description first,
    NULLs last.  Values are kept as they are."""
    return first_per_code(name_columns(raw, spec.columns), spec.key)


def clean_activities(raw: DataFrame, spec: TableSpec, accented: str = ACCENTED,
                     plain: str = UNACCENTED) -> DataFrame:
    """Silver activities: the lookup rule, then accents folded from the chosen
    description.  ``accented`` and ``plain`` give the character map, so
    descriptions can be rebuilt with another map when one is needed."""
    chosen = clean_lookup(raw, spec)
    return chosen.withColumn("descricao", fold_accents("descricao", accented, plain))


def clean_partners(raw: DataFrame) -> DataFrame:
    """Silver partners: exact repeats dropped (NULL equal to NULL), entry date
    parsed and age band read as its single digit; no row is dropped for bad
    values."""
    named = name_columns(raw, PARTNER_COLUMNS).dropDuplicates()
    return named.withColumns({
        "data_entrada_sociedade": compact_date("data_entrada_sociedade"),
        "faixa_etaria": F.when(fixed_digits("faixa_etaria", 1),
                               F.col("faixa_etaria").try_cast("int")),
    })


def write_counted(spark, source_path: str, cleaned_from, path: str, name: str, **write_options) -> dict:
    """Write ``cleaned_from`` of the Parquet table at ``source_path`` over
    ``path`` and log input and output row counts.

    Both counts come from Parquet file footers of the input and the written
    table, so neither needs another pass over the rows.
    """
    from cadastra.sources.parquet import overwrite_parquet

    overwrite_parquet(cleaned_from(spark.read.parquet(source_path)), path, **write_options)
    counts = {"table": name, "input_rows": spark.read.parquet(source_path).count(),
              "output_rows": spark.read.parquet(path).count()}
    log.info("silver %s: %d rows in, %d rows out", name, counts["input_rows"], counts["output_rows"])
    return counts
