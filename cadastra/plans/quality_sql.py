"""DuckDB SQL stating the results of the data-quality reports."""

from cadastra.functions.codes import FIRST_DIGIT_WEIGHTS, SECOND_DIGIT_WEIGHTS
from cadastra.plans.silver_sql import (
    SILVER_ACTIVITIES_SQL,
    SILVER_COMPANIES_SQL,
    SILVER_COUNTRIES_SQL,
    SILVER_MUNICIPALITIES_SQL,
    SILVER_REASONS_SQL,
    SILVER_ROLES_SQL,
    VALID,
    _STATE_LIST,
    _date,
)

# First silver rule a raw establishment row fails, NULL when it passes all.
FIRST_FAILED_RULE_SQL = f"""
CASE WHEN NOT coalesce(regexp_full_match(st_cadastral, '[0-9]{{2}}'), false) THEN 'status_format'
     WHEN dt_inicio IS NULL THEN 'opening_date_null'
     WHEN cod_cnaes IS NULL THEN 'activity_null'
     WHEN cod_municipio IS NULL THEN 'municipality_null'
     WHEN NOT coalesce(upper(uf) IN ({_STATE_LIST}), false) THEN 'state'
     WHEN NOT coalesce(year({_date('dt_st_cadastral')}) >= 1900, false) THEN 'status_date'
     WHEN NOT coalesce(year({_date('dt_inicio')}) >= 1900, false) THEN 'opening_date'
END
"""

ESTABLISHMENT_REJECTION_COUNTS_SQL = f"""
SELECT l.rule, coalesce(c.n, 0) AS rows
FROM (VALUES ('status_format'), ('opening_date_null'), ('activity_null'), ('municipality_null'),
             ('state'), ('status_date'), ('opening_date'), ('kept')) l(rule)
LEFT JOIN (SELECT coalesce({FIRST_FAILED_RULE_SQL}, 'kept') AS rule, count(*) AS n
           FROM establishments GROUP BY 1) c ON l.rule = c.rule
"""

QUARANTINE_REJECTED_ESTABLISHMENTS_SQL = f"""
SELECT * FROM (SELECT *, {FIRST_FAILED_RULE_SQL} AS rule FROM establishments) WHERE rule IS NOT NULL
"""

COMPANY_REJECTION_COUNTS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN razao_social IS NULL THEN 'name_null'
                 WHEN NOT coalesce(regexp_full_match(cod_natureza_juridica, '[0-9]{4}'), false) THEN 'legal_form_format'
            END AS failed
  FROM companies),
r AS (
  SELECT *, row_number() OVER (
      PARTITION BY cnpj
      ORDER BY razao_social ASC NULLS LAST, cod_natureza_juridica ASC NULLS LAST,
               cod_qualificacao ASC NULLS LAST, capital_social ASC NULLS LAST,
               porte_empresa ASC NULLS LAST, ente_federativo ASC NULLS LAST) AS rn
  FROM t WHERE failed IS NULL),
labels AS (
  SELECT failed AS label, false AS capital_null FROM t WHERE failed IS NOT NULL
  UNION ALL
  SELECT CASE WHEN rn = 1 THEN 'kept' ELSE 'duplicate' END,
         NOT coalesce(regexp_full_match(replace(capital_social, ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?'), false)
  FROM r)
SELECT l.rule, coalesce(c.n, 0) AS rows
FROM (VALUES ('name_null'), ('legal_form_format'), ('duplicate'), ('kept'), ('capital_null')) l(rule)
LEFT JOIN (SELECT label AS rule, count(*) AS n FROM labels GROUP BY 1
           UNION ALL
           SELECT 'capital_null', count(*) FROM labels WHERE label = 'kept' AND capital_null) c
  ON l.rule = c.rule
"""


def _digit_sum(weights) -> str:
    terms = [f"CAST(substr(base, {i + 1}, 1) AS INTEGER) * {w}" for i, w in enumerate(weights[:12])]
    return " + ".join(terms)


_D1 = f"CASE WHEN ({_digit_sum(FIRST_DIGIT_WEIGHTS)}) % 11 < 2 THEN 0 ELSE 11 - ({_digit_sum(FIRST_DIGIT_WEIGHTS)}) % 11 END"
_S2 = f"({_digit_sum(SECOND_DIGIT_WEIGHTS)}) + ({_D1}) * {SECOND_DIGIT_WEIGHTS[12]}"
_D2 = f"CASE WHEN ({_S2}) % 11 < 2 THEN 0 ELSE 11 - ({_S2}) % 11 END"

CHECK_DIGIT_ERRORS_SQL = f"""
WITH k AS (
  SELECT cnpj, cnpj_ordem, cnpj_verificador, count(*) AS rows FROM establishments GROUP BY 1, 2, 3),
e AS (
  SELECT *, CASE WHEN regexp_full_match(cnpj, '[0-9]{{8}}') AND regexp_full_match(cnpj_ordem, '[0-9]{{4}}')
                 THEN CAST(({_D1}) AS VARCHAR) || CAST(({_D2}) AS VARCHAR) END AS expected
  FROM (SELECT *, cnpj || cnpj_ordem AS base FROM k))
SELECT cnpj, cnpj_ordem, cnpj_verificador, expected, rows FROM e
WHERE NOT coalesce(regexp_full_match(cnpj_verificador, '[0-9]{{2}}') AND cnpj_verificador = expected, false)
"""

REPEATED_ESTABLISHMENT_KEYS_SQL = """
SELECT cnpj, cnpj_ordem, cnpj_verificador, sum(n)::BIGINT AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM establishments GROUP BY ALL)
GROUP BY 1, 2, 3 HAVING sum(n) >= 2
"""

ORPHAN_MUNICIPALITY_CODES_SQL = f"""
SELECT cod_municipio, count(*) AS establishments FROM ({VALID}) v
WHERE NOT EXISTS (SELECT 1 FROM municipalities m WHERE m.cod_municipio = v.cod_municipio)
GROUP BY 1
"""

ORPHAN_ACTIVITY_CODES_SQL = f"""
SELECT cod_cnaes, count(*) AS establishments FROM ({VALID}) v
WHERE NOT EXISTS (SELECT 1 FROM activity_codes a WHERE a.cod_cnaes = v.cod_cnaes)
GROUP BY 1
"""

ESTABLISHMENTS_WITHOUT_COMPANY_SQL = f"""
SELECT cnpj, count(*) AS establishments FROM ({VALID}) v
WHERE NOT EXISTS (SELECT 1 FROM ({SILVER_COMPANIES_SQL}) c WHERE c.cnpj = v.cnpj)
GROUP BY 1
"""

COMPANIES_WITHOUT_ESTABLISHMENT_SQL = f"""
SELECT cnpj, razao_social FROM ({SILVER_COMPANIES_SQL}) c
WHERE NOT EXISTS (SELECT 1 FROM establishments e WHERE e.cnpj = c.cnpj)
"""

MUNICIPALITY_NAME_COLLISIONS_SQL = f"""
SELECT descricao AS municipio, count(DISTINCT cod_municipio) AS codes,
       list(DISTINCT cod_municipio ORDER BY cod_municipio) AS cod_list
FROM ({SILVER_MUNICIPALITIES_SQL}) WHERE descricao IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT cod_municipio) >= 2
"""

FOREIGN_ESTABLISHMENTS_BY_COUNTRY_SQL = f"""
SELECT g.cod_pais, c.descricao AS pais, g.establishments
FROM (SELECT cod_pais, count(DISTINCT (cnpj, cnpj_ordem, cnpj_verificador)) AS establishments
      FROM establishments WHERE upper(trim(uf)) = 'EX' GROUP BY 1) g
LEFT JOIN ({SILVER_COUNTRIES_SQL}) c ON g.cod_pais = c.cod_pais
"""

STATUS_REASON_DISTRIBUTION_SQL = f"""
SELECT g.st_cadastral, g.cod_motivo, r.descricao, g.establishments
FROM (SELECT st_cadastral, cod_motivo, count(*) AS establishments FROM ({VALID})
      WHERE st_cadastral <> 2 GROUP BY 1, 2) g
LEFT JOIN ({SILVER_REASONS_SQL}) r ON g.cod_motivo = r.cod_motivo
"""

LAYER_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS \"table\", (SELECT count(*) FROM {name}) AS raw_rows, "
    f"(SELECT count(*) FROM ({silver})) AS silver_rows, "
    f"(SELECT count(*) FROM {name}) - (SELECT count(*) FROM ({silver})) AS dropped"
    for name, silver in (
        ("establishments", VALID),
        ("companies", SILVER_COMPANIES_SQL),
        ("municipalities", SILVER_MUNICIPALITIES_SQL),
        ("activity_codes", SILVER_ACTIVITIES_SQL),
        ("status_reasons", SILVER_REASONS_SQL),
        ("countries", SILVER_COUNTRIES_SQL),
        ("qualifications", SILVER_ROLES_SQL),
    ))
