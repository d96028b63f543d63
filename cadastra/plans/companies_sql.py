"""DuckDB SQL stating the results of the company reports with exact results."""

from cadastra.plans.silver_sql import SILVER_COMPANIES_SQL, SILVER_LEGAL_NATURES_SQL, VALID

COMPANY_FOOTPRINT_SQL = f"""
SELECT cnpj,
       count(DISTINCT (cnpj_ordem, cnpj_verificador)) AS establishments,
       count(DISTINCT (cnpj_ordem, cnpj_verificador)) FILTER (WHERE identificador_mtz_fil = '1') AS head_offices,
       count(DISTINCT (cnpj_ordem, cnpj_verificador)) FILTER (WHERE identificador_mtz_fil = '2') AS branches,
       count(DISTINCT (cnpj_ordem, cnpj_verificador)) FILTER (WHERE st_cadastral = 2) AS active,
       count(DISTINCT upper(uf)) AS states, count(DISTINCT cod_municipio) AS municipalities
FROM ({VALID}) GROUP BY cnpj
"""

LARGEST_CHAINS_SQL = f"""
SELECT r.rank, r.cnpj, c.razao_social, r.active FROM (
  SELECT cnpj, active, CAST(row_number() OVER (ORDER BY active DESC, cnpj ASC) AS INTEGER) AS rank
  FROM (SELECT cnpj, count(DISTINCT (cnpj_ordem, cnpj_verificador)) AS active
        FROM ({VALID}) WHERE st_cadastral = 2 GROUP BY cnpj)
) r LEFT JOIN ({SILVER_COMPANIES_SQL}) c ON r.cnpj = c.cnpj
WHERE r.rank <= 100
"""

COMPANIES_BY_LEGAL_NATURE_SQL = f"""
SELECT g.cod_natureza_juridica, n.descricao, g.companies, g.capital_total, g.capital_mean, g.capital_missing
FROM (SELECT cod_natureza_juridica, count(*) AS companies, sum(capital_social) AS capital_total,
             avg(capital_social) AS capital_mean, count(*) FILTER (WHERE capital_social IS NULL) AS capital_missing
      FROM ({SILVER_COMPANIES_SQL}) GROUP BY 1) g
LEFT JOIN ({SILVER_LEGAL_NATURES_SQL}) n ON g.cod_natureza_juridica = n.cod_natureza_juridica
"""

CAPITAL_BY_SIZE_CLASS_SQL = f"""
SELECT porte_empresa, count(*) AS companies, count(capital_social) AS with_capital,
       min(capital_social) AS capital_min, max(capital_social) AS capital_max,
       avg(capital_social) AS capital_mean, sum(capital_social) AS capital_total
FROM ({SILVER_COMPANIES_SQL}) GROUP BY 1
"""

_HQ = f"SELECT DISTINCT cnpj, upper(uf) AS uf FROM ({VALID}) WHERE cnpj_ordem = '0001'"
_ACTIVE_HQ = f"SELECT DISTINCT cnpj, upper(uf) AS uf FROM ({VALID}) WHERE cnpj_ordem = '0001' AND st_cadastral = 2"

COMPANY_SIZE_BY_STATE_SQL = f"""
SELECT h.uf, c.porte_empresa, count(DISTINCT c.cnpj) AS companies
FROM ({_HQ}) h JOIN ({SILVER_COMPANIES_SQL}) c ON h.cnpj = c.cnpj GROUP BY 1, 2
"""

INDIVIDUAL_ENTREPRENEURS_BY_STATE_SQL = f"""
SELECT h.uf, count(*) AS companies,
       count(*) FILTER (WHERE c.cod_natureza_juridica = '2135') AS individual,
       (count(*) FILTER (WHERE c.cod_natureza_juridica = '2135'))::DOUBLE / count(*) AS share
FROM ({_ACTIVE_HQ}) h JOIN ({SILVER_COMPANIES_SQL}) c ON h.cnpj = c.cnpj GROUP BY 1
"""

CAPITAL_BY_STATE_SQL = f"""
SELECT h.uf, count(*) AS companies, sum(c.capital_social) AS capital_total,
       avg(c.capital_social) AS capital_mean
FROM ({_ACTIVE_HQ}) h JOIN ({SILVER_COMPANIES_SQL}) c ON h.cnpj = c.cnpj GROUP BY 1
"""

CLOSED_COMPANIES_SQL = f"""
SELECT cnpj, count(DISTINCT (cnpj_ordem, cnpj_verificador)) AS establishments,
       max(dt_st_cadastral) AS closed_on
FROM ({VALID}) GROUP BY cnpj HAVING bool_and(st_cadastral = 8)
"""

# Legal-name key: upper-case, fold accents, drop '.' and '/', other
# characters outside A-Z0-9 to spaces, collapse, trim, strip type words.
NAME_KEY_SQL = """
nullif(regexp_replace(trim(regexp_replace(regexp_replace(regexp_replace(
  translate(upper(razao_social), 'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ',
                                 'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN'),
  '[./]', '', 'g'), '[^A-Z0-9]', ' ', 'g'), ' +', ' ', 'g')),
  '(^| )((LTDA|ME|EPP|EIRELI|SA)( |$))+$', ''), '')
"""

SIMILAR_COMPANY_NAMES_SQL = f"""
SELECT name_key, count(DISTINCT cnpj) AS companies, list(DISTINCT cnpj ORDER BY cnpj) AS cnpj_list
FROM (SELECT {NAME_KEY_SQL} AS name_key, cnpj FROM ({SILVER_COMPANIES_SQL}) WHERE cnpj IS NOT NULL)
WHERE name_key IS NOT NULL
GROUP BY name_key HAVING count(DISTINCT cnpj) >= 2
"""

EMAIL_DOMAINS_SQL = f"""
SELECT domain, count(*) AS establishments, count(DISTINCT cnpj) AS companies
FROM (SELECT lower(trim(string_split(email, '@')[-1])) AS domain, cnpj FROM ({VALID})
      WHERE contains(email, '@'))
WHERE domain <> '' GROUP BY domain
"""

# Every pair of names is compared.
NEAR_EQUAL_COMPANY_NAMES_SQL = f"""
WITH names AS (
  SELECT {NAME_KEY_SQL} AS name, count(DISTINCT cnpj) AS companies
  FROM ({SILVER_COMPANIES_SQL}) WHERE cnpj IS NOT NULL GROUP BY 1 HAVING length(name) >= 10)
SELECT a.name AS name_a, b.name AS name_b, a.companies AS companies_a, b.companies AS companies_b
FROM names a JOIN names b ON a.name < b.name AND abs(length(a.name) - length(b.name)) <= 1
WHERE damerau_levenshtein(a.name, b.name) <= 1
"""
