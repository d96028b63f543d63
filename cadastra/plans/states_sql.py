"""DuckDB SQL stating the results of the state reports with exact results."""

from cadastra.plans.silver_sql import SILVER_ACTIVITIES_SQL, SILVER_MUNICIPALITIES_SQL, VALID

ACTIVE_ESTABLISHMENTS_BY_STATE_SQL = f"""
SELECT upper(uf) AS uf, count(*) FILTER (WHERE st_cadastral = 2) AS active, count(*) AS total,
       (count(*) FILTER (WHERE st_cadastral = 2))::DOUBLE / count(*) AS active_share
FROM ({VALID}) GROUP BY 1
"""

ACTIVE_COMPANIES_BY_STATE_SQL = f"""
SELECT upper(uf) AS uf, count(DISTINCT cnpj) AS companies
FROM ({VALID}) WHERE st_cadastral = 2 GROUP BY 1
"""

COMPANIES_IN_OPERATION_SQL = f"""
SELECT count(DISTINCT cnpj) AS companies,
       count(DISTINCT cnpj) FILTER (WHERE st_cadastral = 2) AS in_operation,
       (count(DISTINCT cnpj) FILTER (WHERE st_cadastral = 2))::DOUBLE / count(DISTINCT cnpj) AS share,
       count(*) AS establishments, count(*) FILTER (WHERE st_cadastral = 2) AS active
FROM ({VALID})
"""

TOP_ACTIVITIES_BY_STATE_SQL = f"""
SELECT r.uf, r.rank, r.cod_cnaes, a.descricao, r.active FROM (
  SELECT uf, cod_cnaes, active,
         CAST(row_number() OVER (PARTITION BY uf ORDER BY active DESC, cod_cnaes ASC) AS INTEGER) AS rank
  FROM (SELECT upper(uf) AS uf, cod_cnaes, count(*) AS active FROM ({VALID})
        WHERE st_cadastral = 2 GROUP BY 1, 2)
) r LEFT JOIN ({SILVER_ACTIVITIES_SQL}) a ON r.cod_cnaes = a.cod_cnaes
WHERE r.rank <= 10
"""

MUNICIPALITY_RANK_IN_STATE_SQL = f"""
SELECT c.uf, c.cod_municipio, m.descricao AS municipio, c.establishments,
       CAST(rank() OVER (PARTITION BY c.uf ORDER BY c.establishments DESC) AS INTEGER) AS rank,
       c.establishments::DOUBLE / sum(c.establishments) OVER (PARTITION BY c.uf) AS share_of_state
FROM (SELECT upper(uf) AS uf, cod_municipio, count(*) AS establishments FROM ({VALID}) GROUP BY 1, 2) c
LEFT JOIN ({SILVER_MUNICIPALITIES_SQL}) m ON c.cod_municipio = m.cod_municipio
"""

STATUS_BY_STATE_PIVOT_SQL = f"""
SELECT upper(uf) AS uf,
       count(*) FILTER (WHERE st_cadastral = 1) AS nula,
       count(*) FILTER (WHERE st_cadastral = 2) AS ativa,
       count(*) FILTER (WHERE st_cadastral = 3) AS suspensa,
       count(*) FILTER (WHERE st_cadastral = 4) AS inapta,
       count(*) FILTER (WHERE st_cadastral NOT IN (1, 2, 3, 4)) AS baixada,
       count(*) AS total
FROM ({VALID}) GROUP BY 1
"""

ESTABLISHMENTS_CUBE_STATE_STATUS_SQL = f"""
SELECT CASE GROUPING(uf, st_cadastral) WHEN 0 THEN 'pair' WHEN 1 THEN 'state'
                                       WHEN 2 THEN 'status' ELSE 'all' END AS level,
       uf, st_cadastral, count(*) AS establishments
FROM (SELECT upper(uf) AS uf, st_cadastral FROM ({VALID}))
GROUP BY CUBE (uf, st_cadastral)
"""

ACTIVITY_SHARE_BY_STATE_SQL = f"""
SELECT uf, cod_cnaes, establishments,
       establishments::DOUBLE / sum(establishments) OVER (PARTITION BY uf) AS share
FROM (SELECT upper(uf) AS uf, cod_cnaes, count(*) AS establishments FROM ({VALID}) GROUP BY 1, 2)
"""

STATE_CONCENTRATION_SQL = f"""
WITH c AS (SELECT upper(uf) AS uf, cod_municipio, count(*) AS c FROM ({VALID}) GROUP BY 1, 2),
t AS (SELECT *, sum(c) OVER (PARTITION BY uf) AS t,
             row_number() OVER (PARTITION BY uf ORDER BY c DESC, cod_municipio ASC) AS rn FROM c)
SELECT uf, count(*) AS municipalities, sum((c::DOUBLE / t) * (c::DOUBLE / t)) AS hhi,
       max(c::DOUBLE / t) AS top_share, max(cod_municipio) FILTER (WHERE rn = 1) AS top_cod_municipio
FROM t GROUP BY uf
"""

CONTACT_QUALITY_BY_STATE_SQL = f"""
SELECT upper(uf) AS uf, count(*) AS rows,
       count(*) FILTER (WHERE regexp_full_match(cep, '[0-9]{{8}}') AND cep <> '00000000') AS cep_ok,
       count(*) FILTER (WHERE regexp_full_match(ddd1, '[0-9]+') AND regexp_full_match(telefone1, '[0-9]+')) AS phone_ok,
       count(*) FILTER (WHERE regexp_full_match(email, '[^@\\s]+@[^@\\s]+')) AS email_ok
FROM ({VALID}) GROUP BY 1
"""

SPECIAL_STATUS_BY_STATE_SQL = f"""
SELECT upper(uf) AS uf, trim(st_especial) AS st_especial, count(*) AS establishments,
       count(dt_st_especial) AS dated, max(dt_st_especial) AS latest
FROM ({VALID}) WHERE st_especial IS NOT NULL GROUP BY 1, 2
"""

ACTIVE_ESTABLISHMENTS_BY_MUNICIPALITY_SQL = f"""
SELECT c.uf, c.cod_municipio, m.descricao AS municipio, c.active, c.total,
       c.active::DOUBLE / c.total AS active_share
FROM (SELECT uf, cod_municipio, count(*) FILTER (WHERE st_cadastral = 2) AS active, count(*) AS total
      FROM ({VALID}) GROUP BY 1, 2) c
LEFT JOIN ({SILVER_MUNICIPALITIES_SQL}) m ON c.cod_municipio = m.cod_municipio
WHERE c.active > 0
"""
