"""DuckDB SQL stating the results of the time series."""

from cadastra.plans.silver_sql import VALID
from cadastra.plans.versions_sql import LATEST_ESTABLISHMENT_VERSION_SQL

CLOSURES_BY_MONTH_SQL = f"""
SELECT strftime(dt_st_cadastral, '%Y-%m') AS ano_mes, upper(uf) AS uf, count(*) AS closures
FROM ({VALID}) WHERE st_cadastral = 8 GROUP BY 1, 2
"""

NET_OPENINGS_BY_MONTH_SQL = f"""
WITH o AS (SELECT strftime(dt_inicio, '%Y-%m') AS m, count(*) AS n FROM ({VALID}) GROUP BY 1),
c AS (SELECT strftime(dt_st_cadastral, '%Y-%m') AS m, count(*) AS n FROM ({VALID})
      WHERE st_cadastral = 8 GROUP BY 1)
SELECT coalesce(o.m, c.m) AS ano_mes, coalesce(o.n, 0) AS openings, coalesce(c.n, 0) AS closures,
       coalesce(o.n, 0) - coalesce(c.n, 0) AS net
FROM o FULL OUTER JOIN c ON o.m = c.m
"""

CUMULATIVE_OPENINGS_BY_STATE_SQL = f"""
SELECT uf, ano_mes, openings,
       sum(openings) OVER (PARTITION BY uf ORDER BY ano_mes ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS cumulative
FROM (SELECT upper(uf) AS uf, strftime(dt_inicio, '%Y-%m') AS ano_mes, count(*) AS openings
      FROM ({VALID}) GROUP BY 1, 2)
"""

OPENINGS_GROWTH_BY_STATE_SQL = f"""
WITH y AS (SELECT upper(uf) AS uf, CAST(year(dt_inicio) AS INTEGER) AS year, count(*) AS openings
           FROM ({VALID}) GROUP BY 1, 2)
SELECT a.uf, a.year, a.openings, coalesce(b.openings, 0) AS previous,
       CASE WHEN coalesce(b.openings, 0) <> 0 THEN (a.openings - b.openings)::DOUBLE / b.openings END AS growth
FROM y a LEFT JOIN y b ON a.uf = b.uf AND b.year = a.year - 1
"""

ROLLING_OPENINGS_BY_MUNICIPALITY_SQL = f"""
SELECT cod_municipio, ano_mes, openings,
       sum(openings) OVER (PARTITION BY cod_municipio ORDER BY idx
                           RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)::BIGINT AS rolling_12m
FROM (SELECT cod_municipio, strftime(dt_inicio, '%Y-%m') AS ano_mes,
             year(dt_inicio) * 12 + month(dt_inicio) AS idx, count(*) AS openings
      FROM ({VALID}) GROUP BY 1, 2, 3)
"""

OPENING_SEASONALITY_SQL = f"""
SELECT month, openings, openings::DOUBLE / sum(openings) OVER () AS share
FROM (SELECT CAST(month(dt_inicio) AS INTEGER) AS month, count(*) AS openings FROM ({VALID}) GROUP BY 1)
"""

COHORT_SURVIVAL_BY_STATE_SQL = f"""
SELECT upper(uf) AS uf, CAST(year(dt_inicio) AS INTEGER) AS year, count(*) AS opened,
       count(*) FILTER (WHERE st_cadastral = 2) AS active,
       (count(*) FILTER (WHERE st_cadastral = 2))::DOUBLE / count(*) AS survival
FROM ({VALID}) GROUP BY 1, 2
"""

SUSPECT_DATES_SQL = f"""
SELECT DISTINCT cnpj, cnpj_ordem, cnpj_verificador, dt_inicio, dt_st_cadastral,
       CASE WHEN dt_inicio > DATE '2026-11-30' THEN 'opened_after_extract'
            ELSE 'status_before_opening' END AS reason
FROM ({VALID}) WHERE dt_inicio > DATE '2026-11-30' OR dt_st_cadastral < dt_inicio
"""

# Every month is compared with every establishment.
COMPANIES_IN_OPERATION_BY_MONTH_SQL = f"""
WITH months AS (
  SELECT last_day(CAST(d AS DATE)) AS day FROM generate_series(DATE '1900-01-01', DATE '2026-11-01', INTERVAL 1 MONTH) t(d)),
held AS (
  SELECT day, upper(uf) AS uf, cnpj FROM months JOIN ({LATEST_ESTABLISHMENT_VERSION_SQL}) e
  ON e.dt_inicio <= day AND (e.st_cadastral = 2 OR day < e.dt_st_cadastral))
SELECT strftime(day, '%Y-%m') AS ano_mes, uf, count(*) AS establishments, count(DISTINCT cnpj) AS companies
FROM (SELECT * FROM held UNION ALL SELECT day, 'all', cnpj FROM held) GROUP BY 1, 2
"""
