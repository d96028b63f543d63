"""DuckDB SQL stating the results of the activity reports."""

from cadastra.plans.silver_sql import SILVER_ACTIVITIES_SQL, VALID

# Distinct trimmed, non-empty codes of the comma-separated secondary list.
_SECONDARY = f"""
SELECT cod_cnaes, unnest(list_distinct(list_filter(
         list_transform(string_split(coalesce(cod_cnaes2, ''), ','), lambda x: trim(x)), lambda x: x <> ''))) AS secondary
FROM ({VALID})
"""

SECONDARY_ACTIVITY_COUNTS_SQL = f"""
SELECT s.cod_cnaes, a.descricao, s.establishments
FROM (SELECT secondary AS cod_cnaes, count(*) AS establishments FROM ({_SECONDARY}) GROUP BY 1) s
LEFT JOIN ({SILVER_ACTIVITIES_SQL}) a ON s.cod_cnaes = a.cod_cnaes
"""

ACTIVITY_PAIRS_SQL = f"""
SELECT cod_cnaes AS main_cnaes, secondary AS secondary_cnaes, count(*) AS establishments
FROM ({_SECONDARY}) WHERE secondary <> cod_cnaes GROUP BY 1, 2
"""

ACTIVE_COMPANIES_BY_ACTIVITY_SQL = f"""
SELECT c.cod_cnaes, a.descricao, c.companies, c.establishments
FROM (SELECT cod_cnaes, count(DISTINCT cnpj) AS companies, count(*) AS establishments
      FROM ({VALID}) WHERE st_cadastral = 2 GROUP BY 1) c
LEFT JOIN ({SILVER_ACTIVITIES_SQL}) a ON c.cod_cnaes = a.cod_cnaes
"""

OPENINGS_BY_ACTIVITY_YEAR_SQL = f"""
SELECT cod_cnaes, year, openings,
       CAST(rank() OVER (PARTITION BY year ORDER BY openings DESC) AS INTEGER) AS rank
FROM (SELECT cod_cnaes, CAST(year(dt_inicio) AS INTEGER) AS year, count(*) AS openings
      FROM ({VALID}) GROUP BY 1, 2)
"""

LIFETIME_OF_CLOSED_BY_ACTIVITY_SQL = f"""
SELECT cod_cnaes, count(*) AS closed, median(d)::DOUBLE AS median_days,
       CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days
FROM (SELECT cod_cnaes, date_diff('day', dt_inicio, dt_st_cadastral) AS d FROM ({VALID})
      WHERE st_cadastral = 8 AND dt_st_cadastral >= dt_inicio)
GROUP BY 1
"""
