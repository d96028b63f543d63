"""DuckDB SQL stating the survival curves."""

from cadastra.plans.silver_sql import VALIDATED_ESTABLISHMENTS_SQL

_SPANS = f"""
SELECT cod_cnaes, upper(uf) AS uf, st_cadastral = '08' AS closed,
       CASE WHEN st_cadastral = '08' THEN CAST(strptime(dt_st_cadastral, '%Y%m%d') AS DATE) ELSE DATE '2026-11-30' END
         - CAST(strptime(dt_inicio, '%Y%m%d') AS DATE) AS days
FROM (SELECT *, row_number() OVER (
        PARTITION BY cnpj, cnpj_ordem, cnpj_verificador
        ORDER BY dt_st_cadastral DESC, identificador_mtz_fil ASC NULLS LAST, st_cadastral ASC NULLS LAST,
                 dt_inicio ASC NULLS LAST, cod_cnaes ASC NULLS LAST, uf ASC NULLS LAST, cod_municipio ASC NULLS LAST) AS rn
      FROM ({VALIDATED_ESTABLISHMENTS_SQL.replace('{source}', 'establishment_lives')}))
WHERE rn = 1
"""

CLOSURE_SURVIVAL_CURVES_SQL = f"""
WITH spans AS (
  SELECT 'activity' AS dimension, cod_cnaes AS value, closed, days FROM ({_SPANS}) WHERE days >= 0
  UNION ALL SELECT 'state', uf, closed, days FROM ({_SPANS}) WHERE days >= 0),
steps AS (
  SELECT dimension, value, days, count(*) AS closed FROM spans WHERE closed GROUP BY ALL),
risks AS (
  SELECT s.dimension, s.value, s.days, s.closed, count(*) AS at_risk
  FROM steps s JOIN spans r ON r.dimension = s.dimension AND r.value = s.value AND r.days >= s.days GROUP BY ALL)
SELECT dimension, value, CAST(days AS INTEGER) AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY dimension, value ORDER BY days) AS survival
FROM risks
"""
