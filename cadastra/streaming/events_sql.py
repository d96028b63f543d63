"""DuckDB SQL stating the weekly status events of the later extract."""

from cadastra.plans.silver_sql import VALID_UPDATES

STREAMING_STATUS_EVENTS_SQL = f"""
SELECT CAST(date_trunc('week', dt_st_cadastral) AS DATE) AS week, st_cadastral, count(*) AS events
FROM (SELECT DISTINCT cnpj, cnpj_ordem, cnpj_verificador, st_cadastral, dt_st_cadastral FROM ({VALID_UPDATES}))
WHERE dt_st_cadastral BETWEEN DATE '2026-12-01' AND DATE '2026-12-31' GROUP BY 1, 2
"""
