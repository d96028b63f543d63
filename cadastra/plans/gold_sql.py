"""DuckDB SQL stating the results of the five gold marts."""

from cadastra.plans.silver_sql import SILVER_ACTIVITIES_SQL, SILVER_MUNICIPALITIES_SQL, VALID

COUNT_BY_STATUS_SQL = f"""
SELECT st_cadastral,
       CASE st_cadastral WHEN 1 THEN 'Nula' WHEN 2 THEN 'Ativa' WHEN 3 THEN 'Suspensa'
                         WHEN 4 THEN 'Inapta' ELSE 'Baixada' END AS descricao_st_cadastral,
       cod_municipio, count(*) AS Total
FROM ({VALID}) GROUP BY st_cadastral, cod_municipio
"""

OPENINGS_BY_MONTH_SQL = f"""
SELECT strftime(v.dt_inicio, '%Y-%m') AS ano_mes, v.cod_municipio, m.descricao AS municipio,
       count(*) AS Total
FROM ({VALID}) v JOIN ({SILVER_MUNICIPALITIES_SQL}) m ON v.cod_municipio = m.cod_municipio
GROUP BY 1, 2, 3
"""

COUNT_BY_ACTIVITY_SQL = f"""
SELECT v.cod_cnaes, v.cod_municipio, a.descricao, count(*) AS Total
FROM ({VALID}) v JOIN ({SILVER_ACTIVITIES_SQL}) a ON v.cod_cnaes = a.cod_cnaes
GROUP BY 1, 2, 3
"""

COUNT_BY_STATE_SQL = f"SELECT uf, count(*) AS Total FROM ({VALID}) GROUP BY uf"

COUNT_BY_MUNICIPALITY_SQL = f"""
SELECT v.uf, v.cod_municipio, m.descricao AS municipio, count(*) AS Total_estabelecimentos
FROM ({VALID}) v JOIN ({SILVER_MUNICIPALITIES_SQL}) m ON v.cod_municipio = m.cod_municipio
GROUP BY 1, 2, 3
"""

# (mart, rows, total) of the five published marts.
REFRESH_GOLD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS mart, count(*) AS rows, coalesce(sum({count}), 0)::BIGINT AS total FROM ({sql})"
    for name, count, sql in (
        ("estabelecimentos_por_st_cadastral", "Total", COUNT_BY_STATUS_SQL),
        ("novos_estabelecimentos_por_periodo", "Total", OPENINGS_BY_MONTH_SQL),
        ("principais_atividades_economicas", "Total", COUNT_BY_ACTIVITY_SQL),
        ("estabelecimentos_por_estado", "Total", COUNT_BY_STATE_SQL),
        ("estabelecimentos_por_municipio", "Total_estabelecimentos", COUNT_BY_MUNICIPALITY_SQL),
    ))

WRITE_ESTABLISHMENTS_BY_STATE_SQL = f"SELECT uf, count(*) AS rows FROM ({VALID}) GROUP BY uf"
