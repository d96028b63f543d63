"""DuckDB SQL stating the results of version choice and merges of extracts."""

from cadastra.plans.silver_sql import VALID_UPDATES, VALIDATED, VALIDATED_UPDATES, typed

_KEY = "cnpj, cnpj_ordem, cnpj_verificador"
_REST = """identificador_mtz_fil ASC NULLS LAST, nome ASC NULLS LAST, st_cadastral ASC NULLS LAST,
  cod_motivo ASC NULLS LAST, nm_cid_exterior ASC NULLS LAST, cod_pais ASC NULLS LAST,
  dt_inicio ASC NULLS LAST, cod_cnaes ASC NULLS LAST, cod_cnaes2 ASC NULLS LAST,
  tp_logradouro ASC NULLS LAST, logradouro ASC NULLS LAST, numero ASC NULLS LAST,
  complemento ASC NULLS LAST, bairro ASC NULLS LAST, cep ASC NULLS LAST, uf ASC NULLS LAST,
  cod_municipio ASC NULLS LAST, ddd1 ASC NULLS LAST, telefone1 ASC NULLS LAST, ddd2 ASC NULLS LAST,
  telefone2 ASC NULLS LAST, ddd_fax ASC NULLS LAST, fax ASC NULLS LAST, email ASC NULLS LAST,
  st_especial ASC NULLS LAST, dt_st_especial ASC NULLS LAST"""


def _latest(source_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY dt_st_cadastral DESC, {_REST}) AS rn
  FROM ({source_sql})) WHERE rn = 1
"""


LATEST_ESTABLISHMENT_VERSION_SQL = typed(_latest(VALIDATED))

_TAGGED = f"SELECT *, 0 AS src FROM ({VALIDATED}) UNION ALL SELECT *, 1 AS src FROM ({VALIDATED_UPDATES})"

UPSERT_ESTABLISHMENT_UPDATES_SQL = typed(f"""
SELECT * EXCLUDE (rn, src) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY} ORDER BY dt_st_cadastral DESC, src DESC, {_REST}) AS rn
  FROM ({_TAGGED})) WHERE rn = 1
""")

STATUS_CHANGES_SQL = f"""
SELECT b.cnpj, b.cnpj_ordem, b.cnpj_verificador, b.st_cadastral AS old_status, u.st_cadastral AS new_status,
       b.dt_st_cadastral AS old_date, u.dt_st_cadastral AS new_date
FROM ({LATEST_ESTABLISHMENT_VERSION_SQL}) b
JOIN ({typed(_latest(VALIDATED_UPDATES))}) u USING ({_KEY})
WHERE u.dt_st_cadastral > b.dt_st_cadastral AND u.st_cadastral <> b.st_cadastral
"""

STATUS_TRANSITION_MATRIX_SQL = f"""
SELECT old_status, new_status, count(*) AS establishments FROM ({STATUS_CHANGES_SQL}) GROUP BY 1, 2
"""

NEW_ESTABLISHMENTS_IN_UPDATE_SQL = f"""
SELECT upper(uf) AS uf, strftime(dt_inicio, '%Y-%m') AS ano_mes,
       count(DISTINCT ({_KEY})) AS establishments
FROM ({VALID_UPDATES}) u
WHERE NOT EXISTS (SELECT 1 FROM establishments b WHERE b.cnpj = u.cnpj AND b.cnpj_ordem = u.cnpj_ordem
                  AND b.cnpj_verificador = u.cnpj_verificador)
GROUP BY 1, 2
"""

STATUS_HISTORY_SQL = f"""
SELECT cnpj, cnpj_ordem, cnpj_verificador, st_cadastral, cod_motivo, dt_st_cadastral AS valid_from,
       lead(dt_st_cadastral) OVER (PARTITION BY {_KEY} ORDER BY dt_st_cadastral) AS valid_to,
       lead(dt_st_cadastral) OVER (PARTITION BY {_KEY} ORDER BY dt_st_cadastral) IS NULL AS is_current
FROM ({typed(f'''
SELECT * EXCLUDE (rn, src) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_KEY}, dt_st_cadastral ORDER BY src DESC, {_REST}) AS rn
  FROM ({_TAGGED})) WHERE rn = 1''')})
"""

UPSERT_OUTCOME_COUNTS_SQL = f"""
WITH r AS (
  SELECT {_KEY}, src, row_number() OVER (
      PARTITION BY {_KEY} ORDER BY dt_st_cadastral DESC, src DESC, {_REST}) AS rn
  FROM ({_TAGGED})),
k AS (
  SELECT {_KEY}, bool_or(src = 0) AS in_base, bool_or(rn = 1 AND src = 1) AS update_won,
         count(*) FILTER (WHERE rn > 1 AND src = 1) AS lost
  FROM r GROUP BY {_KEY})
SELECT count(*) FILTER (WHERE NOT in_base AND update_won) AS inserted,
       count(*) FILTER (WHERE in_base AND update_won) AS replaced,
       sum(lost)::BIGINT AS ignored
FROM k
"""
