"""What the silver tables hold, stated in DuckDB SQL.

Tests run these over the raw tables, registered as views under their names,
and compare the result with the Spark jobs.  ``{source}`` names the raw
establishments table to validate.
"""

from cadastra.tables import STATES

_STATE_LIST = ", ".join(f"'{s}'" for s in STATES)


def _date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"


ESTABLISHMENT_RULES_SQL = f"""
regexp_full_match(st_cadastral, '[0-9]{{2}}')
  AND dt_inicio IS NOT NULL AND cod_cnaes IS NOT NULL AND cod_municipio IS NOT NULL
  AND upper(uf) IN ({_STATE_LIST})
  AND year({_date('dt_st_cadastral')}) >= 1900
  AND year({_date('dt_inicio')}) >= 1900
"""

# Validated raw text of ``{source}``, columns untouched.
VALIDATED_ESTABLISHMENTS_SQL = f"SELECT * FROM {{source}} WHERE {ESTABLISHMENT_RULES_SQL}"

# Typing of validated rows held in ``{source}``.
TYPED_ESTABLISHMENTS_SQL = f"""
SELECT cnpj, cnpj_ordem, cnpj_verificador, identificador_mtz_fil, nome,
       CAST(st_cadastral AS INTEGER) AS st_cadastral,
       {_date('dt_st_cadastral')} AS dt_st_cadastral,
       cod_motivo, nm_cid_exterior, cod_pais,
       {_date('dt_inicio')} AS dt_inicio,
       cod_cnaes, cod_cnaes2, tp_logradouro, logradouro, numero, complemento, bairro, cep,
       uf, cod_municipio, ddd1, telefone1, ddd2, telefone2, ddd_fax, fax, email, st_especial,
       {_date('dt_st_especial')} AS dt_st_especial
FROM {{source}}
"""

VALID_ESTABLISHMENTS_SQL = TYPED_ESTABLISHMENTS_SQL.replace(
    "{source}", "(" + VALIDATED_ESTABLISHMENTS_SQL + ")")

VALID = VALID_ESTABLISHMENTS_SQL.replace("{source}", "establishments")
VALID_UPDATES = VALID_ESTABLISHMENTS_SQL.replace("{source}", "establishment_updates")
VALIDATED = VALIDATED_ESTABLISHMENTS_SQL.replace("{source}", "establishments")
VALIDATED_UPDATES = VALIDATED_ESTABLISHMENTS_SQL.replace("{source}", "establishment_updates")


def typed(source_sql: str) -> str:
    """Type validated raw establishment rows produced by ``source_sql``."""
    return TYPED_ESTABLISHMENTS_SQL.replace("{source}", "(" + source_sql + ")")

SILVER_COMPANIES_SQL = """
SELECT cnpj, razao_social, cod_natureza_juridica, cod_qualificacao,
       CASE WHEN regexp_full_match(replace(capital_social, ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?')
            THEN CAST(replace(capital_social, ',', '.') AS DOUBLE) END AS capital_social,
       porte_empresa, ente_federativo
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cnpj
      ORDER BY razao_social ASC NULLS LAST, cod_natureza_juridica ASC NULLS LAST,
               cod_qualificacao ASC NULLS LAST, capital_social ASC NULLS LAST,
               porte_empresa ASC NULLS LAST, ente_federativo ASC NULLS LAST) AS rn
  FROM companies
  WHERE razao_social IS NOT NULL AND regexp_full_match(cod_natureza_juridica, '[0-9]{4}')
) WHERE rn = 1
"""


def lookup_sql(table: str, key: str) -> str:
    """One row per code of a raw lookup: the smallest description, NULLs last."""
    return f"""
SELECT {key}, descricao FROM (
  SELECT {key}, descricao,
         row_number() OVER (PARTITION BY {key} ORDER BY descricao ASC NULLS LAST) AS rn
  FROM {table}) WHERE rn = 1
"""


SILVER_MUNICIPALITIES_SQL = lookup_sql("municipalities", "cod_municipio")
SILVER_REASONS_SQL = lookup_sql("status_reasons", "cod_motivo")
SILVER_COUNTRIES_SQL = lookup_sql("countries", "cod_pais")
SILVER_ROLES_SQL = lookup_sql("qualifications", "cod_qualificacoes")
SILVER_LEGAL_NATURES_SQL = lookup_sql("legal_natures", "cod_natureza_juridica")

# Accented letters and their plain forms, as in cadastra.functions.text.
SILVER_ACTIVITIES_SQL = f"""
SELECT cod_cnaes,
       translate(descricao, 'áàâãäéèêëíìîïóòôõöúùûüçñÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ',
                            'aaaaaeeeeiiiiooooouuuucnAAAAAEEEEIIIIOOOOOUUUUCN') AS descricao
FROM ({lookup_sql('activity_codes', 'cod_cnaes')})
"""

SILVER_PARTNERS_SQL = """
SELECT cnpj, identificador_socio, nome_socio, cpf_cnpj_socio, qualificacao_socio,
       CASE WHEN regexp_full_match(data_entrada_sociedade, '[0-9]{8}')
            THEN CAST(try_strptime(data_entrada_sociedade, '%Y%m%d') AS DATE) END AS data_entrada_sociedade,
       pais, representante_legal, nome_do_representante, qualificacao_representante_legal,
       CASE WHEN regexp_full_match(faixa_etaria, '[0-9]') THEN CAST(faixa_etaria AS INTEGER) END AS faixa_etaria
FROM (SELECT DISTINCT * FROM partners)
"""
