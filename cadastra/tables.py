"""Table specifications of the registry: column names, file suffixes and keys.

Raw extracts carry no header, so columns are known by position only.  These
specs are the single place that names them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TableSpec:
    """One registry table.

    ``name`` is the table's name in every layer, ``suffix`` the file suffix of
    its raw text shards, ``columns`` the positional column names (``None`` when
    the width is not fixed) and ``key`` the code column of a lookup table.
    """

    name: str
    suffix: str
    columns: tuple[str, ...] | None
    key: str | None = None

    @property
    def width(self) -> int | None:
        return None if self.columns is None else len(self.columns)


ESTABLISHMENT_COLUMNS = (
    "cnpj", "cnpj_ordem", "cnpj_verificador", "identificador_mtz_fil", "nome",
    "st_cadastral", "dt_st_cadastral", "cod_motivo", "nm_cid_exterior", "cod_pais",
    "dt_inicio", "cod_cnaes", "cod_cnaes2", "tp_logradouro", "logradouro", "numero",
    "complemento", "bairro", "cep", "uf", "cod_municipio", "ddd1", "telefone1",
    "ddd2", "telefone2", "ddd_fax", "fax", "email", "st_especial", "dt_st_especial",
)

COMPANY_COLUMNS = (
    "cnpj", "razao_social", "cod_natureza_juridica", "cod_qualificacao",
    "capital_social", "porte_empresa", "ente_federativo",
)

PARTNER_COLUMNS = (
    "cnpj", "identificador_socio", "nome_socio", "cpf_cnpj_socio", "qualificacao_socio",
    "data_entrada_sociedade", "pais", "representante_legal", "nome_do_representante",
    "qualificacao_representante_legal", "faixa_etaria",
)

# The establishment key: company root, establishment number and check digits.
ESTABLISHMENT_KEY = ("cnpj", "cnpj_ordem", "cnpj_verificador")

# The 27 federative units (26 states and the federal district) a silver
# establishment may carry in its upper-cased ``uf`` field.
STATES = (
    "AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
    "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO",
)

# Registration status codes and their descriptions; any other value reads as closed.
STATUS_DESCRIPTIONS = {1: "Nula", 2: "Ativa", 3: "Suspensa", 4: "Inapta"}
STATUS_OTHERWISE = "Baixada"
STATUS_ACTIVE = 2
STATUS_CLOSED = 8

# Legal form of individual entrepreneurs.
INDIVIDUAL_ENTREPRENEUR = "2135"


def _lookup(name: str, suffix: str, key: str) -> TableSpec:
    return TableSpec(name, suffix, (key, "descricao"), key)


ESTABLISHMENTS = TableSpec("establishments", "ESTABELE", ESTABLISHMENT_COLUMNS)
COMPANIES = TableSpec("companies", "EMPRECSV", COMPANY_COLUMNS, "cnpj")
PARTNERS = TableSpec("partners", "SOCIOCSV", PARTNER_COLUMNS)
MUNICIPALITIES = _lookup("municipalities", "MUNCSV", "cod_municipio")
ACTIVITY_CODES = _lookup("activity_codes", "CNAECSV", "cod_cnaes")
STATUS_REASONS = _lookup("status_reasons", "MOTCSV", "cod_motivo")
COUNTRIES = _lookup("countries", "PAISCSV", "cod_pais")
QUALIFICATIONS = _lookup("qualifications", "QUALSCSV", "cod_qualificacoes")
LEGAL_NATURES = _lookup("legal_natures", "NATJUCSV", "cod_natureza_juridica")

# The nine raw tables in ingestion order.
RAW_TABLES = (
    ACTIVITY_CODES, COMPANIES, ESTABLISHMENTS, STATUS_REASONS, MUNICIPALITIES,
    LEGAL_NATURES, COUNTRIES, QUALIFICATIONS, PARTNERS,
)
