"""Small registry tables written by hand for the tests.

Every code, number and name here is made up for the tests.
"""

from __future__ import annotations

from cadastra.tables import COMPANY_COLUMNS, ESTABLISHMENT_COLUMNS

# (id, st_cadastral, dt_st_cadastral, dt_inicio, cod_cnaes, uf, cod_municipio, dt_st_especial, kept)
ESTABLISHMENT_CASES = [
    ("e01", "02", "20200110", "20200105", "0111301", "SP", "7107", None, True),
    ("e02", "02", "20200201", "20200131", "0111301", "SP", "7107", "20210301", True),
    ("e03", "08", "20210615", "20190320", "4711302", "RJ", "6001", "0", True),
    ("e04", "01", "19000101", "19000101", "4711302", "RJ", "6001", None, True),
    ("e05", "03", "20200110", "20200105", "4711302", "sp", "7107", None, True),
    ("e06", "04", "20200110", "20200105", "9999999", "MG", "4123", None, True),
    ("e07", "99", "20200110", "20200105", "0111301", "MG", "9999", None, True),
    ("e08", "02", "20200110", "20200105", "0111301", "SP", "7107", None, True),
    ("e09", "2", "20200110", "20200105", "0111301", "SP", "7107", None, False),
    ("e10", "XX", "20200110", "20200105", "0111301", "SP", "7107", None, False),
    ("e11", None, "20200110", "20200105", "0111301", "SP", "7107", None, False),
    ("e12", "02", "20200110", None, "0111301", "SP", "7107", None, False),
    ("e13", "02", "20200110", "20200105", None, "SP", "7107", None, False),
    ("e14", "02", "20200110", "20200105", "0111301", "SP", None, None, False),
    ("e15", "02", "20200110", "20200105", "0111301", "EX", "7107", None, False),
    ("e16", "02", "20200110", "20200105", "0111301", None, "7107", None, False),
    ("e17", "02", "0", "20200105", "0111301", "SP", "7107", None, False),
    ("e18", "02", None, "20200105", "0111301", "SP", "7107", None, False),
    ("e19", "02", "18991231", "20200105", "0111301", "SP", "7107", None, False),
    ("e20", "02", "20200110", "20230230", "0111301", "SP", "7107", None, False),
    ("e21", "02", "20200110", "18991231", "0111301", "SP", "7107", None, False),
]

# Rule each dropped case fails first.
FIRST_RULE = {
    "e09": "status_format", "e10": "status_format", "e11": "status_format",
    "e12": "opening_date_null", "e13": "activity_null", "e14": "municipality_null",
    "e15": "state", "e16": "state", "e17": "status_date", "e18": "status_date", "e19": "status_date",
    "e20": "opening_date", "e21": "opening_date",
}


def establishment_row(case) -> tuple:
    ident, st, dt_st, dt_ini, cnaes, uf, mun, dt_esp, _ = case
    values = {c: None for c in ESTABLISHMENT_COLUMNS}
    n = int(ident[1:])
    values.update(cnpj="%08d" % (n % 4), cnpj_ordem="0001" if n % 2 else "0002", cnpj_verificador="%02d" % n,
                  identificador_mtz_fil="1" if n % 2 else "2", nome=f"LOJA {ident}", st_cadastral=st,
                  dt_st_cadastral=dt_st, dt_inicio=dt_ini, cod_cnaes=cnaes, uf=uf, cod_municipio=mun,
                  dt_st_especial=dt_esp)
    if ident == "e08":
        # An exact copy of e01 apart from its name, which is also copied.
        values.update(cnpj="%08d" % 1, cnpj_ordem="0001", cnpj_verificador="01", identificador_mtz_fil="1",
                      nome="LOJA e01")
    return tuple(values[c] for c in ESTABLISHMENT_COLUMNS)


def establishments(spark):
    return spark.createDataFrame([establishment_row(c) for c in ESTABLISHMENT_CASES],
                                 ", ".join(f"{c} string" for c in ESTABLISHMENT_COLUMNS))


def municipalities(spark):
    return spark.createDataFrame([("7107", "SAO PAULO"), ("6001", "RIO DE JANEIRO"), ("4123", "BELO HORIZONTE")],
                                 "cod_municipio string, descricao string")


def activities(spark):
    return spark.createDataFrame([("0111301", "Arroz"), ("4711302", "Mercado")], "cod_cnaes string, descricao string")


# (id, cnpj, razao_social, cod_natureza_juridica, capital_social)
COMPANY_CASES = [
    ("c01", "00000001", "ALFA", "2062", "1000,50"),
    ("c02", "00000001", "BETA", "2062", "5,00"),
    ("c03", "00000002", None, "2062", "1,00"),
    ("c04", "00000002", "GAMA", "2135", "0,00"),
    ("c05", "00000003", "DELTA", "206", "1,00"),
    ("c06", "00000004", "ZETA", "20A2", "1,00"),
    ("c07", "00000005", "ETA", None, "1,00"),
    ("c08", "00000006", "TETA", "2062", "1.000,50"),
    ("c09", None, "IOTA", "2062", "2,00"),
    ("c10", None, "KAPA", "2062", "3,00"),
]


def companies(spark):
    rows = [(cnpj, name, nat, "49", cap, "01", None) for _, cnpj, name, nat, cap in COMPANY_CASES]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in COMPANY_COLUMNS))


def rows(df, order=None):
    """Collect a small result as plain tuples, sorted for order-free checks."""
    out = [tuple(r) for r in df.collect()]
    return sorted(out, key=lambda t: tuple((v is None, v) for v in t)) if order is None else out
