"""DuckDB SQL stating the results of the partner reports with exact results."""

from cadastra.plans.silver_sql import (
    SILVER_COMPANIES_SQL,
    SILVER_COUNTRIES_SQL,
    SILVER_PARTNERS_SQL,
    SILVER_ROLES_SQL,
    VALID,
)

PARTNERS_PER_COMPANY_SQL = f"""
SELECT c.cnpj, count(p.cnpj) AS partners,
       count(p.cnpj) FILTER (WHERE p.identificador_socio = '2') AS persons,
       count(p.cnpj) FILTER (WHERE p.identificador_socio = '1') AS firms,
       count(p.cnpj) FILTER (WHERE p.identificador_socio = '3') AS foreigners
FROM ({SILVER_COMPANIES_SQL}) c LEFT JOIN ({SILVER_PARTNERS_SQL}) p ON c.cnpj = p.cnpj
GROUP BY c.cnpj
"""

PARTNERS_BY_ROLE_SQL = f"""
SELECT g.qualificacao_socio, r.descricao, g.partners, g.companies
FROM (SELECT qualificacao_socio, count(*) AS partners, count(DISTINCT cnpj) AS companies
      FROM ({SILVER_PARTNERS_SQL}) GROUP BY 1) g
LEFT JOIN ({SILVER_ROLES_SQL}) r ON g.qualificacao_socio = r.cod_qualificacoes
"""

SERIAL_PARTNERS_SQL = f"""
SELECT cpf_cnpj_socio AS partner_doc, upper(trim(nome_socio)) AS partner_name,
       count(DISTINCT cnpj) AS companies
FROM ({SILVER_PARTNERS_SQL}) WHERE cpf_cnpj_socio IS NOT NULL AND nome_socio IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT cnpj) >= 5
"""

PARTNER_AGE_BANDS_BY_STATE_SQL = f"""
SELECT h.uf, p.faixa_etaria, count(*) AS partners
FROM ({SILVER_PARTNERS_SQL}) p
JOIN (SELECT DISTINCT cnpj, upper(uf) AS uf FROM ({VALID}) WHERE cnpj_ordem = '0001') h ON p.cnpj = h.cnpj
WHERE p.identificador_socio = '2'
GROUP BY 1, 2
"""

PARTNER_ENTRIES_BY_YEAR_SQL = f"""
SELECT CAST(year(data_entrada_sociedade) AS INTEGER) AS year, identificador_socio, count(*) AS entries
FROM ({SILVER_PARTNERS_SQL}) GROUP BY 1, 2
"""

FOREIGN_PARTNERS_BY_COUNTRY_SQL = f"""
SELECT g.pais, c.descricao AS pais_nome, g.partners, g.companies
FROM (SELECT pais, count(*) AS partners, count(DISTINCT cnpj) AS companies
      FROM ({SILVER_PARTNERS_SQL}) WHERE identificador_socio = '3' GROUP BY 1) g
LEFT JOIN ({SILVER_COUNTRIES_SQL}) c ON g.pais = c.cod_pais
"""

CORPORATE_HOLDERS_SQL = f"""
WITH seats AS (SELECT DISTINCT cpf_cnpj_socio AS holder, cnpj FROM ({SILVER_PARTNERS_SQL})
               WHERE identificador_socio = '1' AND regexp_full_match(cpf_cnpj_socio, '[0-9]{{14}}')),
active AS (SELECT DISTINCT cnpj FROM ({VALID}) WHERE st_cadastral = 2),
g AS (SELECT s.holder, count(*) AS companies, count(a.cnpj) AS active_companies
      FROM seats s LEFT JOIN active a ON s.cnpj = a.cnpj GROUP BY 1)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY companies DESC, holder ASC) AS INTEGER) AS rank,
         holder, companies, active_companies FROM g)
WHERE rank <= 100
"""

# What is above each company is written out in full.
OWNERSHIP_CIRCLES_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT cnpj AS company, left(cpf_cnpj_socio, 8) AS owner
  FROM (SELECT * FROM partners UNION ALL SELECT * FROM corporate_partners)
  WHERE identificador_socio = '1' AND regexp_full_match(cpf_cnpj_socio, '[0-9]{14}') AND cnpj <> left(cpf_cnpj_socio, 8)),
above AS (SELECT company, owner FROM links UNION SELECT a.company, l.owner FROM above a JOIN links l ON a.owner = l.company),
nodes AS (SELECT company AS cnpj FROM links UNION SELECT owner FROM links),
together AS (
  SELECT cnpj, cnpj AS other FROM nodes
  UNION SELECT a.company, a.owner FROM above a JOIN above b ON a.company = b.owner AND a.owner = b.company),
circles AS (SELECT cnpj, min(other) AS circle, count(*) AS circle_size FROM together GROUP BY 1),
ultimate AS (
  SELECT DISTINCT circle FROM circles WHERE circle NOT IN (
    SELECT c.circle FROM links l JOIN circles c ON c.cnpj = l.company JOIN circles o ON o.cnpj = l.owner WHERE c.circle <> o.circle)),
owners AS (
  SELECT cnpj, circle AS owner FROM circles WHERE circle IN (FROM ultimate)
  UNION SELECT a.company, c.circle FROM above a JOIN circles c ON c.cnpj = a.owner WHERE c.circle IN (FROM ultimate))
SELECT c.cnpj, c.circle, c.circle_size, list(o.owner ORDER BY o.owner) AS ultimate_owners
FROM circles c JOIN owners o USING (cnpj) GROUP BY ALL
"""
