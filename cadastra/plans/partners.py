"""Partner reports and the company networks partners form.

A partner's identity is its document number together with its name,
upper-cased and trimmed: masked person numbers repeat across people.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadastra.functions import fixed_digits, state_of
from cadastra.operators.aggregates import join_lookup
from cadastra.operators.graph import connected_components, last_ancestors, reachable_ancestors, strong_components
from cadastra.sources.work import require_checkpoint_dir, save_work
from cadastra.tables import STATUS_ACTIVE

FIRM, PERSON, FOREIGNER = "1", "2", "3"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def with_identity(partners: DataFrame) -> DataFrame:
    """Partner rows that carry an identity, as ``partner_doc`` and ``partner_name``."""
    return partners.select(
        "*", F.col("cpf_cnpj_socio").alias("partner_doc"),
        F.upper(F.trim("nome_socio")).alias("partner_name"),
    ).where(F.col("partner_doc").isNotNull() & F.col("partner_name").isNotNull())


def corporate_links(partners: DataFrame) -> DataFrame:
    """(company, holder root) for partner rows that are companies with a
    14-digit number; the holder root is its first eight digits."""
    firms = partners.where((F.col("identificador_socio") == F.lit(FIRM))
                           & fixed_digits("cpf_cnpj_socio", 14))
    return firms.select("cnpj", F.substring("cpf_cnpj_socio", 1, 8).alias("holder_root")).distinct()


def partners_per_company(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Partners of every silver company by kind; counts are 0, never NULL.

    Partners are counted per root before the join, so the join meets one row
    per root on each side."""
    kind = F.col("identificador_socio")
    counts = partners.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("partners"), _count_if(kind == F.lit(PERSON)).alias("persons"),
        _count_if(kind == F.lit(FIRM)).alias("firms"), _count_if(kind == F.lit(FOREIGNER)).alias("foreigners"))
    joined = companies.select("cnpj").join(counts, "cnpj", "left")
    return joined.select("cnpj", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                   for c in ("partners", "persons", "firms", "foreigners")])


def partners_by_role(partners: DataFrame, roles: DataFrame) -> DataFrame:
    """Partner rows and distinct companies per role, with the role's description."""
    g = partners.groupBy("qualificacao_socio").agg(
        F.count(F.lit(1)).alias("partners"), F.count_distinct("cnpj").alias("companies"))
    named = join_lookup(g, roles.select(F.col("cod_qualificacoes").alias("qualificacao_socio"), "descricao"),
                        "qualificacao_socio", "left")
    return named.select("qualificacao_socio", "descricao", "partners", "companies")


def serial_partners(partners: DataFrame, min_companies: int = 5) -> DataFrame:
    """Partner identities sitting in ``min_companies`` or more companies."""
    g = with_identity(partners).groupBy("partner_doc", "partner_name").agg(
        F.count_distinct("cnpj").alias("companies"))
    return g.where(F.col("companies") >= min_companies)


def partner_age_bands_by_state(partners: DataFrame, est: DataFrame) -> DataFrame:
    """Person partners per age band and state of the company's head office.

    Partners are counted per (company, band) before meeting the head-office
    states, and each company's distinct states come from one aggregation."""
    states = est.where(F.col("cnpj_ordem") == F.lit("0001")).select("cnpj", state_of().alias("uf")).distinct()
    per_company = partners.where(F.col("identificador_socio") == F.lit(PERSON)).groupBy(
        "cnpj", "faixa_etaria").agg(F.count(F.lit(1)).alias("n"))
    joined = per_company.join(states, "cnpj")
    return joined.groupBy("uf", "faixa_etaria").agg(F.sum("n").cast("bigint").alias("partners"))


def partner_entries_by_year(partners: DataFrame) -> DataFrame:
    """Partner entries per year of entry (NULL when undated) and partner kind."""
    return partners.groupBy(F.year("data_entrada_sociedade").cast("int").alias("year"),
                            "identificador_socio").agg(F.count(F.lit(1)).alias("entries"))


def foreign_partners_by_country(partners: DataFrame, countries: DataFrame) -> DataFrame:
    """Foreign partners and their companies per country, with its name."""
    g = partners.where(F.col("identificador_socio") == F.lit(FOREIGNER)).groupBy("pais").agg(
        F.count(F.lit(1)).alias("partners"), F.count_distinct("cnpj").alias("companies"))
    names = countries.select(F.col("cod_pais").alias("pais"), F.col("descricao").alias("pais_nome"))
    named = join_lookup(g, names, "pais", "left")
    return named.select("pais", "pais_nome", "partners", "companies")


def corporate_holders(partners: DataFrame, est: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` company partners by the number of companies they sit in,
    with how many of those companies are active."""
    firms = partners.where((F.col("identificador_socio") == F.lit(FIRM)) & fixed_digits("cpf_cnpj_socio", 14))
    seats = firms.select(F.col("cpf_cnpj_socio").alias("holder"), "cnpj").distinct()
    active = est.where(F.col("st_cadastral") == F.lit(STATUS_ACTIVE)).select("cnpj").distinct().withColumn(
        "is_active", F.lit(True))
    flagged = seats.join(active, "cnpj", "left")
    g = flagged.groupBy("holder").agg(F.count(F.lit(1)).alias("companies"),
                                      _count_if(F.col("is_active").isNotNull()).alias("active_companies"))
    order = [F.col("companies").desc(), F.col("holder").asc()]
    head = g.orderBy(*order).limit(top)
    ranked = head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "holder", "companies", "active_companies")


def company_groups(spark: SparkSession, partners: DataFrame) -> DataFrame:
    """Companies grouped into networks joined by shared partners or stakes.

    A shared partner links each of its companies to the smallest of them: a
    star per partner identity, so a partner in thousands of companies adds
    as many edges, never their square.  Stakes link a company to the root of
    a partner company when that root is itself a company of the partner
    table.  The components of these links are the groups; a group's id is
    its smallest root.  The four columns the links need are de-duplicated and
    checkpointed once, since nodes, shared partners and stakes all read them.
    The hubs and the group sizes are stored before they are joined, so that
    Spark can split a partner or a group that holds a large share of the rows.
    """
    require_checkpoint_dir(spark)
    partners = partners.select("cnpj", "identificador_socio", "nome_socio", "cpf_cnpj_socio").distinct().checkpoint()
    nodes = partners.select(F.col("cnpj").alias("id")).distinct()
    seats = with_identity(partners).select("cnpj", "partner_doc", "partner_name").distinct()
    hubs = save_work(seats.groupBy("partner_doc", "partner_name").agg(F.min("cnpj").alias("hub")), "partner-hubs").frame
    shared = seats.join(hubs, ["partner_doc", "partner_name"]).select(
        F.col("cnpj").alias("src"), F.col("hub").alias("dst")).where(F.col("src") != F.col("dst"))
    stakes = corporate_links(partners).join(nodes.withColumnRenamed("id", "holder_root"), "holder_root",
                                            "left_semi")
    edges = shared.unionByName(stakes.select(F.col("cnpj").alias("src"), F.col("holder_root").alias("dst")))
    labels = connected_components(spark, nodes, edges)
    sizes = save_work(labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size")), "group-sizes").frame
    return labels.join(sizes, "component").select(
        F.col("id").alias("cnpj"), F.col("component").alias("group_id"), "group_size")


def ownership_chains(spark: SparkSession, partners: DataFrame) -> DataFrame:
    """For each company, every corporate owner above it, at its shortest depth,
    and whether that owner is an ultimate owner (has no corporate partner)."""
    require_checkpoint_dir(spark)
    links = corporate_links(partners).where(F.col("cnpj") != F.col("holder_root")).checkpoint()
    reach = reachable_ancestors(spark, links.select(F.col("cnpj").alias("child"),
                                                    F.col("holder_root").alias("parent")))
    owned = links.select(F.col("cnpj").alias("ancestor")).distinct().withColumn("has_owner", F.lit(True))
    out = reach.join(owned, "ancestor", "left")
    return out.select(F.col("node").alias("cnpj"), F.col("ancestor").alias("owner_cnpj"),
                      F.col("depth").cast("int").alias("depth"),
                      F.col("has_owner").isNull().alias("ultimate"))


def ownership_circles(spark: SparkSession, partners: DataFrame) -> DataFrame:
    """Companies that own each other in a circle, and the ultimate owners above
    each company: the circles in which no outside company holds a stake.

    A company that is in no such circle is a circle of its own.  Circles are
    found first and then stand for their members, so the search for owners
    meets no circle and stores one row per circle and ultimate owner.
    """
    links = corporate_links(partners).select(F.col("cnpj").alias("src"), F.col("holder_root").alias("dst")).where(F.col("src") != F.col("dst"))
    links = save_work(links, "stakes").frame
    members = save_work(strong_components(spark, links).select("id", F.col("component").alias("circle")), "circles").frame
    a, b = members.toDF("src", "src_circle"), members.toDF("dst", "dst_circle")
    between = links.join(a, "src").join(b, "dst").where(F.col("src_circle") != F.col("dst_circle"))
    above = last_ancestors(spark, between.select(F.col("src_circle").alias("src"), F.col("dst_circle").alias("dst")))
    owners = above.groupBy(F.col("id").alias("circle")).agg(F.array_sort(F.collect_set("ancestor")).alias("ultimate_owners"))
    sizes = members.groupBy("circle").agg(F.count(F.lit(1)).alias("circle_size"))
    out = members.join(sizes.join(owners, "circle", "left"), "circle")
    return out.select(F.col("id").alias("cnpj"), "circle", "circle_size",
                      F.coalesce("ultimate_owners", F.array("circle")).alias("ultimate_owners"))
