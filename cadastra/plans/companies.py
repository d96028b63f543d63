"""Company-level reports: footprints, chains, capital and legal forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.functions import edit_distance, email_domain, normalised_company_name, state_of
from cadastra.operators.aggregates import join_lookup, share
from cadastra.tables import INDIVIDUAL_ENTREPRENEUR, STATUS_ACTIVE, STATUS_CLOSED

HEAD_OFFICE_NUMBER = "0001"


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _active() -> F.Column:
    return F.col("st_cadastral") == F.lit(STATUS_ACTIVE)


def company_footprint(est: DataFrame) -> DataFrame:
    """Per company root: distinct establishments, head offices, branches and
    active ones, and the distinct states and municipalities it spans.

    Establishment flags are reduced per establishment key first, then summed
    per root; the two distinct counts are a second aggregation per root.  Both
    results are hash-partitioned by root, so their equi-join on the root (which
    the registry never leaves empty) adds no shuffle.
    """
    per_est = est.groupBy("cnpj", "cnpj_ordem", "cnpj_verificador").agg(
        F.max(F.col("identificador_mtz_fil") == F.lit("1")).alias("h"),
        F.max(F.col("identificador_mtz_fil") == F.lit("2")).alias("b"),
        F.max(_active()).alias("a"))
    counts = per_est.groupBy("cnpj").agg(
        F.count(F.lit(1)).alias("establishments"),
        _count_if(F.col("h")).alias("head_offices"),
        _count_if(F.col("b")).alias("branches"),
        _count_if(F.col("a")).alias("active"))
    spread = est.groupBy("cnpj").agg(
        F.count_distinct(state_of()).alias("states"),
        F.count_distinct("cod_municipio").alias("municipalities"))
    return counts.join(spread, "cnpj").select(
        "cnpj", "establishments", "head_offices", "branches", "active", "states", "municipalities")


def _ranked_top(df: DataFrame, value: str, tie: str, top: int) -> DataFrame:
    """The ``top`` rows by ``value`` descending, ties by ``tie`` ascending,
    numbered 1..top.  Spark takes the top rows per partition before merging,
    so only ``top`` rows per task travel."""
    order = [F.col(value).desc(), F.col(tie).asc()]
    head = df.orderBy(*order).limit(top)
    return head.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def largest_chains(est: DataFrame, companies: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` companies by distinct active establishments, with legal names."""
    active = (est.where(_active()).select("cnpj", "cnpj_ordem", "cnpj_verificador").distinct()
              .groupBy("cnpj").agg(F.count(F.lit(1)).alias("active")))
    ranked = _ranked_top(active, "active", "cnpj", top)
    named = ranked.join(companies.select("cnpj", "razao_social"), "cnpj", "left")
    return named.select("rank", "cnpj", "razao_social", "active")


def companies_by_legal_nature(companies: DataFrame, legal_natures: DataFrame) -> DataFrame:
    """Companies and share capital per legal form, with its description."""
    g = companies.groupBy("cod_natureza_juridica").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("capital_social").alias("capital_total"),
        F.avg("capital_social").alias("capital_mean"),
        _count_if(F.col("capital_social").isNull()).alias("capital_missing"))
    named = join_lookup(g, legal_natures.select("cod_natureza_juridica", "descricao"),
                        "cod_natureza_juridica", "left")
    return named.select("cod_natureza_juridica", "descricao", "companies", "capital_total",
                        "capital_mean", "capital_missing")


def capital_by_size_class(companies: DataFrame) -> DataFrame:
    """Share-capital statistics per size class."""
    cap = F.col("capital_social")
    return companies.groupBy("porte_empresa").agg(
        F.count(F.lit(1)).alias("companies"), F.count(cap).alias("with_capital"),
        F.min(cap).alias("capital_min"), F.max(cap).alias("capital_max"),
        F.avg(cap).alias("capital_mean"), F.sum(cap).alias("capital_total"))


def capital_quantiles_by_legal_nature(companies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of share capital per legal form."""
    g = companies.where(F.col("capital_social").isNotNull()).groupBy("cod_natureza_juridica").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("capital_social", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("cod_natureza_juridica", "n",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def head_office_states(est: DataFrame, active_only: bool) -> DataFrame:
    """Distinct (cnpj, state) of valid head-office rows, optionally active ones."""
    hq = est.where(F.col("cnpj_ordem") == F.lit(HEAD_OFFICE_NUMBER))
    if active_only:
        hq = hq.where(_active())
    return hq.select("cnpj", state_of().alias("uf")).distinct()


def company_size_by_state(companies: DataFrame, est: DataFrame) -> DataFrame:
    """Companies per head-office state and size class."""
    joined = head_office_states(est, active_only=False).join(
        companies.select("cnpj", "porte_empresa"), "cnpj")
    return joined.groupBy("uf", "porte_empresa").agg(F.count_distinct("cnpj").alias("companies"))


def individual_entrepreneurs_by_state(companies: DataFrame, est: DataFrame) -> DataFrame:
    """Share of individual entrepreneurs among companies with an active head
    office, per state."""
    joined = head_office_states(est, active_only=True).join(
        companies.select("cnpj", "cod_natureza_juridica"), "cnpj")
    g = joined.groupBy("uf").agg(
        F.count(F.lit(1)).alias("companies"),
        _count_if(F.col("cod_natureza_juridica") == F.lit(INDIVIDUAL_ENTREPRENEUR)).alias("individual"))
    return g.withColumn("share", share("individual", "companies"))


def capital_by_state(companies: DataFrame, est: DataFrame) -> DataFrame:
    """Total and mean share capital of companies per state of their active head office."""
    joined = head_office_states(est, active_only=True).join(
        companies.select("cnpj", "capital_social"), "cnpj")
    return joined.groupBy("uf").agg(
        F.count(F.lit(1)).alias("companies"),
        F.sum("capital_social").alias("capital_total"),
        F.avg("capital_social").alias("capital_mean"))


def closed_companies(est: DataFrame) -> DataFrame:
    """Companies all of whose valid establishments are closed, with the date of
    the last closure."""
    g = est.groupBy("cnpj").agg(
        F.bool_and(F.col("st_cadastral") == F.lit(STATUS_CLOSED)).alias("all_closed"),
        F.count_distinct("cnpj_ordem", "cnpj_verificador").alias("establishments"),
        F.max("dt_st_cadastral").alias("closed_on"))
    return g.where("all_closed").select("cnpj", "establishments", "closed_on")


def similar_company_names(companies: DataFrame) -> DataFrame:
    """Groups of distinct company roots whose legal names normalise to the
    same key, with the roots listed ascending.  The list is the result
    itself, so each group's size is bounded by what is returned."""
    keyed = companies.select(normalised_company_name("razao_social").alias("name_key"), "cnpj").where(
        F.col("name_key").isNotNull() & F.col("cnpj").isNotNull()).distinct()
    g = keyed.groupBy("name_key").agg(F.count(F.lit(1)).alias("companies"),
                                      F.sort_array(F.collect_list("cnpj")).alias("cnpj_list"))
    return g.where(F.col("companies") >= 2)


def email_domains(est: DataFrame) -> DataFrame:
    """Valid establishments and distinct companies per e-mail domain."""
    d = est.select(email_domain("email").alias("domain"), "cnpj").where(F.col("domain").isNotNull())
    return d.groupBy("domain").agg(F.count(F.lit(1)).alias("establishments"),
                                   F.count_distinct("cnpj").alias("companies"))


def _with_deletions(name: str, edits: int) -> F.Column:
    """Hashes of the name and of all it becomes by deleting up to ``edits`` characters."""
    forms = latest = F.array(F.col(name))
    for _ in range(edits):
        latest = F.array_distinct(F.flatten(F.transform(latest, lambda s: F.transform(
            F.sequence(F.lit(1), F.length(s)), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s)))))))
        forms = F.concat(forms, latest)
    return F.array_distinct(F.transform(forms, lambda s: F.xxhash64(s)))


def near_equal_company_names(companies: DataFrame, edits: int = 1, min_length: int = 10) -> DataFrame:
    """Pairs of different normalised legal names, each of ``min_length``
    characters or more, that at most ``edits`` edits turn into each other, with
    the companies that bear them.

    Two such names become equal when the edited characters are deleted, so names
    only meet where a form with deletions agrees.  Few names can share such a
    form, as they differ by the characters put back into it: no more than the
    places times the alphabet for one edit.  No common word or beginning brings
    many names together.  There are as many forms of a name as it has characters
    or more, which the size of the companies doesn't tell, so the forms are
    joined by shuffling them, never by collecting one side of them.
    """
    named = companies.where(F.col("cnpj").isNotNull()).select(normalised_company_name("razao_social").alias("name"), "cnpj")
    names = named.where(F.length("name") >= min_length).groupBy("name").agg(F.count_distinct("cnpj").alias("companies"))
    forms = names.select("name", "companies", F.explode(_with_deletions("name", edits)).alias("form"))
    a, b = (forms.select("form", F.col("name").alias(f"name_{x}"), F.col("companies").alias(f"companies_{x}")) for x in "ab")
    met = a.hint("merge").join(b.hint("merge"), "form").where(F.col("name_a") < F.col("name_b")).select("name_a", "name_b", "companies_a", "companies_b").distinct()
    # A swap of neighbours counts as two changes in the built-in distance.
    simple = F.levenshtein("name_a", "name_b", 2 * edits)
    close = F.when(simple < 0, False).when(simple <= edits, True).otherwise(edit_distance("name_a", "name_b") <= edits)
    return met.where(close)
