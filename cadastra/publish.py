"""Jobs that keep the registry's stored tables up to date.

Each takes ``(spark, root)`` like the reports in ``cadastra.jobs``, writes its table
in place of the earlier version, and returns the rows as stored.  The tables lie
in the layers of one root: the folder that the setting ``spark.cadastra.root``
names, or else ``cadastra`` in the session's warehouse.  A rerun leaves one copy.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cadastra import jobs
from cadastra.plans import gold, layers, layout, quality, versions
from cadastra.plans.registry import RawTables
from cadastra.sources.layers import LayerStore
from cadastra.sources.parquet import overwrite_parquet, write_single_sorted_file
from cadastra.sources.work import save_work

log = logging.getLogger(__name__)

STATUS_HISTORY = "establishment_status_history"
BY_STATE = "establishments_by_state"
FOR_FILTERS = "establishments_for_filters"
FILTERS = ("uf", "cod_cnaes", "dt_inicio")


def stored_tables(spark: SparkSession) -> LayerStore:
    """Where the jobs of this module keep their tables."""
    return LayerStore(spark.conf.get("spark.cadastra.root", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/cadastra")


def _store(spark: SparkSession, rows: DataFrame, name: str, source: DataFrame | None = None) -> DataFrame:
    """Write a silver table and log how many rows went in and came out; Parquet
    answers both counts from its file footers."""
    store = stored_tables(spark)
    overwrite_parquet(rows, store.path(layers.SILVER, name))
    stored = store.read(spark, layers.SILVER, name)
    log.info("silver %s: %s rows in, %d rows out", name, "?" if source is None else source.count(), stored.count())
    return stored


def refresh_silver_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver establishments from the raw rows."""
    return _store(spark, jobs.refresh_silver_establishments(spark, root), "establishments", RawTables(spark, root).establishments())


def refresh_silver_companies(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver companies from the raw rows."""
    return _store(spark, jobs.refresh_silver_companies(spark, root), "companies", RawTables(spark, root).companies())


def refresh_silver_partners(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild silver partners from the raw rows."""
    return _store(spark, jobs.refresh_silver_partners(spark, root), "partners", RawTables(spark, root).partners())


def refresh_silver_activities(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lookup of activities."""
    return _store(spark, jobs.refresh_silver_activities(spark, root), "activity_codes", RawTables(spark, root).raw("activity_codes"))


def refresh_silver_municipalities(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lookup of municipalities."""
    return _store(spark, jobs.refresh_silver_municipalities(spark, root), "municipalities", RawTables(spark, root).raw("municipalities"))


def refresh_silver_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lookup of status reasons."""
    return _store(spark, jobs.refresh_silver_reasons(spark, root), "status_reasons", RawTables(spark, root).raw("status_reasons"))


def refresh_silver_countries(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lookup of countries."""
    return _store(spark, jobs.refresh_silver_countries(spark, root), "countries", RawTables(spark, root).raw("countries"))


def refresh_silver_roles(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lookup of partner roles."""
    return _store(spark, jobs.refresh_silver_roles(spark, root), "qualifications", RawTables(spark, root).raw("qualifications"))


def refresh_silver_legal_natures(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the lookup of legal forms."""
    return _store(spark, jobs.refresh_silver_legal_natures(spark, root), "legal_natures", RawTables(spark, root).raw("legal_natures"))


def quarantine_rejected_establishments(spark: SparkSession, root: str) -> DataFrame:
    """Keep the raw rows that the silver rules reject as a table of their own."""
    raw = RawTables(spark, root).establishments()
    return _store(spark, quality.quarantine_rejected_establishments(raw), layers.QUARANTINE, raw)


def status_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the status intervals of all establishments over both extracts."""
    return _store(spark, jobs.status_history(spark, root), STATUS_HISTORY)


def upsert_establishment_updates(spark: SparkSession, root: str) -> DataFrame:
    """Write the later extract's merge in place of silver establishments, and log
    how many keys it inserts and replaces and how many rows it ignores."""
    merged = _store(spark, jobs.upsert_establishment_updates(spark, root), "establishments")
    t = RawTables(spark, root)
    counts = versions.merge_outcome_counts(t.validated_establishments(), t.validated_updates()).first()
    log.info("merge: %s inserted, %s replaced, %s ignored", *counts)
    return merged


def write_establishments_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Write silver establishments with one folder per ``uf`` value; returns the rows of each."""
    path = stored_tables(spark).path(layers.SILVER, BY_STATE)
    return layers.write_establishments_by_state(spark, RawTables(spark, root).valid_establishments(), path)


def write_silver_for_many_filters(spark: SparkSession, root: str) -> DataFrame:
    """Write silver establishments so that a filter on state, activity or opening
    date alone skips most files; returns what each filter has to read."""
    path = stored_tables(spark).path(layers.SILVER, FOR_FILTERS)
    layout.write_for_filters(RawTables(spark, root).valid_establishments(), path, FILTERS)
    return layout.read_shares(spark, path, FILTERS)


def _publish_mart(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """Write one mart as one sorted file."""
    mart = next(m for m in gold.MARTS if m.name == name)
    store = stored_tables(spark)
    write_single_sorted_file(rows, store.path(layers.GOLD, name), mart.order())
    return store.read(spark, layers.GOLD, name)


def count_by_status(spark: SparkSession, root: str) -> DataFrame:
    """Publish the count per registration status and municipality."""
    return _publish_mart(spark, jobs.count_by_status(spark, root), "estabelecimentos_por_st_cadastral")


def openings_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Publish the openings per month and municipality."""
    return _publish_mart(spark, jobs.openings_by_month(spark, root), "novos_estabelecimentos_por_periodo")


def count_by_activity(spark: SparkSession, root: str) -> DataFrame:
    """Publish the count per main activity and municipality."""
    return _publish_mart(spark, jobs.count_by_activity(spark, root), "principais_atividades_economicas")


def count_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Publish the count per stored state."""
    return _publish_mart(spark, jobs.count_by_state(spark, root), "estabelecimentos_por_estado")


def count_by_municipality(spark: SparkSession, root: str) -> DataFrame:
    """Publish the count per state and municipality."""
    return _publish_mart(spark, jobs.count_by_municipality(spark, root), "estabelecimentos_por_municipio")


def refresh_gold(spark: SparkSession, root: str) -> DataFrame:
    """Publish the five marts from one validation of the establishments and log
    the rows that they are made from; returns each mart's rows and total."""
    t = RawTables(spark, root)
    columns = ["st_cadastral", "dt_inicio", "cod_cnaes", "uf", "cod_municipio"]
    inputs = {"establishments": save_work(t.valid_establishments().select(*columns), "gold-input").frame,
              "municipalities": t.silver_municipalities(), "activity_codes": t.silver_activities()}
    for name, rows in inputs.items():
        log.info("gold input %s: %d rows", name, rows.count())
    store = stored_tables(spark)
    gold.publish_marts(spark, *inputs.values(), store.path(layers.GOLD, ""))
    return layers.read_gold_summary(spark, store)
