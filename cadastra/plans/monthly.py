"""Taking in a later monthly extract: bronze grows by its rows, silver by its
changes, and the marts by what changed establishments add and take away.

Everything new is prepared beside the stored tables first.  Publishing it then
only replaces tables by prepared ones, which can be repeated, so a run that
stopped halfway is finished by the next one and no change counts twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.plans import gold, layers
from cadastra.plans.silver import validate_establishments
from cadastra.plans.versions import latest_version
from cadastra.sources.layers import LayerStore
from cadastra.sources.parquet import append_once, overwrite_parquet, path_exists, write_single_sorted_file
from cadastra.sources.text import read_raw_text
from cadastra.tables import ACTIVITY_CODES, ESTABLISHMENT_KEY, ESTABLISHMENTS, MUNICIPALITIES

log = logging.getLogger(__name__)

PREPARED = "_monthly"
GROUPS = {"st_cadastral": "int", "ano_mes": "string", "cod_cnaes": "string", "uf": "string", "cod_municipio": "string"}


def changed_establishments(silver: DataFrame, extract: DataFrame) -> DataFrame:
    """The stored and the new row (``old``, ``new``) of each establishment that a
    later extract changes.  ``silver`` has one row per establishment and
    ``extract`` the validated text of the extract.

    The extract's latest version takes the place of a stored row that isn't newer.
    """
    key = list(ESTABLISHMENT_KEY)
    columns = [F.col(c) for c in silver.columns]
    new = latest_version(extract).select(*key, F.struct(*columns).alias("new"))
    old = silver.select(*key, F.struct(*columns).alias("old"))
    met = new.join(old, key, "left")
    wins = F.col("old").isNull() | (F.col("new.dt_st_cadastral") >= F.col("old.dt_st_cadastral"))
    return met.where(wins & ~F.col("old").eqNullSafe(F.col("new"))).select(*key, "old", "new")


def updated_mart(mart: gold.Mart, stored: DataFrame, changes: DataFrame, municipalities: DataFrame, activities: DataFrame) -> DataFrame:
    """The mart's rows with their counts before and after (``old_total``,
    ``new_total``), from its stored rows and the changed establishments alone."""
    def counted(side: str, sign: int) -> DataFrame:
        rows = changes.where(F.col(side).isNotNull()).select(f"{side}.*")
        built = mart.build(rows, municipalities, activities)
        return built.withColumn("change", sign * F.col(mart.count)).withColumn(mart.count, F.lit(0).cast("bigint"))

    parts = stored.withColumn("change", F.lit(0).cast("bigint")).unionByName(counted("new", 1)).unionByName(counted("old", -1))
    columns = [c for c in stored.columns if c != mart.count]
    return parts.groupBy(*columns).agg(F.sum(mart.count).alias("old_total"), (F.sum(mart.count) + F.sum("change")).alias("new_total"))


def _prepare(spark: SparkSession, source_folder: str, store: LayerStore, version: str) -> None:
    extract = read_raw_text(spark, source_folder, ESTABLISHMENTS)
    append_once(extract, store.path(layers.BRONZE, ESTABLISHMENTS.name), version)
    silver = store.read(spark, layers.SILVER, ESTABLISHMENTS.name)
    overwrite_parquet(changed_establishments(silver, validate_establishments(extract)), store.path(PREPARED, "changes"))
    changes = store.read(spark, PREPARED, "changes")
    merged = silver.join(changes.select(*ESTABLISHMENT_KEY), list(ESTABLISHMENT_KEY), "left_anti").select(silver.columns)
    overwrite_parquet(merged.unionByName(changes.select("new.*")), store.path(PREPARED, ESTABLISHMENTS.name))
    lookups = [store.read(spark, layers.SILVER, t.name) for t in (MUNICIPALITIES, ACTIVITY_CODES)]
    for mart in gold.MARTS:
        stored = store.read(spark, layers.GOLD, mart.name)
        overwrite_parquet(updated_mart(mart, stored, changes, *lookups).coalesce(1), store.path(PREPARED, mart.name))


def _publish(spark: SparkSession, store: LayerStore) -> None:
    overwrite_parquet(store.read(spark, PREPARED, ESTABLISHMENTS.name), store.path(layers.SILVER, ESTABLISHMENTS.name))
    for mart in gold.MARTS:
        rows = store.read(spark, PREPARED, mart.name).where("new_total > 0").withColumnRenamed("new_total", mart.count).drop("old_total")
        write_single_sorted_file(rows, store.path(layers.GOLD, mart.name), mart.order())


def _mark(spark: SparkSession, store: LayerStore, version: str, published: bool) -> None:
    overwrite_parquet(spark.createDataFrame([(version, published)], "version string, published boolean").coalesce(1), store.path(PREPARED, "run"))


def apply_monthly_extract(spark: SparkSession, source_folder: str, store: LayerStore, publish: bool = True) -> DataFrame:
    """Take in the establishment shards in ``source_folder`` and return the mart
    rows that they change: ``mart``, its grouping columns, ``old_total``, ``new_total``.

    Silver establishments must have one row per establishment, and the marts
    must be stored.  With ``publish`` off the run ends before it replaces any
    table; the next run over the same files goes on from there.
    """
    version = layers.source_version(spark, source_folder)
    run = store.read(spark, PREPARED, "run").first() if path_exists(spark, store.path(PREPARED, "run")) else None
    if run is None or run["published"] or run["version"] != version:
        if run is not None and not run["published"]:
            # Another extract was prepared and perhaps published in part.
            _publish(spark, store)
        _prepare(spark, source_folder, store, version)
        _mark(spark, store, version, published=False)
    if publish:
        _publish(spark, store)
        _mark(spark, store, version, published=True)
        log.info("monthly extract: %d establishments changed", store.read(spark, PREPARED, "changes").count())
    out = None
    for mart in gold.MARTS:
        rows = store.read(spark, PREPARED, mart.name).where("old_total <> new_total")
        keys = [(F.col(c) if c in mart.keys else F.lit(None)).cast(t).alias(c) for c, t in GROUPS.items()]
        part = rows.select(F.lit(mart.name).alias("mart"), *keys, "old_total", "new_total")
        out = part if out is None else out.unionByName(part)
    return out
