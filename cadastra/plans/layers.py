"""The layer jobs: raw text to bronze, bronze to silver, silver to gold.

Every job replaces whole tables and returns a small DataFrame describing what
it wrote.  Row counts for the log come from the written Parquet files' footers,
so no table is scanned twice.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.plans import gold, quality, silver
from cadastra.plans.concurrent import run_together
from cadastra.sources.layers import LayerStore
from cadastra.sources.parquet import discard_staged, overwrite_parquet, path_exists, publish_staged, write_partitioned_by
from cadastra.sources.text import read_raw_records, read_raw_text
from cadastra.tables import (
    ACTIVITY_CODES,
    COMPANIES,
    COUNTRIES,
    ESTABLISHMENTS,
    LEGAL_NATURES,
    MUNICIPALITIES,
    PARTNERS,
    QUALIFICATIONS,
    RAW_TABLES,
    STATUS_REASONS,
    TableSpec,
)

log = logging.getLogger(__name__)

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"


def _counted_write(spark: SparkSession, df: DataFrame, path: str, **options) -> int:
    """Write ``df`` over ``path`` and return its row count from the file footers."""
    overwrite_parquet(df, path, **options)
    return spark.read.parquet(path).count()


def ingest_bronze(spark: SparkSession, source_folder: str, store: LayerStore,
                  tables: Sequence[TableSpec] = RAW_TABLES, max_concurrent: int = 4) -> DataFrame:
    """Load each raw table's text shards into its bronze Parquet table.

    Tables are read by suffix with every column as text named by position;
    each line must have the table's field count.  All reads are resolved
    first, so a suffix without files fails before anything is written.  The
    tables are then written to staging folders, up to ``max_concurrent`` at a
    time, and take their places only when all of them are complete: a bad line
    in any table leaves every bronze table as it was, and the first failing
    table in table order is raised.  Returns (table, rows).
    """
    reads = [(spec, read_raw_text(spark, source_folder, spec)) for spec in tables]
    run = uuid.uuid4().hex
    staged = {spec.name: store.path(BRONZE, f"_staging-{run}-{spec.name}") for spec in tables}

    def load(spec: TableSpec, raw: DataFrame):
        def task() -> int:
            rows = _counted_write(spark, raw, staged[spec.name])
            log.info("bronze %s: %d rows", spec.name, rows)
            return rows
        return task

    try:
        run_together([load(spec, raw) for spec, raw in reads], max_concurrent)
    except BaseException:
        for path in staged.values():
            discard_staged(spark, path)
        raise
    for spec in tables:
        publish_staged(spark, staged[spec.name], store.path(BRONZE, spec.name))
    return table_row_counts(spark, store, BRONZE, [spec.name for spec in tables])


def ingest_whole_records(spark: SparkSession, source_folder: str, store: LayerStore, spec: TableSpec = ESTABLISHMENTS) -> DataFrame:
    """Load one raw table even if some of its records are damaged.

    Records with the table's number of fields go to its bronze table; the others
    are kept as the bronze table ``<name>_damaged``, for repair: the first three
    columns, the number of ``fields`` and the whole ``record``.  Returns the
    damaged records.  Bronze and damaged records together are all records.
    """
    records = read_raw_records(spark, source_folder, spec)
    whole = _counted_write(spark, records.where(F.col("record").isNull()).drop("record", "fields"), store.path(BRONZE, spec.name))
    first = [F.col(f"_c{i}").alias(name) for i, name in enumerate(spec.columns[:3])]
    damaged = f"{spec.name}_damaged"
    kept = _counted_write(spark, records.where(F.col("record").isNotNull()).select(*first, "fields", "record"), store.path(BRONZE, damaged))
    log.info("bronze %s: %d whole records, %d damaged ones", spec.name, whole, kept)
    return store.read(spark, BRONZE, damaged)


def table_row_counts(spark: SparkSession, store: LayerStore, layer: str, names: Sequence[str]) -> DataFrame:
    """(table, rows) of written tables of one layer; Parquet answers counts
    from file footers."""
    parts = [store.read(spark, layer, n).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(n).alias("table"), "rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Silver tables rebuilt from bronze, with how each is cleaned and laid out.
SILVER_JOBS = (
    (ESTABLISHMENTS, silver.clean_establishments),
    (COMPANIES, silver.clean_companies),
    (ACTIVITY_CODES, lambda df: silver.clean_activities(df, ACTIVITY_CODES)),
    (MUNICIPALITIES, lambda df: silver.clean_lookup(df, MUNICIPALITIES)),
    (STATUS_REASONS, lambda df: silver.clean_lookup(df, STATUS_REASONS)),
    (COUNTRIES, lambda df: silver.clean_lookup(df, COUNTRIES)),
    (QUALIFICATIONS, lambda df: silver.clean_lookup(df, QUALIFICATIONS)),
)


# Silver tables the registry flow does not need for its marts, built on request.
EXTRA_SILVER_JOBS = (
    (PARTNERS, silver.clean_partners),
    (LEGAL_NATURES, lambda df: silver.clean_lookup(df, LEGAL_NATURES)),
)

QUARANTINE = "establishments_rejected"


def refresh_silver(spark: SparkSession, store: LayerStore, cluster_establishments_by_state: bool = False,
                   partition_establishments_by_state: bool = False, max_concurrent: int = 4,
                   include_partners_and_legal_natures: bool = False, tables: Sequence[str] | None = None) -> DataFrame:
    """Rebuild the seven silver tables from bronze, or only those that
    ``tables`` names, and keep the rejected establishment rows, unchanged and
    tagged with the first rule they fail, as the table ``establishments_rejected``.

    ``cluster_establishments_by_state`` hash-partitions establishments by
    ``uf`` before writing and ``partition_establishments_by_state`` writes one
    folder per ``uf`` value; both are off by default because about 27 keys
    cap the write's parallelism and one state can hold a large share of the
    rows.  The tables are independent and are written up to
    ``max_concurrent`` at a time.  ``include_partners_and_legal_natures``
    also rebuilds those two silver tables.  Returns (table, input_rows, output_rows);
    the rejected rows plus the silver rows equal the raw establishment rows.
    """
    def job(source: str, clean, name: str, **options):
        return lambda: silver.write_counted(spark, store.path(BRONZE, source), clean,
                                            store.path(SILVER, name), name, **options)

    tasks = []
    extra = EXTRA_SILVER_JOBS if include_partners_and_legal_natures else ()
    chosen = SILVER_JOBS + extra
    if tables is not None:
        chosen = [j for j in SILVER_JOBS + EXTRA_SILVER_JOBS if j[0].name in tables]
        if unknown := set(tables) - {spec.name for spec, _ in chosen}:
            raise ValueError(f"no such silver tables: {sorted(unknown)}")
    for spec, clean in chosen:
        options = {}
        if spec is ESTABLISHMENTS and cluster_establishments_by_state:
            options["cluster_by"] = ["uf"]
        if spec is ESTABLISHMENTS and partition_establishments_by_state:
            options["partition_by"] = ["uf"]
        tasks.append(job(spec.name, clean, spec.name, **options))
        if spec is ESTABLISHMENTS:
            tasks.append(job(spec.name, quality.quarantine_rejected_establishments, QUARANTINE))
    counts = [(c["table"], c["input_rows"], c["output_rows"]) for c in run_together(tasks, max_concurrent)]
    return spark.createDataFrame(counts, "table string, input_rows bigint, output_rows bigint")


def refresh_gold(spark: SparkSession, store: LayerStore) -> DataFrame:
    """Publish the five marts from the silver tables, logging the input row
    counts; returns (mart, rows, total)."""
    est = store.read(spark, SILVER, ESTABLISHMENTS.name)
    mun = store.read(spark, SILVER, MUNICIPALITIES.name)
    act = store.read(spark, SILVER, ACTIVITY_CODES.name)
    for name, df in ((ESTABLISHMENTS.name, est), (MUNICIPALITIES.name, mun), (ACTIVITY_CODES.name, act)):
        log.info("gold input %s: %d rows", name, df.count())
    gold.publish_marts(spark, est, mun, act, store.path(GOLD, ""))
    return read_gold_summary(spark, store)


def read_gold_summary(spark: SparkSession, store: LayerStore) -> DataFrame:
    """(mart, rows, total) computed from the published mart files."""
    parts = [store.read(spark, GOLD, m.name).agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(m.count), F.lit(0)).cast("bigint").alias("total"),
    ).select(F.lit(m.name).alias("mart"), "rows", "total") for m in gold.MARTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


LAYER_ORDER = (BRONZE, SILVER, GOLD)
STATE_TABLE = "_state"


def source_version(spark: SparkSession, source_folder: str) -> str:
    """A digest of the source's location and of its files' names, sizes and times."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(source_folder)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted(f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in files.listStatus(folder))
    return sha256("\n".join([str(files.makeQualified(folder)), *found]).encode()).hexdigest()


def _read_state(spark: SparkSession, store: LayerStore, source: str) -> list[str]:
    """Layers that the last unfinished run over the same source completed, in order."""
    path = store.path(STATE_TABLE, "layers")
    if not path_exists(spark, path):
        return []
    state = spark.read.parquet(path)
    if "source" not in state.columns:
        return []
    rows = state.orderBy("step").collect()
    done = [r["layer"] for r in rows if r["source"] == source]
    return [] if len(done) < len(rows) or done == list(LAYER_ORDER) else done


def _write_state(spark: SparkSession, store: LayerStore, done: list[str], source: str) -> None:
    rows = [(i, layer, source) for i, layer in enumerate(done)]
    spark.createDataFrame(rows, "step int, layer string, source string").coalesce(1).write.mode("overwrite").parquet(
        store.path(STATE_TABLE, "layers"))


def run_all_layers(spark: SparkSession, source_folder: str, store: LayerStore,
                   stop_after: str | None = None) -> DataFrame:
    """Run bronze, silver and gold in order, resuming an interrupted run.

    A small state table records the layers the current run has completed, and
    from which source files; a rerun after a stop skips them and continues with
    the next layer.  A finished run, another source folder or a changed file
    makes the next call start over.  Every layer replaces whole
    tables with deterministic content, so resuming gives the same marts as an
    uninterrupted run.  A failing layer raises, leaving earlier layers'
    outputs in place.  ``stop_after`` ends the run after the named layer and
    returns the completed layers as (step, layer) instead of the marts.
    """
    source = source_version(spark, source_folder)
    done = _read_state(spark, store, source)
    for layer in LAYER_ORDER:
        if layer in done:
            log.info("layer %s already completed in this run; skipping", layer)
            continue
        if layer == BRONZE:
            ingest_bronze(spark, source_folder, store)
        elif layer == SILVER:
            refresh_silver(spark, store)
        else:
            refresh_gold(spark, store)
        done.append(layer)
        _write_state(spark, store, done, source)
        if stop_after == layer and layer != GOLD:
            return spark.read.parquet(store.path(STATE_TABLE, "layers")).select("step", "layer")
    return read_gold_summary(spark, store)


def write_establishments_by_state(spark: SparkSession, est: DataFrame, path: str) -> DataFrame:
    """Write silver establishments with one folder per stored ``uf`` value and
    return (uf, rows) read back from the folders.  A filter on ``uf`` then
    reads only its folder."""
    write_partitioned_by(est, path, "uf")
    back = read_partitioned_establishments(spark, est, path)
    return back.groupBy("uf").agg(F.count(F.lit(1)).alias("rows"))


def read_partitioned_establishments(spark: SparkSession, est: DataFrame, path: str) -> DataFrame:
    """Read a state-partitioned establishments table back with the silver
    schema and column order; the declared schema keeps ``uf`` text."""
    return spark.read.schema(est.schema).parquet(path).select(*est.columns)
