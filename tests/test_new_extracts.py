"""Damaged shards, monthly extracts, file layouts and weekly events.  All values are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cadastra.plans import gold, layers, layout, versions
from cadastra.plans.monthly import apply_monthly_extract
from cadastra.plans.registry import RawTables
from cadastra.sources.layers import LayerStore
from cadastra.streaming.events import start_weekly_events
from cadastra.tables import ESTABLISHMENTS

WRITE = {"sep": ";", "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "quoteAll": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _shards(df, folder, name="part"):
    """Text shards of ``df`` in a new folder."""
    staged = os.path.join(folder, f"staged-{name}")
    df.repartition(2).write.options(**WRITE).csv(staged)
    source = os.path.join(folder, name)
    os.makedirs(source)
    for f in os.listdir(staged):
        if f.startswith("part-"):
            os.replace(os.path.join(staged, f), os.path.join(source, f + ".ESTABELE"))
    return source


def test_damaged_records_are_kept_aside(spark, sf001, scratch_dir):
    raw = RawTables(spark, sf001).establishments()
    source = _shards(raw, scratch_dir)
    damaged = ['"1";"2;";"3"', "a" + ";b" * 30, '"q""";"r";' + '"' + "long" * 5000 + '"', ""]
    with open(os.path.join(source, "more.ESTABELE"), "w", encoding="latin-1") as f:
        f.write("\n".join(damaged) + "\n")
    store = LayerStore(os.path.join(scratch_dir, "store"))
    got = {(r["fields"], r["record"]) for r in layers.ingest_whole_records(spark, source, store).collect()}
    assert got == {(3, damaged[0]), (31, damaged[1]), (3, damaged[2])}  # an empty line is no record
    assert _same(store.read(spark, "bronze", "establishments").toDF(*raw.columns), raw)


@pytest.fixture()
def layered(spark, sf001, scratch_dir):
    """Stored layers over the base extract, and the later extract as text."""
    t, store = RawTables(spark, sf001), LayerStore(os.path.join(scratch_dir, "store"))
    t.establishments().toDF(*[f"_c{i}" for i in range(30)]).write.parquet(store.path("bronze", "establishments"))
    versions.latest_version(t.validated_establishments()).write.parquet(store.path("silver", "establishments"))
    t.silver_municipalities().write.parquet(store.path("silver", "municipalities"))
    t.silver_activities().write.parquet(store.path("silver", "activity_codes"))
    silver = [store.read(spark, "silver", n) for n in ("establishments", "municipalities", "activity_codes")]
    gold.publish_marts(spark, *silver, store.path("gold", ""))
    return t, store, _shards(t.updates(), scratch_dir)


def _marts(spark, store):
    return {m.name: sorted(map(tuple, store.read(spark, "gold", m.name).collect())) for m in gold.MARTS}


def test_monthly_extract_leaves_the_marts_of_a_rebuild(spark, layered, scratch_dir, monkeypatch):
    t, store, source = layered
    merged = versions.merge_updates(t.validated_establishments(), t.validated_updates())
    expected = {m.name: sorted(map(tuple, m.build(merged, t.silver_municipalities(), t.silver_activities()).collect())) for m in gold.MARTS}
    before = _marts(spark, store)
    apply_monthly_extract(spark, source, store, publish=False)
    assert _marts(spark, store) == before
    # The run stops after silver and some marts have been replaced.
    from cadastra.plans import monthly
    write, written = monthly.write_single_sorted_file, []

    def stopping(*args):
        if len(written) == 2:
            raise RuntimeError("stopped for the test")
        written.append(args)
        write(*args)

    monkeypatch.setattr(monthly, "write_single_sorted_file", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        apply_monthly_extract(spark, source, store)
    monkeypatch.undo()
    changed = apply_monthly_extract(spark, source, store)
    assert changed.count() > 0 and _marts(spark, store) == expected
    assert _same(store.read(spark, "silver", "establishments"), merged)
    # The same extract again changes nothing.
    assert apply_monthly_extract(spark, source, store).count() == 0
    assert _marts(spark, store) == expected
    assert store.read(spark, "bronze", ESTABLISHMENTS.name).count() == t.establishments().count() + t.updates().count()


def test_filters_skip_files(spark, sf001, scratch_dir):
    est = RawTables(spark, sf001).valid_establishments()
    path = os.path.join(scratch_dir, "laid-out")
    columns = ("uf", "cod_cnaes", "dt_inicio")
    layout.write_for_filters(est, path, columns)
    back = spark.read.parquet(path)
    assert _same(back, est)
    sizes = [r["count"] for r in back.groupBy(F.input_file_name()).count().collect()]
    assert len(sizes) == 64 and max(sizes) <= 2 * est.count() / 64
    got = {r["column"]: r for r in layout.read_shares(spark, path, columns).collect()}
    ranges = back.groupBy(F.input_file_name()).agg(F.min("uf"), F.max("uf")).collect()
    values = [r[0] for r in back.select("uf").distinct().collect()]
    share = sum(low <= v <= high for v in values for _, low, high in ranges) / len(values) / len(ranges)
    assert abs(got["uf"]["read_share"] - share) < 1e-9
    assert all(r["read_share"] <= 0.5 for r in got.values())


def test_weekly_events_do_not_depend_on_arrival(spark, sf001, scratch_dir):
    updates = RawTables(spark, sf001).updates()
    # One valid row dated far in the future arrives first.
    far = RawTables(spark, sf001).validated_updates().limit(1).withColumn("dt_st_cadastral", F.lit("29990101"))
    watched, paths = os.path.join(scratch_dir, "in"), [os.path.join(scratch_dir, n) for n in ("counts", "late", "checkpoint")]
    for batch in (far, updates.where("cnpj_verificador < '50'"), updates):
        batch.repartition(1).write.mode("append").parquet(watched)
        stream = spark.readStream.schema(updates.schema).parquet(watched)
        for query in start_weekly_events(stream, *paths, last_day="2026-12-31"):
            query.awaitTermination()
    events = RawTables(spark, sf001).valid_updates()
    events = events.select("cnpj", "cnpj_ordem", "cnpj_verificador", "st_cadastral", "dt_st_cadastral").distinct()
    on_time = events.where("dt_st_cadastral between date'2026-12-01' and date'2026-12-31'")
    expected = on_time.groupBy(F.date_trunc("week", "dt_st_cadastral").cast("date").alias("week"), "st_cadastral").count()
    assert _same(spark.read.parquet(paths[0]), expected)
    assert spark.read.parquet(paths[1]).count() == events.count() - on_time.count() + 1
