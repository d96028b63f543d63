"""The three layer jobs end to end on text shards made from the sf0.001 tables."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from cadastra.plans import gold, layers
from plan_text import plan_text
from cadastra.plans.registry import RawTables
from cadastra.sources.layers import LayerStore
from cadastra.tables import MUNICIPALITIES, RAW_TABLES

WRITE = {"sep": ";", "encoding": "ISO-8859-1", "quote": '"', "escape": '"', "quoteAll": "true",
         "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


@pytest.fixture(scope="module")
def shards(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("raw"))
    for spec in RAW_TABLES:
        out = os.path.join(folder, f"_w_{spec.name}")
        spark.read.parquet(f"{sf001}/{spec.name}.parquet").repartition(2).write.options(**WRITE).csv(out)
        for i, part in enumerate(sorted(glob.glob(os.path.join(out, "part-*")))):
            os.replace(part, os.path.join(folder, f"{spec.name}-{i}.{spec.suffix}"))
    return folder


def _direct_marts(spark, root):
    t = RawTables(spark, root)
    est, mun, act = t.valid_establishments(), t.silver_municipalities(), t.silver_activities()
    return {m.name: sorted(map(tuple, m.build(est, mun, act).collect()), key=str) for m in gold.MARTS}


def _published(spark, store):
    return {m.name: sorted(map(tuple, store.read(spark, layers.GOLD, m.name).collect()), key=str)
            for m in gold.MARTS}


def test_bronze_round_trip(spark, shards, sf001, tmp_path):
    store = LayerStore(str(tmp_path))
    counts = dict(map(tuple, layers.ingest_bronze(spark, shards, store).collect()))
    for spec in RAW_TABLES:
        src = spark.read.parquet(f"{sf001}/{spec.name}.parquet")
        bronze = store.read(spark, layers.BRONZE, spec.name)
        assert bronze.columns == [f"_c{i}" for i in range(len(src.columns))]
        assert counts[spec.name] == src.count()
        assert bronze.toDF(*src.columns).exceptAll(src).count() == 0
        assert src.exceptAll(bronze.toDF(*src.columns)).count() == 0


def test_run_all_layers_equals_direct_marts_and_resumes(spark, shards, sf001, tmp_path):
    expected = _direct_marts(spark, sf001)
    store = LayerStore(str(tmp_path / "a"))
    summary = {r["mart"]: (r["rows"], r["total"]) for r in layers.run_all_layers(spark, shards, store).collect()}
    assert _published(spark, store) == expected
    assert summary == {k: (len(v), sum(r[-1] for r in v)) for k, v in expected.items()}
    first = _published(spark, store)
    layers.run_all_layers(spark, shards, store)
    assert _published(spark, store) == first

    resumed = LayerStore(str(tmp_path / "b"))
    state = layers.run_all_layers(spark, shards, resumed, stop_after=layers.BRONZE)
    assert [r["layer"] for r in state.orderBy("step").collect()] == [layers.BRONZE]
    layers.run_all_layers(spark, shards, resumed, stop_after=layers.SILVER)
    layers.run_all_layers(spark, shards, resumed)
    assert _published(spark, resumed) == expected


def test_a_stopped_run_starts_over_when_the_source_changes(spark, shards, tmp_path):
    other = str(tmp_path / "later")
    shutil.copytree(shards, other)
    for path in sorted(glob.glob(os.path.join(other, "*.ESTABELE")))[1:]:
        os.remove(path)
    fresh, changed = LayerStore(str(tmp_path / "fresh")), LayerStore(str(tmp_path / "changed"))
    layers.run_all_layers(spark, other, fresh)
    layers.run_all_layers(spark, shards, changed, stop_after=layers.BRONZE)
    layers.run_all_layers(spark, other, changed)
    assert _published(spark, changed) == _published(spark, fresh)


def test_marts_are_single_sorted_files_with_consistent_totals(spark, shards, tmp_path):
    store = LayerStore(str(tmp_path))
    layers.run_all_layers(spark, shards, store)
    silver_rows = store.read(spark, layers.SILVER, "establishments").count()
    totals = {}
    for mart in gold.MARTS:
        files = glob.glob(os.path.join(store.path(layers.GOLD, mart.name), "*.parquet"))
        assert len(files) == 1
        df = spark.read.parquet(files[0])
        got = [tuple(r) for r in df.collect()]
        key_index = [df.columns.index(k) for k in mart.keys]
        count_index = df.columns.index(mart.count)
        if mart.newest_first:
            month = df.columns.index(mart.newest_first)
            rest = [i for i in key_index if i != month]
            by_key = sorted(got, key=lambda r: tuple(r[i] for i in rest))
            assert got == sorted(by_key, key=lambda r: r[month], reverse=True)
        else:
            assert got == sorted(got, key=lambda r: (-r[count_index],) + tuple(r[i] for i in key_index))
        totals[mart.name] = sum(r[count_index] for r in got)
    assert totals["estabelecimentos_por_st_cadastral"] == silver_rows
    assert totals["estabelecimentos_por_estado"] == silver_rows
    assert totals["novos_estabelecimentos_por_periodo"] == totals["estabelecimentos_por_municipio"] <= silver_rows


def test_write_by_state_round_trip(spark, sf001, tmp_path):
    est = RawTables(spark, sf001).valid_establishments()
    path = str(tmp_path / "by_state")
    counts = dict(map(tuple, layers.write_establishments_by_state(spark, est, path).collect()))
    assert counts == dict(map(tuple, est.groupBy("uf").count().collect()))
    assert sorted(d for d in os.listdir(path) if d.startswith("uf=")) == sorted(f"uf={u}" for u in counts)
    back = layers.read_partitioned_establishments(spark, est, path)
    assert back.columns == est.columns
    assert back.exceptAll(est).count() == 0 and est.exceptAll(back).count() == 0
    one = back.where(F.col("uf") == "SP")
    plan = plan_text(one)
    assert "PartitionFilters: [isnotnull(uf" in plan and "(uf#" in plan
    # Overwrite replaces every earlier partition.
    layers.write_establishments_by_state(spark, est.where(F.col("uf") == "SP"), path)
    assert [d for d in os.listdir(path) if d.startswith("uf=")] == ["uf=SP"]


def test_failing_layer_stops_the_run_and_keeps_earlier_output(spark, shards, tmp_path):
    store = LayerStore(str(tmp_path))
    layers.run_all_layers(spark, shards, store)
    before = _published(spark, store)
    partial = str(tmp_path / "partial")
    os.makedirs(partial)
    for name in os.listdir(shards):
        if not name.endswith(".NATJUCSV") and not name.startswith("_"):
            os.link(os.path.join(shards, name), os.path.join(partial, name))
    with pytest.raises(Exception):
        layers.run_all_layers(spark, partial, store)
    assert _published(spark, store) == before
    assert store.read(spark, layers.BRONZE, "legal_natures").count() > 0


def test_command_line_runs_layers_and_reports(spark, shards, sf001, tmp_path):
    from cadastra.__main__ import main
    root = str(tmp_path / "registry")
    assert main(["all", "--source", shards, "--root", root]) == 0
    assert _published(spark, LayerStore(root)) == _direct_marts(spark, sf001)
    out = str(tmp_path / "report")
    assert main(["report", "count_by_state", "--raw", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == RawTables(spark, sf001).valid_establishments().select("uf").distinct().count()


def test_silver_keeps_rejected_rows_and_can_partition_by_state(spark, shards, sf001, tmp_path):
    store = LayerStore(str(tmp_path))
    layers.ingest_bronze(spark, shards, store)
    counts = {r["table"]: r for r in layers.refresh_silver(spark, store, partition_establishments_by_state=True)
              .collect()}
    raw_rows = counts["establishments"]["input_rows"]
    assert counts["establishments"]["output_rows"] + counts[layers.QUARANTINE]["output_rows"] == raw_rows
    rejected = store.read(spark, layers.SILVER, layers.QUARANTINE)
    assert rejected.where(F.col("rule").isNull()).count() == 0
    assert any(d.startswith("uf=") for d in os.listdir(store.path(layers.SILVER, "establishments")))
    est = RawTables(spark, sf001).valid_establishments()
    back = layers.read_partitioned_establishments(spark, est, store.path(layers.SILVER, "establishments"))
    assert back.exceptAll(est).count() == 0 and est.exceptAll(back).count() == 0


def test_one_silver_table_is_rebuilt_on_its_own(spark, shards, tmp_path):
    store = LayerStore(str(tmp_path))
    layers.ingest_bronze(spark, shards, store)
    assert [r["table"] for r in layers.refresh_silver(spark, store, tables=["companies"]).collect()] == ["companies"]
    assert os.listdir(store.path(layers.SILVER, "")) == ["companies"]
    with pytest.raises(ValueError):
        layers.refresh_silver(spark, store, tables=["company"])


def test_status_history_rerun_gives_same_rows(spark, sf001, tmp_path):
    from cadastra.plans import versions
    t = RawTables(spark, sf001)
    path = str(tmp_path / "history")
    versions.write_status_history(t.validated_establishments(), t.validated_updates(), path)
    first = sorted(map(tuple, spark.read.parquet(path).collect()), key=str)
    versions.write_status_history(t.validated_establishments(), t.validated_updates(), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == first


def test_layer_jobs_log_row_counts(spark, shards, tmp_path, caplog):
    import logging
    store = LayerStore(str(tmp_path))
    with caplog.at_level(logging.INFO, logger="cadastra"):
        layers.run_all_layers(spark, shards, store)
    text = caplog.text
    assert "bronze establishments:" in text and "silver establishments:" in text
    assert "gold input establishments:" in text and "gold estabelecimentos_por_estado:" in text


def test_reports_read_the_same_from_written_layers(spark, shards, sf001, tmp_path):
    from cadastra.plans import companies, partners, quality, states, versions
    from cadastra.plans.registry import LayeredTables
    store = LayerStore(str(tmp_path))
    layers.ingest_bronze(spark, shards, store)
    layers.refresh_silver(spark, store, include_partners_and_legal_natures=True,
                          partition_establishments_by_state=True)
    raw, layered = RawTables(spark, sf001), LayeredTables(spark, store, updates_root=sf001)

    def same(a, b):
        import math

        def rows(df):
            return sorted(map(tuple, df.collect()), key=lambda r: tuple(str(v)[:12] for v in r))
        ra, rb = rows(a), rows(b)
        return len(ra) == len(rb) and all(
            math.isclose(x, y, rel_tol=1e-9) if isinstance(x, float) and isinstance(y, float) else x == y
            for p, q in zip(ra, rb) for x, y in zip(p, q))
    for t in (raw, layered):
        assert t.valid_establishments().columns == raw.valid_establishments().columns
    assert same(states.top_activities_by_state(raw.valid_establishments(), raw.silver_activities()),
                states.top_activities_by_state(layered.valid_establishments(), layered.silver_activities()))
    assert same(companies.capital_by_state(raw.silver_companies(), raw.valid_establishments()),
                companies.capital_by_state(layered.silver_companies(), layered.valid_establishments()))
    assert same(partners.partners_by_role(raw.silver_partners(), raw.silver_roles()),
                partners.partners_by_role(layered.silver_partners(), layered.silver_roles()))
    assert same(quality.orphan_codes(raw.valid_establishments(), raw.raw_spec(MUNICIPALITIES), "cod_municipio"),
                quality.orphan_codes(layered.valid_establishments(), layered.raw_spec(MUNICIPALITIES), "cod_municipio"))
    assert same(versions.new_establishments_in_update(raw.establishments(), raw.validated_updates()),
                versions.new_establishments_in_update(layered.establishments(), layered.validated_updates()))
    assert raw.company_roots().count() == layered.company_roots().count()
    assert same(raw.validated_updates(), layered.validated_updates())
    assert same(raw.validated_establishments(), layered.validated_establishments())
