"""Raw text shards: encoding, quoting, widths, suffix selection and failures."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cadastra.plans.layers import BRONZE, ingest_bronze
from cadastra.sources.layers import LayerStore
from cadastra.sources.text import read_raw_text
from cadastra.tables import TableSpec

PAIR = TableSpec("pairs", "PAIRCSV", ("a", "b"))


def write_bytes(folder, name, data: bytes):
    with open(os.path.join(folder, name), "wb") as f:
        f.write(data)


def test_raw_text_cases(spark, scratch_dir):
    # Made-up raw lines for the test, as ISO-8859-1 bytes.
    write_bytes(scratch_dir, "one.PAIRCSV",
                b'"00000123";"02"\n"S\xe3o";""\n"a;b";"x"\n"LOJA\\";"02"\n"A ""B"" C";" pad "\n')
    write_bytes(scratch_dir, "two.PAIRCSV", b'"z";"y"\n')
    write_bytes(scratch_dir, "other.TXT", b'"not";"this"\n')
    got = [tuple(r) for r in read_raw_text(spark, scratch_dir, PAIR).collect()]
    assert sorted(got, key=str) == sorted([
        ("00000123", "02"), ("São", None), ("a;b", "x"), ("LOJA\\", "02"), ('A "B" C', " pad "), ("z", "y"),
    ], key=str)
    assert read_raw_text(spark, scratch_dir, PAIR).columns == ["_c0", "_c1"]


def test_wrong_width_fails(spark, scratch_dir):
    write_bytes(scratch_dir, "bad.PAIRCSV", b'"1";"2";"3"\n')
    with pytest.raises(Exception):
        read_raw_text(spark, scratch_dir, PAIR).collect()


def test_quoted_newline_needs_multiline(spark, scratch_dir):
    write_bytes(scratch_dir, "nl.PAIRCSV", b'"x\ny";"2"\n')
    assert read_raw_text(spark, scratch_dir, PAIR, multi_line=True).collect()[0][0] == "x\ny"
    with pytest.raises(Exception):
        read_raw_text(spark, scratch_dir, PAIR).collect()


def test_inferred_types_strip_leading_zeros(spark, scratch_dir):
    write_bytes(scratch_dir, "n.PAIRCSV", b'"0042";"02"\n"0043";"03"\n')
    df = read_raw_text(spark, scratch_dir, PAIR, infer_types=True)
    assert dict(df.dtypes)["_c1"] == "int"
    assert sorted(r[1] for r in df.collect()) == [2, 3]


def test_missing_suffix_fails_and_leaves_bronze(spark, scratch_dir):
    write_bytes(scratch_dir, "p.PAIRCSV", b'"1";"2"\n')
    store = LayerStore(os.path.join(scratch_dir, "warehouse"))
    ingest_bronze(spark, scratch_dir, store, tables=(PAIR,))
    assert spark.read.parquet(store.path(BRONZE, "pairs")).count() == 1
    os.remove(os.path.join(scratch_dir, "p.PAIRCSV"))
    with pytest.raises(AnalysisException):
        ingest_bronze(spark, scratch_dir, store, tables=(PAIR,))
    assert spark.read.parquet(store.path(BRONZE, "pairs")).count() == 1


def test_ingest_stops_at_first_failing_table(spark, scratch_dir):
    other = TableSpec("others", "OTHCSV", ("a",))
    write_bytes(scratch_dir, "o.OTHCSV", b'"1"\n')
    store = LayerStore(os.path.join(scratch_dir, "warehouse"))
    with pytest.raises(AnalysisException):
        ingest_bronze(spark, scratch_dir, store, tables=(PAIR, other))
    with pytest.raises(AnalysisException):
        spark.read.parquet(store.path(BRONZE, "others")).count()


def test_round_trip_through_spark_writer(spark, scratch_dir):
    src = spark.createDataFrame([("00012", "açúcar", None), ("  padded ", 'a "q"', "x;y")], "a string, b string, c string")
    three = TableSpec("three", "THRCSV", ("a", "b", "c"))
    out = os.path.join(scratch_dir, "w")
    (src.write.option("sep", ";").option("encoding", "ISO-8859-1").option("quote", '"').option("escape", '"')
     .option("quoteAll", "true").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(out))
    for i, name in enumerate(sorted(f for f in os.listdir(out) if f.startswith("part-"))):
        os.replace(os.path.join(out, name), os.path.join(scratch_dir, f"s{i}.THRCSV"))
    back = read_raw_text(spark, scratch_dir, three).toDF("a", "b", "c")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, src.collect()), key=str)
    assert back.where(F.col("a") == "  padded ").count() == 1


def test_a_bad_line_leaves_every_bronze_table_as_it_was(spark, scratch_dir):
    other = TableSpec("others", "OTHCSV", ("a",))
    write_bytes(scratch_dir, "p.PAIRCSV", b'"1";"2"\n')
    write_bytes(scratch_dir, "o.OTHCSV", b'"1"\n')
    store = LayerStore(os.path.join(scratch_dir, "warehouse"))
    ingest_bronze(spark, scratch_dir, store, tables=(PAIR, other))
    # A deliberately malformed line for the test: three fields where two are expected.
    write_bytes(scratch_dir, "q.PAIRCSV", b'"1";"2";"3"\n')
    write_bytes(scratch_dir, "o2.OTHCSV", b'"2"\n')
    with pytest.raises(Exception):
        ingest_bronze(spark, scratch_dir, store, tables=(PAIR, other))
    assert store.read(spark, BRONZE, "pairs").count() == store.read(spark, BRONZE, "others").count() == 1
    assert sorted(os.listdir(os.path.join(scratch_dir, "warehouse", BRONZE))) == ["others", "pairs"]


@pytest.mark.parametrize("line", [b'"1"\n', b'"1";"2";"3"\n'])
def test_inferred_types_fail_on_a_line_of_another_width(spark, scratch_dir, line):
    write_bytes(scratch_dir, "p.PAIRCSV", b'"1";"2"\n')
    write_bytes(scratch_dir, "q.PAIRCSV", line)  # deliberately malformed for the test
    with pytest.raises(Exception):
        read_raw_text(spark, scratch_dir, PAIR, infer_types=True).collect()
