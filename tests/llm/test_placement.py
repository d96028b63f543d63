"""Sharding and mixing against plain-Python versions.  All documents are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import xxhash

from cadastra.llm import mixing, sharding


def test_documents_lie_in_the_shards_of_the_lookup_table(spark, scratch_dir):
    names = [f"s{i}" for i in range(2000)]
    docs = spark.createDataFrame([(i, f"text {i}", "own") for i in range(3000)] + [(None, None, None)], "doc_id long, text string, shard string")
    sharding.write_shards(docs, scratch_dir, names)
    table = sharding.lookup_table(names)
    assert len(table) >= 100 * len(names) and max(Counter(table).values()) <= 1.1 * min(Counter(table).values())

    def slot(key):
        return xxhash.xxh64("\0" if key is None else str(key), seed=42).intdigest()

    def signed(h):
        return h - (1 << 64) if h >> 63 else h

    found = spark.read.parquet(scratch_dir).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"], r["text"]) for r in found if r["text"]) == [(False, i, f"text {i}") for i in range(3000)]
    assert len(found) == 3001
    assert all(r["shard"] == names[table[signed(slot(r["doc_id"])) % len(table)]] for r in found)


def test_mix_takes_documents_below_each_threshold(spark):
    rng = random.Random(8)
    docs = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(900)]
    table = spark.createDataFrame(docs, "doc_id long, text string, source string").repartition(4)
    got = {r["doc_id"]: r["taken"] for r in mixing.mix_documents(table).collect()}

    size = {i: len(t.split()) for i, t, _ in docs}
    sizes = Counter()
    for i, _, s in docs:
        sizes[s] += size[i]
    names = ["a", "b", "c", None]
    targets = mixing.share_out(dict(sizes), dict(zip(names, [1, 2, 3, 1])), 3)
    assert sum(targets.values()) == sum(sizes.values())

    def position(i):
        # The second column goes on from the hash of the first.
        h = xxhash.xxh64("mix", seed=xxhash.xxh64(str(i), seed=42).intdigest()).intdigest()
        return (h >> 4) & ((1 << 60) - 1)

    for s in names:
        whole = int(targets[s] // sizes[s])
        left = targets[s] - whole * sizes[s]
        for i in sorted((i for i, _, t in docs if t == s), key=position):
            extra = left > 0 and 2 * left >= size[i]
            assert got[i] == size[i] * (whole + extra), (s, i)
            left -= size[i]


def test_mixing_shuffles_no_texts(spark):
    docs = spark.createDataFrame([(i, "some words", "ab"[i % 2]) for i in range(50)], "doc_id long, text string, source string")
    plan = mixing.mix_sources(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
