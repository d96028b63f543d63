"""Approximate search against comparing everything.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from cadastra.llm.routing import find_neighbours, fit_router, partition_graph, nearest


def exact(ids, vectors, query, k):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit @ unit[list(ids).index(query)]
    rows = sorted((-s, i) for i, s in zip(ids, score) if i != query)[:k]
    return [i for _, i in rows]


def _clusters(n, size=16, groups=40, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size))
    return centres[rng.integers(0, groups, n)] + 0.3 * rng.normal(size=(n, size))


def _recall(spark, vectors, **options):
    table = spark.createDataFrame([(i, v.tolist(), "own") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, score string")
    got = {}
    for r in find_neighbours(table, F.col("vec_id") % 50 == 0, **options).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append(r["vec_id"])
    assert set(got) == set(range(0, len(vectors), 50)) and {len(v) for v in got.values()} == {5}
    return np.mean([len(set(v) & set(exact(range(len(vectors)), vectors, q, 5))) / 5 for q, v in got.items()])


def test_recall_on_clusters_and_on_spread_vectors(spark):
    assert _recall(spark, _clusters(6000), part_rows=200) >= 0.9
    assert _recall(spark, np.random.default_rng(2).normal(size=(4000, 16)), part_rows=200) >= 0.9


def test_clustered_queries_visit_few_parts():
    vectors = _clusters(5000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    assert fit_router(vectors, 25).visits <= 8


def test_parts_are_balanced_and_cut_few_links():
    vectors = _clusters(3000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    links = nearest(vectors, vectors, 8)
    part = partition_graph(links, vectors, 20)
    assert np.bincount(part, minlength=20).max() <= np.ceil(1.1 * 3000 / 20)
    assert (part[links] == part[:, None]).mean() > 0.7


def test_ties_repeats_and_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (7, [2.0, 0.0]), (3, [1.0, 0.0]), (3, [0.0, 1.0]), (5, [1.0, 1.0]), (50, None), (100, [0.0, 0.0]),
            (150, [float("nan"), 1.0]), (9, [None, 1.0]), (8, [float("inf"), 0.0]), (None, [1.0, 0.0]), (11, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = find_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 3), (0, 2, 7), (0, 3, 5)]
    assert got[0]["score"] == got[1]["score"] == 1.0
    assert find_neighbours(table.limit(0), F.col("vec_id") % 50 == 0).collect() == []
