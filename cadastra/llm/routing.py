"""Approximate nearest neighbours through learned partitions.

A bounded sample of the vectors is linked to its nearest neighbours, and that
graph is cut into parts of equal size so that few links lead from part to part.
A softmax classifier learns which parts hold a vector's neighbours.  Every vector
of the table is then filed under its most probable part, and a query is compared
with all vectors of the parts that are most probable for it.  How many parts that
takes for the wanted recall is measured on sampled vectors kept back from training.

The more evenly the vectors are spread, the more parts a query has to visit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadastra.sources.work import save_work

NEIGHBOURS = 5
#: The model is fitted on this many vectors at most, whatever the size of the table.
SAMPLE = 8192
#: Vectors for each part, and the most parts that the sample can tell apart.
PART_ROWS, MAX_PARTS = 512, 128
#: Recall to reach on the vectors kept back.
RECALL = 0.95
#: Vectors and queries that are compared at a time.
BLOCK_ROWS, BLOCK_QUERIES = 16384, 4096


def nearest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` rows with the largest inner product, in no order."""
    k = min(k, len(rows))
    found = [np.argpartition(-(queries[i:i + 1024] @ rows.T), k - 1, axis=1)[:, :k] for i in range(0, len(queries), 1024)]
    return np.concatenate(found) if found else np.zeros((0, k), int)


def partition_graph(links: np.ndarray, vectors: np.ndarray, parts: int, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of nearly equal size.

    ``links`` lists each node's neighbours.  Halving by the median along the
    direction of greatest spread gives the first parts; then nodes move to where
    most of their neighbours are, those with most to gain first, while there is room.
    """
    n = len(vectors)
    part = np.zeros(n, int)
    pending = [(np.arange(n), 0, parts)]
    while pending:
        nodes, first, count = pending.pop()
        if count == 1 or len(nodes) < 2:
            part[nodes] = first
            continue
        held = vectors[nodes] - vectors[nodes].mean(0)
        direction = np.linalg.eigh(held.T @ held)[1][:, -1]
        order = nodes[np.argsort(held @ direction, kind="stable")]
        cut = len(order) * (count // 2) // count
        pending += [(order[:cut], first, count // 2), (order[cut:], first + count // 2, count - count // 2)]
    room = int(np.ceil(1.1 * n / parts))
    source = np.repeat(np.arange(n), links.shape[1])
    ends = np.concatenate([source, links.ravel()]), np.concatenate([links.ravel(), source])
    for _ in range(rounds):
        near = np.zeros((n, parts))
        np.add.at(near, (ends[0], part[ends[1]]), 1)
        target = near.argmax(1)
        gain = near[np.arange(n), target] - near[np.arange(n), part]
        size = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[:np.count_nonzero(gain > 0)]:
            if size[target[node]] < room:
                size[part[node]] -= 1
                size[target[node]] += 1
                part[node] = target[node]
                moved += 1
        if not moved:
            break
    return part


def fit_classifier(vectors: np.ndarray, wanted: np.ndarray, steps: int = 200, rate: float = 0.1) -> np.ndarray:
    """Weights of a softmax regression, the last row being the bias, so that the
    probabilities come near the rows of ``wanted``."""
    x = np.hstack([vectors, np.ones((len(vectors), 1))])
    weights = np.zeros((x.shape[1], wanted.shape[1]))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        score = x @ weights
        score = np.exp(score - score.max(1, keepdims=True))
        slope = x.T @ (score / score.sum(1, keepdims=True) - wanted) / len(x) + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return weights


@dataclass(frozen=True)
class Router:
    """The fitted classifier, and how many parts a query visits."""

    weights: np.ndarray
    visits: int

    @property
    def parts(self) -> int:
        return self.weights.shape[1]

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """All parts for each vector of length one, the most probable first."""
        return np.argsort(-(vectors @ self.weights[:-1] + self.weights[-1]), axis=1, kind="stable")


def fit_router(vectors: np.ndarray, parts: int, k: int = NEIGHBOURS, recall: float = RECALL) -> Router:
    """Learn ``parts`` parts from sampled vectors of length one."""
    if parts < 2 or len(vectors) < 20 * k:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), 1)
    back = np.arange(len(vectors)) % 8 == 0
    kept, held = vectors[~back], vectors[back]
    links = nearest(kept, kept, 2 * k + 1)
    part = partition_graph(links, kept, parts)
    wanted = np.zeros((len(kept), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(kept)), links.shape[1]), part[links.ravel()]), 1 / links.shape[1])
    router = Router(fit_classifier(kept, wanted), parts)
    # In which place each neighbour's part stands among the parts to visit.
    filed = router.ranked(kept)[:, 0]
    place = np.argsort(router.ranked(held), axis=1)
    needed = np.sort(np.take_along_axis(place, filed[nearest(held, kept, k)], axis=1).ravel())
    return Router(router.weights, int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1)


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _compare(k: int, size: int):
    """From a block of queries and one of vectors to each query's ``k`` nearest among them."""
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: tuple[list, list, list] = ([], [], [])
        if queries.num_rows and rows.num_rows:
            asked, ids = queries.column("query_id").to_numpy(), rows.column("vec_id").to_numpy()
            q, v = _matrix(queries.column("vector"), size), _matrix(rows.column("vector"), size)
            q_norm, v_norm = np.sqrt((q * q).sum(1)), np.sqrt((v * v).sum(1))
            repeated = len(np.unique(ids)) < len(ids)
            unit = v / v_norm[:, None]
            for i in range(len(q)):
                rough = unit @ (q[i] / q_norm[i])
                rough[ids == asked[i]] = -np.inf
                near = np.arange(len(rough))
                if len(near) > k and not repeated:
                    # Rounding differs by position, so near ties are all scored again.
                    near = np.flatnonzero(rough >= np.partition(rough, -k)[-k] - 1e-9)
                near = near[np.isfinite(rough[near])]
                score = (v[near] * q[i]).sum(1) / (v_norm[near] * q_norm[i])
                order = np.lexsort((ids[near], -score))
                if repeated:
                    order = order[np.sort(np.unique(ids[near][order], return_index=True)[1])]
                order = order[:k]
                found[0].append(np.full(len(order), asked[i]))
                found[1].append(ids[near][order])
                found[2].append(score[order])
        return pa.table({n: np.concatenate([np.zeros(0, t), *f]) for n, t, f in zip(("query_id", "vec_id", "score"), ("i8", "i8", "f8"), found)})
    return run


def usable_vectors(table: DataFrame, column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared: an id, and
    finite components that aren't all zero."""
    v = F.col("vector")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(fine, F.lit(False)))


def find_neighbours(table: DataFrame, is_query, k: int = NEIGHBOURS, *, part_rows: int = PART_ROWS, recall: float = RECALL) -> DataFrame:
    """Each query's ``k`` nearest vectors by cosine: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``; all other rows are candidates for
    every query.  Rows without an id, and vectors that are null, zero or hold a
    null or non-finite component, take no part; nor do those of another length
    than most.  Ids that occur repeatedly stand for all their vectors, of which
    the nearest counts.  A table with too few candidates gives fewer ranks.
    """
    spark = table.sparkSession
    vectors = usable_vectors(table)
    lengths = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.col("count").desc(), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total = lengths["size"], lengths["count"]
    vectors = vectors.where(F.size("vector") == size)
    sample = np.array([r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").collect()])
    sample /= np.sqrt((sample ** 2).sum(1, keepdims=True))
    router = fit_router(sample, min(MAX_PARTS, -(-total // part_rows)), k, recall)

    def routed(column: str, visits: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                v = _matrix(batch.column("vector"), size)
                ranked = router.ranked(v / np.sqrt((v * v).sum(1, keepdims=True)))[:, :visits]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(ranked.astype(np.int32)), pa.list_(pa.int32()))],
                                                 names=[column, "vector", "parts"])
        return run

    filed = save_work(vectors.mapInArrow(routed("vec_id", 1), "vec_id long, vector array<double>, parts array<int>").select(
        "vec_id", "vector", F.col("parts")[0].alias("part")), "filed-vectors").frame
    held = {r["part"]: r["count"] for r in filed.groupBy("part").count().collect()}
    # Enough parts that k others are found even if the largest ones are not visited.
    sizes = np.cumsum(sorted(held.get(p, 0) for p in range(router.parts)))
    visits = max(router.visits, int(np.searchsorted(sizes, min(k + 1, total))) + 1)
    asked = save_work(vectors.where(is_query).withColumnRenamed("vec_id", "query_id").mapInArrow(
        routed("query_id", visits), "query_id long, vector array<double>, parts array<int>").select(
        "query_id", "vector", F.explode("parts").alias("part")), "routed-queries").frame
    queries = {r["part"]: r["count"] for r in asked.groupBy("part").count().collect()}

    # A part is compared in blocks: each of its row blocks with each of its query blocks.
    blocks = spark.createDataFrame([(p, -(-n // BLOCK_ROWS), -(-queries.get(p, 0) // BLOCK_QUERIES)) for p, n in held.items()],
                                   "part int, row_blocks int, query_blocks int").where("query_blocks > 0")

    def dealt(df: DataFrame, own: str, other: str, key: str) -> DataFrame:
        mine = F.pmod(F.xxhash64(key), F.col(f"{own}s")).cast("int").alias(own)
        df = df.join(F.broadcast(blocks), "part")  # at most MAX_PARTS rows
        return df.select(key, "vector", "part", mine, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other))

    cell = ["part", "row_block", "query_block"]
    pairs = (dealt(asked, "query_block", "row_block", "query_id").groupBy(*cell)
             .cogroup(dealt(filed, "row_block", "query_block", "vec_id").groupBy(*cell))
             .applyInArrow(_compare(k, size), "query_id long, vec_id long, score double"))
    best = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
