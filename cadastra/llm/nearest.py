"""Exact top-k search by inner product with cover trees over queries and data.

After Curtin and Ram, "Dual-Tree Fast Exact Max-Kernel Search" (2014).  Both
sides are indexed in cover trees: every node has a centre and a covering radius
that no point below it exceeds, and the radii shrink from level to level.  For
a pair of nodes, the inner product of the centres and the two radii bound the
score of every pair of points below them.  A pair of nodes is skipped if that
bound is under the worst k-th score in the query node.

Spark cuts queries and data into blocks of bounded size and searches each pair
of blocks in a task of its own; the best k of all blocks are then merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 2048
DATA_BLOCK = 8192
LEAF_POINTS = 128
SCORED_ROWS = 1024
SHRINK = 1.3
LONG = 2**63 - 1


@dataclass
class Node:
    """A ball around ``centre`` that holds the points ``first`` to ``last``."""

    centre: np.ndarray
    norm: float
    radius: float
    first: int
    last: int
    children: list[Node] = field(default_factory=list)


class CoverTree:
    """Points in an order in which every node's points lie side by side."""

    def __init__(self, points: np.ndarray):
        self.points = points.astype(float)
        self.order = np.zeros(0, dtype=np.int64)
        self.root = self._node(np.arange(len(points)), None)

    def _node(self, members: np.ndarray, limit: float | None) -> Node:
        """Cover ``members``, the first of which is the centre.  Children have
        centres further apart than a shrinking radius and cover all within it.
        Points that would need more children than they could fill leaves are
        too evenly spread for that; those left over share one leaf."""
        centre = self.points[members[0]]
        away = np.linalg.norm(self.points[members] - centre, axis=1)
        node = Node(centre, float(np.linalg.norm(centre)), float(away.max()), len(self.order), 0)
        if len(members) <= LEAF_POINTS or node.radius == 0 or limit == 0:
            self.order = np.concatenate((self.order, members))
        else:
            limit = min(node.radius, limit or node.radius) / SHRINK
            most = len(members) // LEAF_POINTS
            while len(members):
                if len(node.children) == most:
                    node.children.append(self._node(members, 0))
                    break
                near = away <= limit
                node.children.append(self._node(members[near], limit))
                members = members[~near]
                if len(members):
                    away = np.linalg.norm(self.points[members] - self.points[members[0]], axis=1)
        node.last = len(self.order)
        return node


def search_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best data rows for each query: query ids, data ids and scores.

    Vectors hold whole numbers as floats.  A data row with the query's own id
    is no candidate.  Ties go to the smaller id.
    """
    by_id = np.argsort(data_ids, kind="stable")
    data, data_ids = data[by_id], data_ids[by_id]
    q, d = CoverTree(queries), CoverTree(data)
    # Products that fit a double exactly use floats; larger ones Python's whole numbers.
    largest = np.linalg.norm(queries, axis=1).max() * np.linalg.norm(data, axis=1).max()
    exact = largest * (len(data) + 1) < 2**52
    whole = (lambda x: x.astype(np.int64)) if exact else (lambda x: np.vectorize(int, otypes=[object])(x))
    q_rows, d_rows = (queries[q.order], data[d.order]) if exact else (whole(queries[q.order]), whole(data[d.order]))
    q_ids, n = query_ids[q.order], len(data)
    lowest = -(2**62) if exact else -(2**400)
    # A candidate's score and id in one number: a higher score first, then a smaller id.
    best = np.full((len(queries), k), lowest, dtype=np.int64 if exact else object)

    def score(a: Node, b: Node) -> None:
        for first in range(b.first, b.last, SCORED_ROWS):
            some = slice(first, min(first + SCORED_ROWS, b.last))
            found = whole(q_rows[a.first:a.last] @ d_rows[some].T) * n + (n - 1 - d.order[some])
            found[q_ids[a.first:a.last, None] == data_ids[d.order[some]]] = lowest
            rows = np.flatnonzero((found > best[a.first:a.last, :1]).any(axis=1))
            both = np.concatenate((best[a.first + rows], found[rows]), axis=1)
            both.sort(axis=1)
            best[a.first + rows] = both[:, -k:]

    def bound(a: Node, b: Node) -> float:
        most = float(a.centre @ b.centre) + a.norm * b.radius + b.norm * a.radius + a.radius * b.radius
        return most + 1e-9 * (1 + (a.norm + a.radius) * (b.norm + b.radius))  # for rounding

    def search(a: Node, candidates: list[Node]) -> None:
        if a.children:
            for child in a.children:
                search(child, candidates)
            return
        queue = [(-bound(a, b), i, b) for i, b in enumerate(candidates)]
        heapq.heapify(queue)
        number = len(queue)
        while queue:
            most, _, b = heapq.heappop(queue)
            worst = best[a.first:a.last, 0].min() // n
            if -most < worst:  # so are all others
                return
            if not b.children:
                score(a, b)
            for child in b.children:
                limit = bound(a, child)
                if limit >= worst:
                    number += 1
                    heapq.heappush(queue, (-limit, number, child))

    search(q.root, [d.root])
    at, place = np.nonzero(best != lowest)
    found = best[at, place]
    scores = np.array([max(-LONG - 1, min(LONG, int(s))) for s in found // n], dtype=np.int64)
    return q_ids[at], data_ids[(n - 1 - found % n).astype(np.int64)], scores


def top_matches(queries: DataFrame, data: DataFrame, k: int = 10, *, query_block: int = QUERY_BLOCK,
                data_block: int = DATA_BLOCK) -> DataFrame:
    """The ``k`` rows of ``data`` with the highest inner product for each query:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both sides have ``id`` (long) and ``vector`` (array of doubles that are
    whole numbers).  Rows with a null id, a null vector, or a null or
    non-finite component take no part; vectors are compared with those of the
    same length.  A query never finds rows with its own id, and has fewer than
    ``k`` results if there are fewer others.  Scores outside the range of a
    long become its nearest end.
    """
    def usable(rows: DataFrame) -> DataFrame:
        sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(F.col("id").isNotNull() & sound).select("id", "vector", F.size("vector").alias("length"))

    queries, data = usable(queries), usable(data)
    blocks = [max(1, -(-rows.count() // size)) for rows, size in ((queries, query_block), (data, data_block))]

    def dealt(rows: DataFrame, own: int) -> DataFrame:
        """Each row in a block of its side, once for every block of the other side."""
        number = F.pmod(F.xxhash64("id"), F.lit(blocks[own])).cast("int")
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1)))
        pair = (number.alias("q"), every.alias("d")) if own == 0 else (every.alias("q"), number.alias("d"))
        return rows.select("id", "vector", "length", *pair)

    def search(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(d) or not q["length"].iat[0]:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        found = search_block(np.stack(q["vector"].to_list()).astype(float), q["id"].to_numpy(),
                             np.stack(d["vector"].to_list()).astype(float), d["id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("length", "q", "d")
    best = dealt(queries, 0).groupBy(*keys).cogroup(dealt(data, 1).groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_embeddings(embeddings: DataFrame) -> DataFrame:
    """The 10 best matches of every hundredth vector among all others, by the
    inner product of the components times 1024, rounded down."""
    rows = embeddings.select(F.col("vec_id").alias("id"), F.transform(
        "embedding", lambda x: F.when(F.isnan(x) | (F.abs(x.cast("double")) == float("inf")), None)
        .otherwise(F.floor(x.cast("double") * 1024).cast("double"))).alias("vector"))
    return top_matches(rows.where(F.col("id") % 100 == 0), rows)
