"""Graph operators over edge DataFrames, iterated with DataFrame joins.

Each round's result is written to the session's checkpoint folder, so a lost
executor recomputes at most one round and plans stay short however many rounds
run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.work import WorkTable, require_checkpoint_dir, save_work


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and sum of row hashes: one pass with map-side partial sums."""
    row = edges.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _same_edges(a: DataFrame, b: DataFrame, fa: tuple, fb: tuple) -> bool:
    """Exact set equality of two distinct edge sets with fingerprints ``fa``
    and ``fb``.  Differing fingerprints prove a change; equal ones are
    confirmed row by row, which with equal counts proves equality."""
    if fa != fb:
        return False
    return a.exceptAll(b).limit(1).count() == 0


def _with_smallest(edges: DataFrame) -> tuple[DataFrame, WorkTable]:
    """Join to each edge the smallest neighbour ``m`` of its ``src``.

    The minima are written first.  Both sides of the join then come straight
    from a shuffle of stored rows, which is what lets adaptive execution split
    the edges of a node that has a large share of them.
    """
    smallest = save_work(edges.groupBy("src").agg(F.min("dst").alias("m")), "smallest-neighbour")
    return edges.join(smallest.frame, "src"), smallest


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its connected component.

    ``nodes`` has a column ``id``; ``edges`` has ``src`` and ``dst`` ids.  The
    rounds alternate the large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014): every node is
    re-linked to the smallest id it has seen, which converges in a
    logarithmic number of rounds and never builds all pairs of a component.
    Each round's tables are removed once the next round is written.
    """
    e = save_work(_undirected(edges), "edges")
    fingerprint = _fingerprint(e.frame)
    while True:
        # Large star: link every larger neighbour of u to m(u), the smallest
        # id among u and its neighbours.  Each new edge (v, m(u)) has v > m(u).
        joined, m = _with_smallest(e.frame)
        directed = save_work(joined.where(F.col("dst") > F.col("src"))
                             .select(F.col("dst").alias("src"), F.least("m", "src").alias("dst")).distinct(),
                             "large-star")
        # Small star: link u and its smaller neighbours to the smallest of
        # them.  The large-star edges already point from larger to smaller.
        joined, m2 = _with_smallest(directed.frame)
        small = (joined.select(F.col("dst").alias("src"), F.col("m").alias("dst"))
                 .unionByName(m2.frame.select("src", F.col("m").alias("dst"))))
        new_e = save_work(_undirected(small), "edges")
        new_fingerprint = _fingerprint(new_e.frame)
        changed = not _same_edges(new_e.frame, e.frame, new_fingerprint, fingerprint)
        for table in (e, m, directed, m2):
            table.drop()
        e, fingerprint = new_e, new_fingerprint
        if not changed:
            break
    # After convergence every component is a star around its smallest id.
    labels = e.frame.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("component"))
    out = nodes.select("id").distinct().join(labels.withColumnRenamed("src", "id"), "id", "left")
    return out.select("id", F.coalesce("component", "id").alias("component"))


def reachable_ancestors(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Every (node, ancestor, depth) pair reachable upward along ``child ->
    parent`` edges, at the shortest depth.

    ``edges`` has columns ``child`` and ``parent``.  Breadth-first rounds join
    the newest frontier with the edges and keep only pairs not seen before,
    so cycles end the search, each pair is produced once, and the search
    stops after as many rounds as the longest shortest chain.
    """
    require_checkpoint_dir(spark)
    base = edges.select("child", "parent").where(F.col("child") != F.col("parent")).distinct().checkpoint()
    frontier = base.select(F.col("child").alias("node"), F.col("parent").alias("ancestor"),
                           F.lit(1).alias("depth")).checkpoint()
    # Each round's new pairs are checkpointed once; the pairs seen so far are
    # the lazy union of those layers, so no round rewrites earlier ones.
    layers = [frontier]
    depth = 1
    while True:
        depth += 1
        seen = reduce(DataFrame.unionByName, layers)
        step = (frontier.join(base, frontier["ancestor"] == base["child"])
                .select(frontier["node"], base["parent"].alias("ancestor"))
                .where(F.col("node") != F.col("ancestor")).distinct())
        fresh = step.join(seen.select("node", "ancestor"), ["node", "ancestor"], "left_anti")
        fresh = fresh.withColumn("depth", F.lit(depth)).checkpoint()
        if fresh.limit(1).count() == 0:
            return seen
        layers.append(fresh)
        frontier = fresh


#: Steps along the edges that one round takes before its result is stored.
HOPS = 6


def _smallest_each_way(edges: DataFrame, labels: DataFrame) -> WorkTable:
    """Per node the smallest id that it reaches (``down``) and that reaches it
    (``up``) along ``src -> dst`` edges, itself included."""
    # Every node also tells itself, so a step reads the labels once and plans stay short.
    tells = save_work(edges.select(F.col("dst").alias("id"), F.col("src").alias("to"), F.lit("down").alias("way"))
                      .unionByName(edges.select(F.col("src").alias("id"), F.col("dst").alias("to"), F.lit("up").alias("way")))
                      .unionByName(labels.select("id", F.col("id").alias("to"), F.lit("own").alias("way"))), "neighbours").frame
    way = F.col("way")
    while True:
        for _ in range(HOPS):
            labels = labels.select("id", "down", "up").join(tells, "id").groupBy(F.col("to").alias("id")).agg(
                F.min(F.when(way != "up", F.col("down"))).alias("down"), F.min(F.when(way != "down", F.col("up"))).alias("up"),
                F.max(F.when(way == "own", F.struct("down", "up"))).alias("own"))
        stored = save_work(labels, "labels")
        # Labels only ever fall, so a last step without a change is the end.
        if not stored.frame.where((F.col("own.down") != F.col("down")) | (F.col("own.up") != F.col("up"))).limit(1).count():
            return stored
        labels = stored.frame


def strong_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Label each node of ``src -> dst`` edges with the smallest id in its
    strongly connected component: the nodes that it reaches and that reach it.

    A node whose smallest id in both directions is the same has found its
    component.  Edges between nodes with different smallest ids lead from one
    component to another and are dropped, and so is all that is settled; the
    rest goes on in the next round.  What is stored grows with nodes and edges,
    never with pairs of nodes.
    """
    left = save_work(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct(), "edges").frame
    nodes = left.select(F.col("src").alias("id")).union(left.select("dst")).distinct()
    done = []
    while left.limit(1).count():
        # A component of several nodes has edges in and out of each of them.
        ends = left.select(F.col("src").alias("id")).distinct().join(left.select(F.col("dst").alias("id")).distinct(), "id")
        inner = left.join(ends.toDF("src"), "src", "left_semi").join(ends.toDF("dst"), "dst", "left_semi")
        labels = _smallest_each_way(inner, ends.select("id", F.col("id").alias("down"), F.col("id").alias("up"))).frame
        settled = F.col("down") == F.col("up")
        done.append(labels.where(settled).select("id", F.col("down").alias("component")))
        open_nodes = labels.where(~settled).select("id", "down", "up")
        a, b = (open_nodes.toDF(end, f"{end}_down", f"{end}_up") for end in ("src", "dst"))
        left = save_work(left.join(a, "src").join(b, "dst").where(
            (F.col("src_down") == F.col("dst_down")) & (F.col("src_up") == F.col("dst_up"))).select("src", "dst"), "edges").frame
    if not done:
        return nodes.withColumn("component", F.col("id"))
    return nodes.join(reduce(DataFrame.unionByName, done), "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def last_ancestors(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """For each node of acyclic ``src -> dst`` edges, every node without an edge
    of its own that it leads to: ``id`` and ``ancestor``.  Such a node has itself."""
    edges = edges.select("src", "dst").distinct()
    starts = edges.select("src").distinct()
    roots = save_work(edges.select(F.col("dst").alias("id")).distinct().join(starts.toDF("id"), "id", "left_anti"), "roots").frame
    # Every node also leads to itself, so several steps at a time find all that is that near.
    steps = save_work(edges.unionByName(edges.select("dst", F.col("dst").alias("src"))).unionByName(
        edges.select("src", F.col("src").alias("dst"))).distinct(), "steps").frame
    latest = roots.select("id", F.col("id").alias("ancestor"))
    layers = [latest]
    while True:
        for _ in range(HOPS):
            latest = latest.join(steps, F.col("id") == F.col("dst")).select(F.col("src").alias("id"), "ancestor").distinct()
        fresh = save_work(latest.join(reduce(DataFrame.unionByName, layers), ["id", "ancestor"], "left_anti"), "ancestors").frame
        if not fresh.limit(1).count():
            return reduce(DataFrame.unionByName, layers)
        layers.append(fresh)
        latest = fresh
