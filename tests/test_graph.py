"""Connected components and ancestor search against brute force."""

from __future__ import annotations

import os
import random

from cadastra.operators.graph import connected_components, reachable_ancestors
from cadastra.plans import partners as P
from cadastra.plans.registry import RawTables


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_match_union_find(spark):
    rnd = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(90)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(100, 119)]  # a long path
    ndf = spark.createDataFrame([(n,) for n in nodes], "id string")
    edf = spark.createDataFrame(edges, "src string, dst string")
    got = {r["id"]: r["component"] for r in connected_components(spark, ndf, edf).collect()}
    assert got == union_find(nodes, edges)


def test_company_groups_match_brute_force(spark, sf001):
    partners = RawTables(spark, sf001).silver_partners()
    rows = partners.collect()
    nodes = sorted({r["cnpj"] for r in rows})
    node_set = set(nodes)
    by_identity = {}
    edges = []
    for r in rows:
        if r["cpf_cnpj_socio"] is not None and r["nome_socio"] is not None:
            ident = (r["cpf_cnpj_socio"], r["nome_socio"].strip().upper())
            by_identity.setdefault(ident, set()).add(r["cnpj"])
        doc = r["cpf_cnpj_socio"] or ""
        if r["identificador_socio"] == "1" and len(doc) == 14 and doc.isascii() and doc.isdigit():
            if doc[:8] in node_set:
                edges.append((r["cnpj"], doc[:8]))
    for members in by_identity.values():
        members = sorted(members)
        edges += [(members[0], m) for m in members[1:]]
    expected = union_find(nodes, edges)
    sizes = {}
    for n, g in expected.items():
        sizes[g] = sizes.get(g, 0) + 1
    got = {r["cnpj"]: (r["group_id"], r["group_size"]) for r in P.company_groups(spark, partners).collect()}
    assert got == {n: (g, sizes[g]) for n, g in expected.items()}


def test_ancestors_with_cycle(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("e", "d")],
                                  "child string, parent string")
    got = {(r["node"], r["ancestor"]): r["depth"] for r in reachable_ancestors(spark, edges).collect()}
    assert got == {("a", "b"): 1, ("a", "c"): 2, ("a", "d"): 3, ("b", "c"): 1, ("b", "a"): 2, ("b", "d"): 2,
                   ("c", "a"): 1, ("c", "d"): 1, ("c", "b"): 2, ("e", "d"): 1}


def test_ownership_chains_match_breadth_first_search(spark, sf001):
    partners = RawTables(spark, sf001).silver_partners()
    links = P.corporate_links(partners).where("cnpj <> holder_root").collect()
    owners = {}
    for r in links:
        owners.setdefault(r["cnpj"], set()).add(r["holder_root"])
    expected = {}
    for start in owners:
        depth, frontier, seen = 1, set(owners[start]), set()
        while frontier:
            for node in frontier - seen - {start}:
                expected[(start, node)] = depth
            seen |= frontier
            frontier = {o for n in frontier for o in owners.get(n, ())} - seen
            depth += 1
    got = {(r["cnpj"], r["owner_cnpj"]): r["depth"] for r in P.ownership_chains(spark, partners).collect()}
    assert got == expected


def test_ownership_chains_mark_ultimate_owners(spark, sf001):
    partners = RawTables(spark, sf001).silver_partners()
    chains = P.ownership_chains(spark, partners)
    links = P.corporate_links(partners).where("cnpj <> holder_root").collect()
    direct = {(r["cnpj"], r["holder_root"]) for r in links}
    owned = {r["cnpj"] for r in links}
    got = chains.collect()
    assert {(r["cnpj"], r["owner_cnpj"]) for r in got if r["depth"] == 1} == direct
    for r in got:
        assert r["ultimate"] == (r["owner_cnpj"] not in owned)
    assert os.environ.get("TEST_DATA_DIR")
