"""Connected components of the identity graph against a brute-force union-find."""

from __future__ import annotations

from collections import defaultdict

import pytest

from adreach.operators.graph import identity_clusters


def _brute_force(hh_rows, cookie_rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb, key=str)] = min(ra, rb, key=str)

    for h, i in hh_rows:
        union(("h", h), ("i", i))
    for c, i in cookie_rows:
        union(("c", c), ("i", i))
    members = defaultdict(set)
    for node in list(parent):
        members[find(node)].add(node)
    out = {}
    for nodes in members.values():
        people = sorted(n[1] for n in nodes if n[0] == "i")
        size = (len(people), sum(n[0] == "h" for n in nodes), sum(n[0] == "c" for n in nodes))
        for p in people:
            out[p] = (people[0], *size)
    return out


def _check(spark, hh, ck):
    got = {r.individual_id: (r.cluster_id, r.cluster_individuals, r.cluster_households, r.cluster_cookies)
           for r in identity_clusters(hh, ck).collect()}
    want = _brute_force([(r.hhid, r.individual_id) for r in hh.collect()],
                        [(r.cookie_id, r.individual_id) for r in ck.collect()])
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    base = data_dir / scale
    _check(spark, spark.read.parquet(str(base / "hh_ind.parquet")), spark.read.parquet(str(base / "cookie_ind.parquet")))


def test_long_chain_converges(spark):
    # Made-up links: people 1..60 chained alternately through shared households and cookies.
    hh = [(1000 + k, k) for k in range(1, 61)] + [(1000 + k, k + 1) for k in range(1, 60, 2)]
    ck = [(f"c{k}", k) for k in range(2, 61, 2)] + [(f"c{k}", k + 1) for k in range(2, 60, 2)]
    hh_df = spark.createDataFrame(hh, "hhid bigint, individual_id bigint")
    ck_df = spark.createDataFrame(ck, "cookie_id string, individual_id bigint")
    _check(spark, hh_df, ck_df)


def test_chain_with_its_smallest_person_at_one_end_needs_few_rounds(spark, monkeypatch):
    # Made-up edges: a chain of 300 people numbered 1, 300, 299, ..., 2.
    from adreach.operators import graph

    writes = []
    save = graph.save
    monkeypatch.setattr(graph, "save", lambda df, label: writes.append(label) or save(df, label))
    chain = [1, *range(300, 1, -1)]
    edges = spark.createDataFrame(list(zip(chain, chain[1:])), "a bigint, b bigint")
    got = {r.node: r.component for r in graph.star_components(edges).collect()}
    assert got == dict.fromkeys(range(1, 301), 1)
    assert (len(writes) - 1) / 4 <= 12
