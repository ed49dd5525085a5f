"""The author graph against plain-Python versions of the same algorithms."""

from __future__ import annotations

import numpy as np
import pytest

from postlens.operators import graph
from postlens.plans import reports
from tests import duck
from tests.rows import assert_rows_equal


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_edges_match_reference_sql(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    assert_rows_equal(reports.author_to_author_likes(spark, base_dir).collect(), duck.query(base_dir, graph.AUTHOR_TO_AUTHOR_LIKES_SQL))
    assert_rows_equal(reports.reciprocal_author_likes(spark, base_dir).collect(), duck.query(base_dir, graph.RECIPROCAL_AUTHOR_LIKES_SQL))


def _power_iteration(ids, edges, d=0.85):
    index = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    out = np.zeros(n)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[index[t], index[s]] += w
        out[index[s]] += w
    sends = out > 0
    m[:, sends] /= out[sends]
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        nxt = (1 - d) / n + d * (m @ r + r[~sends].sum() / n)
        if np.abs(nxt - r).sum() < 1e-15:
            break
        r = nxt
    return {v: r[index[v]] for v in ids}


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_pagerank_matches_power_iteration(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    posts = reports.raw_posts(spark, base_dir)
    ids = sorted(r[0] for r in posts.select("author_id").where("author_id IS NOT NULL").distinct().collect())
    edges = [tuple(r) for r in graph.author_to_author_likes(posts).collect()]
    want = _power_iteration(ids, edges)
    got = {r.author_id: r["rank"] for r in graph.author_like_pagerank(posts).collect()}
    assert set(got) == set(want)
    assert sum(got.values()) == pytest.approx(1.0, abs=1e-9)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-7, abs=1e-12)


def test_pagerank_handles_dangling_and_isolated_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id bigint")
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 1, 3.0), (1, 3, 1.0)], "src bigint, dst bigint, weight double")
    got = {r.id: r["rank"] for r in graph.pagerank(nodes, edges).collect()}
    want = _power_iteration([1, 2, 3, 4], [(1, 2, 1.0), (2, 1, 3.0), (1, 3, 1.0)])
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-8)


def _union_find(ids, pairs):
    parent = {v: v for v in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in ids}


def test_components_on_a_long_chain_and_extra_pieces(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    pieces = [(100, 105), (105, 101), (200, 200)]
    ids = list(range(1, 61)) + [100, 101, 105, 200, 300]
    nodes = spark.createDataFrame([(i,) for i in ids], "id bigint")
    edges = spark.createDataFrame(chain + pieces, "a bigint, b bigint")
    got = {r.id: r.component for r in graph.connected_components(nodes, edges).collect()}
    assert got == _union_find(ids, chain + pieces)


@pytest.mark.parametrize("folder", ["small", "medium"])
def test_author_components_match_union_find(spark, request, folder):
    base_dir = request.getfixturevalue(folder)
    posts = reports.raw_posts(spark, base_dir)
    ids = [r[0] for r in posts.select("author_id").where("author_id IS NOT NULL").distinct().collect()]
    pairs = [(r.liker_id, r.author_id) for r in graph.author_to_author_likes(posts).collect()]
    got = {r.author_id: r.component for r in graph.author_like_components(posts).collect()}
    assert got == _union_find(ids, pairs)
