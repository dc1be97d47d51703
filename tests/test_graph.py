"""Graph jobs against brute-force NumPy / pure-Python versions of the same graph."""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow.parquet as pq

from tests.conftest import data_root
from tripmart.operators import graph


def trips_frame(spark, pairs):
    return spark.createDataFrame(pairs, "PULocationID int, DOLocationID int")


def numpy_pagerank(pairs, d=0.85, iters=500):
    nodes = sorted({x for p in pairs for x in p if x is not None})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for u, v in pairs:
        if u is not None and v is not None:
            w[idx[u], idx[v]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - d) / n + d * (flow + dangling / n)
    return dict(zip(nodes, r))


def python_hops(pairs, source):
    adj = {}
    for u, v in pairs:
        if u is not None and v is not None:
            adj.setdefault(u, set()).add(v)
    hops, queue = {source: 0}, deque([source])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, ()):
            if v not in hops:
                hops[v] = hops[u] + 1
                queue.append(v)
    return hops


# Made-up trips for the test: a cycle, a self-loop, a dangling node (5), a node seen only
# as a pickup with a missing drop-off (7), repeated edges and a null pickup.
SMALL = [(1, 2), (2, 3), (3, 1), (1, 2), (3, 3), (2, 5), (7, None), (None, 4), (4, 1)]


def test_pagerank_small_graph(spark):
    got = {r["zone_id"]: r["rank"] for r in graph.pagerank(trips_frame(spark, SMALL)).collect()}
    expected = numpy_pagerank(SMALL)
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert abs(got[k] - v) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_hops_small_graph(spark):
    got = {r["zone_id"]: r["hops"] for r in graph.hops_from(trips_frame(spark, SMALL), 1).collect()}
    assert got == python_hops(SMALL, 1) == {1: 0, 2: 1, 3: 2, 5: 2}


def test_pagerank_and_hops_on_trips(spark):
    root = data_root("sf0.001")
    pairs = []
    for t in ("yellow_trips", "green_trips"):
        tab = pq.read_table(f"{root}/{t}.parquet", columns=["PULocationID", "DOLocationID"])
        pairs += list(zip(tab.column(0).to_pylist(), tab.column(1).to_pylist()))
    trips = trips_frame(spark, pairs)
    got = {r["zone_id"]: r["rank"] for r in graph.pagerank(trips).collect()}
    expected = numpy_pagerank(pairs)
    assert set(got) == set(expected)
    assert max(abs(got[k] - v) for k, v in expected.items()) < 1e-9
    hops = {r["zone_id"]: r["hops"] for r in graph.hops_from(trips, 161).collect()}
    assert hops == python_hops(pairs, 161)


def test_pagerank_by_fare_weighs_money(spark):
    # Made-up fares: a refunded pair (3 -> 1) and a pair without fares (1 -> 4) carry no flow.
    fares = [(1, 2, 10.0), (1, 2, 20.0), (1, 3, 10.0), (2, 1, 5.5), (2, 3, 5.5), (3, 1, 7.0),
             (3, 1, -7.0), (1, 4, None), (3, 2, 0.5), (None, 5, 9.0)]
    trips = spark.createDataFrame(fares, "PULocationID int, DOLocationID int, fare_amount double")
    got = {r["zone_id"]: r["rank"] for r in graph.pagerank_by_fare(trips).collect()}
    # The same graph in trips: one per half unit of fare, the last two nodes without edges.
    units = [(1, 2)] * 60 + [(1, 3)] * 20 + [(2, 1)] * 11 + [(2, 3)] * 11 + [(3, 2), (4, None),
                                                                            (None, 5)]
    expected = numpy_pagerank(units)
    assert set(got) == set(expected)
    assert all(abs(got[k] - v) < 1e-9 for k, v in expected.items())
