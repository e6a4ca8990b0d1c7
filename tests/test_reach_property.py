"""The multi-source graph search equals a plain breadth-first search on
random graphs (cycles, self-loops, repeated edges), whatever the input
partitioning."""

from __future__ import annotations

from collections import deque

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidewatch.operators.lineage import reach

EDGES = st.lists(st.tuples(st.integers(0, 12), st.integers(0, 12)), max_size=40)
ROOTS = st.lists(st.integers(0, 12), min_size=1, max_size=4, unique=True)


def bfs(edges, start, upstream, max_levels):
    nxt: dict[int, set[int]] = {}
    for a, b in edges:
        src, dst = (b, a) if upstream else (a, b)
        nxt.setdefault(src, set()).add(dst)
    depth = {start: 0}
    q = deque([start])
    while q:
        v = q.popleft()
        if max_levels is not None and depth[v] >= max_levels:
            continue
        for w in nxt.get(v, ()):
            if w not in depth:
                depth[w] = depth[v] + 1
                q.append(w)
    return depth


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=EDGES, roots=ROOTS, upstream=st.booleans(), max_levels=st.sampled_from([None, 1, 3]),
       partitions=st.integers(1, 5))
def test_reach_equals_bfs(spark, edges, roots, upstream, max_levels, partitions):
    e = spark.createDataFrame(edges or [(0, 0)], "src_id long, dst_id long")
    if not edges:
        e = e.where(F.lit(False))
    e = e.repartition(partitions)
    seeds = spark.createDataFrame([(r, r) for r in roots], "root long, node long")
    got = {(r["root"], r["node"]): r["depth"] for r in reach(e, seeds, upstream=upstream,
                                                            max_levels=max_levels).collect()}
    want = {(root, v): d for root in roots for v, d in bfs(edges, root, upstream, max_levels).items()}
    assert got == want
