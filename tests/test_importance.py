"""Importance of assets by lineage, and notifications of incidents, against plain computations."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np

from compare import data_root
from tidewatch.operators.lineage import score_asset_importance
from tidewatch.sources.tables import Workspace


def exact_scores(vertices, edges):
    number = {v: i for i, v in enumerate(sorted(vertices))}
    n = len(number)
    passed = np.zeros((n, n))
    for src, dst in {(s, d) for s, d in edges if s != d}:
        passed[number[src], number[dst]] = 1
    sources = passed.sum(axis=0)
    passed = np.where(sources > 0, passed / np.maximum(sources, 1), 1 / n)
    return dict(zip(sorted(vertices), np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))))


def check(spark, assets, edges):
    found = {r.asset_id: r.score for r in score_asset_importance(assets, edges).collect()}
    pairs = [(r.src_id, r.dst_id) for r in edges.collect()]
    want = exact_scores({r.asset_id for r in assets.collect()} | {v for p in pairs for v in p}, pairs)
    assert found.keys() == want.keys()
    assert abs(sum(found.values()) - 1) < 1e-9
    assert max(abs(found[v] / want[v] - 1) for v in want) < 1e-3


def test_scores_on_cycles_loops_and_isolated_assets(spark):
    rng = random.Random(1)
    edges = [(1, 2), (2, 1), (3, 3), (4, 1), (4, 1), (1, 5), (6, 7), (7, 6)] + [(rng.randrange(40), rng.randrange(40)) for _ in range(60)]
    check(spark, spark.range(50).toDF("asset_id"), spark.createDataFrame(edges, "src_id long, dst_id long"))


def test_scores_of_the_catalog(spark):
    ws = Workspace(spark, os.path.join(data_root(), "sf0.01"))
    check(spark, ws.catalog_assets, ws.lineage_edges)
