"""Committing a tag plan is idempotent: applying it twice gives the same
snapshot, and planning the same import against the new snapshot gives only
skips (unknown assets aside)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import data_root, spark_rows
from tidewatch.operators import tags as T


def test_apply_twice_and_replan(spark):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        tags = spark.read.parquet(os.path.join(d, "tag_assignments.parquet"))
        assets = spark.read.parquet(os.path.join(d, "catalog_assets.parquet"))
        plan, _ = T.plan_tag_upsert(tags, assets)
        snap = T.tag_snapshot(tags)
        once = T.apply_tag_plan(snap, plan)
        twice = T.apply_tag_plan(once, plan)
        assert spark_rows(once) == spark_rows(twice)
        _, desired, _ = T.tag_import_sides(tags)
        known = desired.join(assets.select("asset_id"), "asset_id", "left_semi")
        replan = T.replan_tags(once, known)
        assert replan.where(F.col("action") != "skip").count() == 0
        assert plan.where(F.col("action").isin("create", "update")).count() > 0
