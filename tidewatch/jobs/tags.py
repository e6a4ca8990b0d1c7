"""Tag jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import tags as T
from tidewatch.plans.apply import action_counts
from tidewatch.sources.outputs import read_back, write_tables
from tidewatch.sources.tables import Workspace


def export_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct table tags of live assets; writes one CSV file with a header."""
    ws = Workspace(spark, data_dir)
    tags = T.export_tags(ws.tag_assignments, ws.catalog_assets)
    paths = write_tables(spark, "export_tags", {"tags": tags})
    out = read_back(spark, paths["tags"])
    write_tables(spark, "export_tags_csv", {"tags": out}, fmt="csv", options={"header": "true"})
    return out


def plan_tag_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import plan; writes the plan, the blank-key quarantine and counts per action."""
    ws = Workspace(spark, data_dir)
    plan, quarantine = T.plan_tag_upsert(ws.tag_assignments, ws.catalog_assets)
    paths = write_tables(spark, "plan_tag_upsert", {"plan": plan, "quarantine": quarantine})
    written = read_back(spark, paths["plan"])
    write_tables(spark, "plan_tag_upsert_counts", {"counts": action_counts(written)})
    return written


def apply_tag_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commit the import plan: writes the next snapshot to a new path, with
    counts of rows created and updated."""
    ws = Workspace(spark, data_dir)
    plan, _ = T.plan_tag_upsert(ws.tag_assignments, ws.catalog_assets)
    snapshot = T.tag_snapshot(ws.tag_assignments)
    nxt = T.apply_tag_plan(snapshot, plan)
    counts = plan.where(F.col("action").isin("create", "update")).groupBy("action").count()
    paths = write_tables(spark, "apply_tag_plan", {"snapshot": nxt, "counts": counts})
    return read_back(spark, paths["snapshot"])


def tag_ownership_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse, live tables carrying an owner tag in the current tag state."""
    ws = Workspace(spark, data_dir)
    return T.tag_ownership_coverage(ws.tag_assignments, ws.catalog_assets)
