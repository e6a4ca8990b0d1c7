"""Catalog jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import catalog as C
from tidewatch.sources.outputs import read_back, write_tables
from tidewatch.sources.tables import Workspace


def select_assets(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Live assets whose name contains 'orders' and that are monitored (by default)."""
    ws = Workspace(spark, data_dir)
    params = {"search": "orders", "monitored": True} if not filters else filters
    return C.select_assets(ws.catalog_assets, **params)


def resolve_incident_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident table names resolved to catalog assets, names matching nothing flagged."""
    ws = Workspace(spark, data_dir)
    return C.resolve_incident_tables(ws.incident_events, ws.catalog_assets)


def normalize_monitor_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor entities split into project, dataset and table, with a safe name and their urn."""
    ws = Workspace(spark, data_dir)
    return C.normalize_monitor_entities(ws.monitor_defs, ws.catalog_assets)


def link_same_name_assets(spark: SparkSession, data_dir: str, source_a: str = "core_prod:staging",
                          source_b: str = "core_dev:staging") -> DataFrame:
    """Cross-reference descriptions between same-named tables of two schemas."""
    ws = Workspace(spark, data_dir)
    return C.link_same_name_assets(ws.catalog_assets, source_a, source_b)


def plan_mute_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mute/unmute plan; also writes the per-warehouse counts."""
    ws = Workspace(spark, data_dir)
    plan, counts = C.plan_mute_by_domain(ws.catalog_assets, ws.workspace_objects)
    paths = write_tables(spark, "plan_mute_by_domain", {"plan": plan, "counts": counts})
    return read_back(spark, paths["plan"])


def plan_unmute(spark: SparkSession, data_dir: str, warehouse_name: str = "lakehouse-prod") -> DataFrame:
    """Muted live tables of one warehouse, listed for review and unmuting."""
    ws = Workspace(spark, data_dir)
    return C.plan_unmute(ws.catalog_assets, warehouse_name)


def plan_size_collection(spark: SparkSession, data_dir: str, enable: bool = True) -> DataFrame:
    """Monitored tables whose size collection must be switched to reach the goal state."""
    ws = Workspace(spark, data_dir)
    return C.plan_size_collection(ws.catalog_assets, enable)


def build_monitoring_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Include rules per schema from monitored table ids; schemas needing over 100 rules fail."""
    ws = Workspace(spark, data_dir)
    return C.build_monitoring_rules(ws.catalog_assets)


def apply_collection_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each asset is collected, from exact and wildcard blocklist rules."""
    ws = Workspace(spark, data_dir)
    return C.apply_collection_rules(ws.catalog_assets, ws.workspace_objects)


def tag_key_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-decimal 'Key Asset Score' tag per live asset from its importance."""
    ws = Workspace(spark, data_dir)
    return C.tag_key_assets(ws.catalog_assets)


def unmonitored_important_assets(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The most important live tables that no live monitor watches."""
    ws = Workspace(spark, data_dir)
    return C.unmonitored_important_assets(ws.catalog_assets, ws.monitor_defs, top)


def warehouse_coverage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per warehouse: tables, flagged, watched, muted and incident-touched counts."""
    ws = Workspace(spark, data_dir)
    return C.warehouse_coverage_summary(ws.catalog_assets, ws.monitor_defs, ws.incident_events)
