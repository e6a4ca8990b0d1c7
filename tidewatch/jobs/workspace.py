"""Workspace configuration jobs: each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import AS_OF
from tidewatch.operators import workspace as W
from tidewatch.operators.tags import export_tags
from tidewatch.plans.latest import current_objects
from tidewatch.session import new_output_dir
from tidewatch.sources import exports as X
from tidewatch.sources.outputs import read_back, write_tables
from tidewatch.sources.tables import TABLES, Workspace, table_path

WAREHOUSE_MAPPING = {"lakehouse-prod": " Analytics-Prod ", "legacy-onprem": "cold-archive"}
EXISTING_MAPPING = {"lakehouse-prod": "analytics-prod", "old-dwh": "new-dwh"}
EXPORT_TABLES = {"monitors": "monitor_defs", "alerts": "incident_events", "events": "monitor_runs",
                 "assets": "catalog_assets"}


def validate_workspace_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks every revision; writes per-kind counts and the invalid rows (quarantine)."""
    rows, per_kind = W.validate_workspace_objects(Workspace(spark, data_dir).workspace_objects)
    paths = write_tables(spark, "validate_workspace_objects", {"rows": rows})
    checked = read_back(spark, paths["rows"])
    write_tables(spark, "validate_workspace_objects_summary",
                 {"per_kind": per_kind, "quarantine": checked.where(~F.col("valid"))})
    return checked


def flatten_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current domains and data products, one row per member."""
    return W.flatten_memberships(Workspace(spark, data_dir).workspace_objects)


def flatten_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current audiences, one row per notification channel."""
    return W.flatten_audiences(Workspace(spark, data_dir).workspace_objects)


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email and groups of every current user."""
    return W.user_roles(Workspace(spark, data_dir).workspace_objects)


def plan_exclusion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import plan for current exclusion windows into an empty target."""
    ws = Workspace(spark, data_dir)
    return W.plan_exclusion_windows(ws.workspace_objects, ws.catalog_assets).select(
        "object_id", "scope", "start_time", "end_time", "action", "reason")


def map_warehouses(spark: SparkSession, data_dir: str, mapping: dict | None = None) -> DataFrame:
    """Each warehouse labelled mapped, unmapped or pointing at an unknown destination."""
    return W.map_warehouses(Workspace(spark, data_dir).catalog_assets, mapping or WAREHOUSE_MAPPING)


def mapping_template(spark: SparkSession, data_dir: str, existing: dict | None = None) -> DataFrame:
    """Warehouses used by an export, merged with an existing mapping."""
    ws = Workspace(spark, data_dir)
    return W.mapping_template(ws.catalog_assets, ws.tag_assignments, ws.monitor_defs,
                              existing or EXISTING_MAPPING)


def workspace_entities(ws: Workspace) -> dict:
    """The seven entity sets in exchange layout, with their file format."""
    objects = ws.workspace_objects
    members = W.flatten_memberships(objects)
    windows = W.current_windows(objects)
    return {
        "blocklists": (W.current_blocklist(objects), "csv"),
        "domains": (members.where(F.col("kind") == "domain"), "csv"),
        "tags": (export_tags(ws.tag_assignments, ws.catalog_assets), "csv"),
        "exclusion_windows": (windows, "csv"),
        "data_products": (members.where(F.col("kind") == "data_product"), "csv"),
        "audiences": (W.flatten_audiences(objects), "csv"),
        "monitors": (ws.monitor_defs.where(~F.col("is_deleted")), "json"),
    }


def export_workspace(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Writes every entity file and a manifest stamped with ``as_of``; returns the manifest."""
    ws = Workspace(spark, data_dir)
    path = new_output_dir(spark, "export_workspace")
    return X.export_workspace(spark, workspace_entities(ws), path, as_of)


def load_bulk_exports(spark: SparkSession, data_dir: str, load_date: dt.date = dt.date(2027, 1, 1),
                      which="ALL") -> DataFrame:
    """Loads the four exports into dated tables; a missing table is skipped."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    sources = {}
    for export, table in EXPORT_TABLES.items():
        p = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, table))
        sources[export] = (spark.read.parquet(table_path(data_dir, table))
                           if table in TABLES and p.getFileSystem(conf).exists(p) else None)
    return X.load_exports(spark, sources, load_date, which)


def current_object_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current configuration objects per kind."""
    return current_objects(Workspace(spark, data_dir).workspace_objects).groupBy("kind").count()
