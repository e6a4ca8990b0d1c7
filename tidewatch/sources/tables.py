"""Workspace tables.

A workspace folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers select columns lazily, so Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import use_utc

TABLES = (
    "catalog_assets",
    "lineage_edges",
    "asset_fields",
    "tag_assignments",
    "workspace_objects",
    "monitor_defs",
    "monitor_runs",
    "incident_events",
    "table_stats",
    "audit_records",
    "webhook_deliveries",
    "trace_spans",
    "description_sheet",
    "object_sheet",
    "rule_sheet",
    "monitor_sheet",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One workspace table as a DataFrame (session pinned to UTC)."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}")
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


class Workspace:
    """Lazy accessor: ``ws.catalog_assets`` reads that table once per accessor."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]
