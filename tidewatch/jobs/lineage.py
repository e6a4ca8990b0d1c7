"""Lineage jobs over a workspace folder: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import AS_OF
from tidewatch.operators import fields as A
from tidewatch.operators import lineage as L
from tidewatch.session import new_output_dir
from tidewatch.sources.graph import export_graph, load_graph, write_graph
from tidewatch.sources.outputs import read_back, save_table, write_tables
from tidewatch.sources.tables import Workspace


def incidents_upstream_of_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open incident events on tables upstream of every live report.

    Writes two tables -- the matches and a per-report flag table
    (report_id, affected, open_incidents) -- and returns the matches.
    """
    ws = Workspace(spark, data_dir)
    matches, flags = L.incidents_upstream_of_reports(ws.catalog_assets, ws.lineage_edges,
                                                     ws.incident_events)
    paths = write_tables(spark, "incidents_upstream_of_reports",
                         {"matches": matches, "report_flags": flags})
    return read_back(spark, paths["matches"])


def report_upstream_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table upstream of each live report, at the shortest distance."""
    ws = Workspace(spark, data_dir)
    return L.report_upstream_tables(ws.catalog_assets, ws.lineage_edges)


def downstream_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything downstream of the assets named dim_calendar, at the shortest depth."""
    ws = Workspace(spark, data_dir)
    return L.downstream_assets(ws.catalog_assets, ws.lineage_edges, ["dim_calendar"])


def reports_by_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live reports downstream of any asset of the staging dataset."""
    ws = Workspace(spark, data_dir)
    return L.reports_by_schema(ws.catalog_assets, ws.lineage_edges, "staging")


def lineage_edge_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct live edges with urns; writes the edge list and vertex list as CSV."""
    ws = Workspace(spark, data_dir)
    edge_list, _ = L.lineage_edge_list(ws.catalog_assets, ws.lineage_edges)
    paths = write_tables(spark, "lineage_edge_list", {"edges": edge_list}, fmt="parquet")
    written = read_back(spark, paths["edges"])
    live = ws.catalog_assets.where(~F.col("is_deleted"))
    write_graph(live, written, f"{new_output_dir(spark, 'lineage_graph')}/graph")
    return written


def connected_assets_within_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assets upstream of data-product members within 20 lineage hops."""
    ws = Workspace(spark, data_dir)
    return L.connected_assets_within_levels(ws.catalog_assets, ws.lineage_edges,
                                            ws.workspace_objects, levels=20)


def product_monitoring_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage per data product; also writes the detail table."""
    ws = Workspace(spark, data_dir)
    summary, detail = L.product_monitoring_coverage(ws.catalog_assets, ws.lineage_edges,
                                                    ws.workspace_objects, ws.monitor_defs)
    paths = write_tables(spark, "product_monitoring_coverage",
                         {"summary": summary, "detail": detail})
    return read_back(spark, paths["summary"])


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field-level lineage of each asset's latest schema version."""
    ws = Workspace(spark, data_dir)
    return L.column_lineage(ws.asset_fields, ws.catalog_assets)


def lineage_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected components of the lineage graph."""
    ws = Workspace(spark, data_dir)
    return L.lineage_components(ws.catalog_assets, ws.lineage_edges)


def incident_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per open incident: tables touched and live reports downstream of them."""
    ws = Workspace(spark, data_dir)
    return L.incident_blast_radius(ws.catalog_assets, ws.lineage_edges, ws.incident_events)


def report_upstream_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per live report: upstream tables, how many are stale (no update in a
    day, or never), and the largest staleness in minutes, at AS_OF."""
    ws = Workspace(spark, data_dir)
    return L.report_upstream_staleness(ws.catalog_assets, ws.lineage_edges, ws.table_stats, AS_OF)


def incident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables most affected by incidents, with the live reports they feed."""
    ws = Workspace(spark, data_dir)
    return L.incident_hotspots(ws.catalog_assets, ws.lineage_edges, ws.incident_events)


def incident_root_causes(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Per open incident, the earliest open incident upstream in the hours before."""
    ws = Workspace(spark, data_dir)
    return L.incident_root_causes(ws.catalog_assets, ws.lineage_edges, ws.incident_events, hours)


def schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields added, removed or retyped between schema versions."""
    return A.schema_changes(Workspace(spark, data_dir).asset_fields)


def trace_field_tags(spark: SparkSession, data_dir: str, tag_key: str = "pii") -> DataFrame:
    """Fields that data of fields tagged as personal reaches."""
    ws = Workspace(spark, data_dir)
    return A.trace_field_tags(ws.tag_assignments, ws.asset_fields, ws.catalog_assets, tag_key)


def load_lineage_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the graph files, then loads them into the tables lineage_vertices
    and lineage_pairs; returns the vertices."""
    ws = Workspace(spark, data_dir)
    path = new_output_dir(spark, "lineage_graph")
    vertices, edges = load_graph(spark, *export_graph(ws.catalog_assets, ws.lineage_edges, path))
    save_table(edges, "lineage_pairs", f"{path}/pairs_table")
    return save_table(vertices, "lineage_vertices", f"{path}/vertices_table")


def score_asset_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each asset matters by what is built on it."""
    ws = Workspace(spark, data_dir)
    return L.score_asset_importance(ws.catalog_assets, ws.lineage_edges)
