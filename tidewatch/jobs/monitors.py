"""Monitor fleet and schedule jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.jobs import AS_OF
from tidewatch.operators import monitors as M
from tidewatch.operators import schedules as S
from tidewatch.operators.records import flatten_monitor_records
from tidewatch.session import new_output_dir
from tidewatch.sources import specs
from tidewatch.sources.outputs import read_back, write_tables
from tidewatch.sources.tables import Workspace

HOT_WAREHOUSE = "0c1f7e2a-11aa-4b3c-9d01-a1b2c3d4e501"
CLONE_WAREHOUSE = "0c1f7e2a-22bb-4b3c-9d02-a1b2c3d4e502"
REMAP = {"analytics-dev": "analytics-prod", "analytics-prod": "lakehouse-prod"}


def select_monitors(spark: SparkSession, data_dir: str, **filters) -> DataFrame:
    """Live FRESHNESS or VOLUME monitors tagged 'team' (by default)."""
    ws = Workspace(spark, data_dir)
    params = filters or {"types": ["FRESHNESS", "VOLUME"], "tags": ["team"]}
    return M.select_monitors(ws.monitor_defs, **params)


def monitors_touching_asset(spark: SparkSession, data_dir: str, text: str = "dim_calendar",
                            warehouse_id: str = HOT_WAREHOUSE) -> DataFrame:
    """Unpaused rules and hand-made monitors whose entities mention dim_calendar."""
    return M.monitors_touching_asset(Workspace(spark, data_dir).monitor_defs, text, warehouse_id)


def monitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest run status and latest incident of every live rule and unpaused monitor."""
    ws = Workspace(spark, data_dir)
    return M.monitor_stats(ws.monitor_defs, ws.monitor_runs, ws.incident_events)


def dedupe_metric_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedupe plan; writes a backup copy of the monitors planned for deletion."""
    ws = Workspace(spark, data_dir)
    plan = M.dedupe_metric_monitors(ws.monitor_defs)
    paths = write_tables(spark, "dedupe_metric_monitors", {"plan": plan})
    written = read_back(spark, paths["plan"])
    doomed = written.where(F.col("action") == "delete").select("monitor_id")
    write_tables(spark, "dedupe_metric_monitors_backup",
                 {"backup": ws.monitor_defs.join(doomed, "monitor_id", "left_semi")}, fmt="json")
    return written


def name_monitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stable names for unnamed monitors."""
    return M.name_monitors(Workspace(spark, data_dir).monitor_defs)


def promote_monitors(spark: SparkSession, data_dir: str, target: str = "team-payments:prod") -> DataFrame:
    """Hand-made monitors tagged for promotion, renamed into a code namespace."""
    return M.promote_monitors(Workspace(spark, data_dir).monitor_defs, target)


def remap_monitors(spark: SparkSession, data_dir: str, mapping: dict | None = None) -> DataFrame:
    """Monitors' warehouses rewritten for another environment through a name mapping."""
    ws = Workspace(spark, data_dir)
    return M.remap_monitors(ws.monitor_defs, ws.catalog_assets, mapping or REMAP)


def copy_monitors_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-made monitors repointed from silver-tier tables to their gold-tier partners."""
    ws = Workspace(spark, data_dir)
    return M.copy_monitors_by_tag(ws.monitor_defs, ws.catalog_assets, ws.tag_assignments,
                                  "tier", "silver", "gold")


def clone_metric_monitors(spark: SparkSession, data_dir: str, warehouse_id: str = CLONE_WAREHOUSE,
                          prefix: str = "migrated_", n: int = 100) -> DataFrame:
    """The first metric monitors outside one warehouse cloned onto new tables, starts staggered."""
    return M.clone_metric_monitors(Workspace(spark, data_dir).monitor_defs, warehouse_id, prefix, n, AS_OF)


def plan_monitor_removal(spark: SparkSession, data_dir: str, mode: str = "without_tag",
                         keep_tag: str = "team", action: str = "delete") -> DataFrame:
    """Deletion plan for live hand-made monitors without a 'team' tag."""
    return M.plan_monitor_removal(Workspace(spark, data_dir).monitor_defs, mode, keep_tag, action=action)


def plan_namespace_move(spark: SparkSession, data_dir: str, source: str = "migrated",
                        target: str = "ui") -> DataFrame:
    """Moves the 'migrated' namespace into the hand-made one, failing on name clashes."""
    return M.plan_namespace_move(Workspace(spark, data_dir).monitor_defs, source, target)


def cron_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next firing after AS_OF and the minutes to the following one, per monitor cron."""
    return S.cron_intervals(Workspace(spark, data_dir).monitor_defs, AS_OF)


def expand_schedules(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Expected run minutes of unpaused monitors over the week after AS_OF."""
    return S.expand_schedules(Workspace(spark, data_dir).monitor_defs, AS_OF, days)


def schedule_overlaps(spark: SparkSession, data_dir: str, threshold: int = 5) -> DataFrame:
    """Colliding minutes per warehouse; also writes the wide per-minute form."""
    runs = S.expand_schedules(Workspace(spark, data_dir).monitor_defs, AS_OF, 7)
    paths = write_tables(spark, "expand_schedules", {"runs": runs})
    per, wide = S.schedule_overlaps(read_back(spark, paths["runs"]), threshold)
    out = write_tables(spark, "schedule_overlaps", {"overlaps": per, "wide": wide})
    return read_back(spark, out["overlaps"])


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf paths and text values of every monitor's nested definition."""
    return flatten_monitor_records(Workspace(spark, data_dir).monitor_defs)


def write_monitor_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every live monitor as YAML, one document per namespace, and
    return what the files hold: monitors per (namespace, monitor_type),
    read back from the written folder."""
    ws = Workspace(spark, data_dir)
    path = f"{new_output_dir(spark, 'monitor_specs')}/specs"
    specs.write_monitor_specs(M.live(ws.monitor_defs), path)
    back = specs.read_monitor_specs(spark, path)
    return back.groupBy("namespace", "monitor_type").agg(F.count("*").alias("monitors"),
                                                         F.count_if(F.col("error").isNotNull()).alias("errors"))


def renumber_monitors(spark: SparkSession, data_dir: str, key: str = "migrated") -> DataFrame:
    """New unique names '<type>_<key>_<n>' for every named monitor, per
    namespace and type, as needed before moving monitors between namespaces."""
    return M.renumber_monitors(Workspace(spark, data_dir).monitor_defs, key)


def load_monitor_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Read every monitor YAML file under ``folder``: one row per monitor or
    per unreadable file; also writes counts by type, the warehouses used and
    the first warehouse (``spec_summary``)."""
    rows = specs.read_monitor_specs(spark, folder)
    paths = write_tables(spark, "monitor_specs", {"rows": rows})
    back = read_back(spark, paths["rows"])
    write_tables(spark, "monitor_specs_summary", {"summary": specs.spec_summary(back)})
    return back
