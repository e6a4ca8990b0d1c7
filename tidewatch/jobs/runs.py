"""Run-history, incident and audit jobs: each takes (spark, data_dir)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.signing import verify_status
from tidewatch.jobs import AS_OF
from tidewatch.operators import incidents as I
from tidewatch.operators import runs as R
from tidewatch.operators.workspace import flatten_memberships
from tidewatch.session import new_output_dir
from tidewatch.sources.tables import Workspace

AUDIT_EXPORT_START = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)


def monitor_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily runs, failures and failure rate per monitor."""
    return R.monitor_run_health(Workspace(spark, data_dir).monitor_runs)


def late_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors with runs reported over an hour late."""
    return R.late_run_report(Workspace(spark, data_dir).monitor_runs)


def run_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th percentile run durations per monitor type."""
    ws = Workspace(spark, data_dir)
    return R.run_duration_percentiles(ws.monitor_runs, ws.monitor_defs)


def check_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily metrics of run values and durations over the week before AS_OF."""
    ws = Workspace(spark, data_dir)
    return R.check_metrics(ws.monitor_runs, ["observed_value", "duration_ms"], "run_time", AS_OF, 7)


def audit_api_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily API calls per caller and API."""
    return R.audit_api_usage(Workspace(spark, data_dir).audit_records)


def approx_daily_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct callers and client addresses per day."""
    return R.approx_daily_callers(Workspace(spark, data_dir).audit_records)


def export_audit_log(spark: SparkSession, data_dir: str, start: dt.datetime = AUDIT_EXPORT_START) -> DataFrame:
    """Writes JSON lines per day of records from ``start`` on; returns them."""
    ws = Workspace(spark, data_dir)
    path = new_output_dir(spark, "export_audit_log") + "/audit"
    rows = R.export_audit_log(ws.audit_records, start, path)
    return rows.select("record_id", "logged_at", "email", "api_name", "event_type", "url", "day")


def incident_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident type: incidents, closed ones and hours to close."""
    return I.incident_resolution_times(Workspace(spark, data_dir).incident_events)


def noisy_monitors(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The twenty monitors raising the most incidents, with their false-positive share."""
    ws = Workspace(spark, data_dir)
    return I.noisy_monitors(ws.incident_events, ws.monitor_defs, top)


def table_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, the time under at least one incident up to AS_OF."""
    ws = Workspace(spark, data_dir)
    return I.table_downtime(ws.incident_events, ws.catalog_assets, AS_OF)


def domain_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly incidents, downtime and uptime share of each domain, over the quarter up to AS_OF."""
    ws = Workspace(spark, data_dir)
    return I.domain_reliability(flatten_memberships(ws.workspace_objects), ws.catalog_assets, ws.incident_events,
                                dt.datetime(2026, 9, 28, tzinfo=dt.timezone.utc), AS_OF)


def missed_notifications(spark: SparkSession, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Per incident, its first verified webhook delivery and whether that came within an hour."""
    ws = Workspace(spark, data_dir)
    deliveries = ws.webhook_deliveries
    verified = deliveries.where(verify_status(spark, F.col("body"), F.col("signature"), key) == 200)
    return I.missed_notifications(ws.incident_events, verified)
