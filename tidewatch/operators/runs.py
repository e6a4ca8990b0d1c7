"""Run history, check metrics and audit-log analytics.

Inputs are the large append-only tables (runs, audit records), so every
operator here is a filter plus partial (map-side combined) aggregates;
the one hot monitor or service account is reduced in each input partition
before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tidewatch.sources.outputs import TEXT_OPTIONS

FAILED_STATUSES = ("FAILED", "ERROR", "TIMEOUT")
_MICROS_PER_MINUTE = 60_000_000


def distinct_runs(runs: DataFrame) -> DataFrame:
    """Runs with repeated deliveries (equal run_id rows are copies) removed."""
    return runs.dropDuplicates(["run_id"])


def monitor_run_health(runs: DataFrame) -> DataFrame:
    """Per (monitor_id, UTC day): runs, failed runs and failure rate."""
    failed = F.upper("status").isin(*FAILED_STATUSES)
    return (distinct_runs(runs)
            .groupBy("monitor_id", F.to_date("run_time").alias("day"))
            .agg(F.count("*").alias("runs"), F.count_if(failed).alias("failed"))
            .withColumn("failure_rate", F.col("failed") / F.col("runs")))


def late_run_report(runs: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Per monitor with a late run: late runs, all runs, largest delay.

    delay = reported_at - run_time - duration; late when over ``late_minutes``.
    """
    delay = (F.unix_micros("reported_at") - F.unix_micros("run_time")
             - F.col("duration_ms") * 1000)
    per = (distinct_runs(runs).withColumn("delay", delay)
           .groupBy("monitor_id")
           .agg(F.count_if(F.col("delay") > late_minutes * _MICROS_PER_MINUTE).alias("late_runs"),
                F.count("*").alias("runs"),
                F.max("delay").alias("max_delay")))
    return (per.where(F.col("late_runs") > 0)
            .select("monitor_id", "late_runs", "runs",
                    F.floor(F.col("max_delay") / _MICROS_PER_MINUTE).cast("bigint")
                    .alias("max_delay_minutes")))


def run_duration_percentiles(runs: DataFrame, monitors: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of run duration per monitor type.

    ``percentile_approx`` keeps a bounded sketch per group, so a type holding
    most runs costs no more memory than a small one; with the default
    accuracy the rank error is at most 1/10000 of the group's runs.
    """
    types = monitors.select("monitor_id", "monitor_type")
    r = (distinct_runs(runs).select("monitor_id", "duration_ms")
         .join(types, "monitor_id", "left")
         .withColumn("monitor_type", F.coalesce("monitor_type", F.lit("UNKNOWN"))))
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return (r.groupBy("monitor_type").agg(F.count("*").alias("runs"), q.alias("q"))
            .select("monitor_type", "runs",
                    F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p95"),
                    F.col("q")[2].cast("bigint").alias("p99")))


def check_metrics(df: DataFrame, fields: list[str], time_field: str, as_of: dt.datetime,
                  lookback_days: int = 7, interval: str = "day") -> DataFrame:
    """Field metrics per time bucket over a lookback window.

    Rows with ``as_of - lookback_days <= time_field < as_of`` (every row,
    repeats included) are bucketed by ``interval``; per (bucket, field):
    rows, null_rate, distinct (non-null), min, max and mean of non-null
    values.  Output is long: (bucket_start, field, metric, value).
    """
    start = as_of - dt.timedelta(days=lookback_days)
    t = F.col(time_field)
    window = df.where((t >= F.lit(start)) & (t < F.lit(as_of)))
    long = window.select(
        F.date_trunc(interval, t).alias("bucket_start"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("double").alias("v"))
                            for f in fields])).alias("p"))
    agg = (long.groupBy("bucket_start", F.col("p.field").alias("field"))
           .agg(F.count("*").alias("rows"), F.count("p.v").alias("nonnull"),
                F.count_distinct("p.v").alias("distinct"),
                F.min("p.v").alias("min"), F.max("p.v").alias("max"), F.avg("p.v").alias("mean")))
    metrics = F.array(
        F.struct(F.lit("rows").alias("metric"), F.col("rows").cast("double").alias("value")),
        F.struct(F.lit("null_rate").alias("metric"),
                 ((F.col("rows") - F.col("nonnull")) / F.col("rows")).alias("value")),
        F.struct(F.lit("distinct").alias("metric"), F.col("distinct").cast("double").alias("value")),
        F.struct(F.lit("min").alias("metric"), F.col("min").alias("value")),
        F.struct(F.lit("max").alias("metric"), F.col("max").alias("value")),
        F.struct(F.lit("mean").alias("metric"), F.col("mean").alias("value")),
    )
    return (agg.select("bucket_start", "field", F.explode(metrics).alias("m"))
            .select("bucket_start", "field", "m.metric", "m.value"))


def audit_api_usage(audit: DataFrame) -> DataFrame:
    """Per (UTC day, email, api_name): calls, query calls, first and last call."""
    return (audit.groupBy(F.to_date("logged_at").alias("day"), "email", "api_name")
            .agg(F.count("*").alias("calls"),
                 F.count_if(F.col("api_is_query")).alias("queries"),
                 F.min("logged_at").alias("first_at"),
                 F.max("logged_at").alias("last_at")))


def approx_daily_callers(audit: DataFrame, rsd: float = 0.01,
                         exact_below: int = 1_000) -> DataFrame:
    """Approximate distinct callers (email) and client addresses per UTC day.

    A HyperLogLog++ sketch per day gives the estimate in one pass; only the
    sketches (a few KB per day) are shuffled, whatever the number of callers.
    The estimates -- one row per day, bounded by the calendar -- come to the
    driver, and the days whose estimate is small are recounted exactly in a
    second pass that reads only those days, so small counts are exact.
    """
    spark = audit.sparkSession
    daily = audit.select(F.to_date("logged_at").alias("day"), "email", "client_ip")
    est = (daily.groupBy("day").agg(F.approx_count_distinct("email", rsd).alias("callers"),
                                    F.approx_count_distinct("client_ip", rsd).alias("addresses"))
           .collect())
    small_callers = [r["day"] for r in est if r["callers"] <= exact_below]
    small_addresses = [r["day"] for r in est if r["addresses"] <= exact_below]
    estimates = spark.createDataFrame([(r["day"], r["callers"], r["addresses"]) for r in est],
                                      "day date, callers bigint, addresses bigint")
    recount_days = sorted(set(small_callers) | set(small_addresses))
    if not recount_days:
        return estimates
    exact = (daily.where(F.col("day").isin(recount_days)).groupBy("day")
             .agg(F.count_distinct(F.when(F.col("day").isin(small_callers), F.col("email")))
                  .alias("callers_exact"),
                  F.count_distinct(F.when(F.col("day").isin(small_addresses), F.col("client_ip")))
                  .alias("addresses_exact")))
    out = estimates.join(F.broadcast(exact), "day", "left")
    return out.select(
        "day",
        F.when(F.col("day").isin(small_callers), F.col("callers_exact")).otherwise(F.col("callers"))
        .cast("bigint").alias("callers"),
        F.when(F.col("day").isin(small_addresses), F.col("addresses_exact")).otherwise(F.col("addresses"))
        .cast("bigint").alias("addresses"))


def audit_since(audit: DataFrame, start: dt.datetime) -> DataFrame:
    """Audit records logged at or after ``start`` (no end bound), with their UTC day."""
    return audit.where(F.col("logged_at") >= F.lit(start)).withColumn("day", F.to_date("logged_at"))


def export_audit_log(audit: DataFrame, start: dt.datetime, path: str) -> DataFrame:
    """Write records from ``start`` on as JSON lines, one folder per UTC day,
    with all source fields; returns the exported rows."""
    rows = audit_since(audit, start)
    rows.write.mode("errorifexists").options(**TEXT_OPTIONS).partitionBy("day").json(path)
    return rows
