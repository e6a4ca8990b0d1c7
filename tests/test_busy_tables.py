"""A table with many incidents that many reports build on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidewatch.functions.sizing import block_join, spread_left_join, union_sizes
from tidewatch.operators.lineage import incident_blast_radius, incidents_upstream_of_reports


def busy_workspace(spark, n: int):
    """Table 0 with an event of each of ``n`` incidents and ``n`` reports built on it;
    table -1 shares incident 1 and has incident ``n`` to itself, and feeds report 1."""
    assets = spark.range(-1, n + 1).select(
        F.col("id").alias("asset_id"), F.concat(F.lit("p:d.t"), "id").alias("full_table_id"),
        F.when(F.col("id") < 1, "TABLE").otherwise("bi-look").alias("table_type"), F.lit(False).alias("is_deleted"))
    edges = (spark.range(1, n + 1).select(F.lit(0).cast("long").alias("src_id"), F.col("id").alias("dst_id"))
             .union(spark.createDataFrame([(-1, 1)], "src_id long, dst_id long")))
    named = (spark.range(n).select(F.col("id").alias("incident_id"), F.lit("p:d.t0").alias("table_name"))
             .union(spark.createDataFrame([(1, "p:d.t-1"), (n, "p:d.t-1")], "incident_id long, table_name string")))
    events = named.select("incident_id", (F.col("incident_id") + F.length("table_name") * 1_000_000).alias("event_id"),
                          F.lit("table_event").alias("event_kind"), F.lit(dt.datetime(2026, 10, 1)).alias("event_time"),
                          F.lit("anomaly").alias("incident_type"), F.lit(None).cast("string").alias("sub_type"),
                          F.lit(None).cast("string").alias("feedback"), "table_name")
    return assets, edges, events


def most_rows(df) -> int:
    """The most rows that a step of ``df`` makes."""
    df.collect()

    def walk(plan) -> int:
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return walk(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return walk(plan.plan())
        rows = plan.metrics().get("numOutputRows")
        children = plan.children()
        return max([rows.get().value() if rows.isDefined() else 0]
                   + [walk(children.apply(i)) for i in range(children.size())])

    return walk(df._jdf.queryExecution().executedPlan())


def test_matches_of_a_busy_table_are_spread_over_tasks(spark):
    n = 2100
    kept = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        matches, _ = incidents_upstream_of_reports(*busy_workspace(spark, n))
        rows = [r["count"] for r in matches.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in kept.items():
            spark.conf.set(k, v)
    assert sum(rows) == n * n + 2
    assert max(rows) < 0.7 * n * n


def test_incidents_of_reports_are_counted_without_listing_them_for_each(spark):
    n = 300
    _, flags = incidents_upstream_of_reports(*busy_workspace(spark, n))
    assert {r["report_id"]: r["open_incidents"] for r in flags.collect()} == {i: n + (i == 1) for i in range(1, n + 1)}
    assert most_rows(flags) < 10 * n


def test_reports_of_incidents_are_counted_without_listing_them_for_each(spark):
    n = 300
    radius = incident_blast_radius(*busy_workspace(spark, n))
    assert {r["incident_id"]: r["downstream_reports"] for r in radius.collect()} == {i: n for i in range(n)} | {n: 1}
    assert most_rows(radius) < 10 * n


def test_block_join_equals_a_join(spark):
    left = spark.range(60).select((F.col("id") % 4).alias("k"), F.col("id").alias("a"))
    right = spark.range(90).select((F.col("id") % 5).alias("k"), F.col("id").alias("b"))
    left, right = left.union(left.limit(7)), right.union(right.limit(9))
    got = block_join(left, right, "k", side=4)
    assert got.columns == ["k", "a", "b"]
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, left.join(right, "k").collect()))


def test_union_sizes_equal_sets(spark):
    groups = [(g, p) for g in range(12) for p in range(8) if (g * 5 + p * 3) % 4 == 0] + [(0, 0), (0, 99)]
    members = [(p, m) for p in range(8) for m in range(20) if (p * 7 + m) % (p + 1) < 2] + [(0, 0)]
    got = union_sizes(spark.createDataFrame(groups, "group int, part int"),
                      spark.createDataFrame(members, "part int, member int"))
    want = {g: {m for q, m in members if (g, q) in groups} for g, _ in groups}
    assert {r["group"]: r["size"] for r in got.collect()} == {g: len(s) for g, s in want.items() if s}


def test_a_lookup_is_copied_only_for_the_rows_that_need_it(spark):
    rows = spark.range(100).select(F.when(F.col("id") < 60, 7).when(F.col("id") < 98, F.col("id")).alias("k"), "id")
    lookup = spark.range(1000).where("id != 61").select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    got = spread_left_join(rows, lookup, ["k"])
    assert sorted(map(tuple, got.select("id", "v").collect())) == [
        (i, 14 if i < 60 else None if i in (61, 98, 99) else 2 * i) for i in range(100)]
    assert most_rows(got) <= 1000
