"""Graph files round trip; asset and monitor filters; renumbering; node plans."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tidewatch.operators.catalog import select_assets
from tidewatch.operators.monitors import renumber_monitors, select_monitors

ASSETS = ("asset_id long, urn string, warehouse_id string, warehouse_name string, project string, dataset string, "
          "table_name string, full_table_id string, table_type string, is_deleted boolean, is_monitored boolean, "
          "importance double, seq long")


def _assets(spark):
    rows = [(1, "ASSET++acct++w1++table++p:d.a", "w1", "wh", "p", "d", "a", "p:d.a", "TABLE", False, True, 0.5, 1),
            (2, "ASSET++acct++w1++view++p:d.b", "w1", "wh", "p", "d", 'b, "quoted"', "p:d.b", "VIEW", False, False,
             None, 2),
            (3, "ASSET++acct++w1++table++p:e.c", "w1", "wh", "p", "e", "c", "p:e.c", "TABLE", True, True, 0.1, 3)]
    return spark.createDataFrame(rows, ASSETS)


def test_select_assets_by_domain(spark):
    t = dt.datetime(2026, 1, 1)
    objs = spark.createDataFrame(
        [(9, "domain", " Sales ", '{"members": ["asset++ACCT++w1++table++p:d.a", "x"]}', False, t),
         (8, "domain", "other", '{"members": ["ASSET++acct++w1++view++p:d.b"]}', False, t)],
        "object_id long, kind string, name string, payload string, is_deleted boolean, updated_at timestamp")
    got = [r["asset_id"] for r in select_assets(_assets(spark), domain="sales", objects=objs).collect()]
    assert got == [1]


def _monitors(spark):
    rows = [("m1", "n1", "ui", "FRESHNESS", [" P:D.A "], 1), ("m2", None, "ui", "FRESHNESS", ["p:d.b"], 2),
            ("m3", "n3", "ui", "FRESHNESS", [], 3), ("m4", "n4", "ui", "VOLUME", None, 4),
            ("m5", "n5", "code", "FRESHNESS", ["p:d.a"], 5)]
    df = spark.createDataFrame(rows, "monitor_id string, name string, namespace string, monitor_type string, "
                                     "entities array<string>, seq long")
    return df.selectExpr("*", "false as is_deleted", "'w1' as warehouse_id")


def test_select_monitors_by_table_and_renumber(spark):
    got = sorted(r["monitor_id"] for r in select_monitors(_monitors(spark), tables=["p:d.a"]).collect())
    assert got == ["m1", "m5"]
    names = {r["monitor_id"]: r["new_name"] for r in renumber_monitors(_monitors(spark), "mig").collect()}
    assert names == {"m1": "freshness_mig_1", "m3": "freshness_mig_2", "m4": "volume_mig_1",
                     "m5": "freshness_mig_1"}


def test_plan_monitor_removal_modes(spark):
    from tidewatch.operators.monitors import plan_monitor_removal

    rows = [("m1", "a", "ui", "monitor", [], ["aud"], False), ("m2", "b", "ui", "monitor", [("team", "x")], [], False),
            ("m3", "c", "code", "rule", [], ["aud"], False), ("m4", "d", "ui", "monitor", [], [], True)]
    df = spark.createDataFrame(rows, "monitor_id string, name string, namespace string, kind string, "
                                     "tags array<struct<name:string,value:string>>, audiences array<string>, "
                                     "is_deleted boolean")
    ids = spark.createDataFrame([("m3",), ("m3",), ("m4",), ("nope",)], "monitor_id string")

    def run(**kw):
        return sorted((r["monitor_id"], r["action"]) for r in plan_monitor_removal(df, **kw).collect())
    assert run() == [("m1", "delete")]
    assert run(mode="audience", name="aud", action="pause") == [("m1", "pause"), ("m3", "pause")]
    assert run(mode="namespace", name="code") == [("m3", "delete")]
    assert run(mode="ids", ids=ids) == [("m3", "delete")]


def test_build_monitoring_rules_enable_and_disable(spark):
    from tidewatch.operators.catalog import build_monitoring_rules

    rows = [(i, "w1", f"p:d.t{i}", "TABLE", False, True) for i in range(5)] + \
           [(9, "w1", " p:e.x ", "TABLE", False, True), (10, "w1", "p:e.v", "VIEW", False, True)]
    df = spark.createDataFrame(rows, "asset_id long, warehouse_id string, full_table_id string, table_type string, "
                                     "is_deleted boolean, is_monitored boolean")
    on = {r["schema_name"]: r for r in build_monitoring_rules(df, max_rules=4).collect()}
    assert (on["p:d"]["rule_count"], on["p:d"]["status"]) == (5, "fail")
    assert (on["p:e"]["tables"], on["p:e"]["status"]) == (["x"], "ok")
    off = {r["schema_name"]: (r["rule_count"], r["tables"]) for r in build_monitoring_rules(df, enable=False).collect()}
    assert off == {"p:d": (0, []), "p:e": (0, [])}
