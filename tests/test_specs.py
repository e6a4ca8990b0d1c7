"""YAML monitor specs: write then read gives back every monitor; bad files
give error rows."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tidewatch.sources.specs import ROOT_KEY, read_monitor_specs, write_monitor_specs

SCHEMA = ("monitor_id string, name string, namespace string, monitor_type string, description string, "
          "warehouse_id string, entities array<string>, tags array<struct<name:string,value:string>>, "
          "is_paused boolean, schedule struct<type:string,interval_minutes:int,start_time:timestamp>, seq long")


def test_write_then_read_round_trip(spark):
    t = dt.datetime(2026, 5, 1, 12, 0)
    rows = [
        ("m1", "fresh: one", "team-a:prod", "FRESHNESS", "multi\nline \"quoted\" # not a comment", "w1",
         ["p:d.t"], [{"name": "owner", "value": "ünïcode"}], False, {"type": "fixed", "interval_minutes": 60,
                                                                    "start_time": t}, 1),
        ("m2", None, "team-a:prod", "VOLUME", "   ", "w1", [], [], True, None, 2),
        ("m3", "x", "ui", "FRESHNESS", None, "w2", ["a", None], [{"name": "k", "value": None}], False,
         {"type": None, "interval_minutes": None, "start_time": None}, 3),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    path = os.path.join(tempfile.mkdtemp(prefix="specs-"), "out")
    write_monitor_specs(df, path)
    back = {r["spec"] and json.loads(r["spec"])["monitor_id"]: r for r in read_monitor_specs(spark, path).collect()}
    assert set(back) == {"m1", "m2", "m3"}
    assert all(r["error"] is None for r in back.values())
    m1 = json.loads(back["m1"]["spec"])
    assert (back["m1"]["namespace"], back["m1"]["monitor_type"], back["m1"]["name"]) == \
        ("team-a:prod", "FRESHNESS", "fresh: one")
    assert m1["description"] == rows[0][4] and m1["tags"] == [{"name": "owner", "value": "ünïcode"}]
    assert m1["schedule"]["interval_minutes"] == 60
    m2 = json.loads(back["m2"]["spec"])
    assert set(m2) == {"monitor_id", "warehouse_id", "is_paused"}
    m3 = json.loads(back["m3"]["spec"])
    assert m3["entities"] == ["a", None] and "schedule" not in m3 and m3["tags"] == [{"name": "k"}]


def test_documents_of_a_large_namespace_stay_small(spark):
    n = 40_000
    monitors = spark.range(n).select(F.col("id").cast("string").alias("monitor_id"), F.lit("VOLUME").alias("monitor_type"),
                                     F.when(F.col("id") > 9, "ui").alias("namespace"), F.col("id").alias("seq"))
    path = os.path.join(tempfile.mkdtemp(prefix="specs-"), "out")
    write_monitor_specs(monitors, path)
    rows = read_monitor_specs(spark, path).groupBy("path", "namespace").count().collect()
    assert sum(r["count"] for r in rows if r["namespace"] == "ui") == n - 10
    assert sum(r["count"] for r in rows) == n
    assert max(r["count"] for r in rows) < 1300


def test_bad_files_give_error_rows(spark):
    folder = tempfile.mkdtemp(prefix="specs-bad-")
    # Made up for the test: one file that is not YAML, one without the root key, one good file.
    for name, text in [("bad.yaml", "monitors:\n  a: [unclosed\n"), ("noroot.yml", "other:\n  v: []\n"),
                       ("good.yaml", "monitors:\n  volume:\n  - {name: v1, warehouse_id: w}\n")]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    rows = read_monitor_specs(spark, folder).collect()
    errors = sorted((os.path.basename(r["path"]), r["error"].split(":")[0]) for r in rows if r["error"])
    assert errors == [("bad.yaml", "bad yaml"), ("noroot.yml", "missing root key 'monitors'")]
    good = [r for r in rows if not r["error"]]
    assert [(r["monitor_type"], r["name"], r["position"]) for r in good] == [("VOLUME", "v1", 0)]


def test_values_that_are_not_text_are_read_as_text(spark):
    folder = tempfile.mkdtemp(prefix="specs-")
    with open(os.path.join(folder, "odd.yaml"), "w") as f:  # made up for the test
        f.write(f"namespace: 7\n{ROOT_KEY}:\n  volume:\n  - {{name: 2024, warehouse_id: 3.5}}\n  - {{name: [a], warehouse_id: 2026-01-01}}\n"
                "  - {name: yes}\n")
    rows = read_monitor_specs(spark, folder).orderBy("position").collect()
    assert [(r.namespace, r.name, r.warehouse_id, r.error) for r in rows] == [
        ("7", "2024", "3.5", None), ("7", '["a"]', '"2026-01-01"', None), ("7", "true", None, None)]
