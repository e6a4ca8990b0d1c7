"""Bulk export loading: CSV with quoted newlines and spaced headers, the
choice of exports, and whole-table replacement."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tidewatch.sources.exports import choose_exports, export_workspace, load_csv_export, load_exports, read_csv_export


@pytest.fixture
def delivered():
    """Made-up CSV files: quotes, line breaks, spaces, empty values and faulty records."""
    folder = tempfile.mkdtemp(prefix="exports-")
    header = "Incident Id,Seen At,Alert Text,Row Count\n"
    files = {"a.csv": '1,2026-10-01 10:00:00.000001,"line one\nline two\r\nthree",10\n'
                      '2,2026-10-01 10:00:00.500000,"said ""hi"", \\ then left",20\n'
                      '3,,"",\n4,2026-10-01 00:00:00.000000, padded ,"5"\n',
             "b.csv": '5,pending,x,1\n6,2026-10-01 10:00:00.000000\n7,2026-10-01 10:00:00.000000,a,1,more\n'
                      'x8,2026-10-01 10:00:00.000000,"a ""b""",1\n9223372036854775808,,,\n,,,\n10,2026-02-30 10:00:00.000000,,\n',
             "c.csv": ""}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(header + text)
    return folder


TYPES = {"incident_id": "bigint", "seen_at": "timestamp", "row_count": "int"}


def test_csv_records_are_typed_and_text_is_unchanged(spark, delivered):
    accepted, _ = read_csv_export(spark, delivered, TYPES)
    assert accepted.columns == ["incident_id", "seen_at", "alert_text", "row_count"]
    day = lambda *t: dt.datetime(2026, 10, 1, *t)
    assert sorted((tuple(r) for r in accepted.collect()), key=lambda r: r[0] or 0) == [
        (None, None, None, None), (1, day(10, 0, 0, 1), "line one\nline two\r\nthree", 10),
        (2, day(10, 0, 0, 500000), 'said "hi", \\ then left', 20), (3, None, "", None), (4, day(0), " padded ", 5)]


def test_faulty_csv_records_are_set_aside_alone(spark, delivered):
    _, rejected = read_csv_export(spark, delivered, TYPES)
    rows = {r.text.split(",")[0].strip('"'): r for r in rejected.collect()}
    assert {k: r.reason.split(":")[0] for k, r in rows.items()} == {
        "5": "seen_at is no timestamp", "6": "not 4 values", "7": "not 4 values", "x8": "incident_id is no bigint",
        "9223372036854775808": "incident_id is no bigint", "10": "seen_at is no timestamp"}
    assert all(r.file.endswith("b.csv") for r in rows.values())
    with pytest.raises(ValueError):
        read_csv_export(spark, delivered, {"unknown": "int"})


def test_loading_csv_again_replaces_the_table(spark, delivered):
    for _ in range(2):
        loaded = load_csv_export(spark, delivered, "delivered_alerts", TYPES, dt.date(2027, 1, 1))
    assert loaded.count() == 5 and {r.load_date for r in loaded.collect()} == {dt.date(2027, 1, 1)}
    assert spark.table("delivered_alerts_rejected").count() == 6


def test_exported_workspace_counts_what_it_wrote(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="out-"), "x")
    many = spark.range(1000).selectExpr("id", "'two\nlines' text").repartition(3)
    counts = export_workspace(spark, {"many": (many, "csv"), "none": (many.where("false"), "json")}, path, dt.datetime(2027, 1, 1))
    assert {tuple(r) for r in counts.collect()} == {("many", 1000), ("none", 0)}
    assert spark.read.option("header", "true").option("multiLine", "true").csv(f"{path}/many").count() == 1000
    assert {r.row_count for r in spark.read.json(f"{path}/_manifest").collect()} == {1000, 0}


def test_choose_exports():
    assert choose_exports("ALL") == ["monitors", "alerts", "events", "assets"]
    assert choose_exports(["events"]) == ["events"]
    with pytest.raises(ValueError):
        choose_exports(["ALL", "events"])
    with pytest.raises(ValueError):
        choose_exports(["nonsense"])


def test_load_exports_writes_every_row_and_skips_missing(spark):
    day = dt.date(2027, 1, 1)
    monitors = spark.createDataFrame([("m1", 1), ("m1", 1), ("m2", 2)], "`monitor id` string, `run count` int")
    out = load_exports(spark, {"monitors": monitors, "alerts": None}, day, ["monitors", "alerts"],
                       root=os.path.join(tempfile.mkdtemp(prefix="load-"), "root"))
    assert [tuple(r) for r in out.collect()] == [("monitors", 3, day)]
    table = spark.table("obs_exports_monitors")
    assert table.columns == ["monitor_id", "run_count", "load_date"]
    assert table.count() == 3
