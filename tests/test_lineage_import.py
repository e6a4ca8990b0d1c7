"""Outside nodes registered from a sheet: whole graph, new nodes, rejected rows, and a second import."""

from __future__ import annotations

from tidewatch.operators.imports import import_lineage, keyed_edges, lineage_requests


def test_requests_are_met_or_rejected_alone_and_a_second_import_adds_nothing(spark):
    assets = spark.createDataFrame([
        (1, "urn-a", "w", "P:d.A"), (2, "urn-a2", "w", " p:d.a"), (3, "urn-b", "w", "p:d.b"), (4, "urn-c", "v", "p:d.c"),
    ], "asset_id long, urn string, warehouse_id string, full_table_id string")
    edges = spark.createDataFrame([(1, 3), (1, 3), (3, 3), (3, 99)], "src_id long, dst_id long")
    sheet = spark.createDataFrame([
        (0, " Churn\t", "Model", "w", ["p:d.a", "P:D.B ", "p:d.a"]),
        (1, "churn", "model", "w", ["p:d.c", None]),
        (2, "churn", "model", "v", ["p:d.c"]),
        (3, " ", "model", "w", ["p:d.a"]), (4, "x", None, "w", ["p:d.a"]), (5, "x", "model", None, ["p:d.a"]),
        (6, "x", "model", "w", []), (7, "x", "model", "w", None),
    ], "seq long, name string, monitor_type string, warehouse_id string, entities array<string>")
    requests = lineage_requests(sheet, assets)
    snapshot, nodes, rejected = import_lineage(requests, keyed_edges(edges, assets))
    rows = {tuple(r) for r in snapshot.collect()}
    assert snapshot.count() == len(rows)
    assert rows == {
        ("urn-a", "urn-b", False), ("urn-b", "urn-b", False), ("urn-b", "99", False),
        ("urn-a", "w++model++churn", True), ("urn-b", "w++model++churn", True), ("urn-c", "v++model++churn", True)}
    assert {tuple(r) for r in nodes.collect()} == {
        ("w++model++churn", "churn", "model", "w"), ("v++model++churn", "churn", "model", "v")}
    assert sorted((r["seq"], r["reason"]) for r in rejected.collect()) == [
        (1, "unknown table"), (1, "unknown table"), (3, "no name"), (4, "no type"), (5, "unknown table")]

    again, new_nodes, _ = import_lineage(requests, snapshot)
    assert {tuple(r) for r in again.collect()} == {(s, d, False) for s, d, _ in rows}
    assert new_nodes.count() == 0
