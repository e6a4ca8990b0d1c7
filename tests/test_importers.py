"""Sheet planners on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt
from tidewatch.operators import workspace as W

AS_OF = dt.datetime(2027, 1, 1, 10, 30, tzinfo=dt.timezone.utc)
ASSETS = ("asset_id long, urn string, warehouse_id string, full_table_id string, table_name string, "
          "description string, seq long")
WH = "w1"


def assets(spark):
    rows = [(1, "ASSET++acct++w1++table++p:d.a", WH, "p:d.a", "a", "old a", 1),
            (2, "ASSET++acct++w1++view++p:d.b", WH, "p:d.b", "b", None, 2),
            (3, "ASSET++acct++w2++table++p:d.a", "w2", "p:d.a", "a", "other warehouse", 3)]
    return spark.createDataFrame(rows, ASSETS)


def _monitors(spark, rows):
    return spark.createDataFrame(rows, "monitor_id string, monitor_type string, warehouse_id string, "
                                       "entities array<string>, description string, is_deleted boolean, seq long")


def _objects(spark, rows):
    return spark.createDataFrame(rows, "object_id long, kind string, name string, payload string, "
                                       "is_deleted boolean, updated_at timestamp")


def test_plan_domains_union_and_products_replace(spark):
    t = dt.datetime(2026, 1, 1)
    objs = _objects(spark, [
        (1, "domain", "sales ", '{"description": "d", "members": ["u1", "u2"]}', False, t),
        (2, "data_product", "prod", '{"description": null, "members": ["u1", "u2"]}', False, t),
        (3, "data_product", "keepme", '{"description": "k", "members": ["u9"]}', False, t),
        (4, "domain", "broken", '{"members": ["u1"', False, t)])
    dom = spark.createDataFrame([("sales", None, "U2", 1), ("sales", "new d", "u3", 2), ("fresh", "", None, 3),
                                 ("SALES", None, None, 4)],
                                "domain_name string, domain_description string, asset_urn string, seq long")
    got = {(r["name"], r["object_id"], r["action"], r["new_description"], r["member"], r["member_action"])
           for r in W.plan_domains(dom, objs).collect()}
    assert got == {("sales", 1, "update", "new d", "u1", "keep"), ("sales", 1, "update", "new d", "u2", "keep"),
                   ("sales", 1, "update", "new d", "u3", "add"), ("fresh", None, "create", None, None, None),
                   ("SALES", None, "create", None, None, None)}
    prod = spark.createDataFrame([("prod", None, "u2", 1), ("prod", None, "u4", 2), ("keepme", "x", None, 1)],
                                 "data_product_name string, data_product_description string, asset_urn string, seq long")
    got = sorted((r["name"], r["member"], r["member_action"]) for r in W.plan_products(prod, objs).collect())
    assert got == sorted([("prod", "u1", "remove"), ("prod", "u2", "keep"), ("prod", "u4", "add"),
                          ("keepme", "u9", "keep")])


def test_plan_blocklist_emits_touched_scopes_whole(spark):
    t = dt.datetime(2026, 1, 1)
    objs = _objects(spark, [
        (1, "blocklist", "dataset:a", '{"resource_id": "w1", "target_object_type": "dataset", "match_type": '
                                      '"exact_match", "project": "p", "dataset": "a", "effect": "block"}', False, t),
        (2, "blocklist", "dataset:z", '{"resource_id": "w1", "target_object_type": "dataset", "match_type": '
                                      '"exact_match", "project": "q", "dataset": "z", "effect": null}', False, t)])
    rows = spark.createDataFrame([
        ("w1", "dataset", "exact_match", "p", "a", "allow", 1),   # exists (effect is not in the key)
        ("w1", "dataset", "exact_match", "p", "b", " ", 2),       # new in scope (p)
        ("w1", "dataset", "exact_match", "p", "b", "allow", 3),   # repeat: the first one wins
        ("w2", "project", "exact_match", "p", None, "block", 4),  # new, scope ()
    ], "resource_id string, target_object_type string, match_type string, project string, dataset string, "
       "effect string, seq long")
    got = sorted((r["resource_id"], r["dataset"], r["effect"], r["action"])
                 for r in W.plan_blocklist(rows, objs).collect())
    assert got == [("w1", "a", "block", "keep"), ("w1", "b", "", "create"), ("w2", "", "block", "create")]


def test_plan_audiences_skips_existing_and_rejects_bad_channels(spark):
    t = dt.datetime(2026, 1, 1)
    objs = _objects(spark, [(1, "audience", "oncall", '{"channels": []}', False, t)])
    rows = spark.createDataFrame([
        ("oncall", "email", "a@x", None, None, 1),
        ("new", "email", "a@x; b@x", "", None, 2),
        ("new", "slack", "#c", "C", "int-1", 3),
        ("new", None, "d@x", None, None, 4),
        ("silent", " ", "e@x", None, None, 5),
    ], "audience_name string, notification_type string, recipients string, recipients_display_names string, "
       "integration_id string, seq long")
    plan, rejected = W.plan_audiences(rows, objs)
    got = {r["name"]: r for r in plan.collect()}
    assert got["oncall"]["action"] == "skip" and got["new"]["action"] == "create"
    channels = [(c["type"], c["recipients"], c["display_names"]) for c in got["new"]["channels"]]
    assert channels == [("email", ["a@x", "b@x"], ["a@x", "b@x"]), ("slack", ["#c"], ["C"])]
    assert (got["silent"]["action"], got["silent"]["channels"]) == ("create", [])
    assert rejected.count() == 2
