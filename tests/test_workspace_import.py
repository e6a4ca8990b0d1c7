"""The import of the whole workspace: planned rows, rejected rows, and a second import."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import data_root
from tidewatch.jobs import imports as jobs
from tidewatch.operators.imports import import_groups
from tidewatch.plans.workspace import EntityImport, planned_changes, plan_workspace, workspace_import
from tidewatch.sources.tables import Workspace

MEMBERS = "name string, member string"


def test_changes_tell_new_gone_and_changed_objects_apart(spark):
    current = spark.createDataFrame([("stays", "a"), ("stays", "b"), ("goes", "a"), ("same", None), (None, "a")], MEMBERS)
    snapshot = spark.createDataFrame([("stays", "a"), ("stays", "c"), ("new", "a"), ("new", "a"), ("same", None), (None, "b")], MEMBERS)
    got = {(r["action"], json.loads(r["detail"])["name"], json.loads(r["detail"])["member"], r["rows"])
           for r in planned_changes(current, snapshot, ("name",)).collect()}
    assert got == {("remove", "stays", "b", 1), ("add", "stays", "c", 1), ("delete", "goes", "a", 1), ("create", "new", "a", 2),
                   ("remove", None, "a", 1), ("add", None, "b", 1)}
    assert planned_changes(snapshot, snapshot, ("name",)).count() == 0


def test_a_bad_row_is_rejected_alone_and_a_second_import_changes_nothing(spark):
    at = F.lit("2026-10-01").cast("timestamp")
    objects = spark.createDataFrame([(1, "domain", "Sales", '{"description": "old", "members": ["m1"]}', False)],
                                    "object_id long, kind string, name string, payload string, is_deleted boolean").withColumn("updated_at", at)
    sheet = spark.createDataFrame([(0, "domain", " Sales ", "new", "m2"), (1, "domain", " ", "x", "m3"), (2, "domain", "Ops", None, None)],
                                  "seq long, kind string, name string, description string, member string")

    def groups(known):
        snapshot, _, rejected = import_groups(sheet, known)
        return {"domains": EntityImport(import_groups(sheet.where("false"), known)[0], snapshot, ("name",), rejected)}

    first = workspace_import(spark, groups(objects)).first()
    assert (first["entity"], first["committed"], first["fail"]) == ("domains", 3, 1)
    assert (first["create"], first["add"], first["remove"], first["delete"]) == (1, 2, 1, 0)

    saved = (spark.read.parquet(first["path"]).groupBy("kind", "name")
             .agg(F.to_json(F.struct(F.max("description").alias("description"), F.collect_list("member").alias("members"))).alias("payload"))
             .select(F.xxhash64("name").alias("object_id"), "kind", "name", "payload", F.lit(False).alias("is_deleted"), at.alias("updated_at")))
    plan = plan_workspace(spark, groups(saved)).collect()
    assert [(r["action"], r["reason"], r["planned"]) for r in plan] == [("fail", "blank name", 1)]
    with pytest.raises(ValueError, match="unknown entities"):
        plan_workspace(spark, {"reports": groups(objects)["domains"]})


def test_every_entity_of_a_workspace_is_committed_in_order(spark):
    folder = os.path.join(data_root(), "odd")
    rows = jobs.workspace_import(spark, folder).collect()
    assert [r["entity"] for r in rows] == ["blocklists", "domains", "tags", "exclusion_windows", "data_products", "audiences", "monitors"]
    imports = jobs.entity_imports(Workspace(spark, folder))
    for r in rows:
        part = imports[r["entity"]]
        assert r["committed"] == part.snapshot.count()
        assert r["committed"] - part.current.count() == r["create"] + r["add"] - r["remove"] - r["delete"]
        assert r["fail"] == (part.rejected.count() if part.rejected is not None else 0)
