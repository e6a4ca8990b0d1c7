"""Sheet import jobs: each takes (spark, data_dir).

``apply_`` jobs write the next snapshot to a new folder together with its side
results and return the snapshot; ``plan_`` jobs return the intended changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.names import is_blank
from tidewatch.jobs import AS_OF
from tidewatch.operators import importers as P
from tidewatch.operators import imports as I
from tidewatch.operators import tags as T
from tidewatch.operators import workspace as W
from tidewatch.operators.monitors import live
from tidewatch.plans import workspace as plans
from tidewatch.sources.outputs import read_back, write_tables
from tidewatch.sources.tables import Workspace


def _commit(spark: SparkSession, label: str, **tables: DataFrame) -> DataFrame:
    return read_back(spark, write_tables(spark, label, tables)["snapshot"])


def apply_group_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains and data products after importing the object sheet."""
    ws = Workspace(spark, data_dir)
    snapshot, counts, rejected = I.import_groups(ws.object_sheet, ws.workspace_objects)
    return _commit(spark, "group_import", snapshot=snapshot, counts=counts, rejected=rejected)


def apply_audience_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audiences, one row per channel, after importing the object sheet."""
    ws = Workspace(spark, data_dir)
    snapshot, counts, rejected = I.import_audiences(ws.object_sheet, ws.workspace_objects)
    return _commit(spark, "audience_import", snapshot=snapshot, counts=counts, rejected=rejected)


def apply_blocklist_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collection rules after importing the object sheet."""
    ws = Workspace(spark, data_dir)
    snapshot, touched = I.import_blocklist(ws.object_sheet, ws.workspace_objects)
    return _commit(spark, "blocklist_import", snapshot=snapshot, touched=touched)


def apply_monitor_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitors after applying the monitor sheet to its namespaces."""
    ws = Workspace(spark, data_dir)
    snapshot, deleted = I.sync_monitors(ws.monitor_sheet, ws.monitor_defs)
    return _commit(spark, "monitor_sync", snapshot=snapshot, deleted=deleted)


def apply_lineage_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lineage edges after registering the monitor sheet's rows as outside nodes fed by their tables."""
    ws = Workspace(spark, data_dir)
    requests = I.lineage_requests(ws.monitor_sheet, ws.catalog_assets)
    snapshot, nodes, rejected = I.import_lineage(requests, I.keyed_edges(ws.lineage_edges, ws.catalog_assets))
    return _commit(spark, "lineage_import", snapshot=snapshot, nodes=nodes, rejected=rejected)


def monitors_from_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL monitors for the rows of the rule sheet."""
    return P.monitors_from_rules(Workspace(spark, data_dir).rule_sheet, AS_OF)


def plan_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description changes for the tables and fields of the description sheet."""
    ws = Workspace(spark, data_dir)
    of_table = is_blank("field_name")
    return (P.plan_descriptions(ws.description_sheet.where(of_table), ws.catalog_assets)
            .unionByName(P.plan_descriptions(ws.description_sheet.where(~of_table), ws.catalog_assets, ws.asset_fields, "field")))


def _group_rows(ws: Workspace, kind: str) -> DataFrame:
    return ws.object_sheet.where(F.col("kind") == kind).select(
        "seq", F.col("name").alias(f"{kind}_name"), F.col("description").alias(f"{kind}_description"),
        F.col("member").alias("asset_urn"))


def plan_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Domains and members that the object sheet creates or updates."""
    ws = Workspace(spark, data_dir)
    return W.plan_domains(_group_rows(ws, "domain"), ws.workspace_objects)


def plan_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data products and members that the object sheet creates or updates."""
    ws = Workspace(spark, data_dir)
    return W.plan_products(_group_rows(ws, "data_product"), ws.workspace_objects)


def plan_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audiences of the object sheet with their channels; existing ones are skipped."""
    ws = Workspace(spark, data_dir)
    rows = ws.object_sheet.where("kind = 'audience'").withColumnsRenamed(
        {"name": "audience_name", "display_names": "recipients_display_names"})
    return W.plan_audiences(rows, ws.workspace_objects)[0]


def plan_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocklist scopes that the object sheet touches, each whole."""
    ws = Workspace(spark, data_dir)
    return W.plan_blocklist(ws.object_sheet.where("kind = 'blocklist'"), ws.workspace_objects)


def entity_imports(ws: Workspace) -> dict[str, plans.EntityImport]:
    """Current and next state of every entity, from the sheets, the imported tags
    and the exported exclusion windows, which a target without any receives."""
    sheet, objects, none = ws.object_sheet, ws.workspace_objects, F.lit(False)

    def groups(kind: str) -> plans.EntityImport:
        rows, known = sheet.where(F.col("kind") == kind), objects.where(F.col("kind") == kind)
        snapshot, _, rejected = I.import_groups(rows, known)
        return plans.EntityImport(I.import_groups(rows.where(none), known)[0], snapshot, ("name",), rejected)

    tag_plan, blank_keys = T.plan_tag_upsert(ws.tag_assignments, ws.catalog_assets)
    tags = T.tag_snapshot(ws.tag_assignments)
    unknown = tag_plan.where("reason = 'unknown asset'").select(*T.ENTITY, F.col("new_value").alias("tag_value"), "reason")
    windows = W.plan_exclusion_windows(objects, ws.catalog_assets)
    wanted = windows.where("action = 'create'").drop("action", "reason")
    audiences, _, nameless = I.import_audiences(sheet, objects)
    return {
        "blocklists": plans.EntityImport(I.import_blocklist(sheet.where(none), objects)[0].drop("added"),
                                         I.import_blocklist(sheet, objects)[0].drop("added"), I.RULE_KEY),
        "domains": groups("domain"),
        "tags": plans.EntityImport(tags, T.apply_tag_plan(tags, tag_plan), tuple(T.ENTITY),
                                   unknown.unionByName(blank_keys.select(unknown.columns))),
        "exclusion_windows": plans.EntityImport(wanted.where(none), wanted, ("object_id",), windows.where("action = 'fail'")),
        "data_products": groups("data_product"),
        "audiences": plans.EntityImport(W.flatten_audiences(objects), audiences, ("audience_name",), nameless),
        "monitors": plans.EntityImport(I.defined_monitors(live(ws.monitor_defs)),
                                       I.sync_monitors(ws.monitor_sheet, ws.monitor_defs)[0].drop("action"), ("monitor_id",)),
    }


def plan_workspace(spark: SparkSession, data_dir: str) -> DataFrame:
    """What importing every sheet would change, entity by entity."""
    return plans.plan_workspace(spark, entity_imports(Workspace(spark, data_dir)))


def workspace_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imports every sheet and commits the next snapshot of each entity."""
    return plans.workspace_import(spark, entity_imports(Workspace(spark, data_dir)))
