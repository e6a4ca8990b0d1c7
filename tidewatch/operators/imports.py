"""Sheet imports that yield the next state: groups, audiences, blocklist, monitors, lineage.

Each function takes the sheet and the current objects and returns the whole
next snapshot as a DataFrame, along with what a caller reports beside it.
Nothing is written here, and importing the same sheet into its own result
changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.names import URN_SEP, blank_to_null, is_blank, name_key, strip_ws
from tidewatch.functions.sizing import spread_left_join
from tidewatch.operators.monitors import live, with_names
from tidewatch.operators.workspace import MEMBERS_SCHEMA, flatten_audiences
from tidewatch.plans.latest import current_objects, earliest_by, latest_by
from tidewatch.plans.sequences import positions_in_group

GROUP_KINDS = ("domain", "data_product")
RULE_FIELDS = ("resource_id", "target_object_type", "match_type", "project", "dataset")
RULE_KEY = ("name", *RULE_FIELDS)
MONITOR_FIELDS = ("monitor_type", "warehouse_id", "description", "entities", "audiences")


def sheet_rows(sheet: DataFrame, *kinds: str) -> tuple[DataFrame, DataFrame]:
    """(rows, rejected): the sheet's rows of some kinds with trimmed names, and
    those whose name is blank."""
    rows = sheet.where(F.col("kind").isin(*kinds))
    rejected = rows.where(is_blank("name")).withColumn("reason", F.lit("blank name"))
    return rows.where(~is_blank("name")).withColumn("name", strip_ws("name")), rejected


def import_groups(sheet: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next domains and data products: ``(snapshot, counts, rejected)``.

    Groups are equal if kind and name are.  A domain keeps its members and gains
    the sheet's; a data product takes the sheet's members if there are any.  The
    sheet's first description wins over the current one.  The snapshot has a row
    per member (kind, name, member, description), or one without a member.
    """
    key = ["kind", "name"]
    rows, rejected = sheet_rows(sheet, *GROUP_KINDS)
    payload = F.from_json("payload", MEMBERS_SCHEMA)
    current = current_objects(objects, GROUP_KINDS).select(
        *key, "object_id", payload["description"].alias("description"), payload["members"].alias("members"))

    old = earliest_by(current, key, [F.col("object_id")], ["description"]).withColumn("current", F.lit(True))
    texts = rows.select(*key, "seq", blank_to_null("description").alias("text"))
    new = texts.groupBy(*key).agg(F.min_by("text", F.when(F.col("text").isNotNull(), F.col("seq"))).alias("text"))
    groups = old.join(new.withColumn("listed", F.lit(True)), key, "full_outer")

    old_members = current.select(*key, F.explode("members").alias("member")).where(~is_blank("member")).distinct()
    new_members = rows.select(*key, blank_to_null("member").alias("member")).where("member is not null").distinct()
    replaced = new_members.where(F.col("kind") == "data_product").select(*key).distinct()
    members = old_members.join(replaced, key, "left_anti").unionByName(new_members).distinct()

    snapshot = (groups.join(members, key, "left")
                .select(*key, "member", F.coalesce("text", "description").alias("description")))
    counts = groups.where("listed").groupBy("kind").agg(
        F.count_if(F.col("current").isNull()).alias("created"), F.count("current").alias("updated"))
    return snapshot, counts, rejected


def _items(c: str) -> Column:
    """The non-blank items of a ';' list, trimmed and joined again; null if there are none."""
    items = F.filter(F.transform(F.split(c, ";"), strip_ws), lambda x: x != "")
    return F.when(F.size(items) > 0, F.array_join(items, ";"))


def import_audiences(sheet: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next audiences, one row per channel: ``(snapshot, counts, rejected)``.

    Current audiences stay as they are.  Every other name of the sheet becomes
    an audience, with the channels that have a type and recipients, in sheet
    order; without any, it has one row with null fields.
    """
    rows, rejected = sheet_rows(sheet, "audience")
    rows = rows.withColumnRenamed("name", "audience_name")
    current = flatten_audiences(objects)
    known = current.select("audience_name").distinct()
    new = rows.join(known, "audience_name", "left_anti")
    channels = new.select(
        "audience_name", "seq", blank_to_null("notification_type").alias("notification_type"),
        _items("recipients").alias("recipients"), _items("display_names").alias("display_names"),
        blank_to_null("integration_id").alias("integration_id"),
    ).where("notification_type is not null and recipients is not null")
    placed = positions_in_group(channels, ["audience_name"], ["seq"]).select(
        "audience_name", F.col("position").cast("int"), "notification_type", "recipients",
        F.coalesce("display_names", "recipients").alias("display_names"), "integration_id")
    created = new.select("audience_name").distinct().join(placed, "audience_name", "left")
    counts = (rows.select("audience_name").distinct()
              .join(known.withColumn("known", F.lit(True)), "audience_name", "left")
              .agg(F.count_if(F.col("known").isNull()).alias("created"), F.count("known").alias("skipped")))
    return current.unionByName(created), counts, rejected


def import_blocklist(sheet: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next blocklist: ``(snapshot, touched)``.

    Entries are equal if all columns but ``effect`` are, null being ''.  A
    current entry keeps its effect; among new ones the first in the sheet
    counts.  ``touched`` holds every scope with a new entry whole: the projects
    of a warehouse, the datasets of a project, or the tables of a dataset.
    """
    payload = F.from_json("payload", ", ".join(f"{c} string" for c in (*RULE_FIELDS, "effect")))
    current = current_objects(objects, ["blocklist"]).select(
        "name", *[payload[c].alias(c) for c in (*RULE_FIELDS, "effect")], F.lit(False).alias("added"),
        F.col("object_id").alias("place"))
    rows = sheet.where(F.col("kind") == "blocklist").select(
        *[strip_ws(c).alias(c) for c in (*RULE_KEY, "effect")], F.lit(True).alias("added"), F.col("seq").alias("place"))
    entries = current.unionByName(rows).withColumns({c: F.coalesce(c, F.lit("")) for c in (*RULE_KEY, "effect")})
    merged = earliest_by(entries, RULE_KEY, [F.col("added"), F.col("place")], ["effect", "added"])
    snapshot = merged.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in RULE_KEY],
                             F.when(F.col("effect") == "", "block").otherwise(F.col("effect")).alias("effect"), "added")

    kind = F.col("target_object_type")
    level = F.when(kind == "project", 0).when(kind.isin("dataset", "schema"), 1).otherwise(2)
    scoped = snapshot.withColumn("scope", F.struct(
        F.coalesce("resource_id", F.lit("")).alias("resource_id"), level.alias("level"),
        F.when(level > 0, F.coalesce("project", F.lit(""))).otherwise("").alias("project"),
        F.when(level > 1, F.coalesce("dataset", F.lit(""))).otherwise("").alias("dataset")))
    return snapshot, scoped.join(scoped.where("added").select("scope").distinct(), "scope", "left_semi")


def defined_monitors(monitors: DataFrame, *extra: str) -> DataFrame:
    """Monitors with the fields that define them; missing lists are empty ones."""
    return (monitors.select("monitor_id", *extra, "namespace", "name", *MONITOR_FIELDS)
            .withColumns({c: F.coalesce(c, F.array().cast("array<string>")) for c in ("entities", "audiences")}))


def _named(monitors: DataFrame) -> DataFrame:
    """Monitors with their definition, unnamed ones under their generated name."""
    return with_names(defined_monitors(monitors, "seq"))


def sync_monitors(sheet: DataFrame, monitors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Next monitors after applying a sheet to its namespaces: ``(snapshot, deleted)``.

    Monitors match by namespace and name.  In the sheet's namespaces, a listed
    monitor is created, updated or, if equal, skipped, and the others are
    deleted; other namespaces keep theirs.
    """
    key = ["namespace", "name"]
    listed = sheet.select("namespace").distinct()
    current = live(monitors)
    untouched = defined_monitors(current.join(listed, "namespace", "left_anti")).withColumn("action", F.lit("skip"))

    wanted = latest_by(_named(sheet.withColumn("monitor_id", F.col("seq").cast("string"))), key, [F.col("seq")],
                       list(MONITOR_FIELDS))
    # Names count all rows of a table, deleted monitors too.
    old = (_named(monitors).join(current.select("monitor_id"), "monitor_id", "left_semi")
           .join(listed, "namespace", "left_semi"))
    definition = F.struct(*MONITOR_FIELDS)
    match = earliest_by(old.withColumn("old", definition), key, [F.col("monitor_id")], ["monitor_id", "old"])
    action = (F.when(F.col("monitor_id").isNull(), "create")
              .when(F.col("old").eqNullSafe(definition), "skip").otherwise("update"))
    synced = wanted.join(match, key, "left").select("monitor_id", *key, *MONITOR_FIELDS, action.alias("action"))
    kept = synced.select("monitor_id").where("monitor_id is not null")
    deleted = old.join(kept, "monitor_id", "left_anti").select("monitor_id", *key)
    return untouched.unionByName(synced), deleted


def keyed_edges(edges: DataFrame, assets: DataFrame) -> DataFrame:
    """Lineage edges between vertex keys: an asset's urn, or its id as text if the
    catalog lacks it."""
    urns = assets.where("asset_id is not null").groupBy("asset_id").agg(F.min("urn").alias("urn"))
    keyed = edges.select("src_id", "dst_id")
    for column, key in (("src_id", "source_key"), ("dst_id", "destination_key")):
        keyed = (spread_left_join(keyed, urns.withColumnRenamed("asset_id", column), [column])
                 .withColumn(key, F.coalesce("urn", F.col(column).cast("string"))).drop("urn"))
    return keyed.select("source_key", "destination_key")


def lineage_requests(sheet: DataFrame, assets: DataFrame) -> DataFrame:
    """The edges that a sheet of outside nodes asks for, one row per listed table.

    Each of a row's ``entities`` feeds the node ``name`` of type ``monitor_type`` in
    its warehouse.  Names match whatever their case and surrounding white space.
    ``reason`` says why a request can't be met; the others have both vertex keys.
    """
    requests = sheet.select(
        "seq", "warehouse_id", F.explode("entities").alias("entity"), F.lower(blank_to_null("name")).alias("name"),
        F.lower(blank_to_null("monitor_type")).alias("type")).withColumn("table", name_key("entity"))
    tables = (assets.groupBy("warehouse_id", name_key("full_table_id").alias("table"))
              .agg(F.min_by(F.coalesce("urn", F.col("asset_id").cast("string")), "asset_id").alias("source_key")))
    reason = (F.when(F.col("name").isNull(), "no name").when(F.col("type").isNull(), "no type")
              .when(F.col("source_key").isNull(), "unknown table"))
    return (spread_left_join(requests, tables, ["warehouse_id", "table"])
            .withColumn("destination_key", F.concat("warehouse_id", F.lit(URN_SEP), "type", F.lit(URN_SEP), "name"))
            .withColumn("reason", reason))


def import_lineage(requests: DataFrame, graph: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Next lineage graph: ``(snapshot, nodes, rejected)``.

    ``graph`` has a source and a destination key per edge, as :func:`keyed_edges`
    gives them.  The snapshot holds each edge once, ``added`` if the graph lacked
    it.  ``nodes`` are the outside nodes that no edge led to before.
    """
    edge = ["source_key", "destination_key"]
    accepted = requests.where("reason is null")
    snapshot = (graph.select(*edge, F.lit(False).alias("added"))
                .unionByName(accepted.select(*edge, F.lit(True).alias("added")))
                .groupBy(*edge).agg(F.bool_and("added").alias("added")))
    nodes = (accepted.select(F.col("destination_key").alias("node_key"), "name", "type", "warehouse_id").distinct()
             .join(graph.select(F.col("destination_key").alias("node_key")).distinct(), "node_key", "left_anti"))
    rejected = requests.where("reason is not null").select("seq", "warehouse_id", "entity", "name", "type", "reason")
    return snapshot, nodes, rejected
