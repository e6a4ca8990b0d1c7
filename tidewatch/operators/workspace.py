"""Workspace configuration: validation, current state, exports and import plans.

Configuration objects (domains, data products, audiences, users, blocklist
entries, exclusion windows) arrive as revisions with a JSON payload; the
current object is the latest revision with a valid payload
(:func:`tidewatch.plans.latest.current_objects`).  Exports flatten them into
the exchange layout; planners compare sheet rows with the current state and
emit one row per intended change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.names import blank_to_null, is_blank, name_key, strip_ws
from tidewatch.plans.latest import current_objects, earliest_by, is_json_object

REQUIRED_KEYS = {
    "domain": ("members",),
    "data_product": ("members",),
    "audience": ("channels",),
    "user": ("email",),
    "blocklist": ("resource_id", "target_object_type", "match_type"),
    "exclusion_window": ("resource_uuid", "start_time", "end_time"),
}
MATCH_TYPES = ("exact_match", "wildcard")
KNOWN_BLOCK_TYPES = ("project", "dataset", "schema", "table")
PLACEHOLDER_DESTINATION = "<destination warehouse name>"

MEMBERS_SCHEMA = "struct<description:string,members:array<string>>"
AUDIENCE_SCHEMA = ("struct<channels:array<struct<type:string,recipients:array<string>,"
                   "display_names:array<string>,integration_id:string>>>")
USER_SCHEMA = "struct<email:string,first_name:string,last_name:string,groups:array<string>>"
BLOCKLIST_SCHEMA = ("struct<resource_id:string,target_object_type:string,match_type:string,"
                    "project:string,dataset:string,effect:string>")
WINDOW_SCHEMA = ("struct<resource_uuid:string,scope:string,database:string,dataset:string,"
                 "full_table_id:string,start_time:string,end_time:string,reason:string,reason_type:string>")


def _key_missing(key: str):
    return F.get_json_object("payload", f"$.{key}").isNull()


def validate_workspace_objects(objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check every revision: JSON object payload, non-blank name, required
    keys per kind, allowed blocklist values.  Returns ``(rows, per_kind)``;
    per kind: rows, valid and invalid rows and whether the kind is valid."""
    checks = [F.when(is_blank("name"), F.lit("blank name"))]
    for kind, keys in REQUIRED_KEYS.items():
        for key in keys:
            checks.append(F.when((F.col("kind") == kind) & _key_missing(key), F.lit(f"missing {key}")))
    match_type = F.get_json_object("payload", "$.match_type")
    otype = F.get_json_object("payload", "$.target_object_type")
    checks.append(F.when((F.col("kind") == "blocklist") & match_type.isNotNull()
                         & ~match_type.isin(*MATCH_TYPES), F.lit("bad value")))
    warn = F.when((F.col("kind") == "blocklist") & otype.isNotNull() & ~otype.isin(*KNOWN_BLOCK_TYPES),
                  F.lit("unknown type"))
    ok_json = is_json_object(F.col("payload"))
    errors = F.when(~ok_json, F.array(F.lit("bad json"))).otherwise(
        F.array_sort(F.array_distinct(F.array_compact(F.array(*checks)))))
    warnings = F.when(~ok_json, F.array().cast("array<string>")).otherwise(
        F.array_sort(F.array_compact(F.array(warn))))
    rows = objects.select("object_id", "updated_at", "kind", errors.alias("errors"),
                          warnings.alias("warnings")).withColumn("valid", F.size("errors") == 0)
    per_kind = (rows.groupBy("kind")
                .agg(F.count("*").alias("rows"), F.count_if("valid").alias("valid_rows"),
                     F.count_if(~F.col("valid")).alias("invalid_rows"))
                .withColumn("kind_valid", F.col("invalid_rows") == 0))
    return rows, per_kind


def flatten_memberships(objects: DataFrame) -> DataFrame:
    """Current domains and data products, one row per member in order; an
    empty group keeps one row with null position and member."""
    cur = current_objects(objects, ["domain", "data_product"])
    p = F.from_json("payload", MEMBERS_SCHEMA)
    return cur.select("kind", "object_id", "name", p["description"].alias("description"),
                      F.posexplode_outer(p["members"]).alias("position", "member")).select(
        "kind", "object_id", "name", "description", F.col("position").cast("int"), "member")


def flatten_audiences(objects: DataFrame) -> DataFrame:
    """Current audiences, one row per channel with ';'-joined recipients and
    display names ('' when absent); no channels gives one blank row."""
    cur = current_objects(objects, ["audience"])
    p = F.from_json("payload", AUDIENCE_SCHEMA)
    ch = cur.select(F.col("name").alias("audience_name"),
                    F.posexplode_outer(p["channels"]).alias("position", "c"))
    return ch.select(
        "audience_name", F.col("position").cast("int"),
        F.col("c.type").alias("notification_type"),
        F.array_join("c.recipients", ";").alias("recipients"),
        F.when(F.col("c").isNotNull(), F.coalesce(F.array_join("c.display_names", ";"), F.lit("")))
        .alias("display_names"),
        F.col("c.integration_id").alias("integration_id"))


def user_roles(objects: DataFrame) -> DataFrame:
    """Email and authorization groups (as stored) of every current user."""
    cur = current_objects(objects, ["user"])
    p = F.from_json("payload", USER_SCHEMA)
    return cur.select(p["email"].alias("email"), p["groups"].alias("groups"))


def current_blocklist(objects: DataFrame) -> DataFrame:
    cur = current_objects(objects, ["blocklist"])
    p = F.from_json("payload", BLOCKLIST_SCHEMA)
    return cur.select("object_id", "name", *[p[f].alias(f) for f in (
        "resource_id", "target_object_type", "match_type", "project", "dataset", "effect")])


def current_windows(objects: DataFrame) -> DataFrame:
    cur = current_objects(objects, ["exclusion_window"])
    p = F.from_json("payload", WINDOW_SCHEMA)
    return cur.select("object_id", "name", *[p[f].alias(f) for f in (
        "resource_uuid", "scope", "database", "dataset", "full_table_id", "start_time", "end_time",
        "reason", "reason_type")])


def parse_utc(text) -> "F.Column":
    """UTC timestamp from 'YYYY-MM-DD HH:MM[:SS[.f]]' with a space or 'T'."""
    t = F.regexp_replace(strip_ws(text), "T", " ")
    return F.coalesce(F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSS")),
                      F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm")))


def window_scope():
    return (F.when(~is_blank("full_table_id"), F.lit("TABLE"))
            .when(~is_blank("dataset"), F.lit("SCHEMA"))
            .when(~is_blank("database"), F.lit("DATABASE"))
            .otherwise(F.lit("WAREHOUSE")))


def plan_exclusion_windows(objects: DataFrame, assets: DataFrame) -> DataFrame:
    """Import current exclusion windows into an empty target: scope from the
    narrowest filled field, times parsed as UTC; 'fail' for bad times or an
    unknown table, 'skip' for a repeat of a window with a smaller id, else
    'create'.  Carries the window fields for later use."""
    w = current_windows(objects).select(
        "*", window_scope().alias("derived_scope"),
        parse_utc(F.col("start_time")).alias("start_ts"), parse_utc(F.col("end_time")).alias("end_ts"))
    known = (assets.select(F.col("warehouse_id").alias("resource_uuid"),
                           name_key("full_table_id").alias("tk")).distinct()
             .withColumn("known", F.lit(True)))
    w = w.withColumn("tk", name_key("full_table_id")).join(known, ["resource_uuid", "tk"], "left")
    dup_key = ["resource_uuid", "derived_scope", "database", "dataset", "full_table_id", "start_ts", "end_ts"]
    first_id = F.min("object_id").over(Window.partitionBy(*dup_key))
    w = w.withColumn("first_id", first_id)
    bad_time = F.col("start_ts").isNull() | F.col("end_ts").isNull() | (F.col("end_ts") <= F.col("start_ts"))
    unknown = (F.col("derived_scope") == "TABLE") & F.col("known").isNull()
    action = (F.when(bad_time, "fail").when(unknown, "fail")
              .when(F.col("object_id") != F.col("first_id"), "skip").otherwise("create"))
    reason = (F.when(bad_time, "bad time").when(unknown, "unknown table")
              .when(F.col("object_id") != F.col("first_id"), "duplicate"))
    return w.select("object_id", F.col("derived_scope").alias("scope"),
                    F.col("start_ts").alias("start_time"), F.col("end_ts").alias("end_time"),
                    action.alias("action"), reason.alias("reason"),
                    "resource_uuid", "database", "dataset", "full_table_id", "reason_type")


def map_warehouses(assets: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Label each known warehouse name 'mapped' (its destination, trimmed and
    case-blind, is a known name), 'invalid_dest' or 'unmapped'."""
    spark = assets.sparkSession
    known = assets.select(F.col("warehouse_name").alias("source_name")).distinct()
    names = known.select(F.col("source_name").alias("destination"),
                         F.lower(strip_ws("source_name")).alias("dk"))
    m = F.broadcast(spark.createDataFrame(list(mapping.items()), "source_name string, dest string"))
    j = (known.join(m, "source_name", "left")
         .withColumn("dk", F.lower(strip_ws("dest")))
         .join(names.groupBy("dk").agg(F.min("destination").alias("destination")), "dk", "left"))
    status = (F.when(F.col("dest").isNull(), "unmapped")
              .when(F.col("destination").isNotNull(), "mapped").otherwise("invalid_dest"))
    return j.select("source_name", F.when(F.col("dest").isNotNull(), F.col("destination")).alias("destination"),
                    status.alias("status"))


def mapping_template(assets: DataFrame, tags: DataFrame, monitors: DataFrame,
                     existing: dict[str, str]) -> DataFrame:
    """Warehouse names an export uses (tagged assets, live monitors) plus the
    existing mapping's sources; existing destinations stay, new names get a
    placeholder."""
    spark = assets.sparkSession
    id_names = assets.select("warehouse_id", "warehouse_name").distinct()
    tagged = (assets.join(tags.select("asset_id").distinct(), "asset_id", "left_semi")
              .select(F.col("warehouse_name").alias("source_name")))
    mons = (monitors.where(~F.col("is_deleted")).select("warehouse_id").distinct()
            .join(id_names, "warehouse_id").select(F.col("warehouse_name").alias("source_name")))
    used = tagged.unionByName(mons).distinct().withColumn("used", F.lit(True))
    ex = F.broadcast(spark.createDataFrame(list(existing.items()), "source_name string, destination string"))
    j = used.join(ex, "source_name", "full_outer")
    return j.select("source_name",
                    F.coalesce("destination", F.lit(PLACEHOLDER_DESTINATION)).alias("destination"),
                    F.coalesce("used", F.lit(False)).alias("used"))


def _current_groups(objects: DataFrame, kind: str) -> DataFrame:
    """Current groups of a kind by name key -- trimmed, the smallest
    object_id when a key repeats: (gk, object_id, description)."""
    cur = current_objects(objects, [kind])
    p = F.from_json("payload", MEMBERS_SCHEMA)
    cur = cur.select(strip_ws("name").alias("gk"), "object_id", p["description"].alias("description"))
    return earliest_by(cur, ["gk"], [F.col("object_id")], ["object_id", "description"])


def _current_members(objects: DataFrame, kind: str, groups: DataFrame) -> DataFrame:
    """(gk, member, k) for the members of the chosen current groups."""
    cur = current_objects(objects, [kind])
    p = F.from_json("payload", MEMBERS_SCHEMA)
    m = cur.join(groups.select("object_id"), "object_id", "left_semi").select(
        strip_ws("name").alias("gk"), F.explode(p["members"]).alias("member"))
    return m.where(F.col("member").isNotNull()).withColumn("k", F.lower(strip_ws("member")))


def _sheet_rows(rows: DataFrame, name_col: str, desc_col: str, member_col: str) -> tuple[DataFrame, DataFrame]:
    """Sheet rows as (groups, members).  groups: one row per trimmed name
    (gk) with the first non-blank description by seq; members: distinct (gk, k) with the
    first spelling of each member."""
    r = rows.where(~is_blank(name_col)).select(
        strip_ws(name_col).alias("gk"), strip_ws(name_col).alias("name"),
        blank_to_null(desc_col).alias("description"), blank_to_null(member_col).alias("member"), "seq")
    names = earliest_by(r, ["gk"], [F.col("seq")], ["name"])
    desc = earliest_by(r.where(F.col("description").isNotNull()), ["gk"], [F.col("seq")], ["description"])
    groups = names.join(desc.withColumnRenamed("description", "sheet_description"), "gk", "left")
    members = earliest_by(r.where(F.col("member").isNotNull()).withColumn("k", F.lower("member")),
                          ["gk", "k"], [F.col("seq")], ["member"])
    return groups, members


def _group_plan(groups: DataFrame, current: DataFrame) -> DataFrame:
    j = groups.join(current, "gk", "left")
    return j.select("gk", "name", "object_id",
                    F.when(F.col("object_id").isNull(), "create").otherwise("update").alias("action"),
                    F.coalesce("sheet_description", "description").alias("new_description"))


def _with_empty_groups(plan_groups: DataFrame, members: DataFrame) -> DataFrame:
    rows = plan_groups.join(members, "gk")
    empty = (plan_groups.join(members.select("gk").distinct(), "gk", "left_anti")
             .withColumn("member", F.lit(None).cast("string"))
             .withColumn("member_action", F.lit(None).cast("string")))
    return rows.unionByName(empty).select("name", "object_id", "action", "new_description", "member",
                                          "member_action")


def plan_domains(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Domain sheet rows (domain_name, domain_description, asset_urn, seq).

    Names match exactly once trimmed.  A new name is 'create'; an existing
    one is always 'update'.  Members
    are the union of the existing ones ('keep') and the sheet's ('add'),
    compared case-blind; the description is the sheet's first non-blank
    one, else the existing one.  The plan is long: one row per (domain,
    member), and a domain left without members has one row with a null
    member, so no domain's member list is ever held in one row.
    """
    groups, sheet_members = _sheet_rows(rows, "domain_name", "domain_description", "asset_urn")
    plan_groups = _group_plan(groups, _current_groups(objects, "domain"))
    touched = plan_groups.where(F.col("object_id").isNotNull())
    existing = _current_members(objects, "domain", touched)
    existing = earliest_by(existing, ["gk", "k"], [F.col("member")], ["member"])
    members = (existing.withColumn("member_action", F.lit("keep"))
               .unionByName(sheet_members.join(existing.select("gk", "k"), ["gk", "k"], "left_anti")
                            .withColumn("member_action", F.lit("add")))
               .drop("k"))
    return _with_empty_groups(plan_groups, members)


def plan_products(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """Data product sheet rows (data_product_name, data_product_description,
    asset_urn, seq) against current products by name.

    A product with members in the sheet gets exactly those: existing ones
    are 'keep', new ones 'add', the others 'remove'.  A product without
    sheet members keeps its members.  The first non-blank description wins,
    else the existing one.  Long form, as in :func:`plan_domains`.
    """
    groups, sheet_members = _sheet_rows(rows, "data_product_name", "data_product_description", "asset_urn")
    plan_groups = _group_plan(groups, _current_groups(objects, "data_product"))
    touched = plan_groups.where(F.col("object_id").isNotNull())
    existing = _current_members(objects, "data_product", touched)
    existing = earliest_by(existing, ["gk", "k"], [F.col("member")], ["member"])
    replacing = sheet_members.select("gk").distinct()
    in_sheet = sheet_members.select("gk", "k").withColumn("listed", F.lit(True))
    old = (existing.join(in_sheet, ["gk", "k"], "left")
           .join(replacing.withColumn("replaced", F.lit(True)), "gk", "left")
           .select("gk", "k", "member",
                   F.when(F.col("replaced").isNull() | F.col("listed").isNotNull(), "keep")
                   .otherwise("remove").alias("member_action")))
    new = (sheet_members.join(existing.select("gk", "k"), ["gk", "k"], "left_anti")
           .withColumn("member_action", F.lit("add")))
    return _with_empty_groups(plan_groups, old.unionByName(new).drop("k"))


def plan_audiences(rows: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Channel rows (audience_name, notification_type, recipients,
    recipients_display_names, integration_id, seq; lists joined by ';')
    nested under each new audience name.  A channel needs a type and
    recipients; display names default to the recipients.  A name without
    such a channel still becomes an audience.  Existing names are
    skipped, never updated.  Returns ``(plan, rejected_rows)``."""
    def split_list(c):
        return F.filter(F.transform(F.split(F.coalesce(c, F.lit("")), ";"), lambda x: strip_ws(x)),
                        lambda x: x != "")
    r = rows.select(strip_ws("audience_name").alias("name"), blank_to_null("notification_type").alias("type"),
                    split_list(F.col("recipients")).alias("recipients"),
                    split_list(F.col("recipients_display_names")).alias("dn"),
                    blank_to_null("integration_id").alias("integration_id"), "seq")
    ok = F.col("type").isNotNull() & (F.size("recipients") > 0) & (F.col("name") != "")
    rejected = r.where(~ok).withColumn("reason", F.lit("channel needs a type and recipients"))
    ch = r.where(ok).select("name", "seq", F.struct(
        "type", "recipients",
        F.when(F.size("dn") > 0, F.col("dn")).otherwise(F.col("recipients")).alias("display_names"),
        "integration_id").alias("channel"))
    names = r.where(F.col("name") != "").select("name").distinct()
    nested = ch.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("seq", "channel"))).alias("cs"))
    nested = names.join(nested, "name", "left").select(
        "name", F.coalesce(F.transform("cs", lambda x: x["channel"]), F.array()).alias("channels"))
    existing = current_objects(objects, ["audience"]).select(strip_ws("name").alias("name")).distinct()
    plan = (nested.join(existing.withColumn("exists", F.lit(True)), "name", "left")
            .select("name", "channels",
                    F.when(F.col("exists"), "skip").otherwise("create").alias("action"),
                    F.when(F.col("exists"), F.lit("exists")).alias("reason")))
    return plan, rejected


BLOCK_KEY = ["resource_id", "target_object_type", "match_type", "dataset", "project"]


def _block_scope():
    t = F.col("target_object_type")
    return (F.when(t == "project", F.array().cast("array<string>"))
            .when(t == "dataset", F.array(F.coalesce("project", F.lit(""))))
            .otherwise(F.array(F.coalesce("project", F.lit("")), F.coalesce("dataset", F.lit("")))))


def plan_blocklist(rows: DataFrame, objects: DataFrame) -> DataFrame:
    """New blocklist entries by (resource, object type, match type, dataset,
    project) -- effect is not in the key; null equals ''.  Repeats within the
    sheet keep the first (by seq).  Every touched scope (per resource: () for
    projects, (project) for datasets, else (project, dataset)) is emitted
    whole: its existing entries ('keep') plus the new ones ('create')."""
    def norm(df):
        return df.select(*[F.coalesce(strip_ws(c), F.lit("")).alias(c) for c in BLOCK_KEY],
                         F.coalesce(F.lower(strip_ws("effect")), F.lit("")).alias("effect"),
                         *([F.col("seq")] if "seq" in df.columns else [F.lit(0).alias("seq")]))
    sheet = earliest_by(norm(rows), BLOCK_KEY, [F.col("seq")], ["effect"])
    existing = norm(current_blocklist(objects)).drop("seq")
    new = sheet.join(existing.select(*BLOCK_KEY), BLOCK_KEY, "left_anti")
    scope = ["resource_id", "scope_type", "scope"]

    def scoped(df):
        return df.withColumn("scope_type", F.when(F.col("target_object_type") == "project", "project")
                             .when(F.col("target_object_type") == "dataset", "dataset").otherwise("table")
                             ).withColumn("scope", _block_scope())
    new_s, old_s = scoped(new), scoped(existing)
    touched = new_s.select(*scope).distinct()
    kept = old_s.join(touched, scope, "left_semi").withColumn("action", F.lit("keep"))
    return (kept.unionByName(new_s.withColumn("action", F.lit("create")))
            .select(*BLOCK_KEY, "effect", "scope", "action"))
