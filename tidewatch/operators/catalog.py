"""Catalog operators: filters, name resolution, set differences and plans.

Catalog assets are keyed by ``asset_id``; names from other tables are matched
case- and padding-blind with :func:`tidewatch.functions.names.name_key`.
Plans are DataFrames of intended changes; nothing here writes to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.names import entity_parts, is_blank, name_key, safe_name, strip_ws
from tidewatch.functions.sizing import broadcast_if_small
from tidewatch.operators.lineage import is_report, watched_table_keys
from tidewatch.plans.latest import current_objects

SIZE_COLLECTION_TYPES = ("TABLE", "EXTERNAL", "MATERIALIZED VIEW")
MAX_RULES_PER_SCHEMA = 100
MAPPING_URL = "https://app.obs.example/assets/"


def live(assets: DataFrame) -> DataFrame:
    return assets.where(~F.col("is_deleted"))


def select_assets(assets: DataFrame, warehouse_name: str | None = None, project: str | None = None,
                  dataset: str | None = None, search: str | None = None,
                  monitored: bool | None = None, domain: str | None = None,
                  objects: DataFrame | None = None) -> DataFrame:
    """Live assets passing every given filter (absent filters are skipped).
    ``search`` is a case-insensitive substring of full_table_id; ``domain``
    keeps members of the current domain of that name (trimmed, case-blind),
    read from the configuration ``objects``."""
    df = live(assets)
    if domain is not None:
        if objects is None:
            raise ValueError("a domain filter needs the configuration objects")
        doms = current_objects(objects, ["domain"]).where(name_key("name") == domain.strip().lower())
        members = (doms.select(F.explode(F.from_json("payload", "struct<members:array<string>>")["members"])
                               .alias("m")).select(F.lower("m").alias("k")).distinct())
        df = df.withColumn("k", F.lower("urn")).join(members, "k", "left_semi").drop("k")
    if warehouse_name is not None:
        df = df.where(F.col("warehouse_name") == warehouse_name)
    if project is not None:
        df = df.where(F.col("project") == project)
    if dataset is not None:
        df = df.where(F.col("dataset") == dataset)
    if search is not None:
        df = df.where(F.lower("full_table_id").contains(search.lower()))
    if monitored is not None:
        df = df.where(F.col("is_monitored") == F.lit(monitored))
    return df.select("asset_id", "urn", "full_table_id", "warehouse_name", "project", "dataset",
                     "table_type", "is_monitored")


def resolve_incident_tables(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Each distinct incident table name with the catalog assets it matches
    (trimmed, case-blind); an unmatched name keeps one row with nulls."""
    names = (events.where(F.col("table_name").isNotNull()).select("table_name").distinct()
             .withColumn("k", name_key("table_name")))
    keys = assets.select("asset_id", "urn", name_key("full_table_id").alias("k"))
    return (names.join(keys, "k", "left")
            .select("table_name", "asset_id", "urn", F.col("asset_id").isNotNull().alias("matched")))


def first_asset_per_name(assets: DataFrame) -> DataFrame:
    """(warehouse_id, k, asset_id, urn, full_table_id) with k the lower-cased
    full_table_id; the smallest asset_id wins when several share a name."""
    return (assets.groupBy("warehouse_id", F.lower("full_table_id").alias("k"))
            .agg(F.min_by(F.struct("asset_id", "urn", "full_table_id"), F.col("asset_id")).alias("a"))
            .select("warehouse_id", "k", "a.asset_id", "a.urn", "a.full_table_id"))


def normalize_monitor_entities(monitors: DataFrame, assets: DataFrame) -> DataFrame:
    """One row per monitor entity: its parts, a safe name, and the urn of the
    matching asset in the monitor's warehouse."""
    ents = monitors.select("monitor_id", "warehouse_id",
                           F.posexplode("entities").alias("position", "entity"))
    e = name_key("entity")
    project, dataset, table = entity_parts(e)
    parts = ents.select("monitor_id", "warehouse_id", F.col("position").cast("int"), "entity",
                        project.alias("project"), dataset.alias("dataset"),
                        table.alias("table_name"), safe_name(e).alias("safe_name"),
                        e.alias("k"))
    lookup = first_asset_per_name(assets).select("warehouse_id", "k", "urn")
    return (parts.join(lookup, ["warehouse_id", "k"], "left")
            .select("monitor_id", "position", "entity", "project", "dataset", "table_name",
                    "safe_name", "urn"))


def link_same_name_assets(assets: DataFrame, source_a: str = "core_prod:staging",
                          source_b: str = "core_dev:staging") -> DataFrame:
    """Pair live assets of two schemas by exact table_name (partner: smallest
    seq in ``source_b``) and emit a cross-reference description both ways."""
    la = live(assets)
    schema = F.concat_ws(":", "project", "dataset")
    a = la.where(schema == source_a).select(F.col("asset_id").alias("a_id"), F.col("urn").alias("a_urn"),
                                            "table_name")
    b = (la.where(schema == source_b)
         .groupBy("table_name")
         .agg(F.min_by(F.struct("asset_id", "urn"), F.col("seq")).alias("b"))
         .select("table_name", F.col("b.asset_id").alias("b_id"), F.col("b.urn").alias("b_urn")))
    pairs = a.join(b, "table_name")
    prefix = F.lit("### Mapping: " + MAPPING_URL)
    return (pairs.select(F.col("a_id").alias("asset_id"), F.col("b_id").alias("linked_asset_id"),
                         F.concat(prefix, "b_urn").alias("description"))
            .unionByName(pairs.select(F.col("b_id").alias("asset_id"), F.col("a_id").alias("linked_asset_id"),
                                      F.concat(prefix, "a_urn").alias("description"))))


def domain_member_keys(objects: DataFrame) -> DataFrame:
    """Lower-cased member urns of current domains."""
    domains = current_objects(objects, ["domain"])
    return (domains.select(F.explode(F.from_json("payload", "struct<members:array<string>>")["members"])
                           .alias("m"))
            .select(F.lower("m").alias("urn_key")).distinct())


def plan_mute_by_domain(assets: DataFrame, objects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Mute unmuted non-report tables in no domain; unmute muted ones in a domain.

    Returns ``(plan, counts)``; counts per warehouse: to_mute,
    unmuted_in_domain, all_unmuted, to_unmute.
    """
    members = domain_member_keys(objects).withColumn("in_domain", F.lit(True))
    considered = (live(assets).where(~is_report())
                  .withColumn("urn_key", F.lower("urn"))
                  .join(members, "urn_key", "left")
                  .withColumn("in_domain", F.coalesce("in_domain", F.lit(False))))
    action = (F.when(~F.col("is_muted") & ~F.col("in_domain"), F.lit("mute"))
              .when(F.col("is_muted") & F.col("in_domain"), F.lit("unmute")))
    marked = considered.withColumn("action", action)
    plan = (marked.where(F.col("action").isNotNull())
            .select("asset_id", "warehouse_id", "full_table_id", "action"))
    counts = marked.groupBy("warehouse_id").agg(
        F.count_if(F.col("action") == "mute").alias("to_mute"),
        F.count_if(~F.col("is_muted") & F.col("in_domain")).alias("unmuted_in_domain"),
        F.count_if(~F.col("is_muted")).alias("all_unmuted"),
        F.count_if(F.col("action") == "unmute").alias("to_unmute"))
    return plan, counts


def plan_unmute(assets: DataFrame, warehouse_name: str = "lakehouse-prod") -> DataFrame:
    """Every muted live non-report asset of one warehouse, for review."""
    return (live(assets)
            .where((F.col("warehouse_name") == warehouse_name) & F.col("is_muted") & ~is_report())
            .select("asset_id", F.lower("full_table_id").alias("name_lower"),
                    F.lit("unmute").alias("action")))


def plan_size_collection(assets: DataFrame, enable: bool = True) -> DataFrame:
    """Monitored tables whose size collection differs from the goal ``enable``."""
    return (live(assets)
            .where(F.col("is_monitored") & F.col("table_type").isin(*SIZE_COLLECTION_TYPES)
                   & (F.col("has_size_collection") != F.lit(enable)))
            .select("asset_id", "full_table_id", F.lit(enable).alias("new_value")))


def build_monitoring_rules(assets: DataFrame, max_rules: int = MAX_RULES_PER_SCHEMA,
                           enable: bool = True) -> DataFrame:
    """Group monitored table ids by schema into include rules; a schema needing
    more than ``max_rules`` rules fails (its tables are still listed).  With
    ``enable`` false every schema gets an empty rule list, which switches its
    monitoring rules off."""
    ids = (live(assets).where(F.col("is_monitored") & (F.col("table_type") == "TABLE"))
           .select("warehouse_id", strip_ws("full_table_id").alias("tid")))
    parts = ids.select("warehouse_id", F.substring_index("tid", ".", 1).alias("schema_name"),
                       F.regexp_extract("tid", r"^[^.]*\.(.*)$", 1).alias("table_part"), "tid")
    if not enable:
        return (parts.select("warehouse_id", "schema_name").distinct()
                .select("warehouse_id", "schema_name", F.lit(0).cast("bigint").alias("rule_count"),
                        F.array().cast("array<string>").alias("tables"), F.lit("ok").alias("status")))
    return (parts.groupBy("warehouse_id", "schema_name")
            .agg(F.count_distinct("tid").alias("rule_count"),
                 F.array_sort(F.collect_set("table_part")).alias("tables"))
            .withColumn("status", F.when(F.col("rule_count") <= max_rules, F.lit("ok"))
                        .otherwise(F.lit("fail"))))


_LEVEL = {"project": 1, "dataset": 2, "schema": 2, "table": 3, "view": 3}


def blocklist_rules(objects: DataFrame) -> DataFrame:
    """Current blocklist objects as rules.  The object name is ``type:pattern``;
    the pattern is matched against the asset's project, dataset or table name
    according to the rule's type."""
    schema = ("struct<resource_id:string,target_object_type:string,match_type:string,"
              "project:string,dataset:string,effect:string>")
    cur = current_objects(objects, ["blocklist"])
    p = F.from_json("payload", schema)
    level = F.create_map(*[x for k, v in _LEVEL.items() for x in (F.lit(k), F.lit(v))])
    return cur.select(
        F.col("name").alias("rule_name"),
        p["resource_id"].alias("resource_id"), p["target_object_type"].alias("otype"),
        p["match_type"].alias("match_type"), F.when(~is_blank(p["project"]), p["project"]).alias("r_project"),
        F.when(~is_blank(p["dataset"]), p["dataset"]).alias("r_dataset"),
        F.coalesce(F.lower(strip_ws(p["effect"])), F.lit("")).isin("", "block").alias("is_block"),
        F.regexp_extract("name", r"^[^:]*:(.*)$", 1).alias("pattern"),
    ).withColumn("level", F.try_element_at(level, F.col("otype")))


def _like_pattern(p):
    escaped = F.regexp_replace(p, r"([\\%_])", r"\\$1")
    return F.regexp_replace(escaped, r"\*", "%")


def _pattern_key(pattern, match_type):
    """What a matching name must hold: all of it, a beginning, an ending or an inner part of up to three letters."""
    head, tail = F.substring_index(pattern, "*", 1), F.substring_index(pattern, "*", -1)
    inner = F.regexp_extract(pattern, r"\*([^*]{3})", 1)
    return (F.when(match_type == "exact_match", F.concat(F.lit("="), pattern))
            .when(~F.contains(pattern, F.lit("*")), F.concat(F.lit("="), pattern))
            .when(head != "", F.concat(F.lit("^"), F.left(head, F.lit(3))))
            .when(tail != "", F.concat(F.lit("$"), F.right(tail, F.lit(3))))
            .when(inner != "", F.concat(F.lit("~"), inner))
            .otherwise("*"))


def _name_keys(name, kinds: set[str]):
    """The keys of these kinds that a pattern matching this name can have."""
    keys = {"=": [F.array(F.concat(F.lit("="), name))],
            "^": [F.transform(F.sequence(F.lit(1), F.lit(3)), lambda n: F.concat(F.lit("^"), F.left(name, n)))],
            "$": [F.transform(F.sequence(F.lit(1), F.lit(3)), lambda n: F.concat(F.lit("$"), F.right(name, n)))],
            "~": [F.transform(F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1))),
                              lambda n: F.concat(F.lit("~"), F.substring(name, n, F.lit(3))))],
            "*": [F.array(F.lit("*"))]}
    return F.array_distinct(F.concat(F.array().cast("array<string>"), *[k for kind in sorted(kinds) for k in keys[kind]]))


def apply_collection_rules(assets: DataFrame, objects: DataFrame) -> DataFrame:
    """Per asset: collected or not, and the winning blocklist rule.

    A rule covers an asset of its warehouse when its pattern matches the
    field its type names (exact or '*' wildcard, case-sensitive) and its
    project / dataset, when given, are equal.  The narrowest covering type
    wins, then block over allow, then the smallest name.

    Patterns are indexed by the letters they begin with, end with or hold, so
    a name only meets rules that share some of its letters.  Each distinct name
    of a warehouse is matched once.
    """
    rules = blocklist_rules(objects).where(F.col("level").isNotNull() & (F.col("pattern") != "")).withColumns({
        "like_pattern": _like_pattern(F.col("pattern")), "key": _pattern_key(F.col("pattern"), F.col("match_type"))})
    rules = rules.where(F.col("match_type").isin("exact_match", "wildcard")).checkpoint()
    kinds = {r.kind for r in rules.select(F.left("key", F.lit(1)).alias("kind")).distinct().collect()}
    a = assets.select("asset_id", "warehouse_id", "project", "dataset", F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(c).alias("name"))
        for level, c in enumerate(("project", "dataset", "table_name"), 1)])).alias("part")).select("*", "part.*").drop("part")
    names = a.select("warehouse_id", "level", "name").distinct()
    matches = (names.withColumn("key", F.explode(_name_keys(F.col("name"), kinds)))
               .join(broadcast_if_small(rules.withColumnRenamed("resource_id", "warehouse_id")), ["warehouse_id", "level", "key"])
               .where(F.when(F.col("match_type") == "exact_match", F.col("name") == F.col("pattern"))
                      .otherwise(F.expr("name like like_pattern")))
               .select("warehouse_id", "level", "name", "r_project", "r_dataset", "rule_name", "is_block"))
    # Of rules with the same scope for the same name only the winner is needed.
    order = F.struct((-F.col("level")).alias("level"), ~F.col("is_block"), "rule_name")
    matches = (matches.groupBy("warehouse_id", "level", "name", "r_project", "r_dataset")
               .agg(F.min_by(F.struct("rule_name", "is_block"), order).alias("w")).select("*", "w.*").drop("w"))
    covered = a.join(matches, ["warehouse_id", "level", "name"]).where(
        ((F.col("level") < 2) | F.col("r_project").isNull() | (F.col("r_project") == F.col("project")))
        & ((F.col("level") < 3) | F.col("r_dataset").isNull() | (F.col("r_dataset") == F.col("dataset"))))
    winner = covered.groupBy("asset_id").agg(F.min_by(F.struct("rule_name", "is_block"), order).alias("w"))
    return (assets.select("asset_id").join(winner, "asset_id", "left")
            .select("asset_id", F.coalesce(~F.col("w.is_block"), F.lit(True)).alias("collected"),
                    F.col("w.rule_name").alias("rule_name")))


def tag_key_assets(assets: DataFrame, key: str = "Key Asset Score") -> DataFrame:
    """Tag rows carrying each live asset's importance, rounded half up to one
    decimal and written with one digit after the point."""
    rounded = F.round(F.col("importance").cast("decimal(38,18)"), 1).cast("decimal(38,1)")
    return (live(assets).where(F.col("importance").isNotNull())
            .select("asset_id", "full_table_id", F.lit(key).alias("tag_key"),
                    rounded.cast("string").alias("tag_value")))


def unmonitored_important_assets(assets: DataFrame, monitors: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most important live non-report assets no live monitor
    watches (ties by asset_id), ranked from 1."""
    watched = watched_table_keys(monitors).select("table_key").distinct()
    cand = (live(assets).where(F.col("importance").isNotNull() & ~is_report())
            .withColumn("table_key", name_key("full_table_id"))
            .join(watched, "table_key", "left_anti"))
    top_rows = cand.orderBy(F.col("importance").desc(), F.col("asset_id").asc()).limit(top)
    w = Window.orderBy(F.col("importance").desc(), F.col("asset_id").asc())
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "asset_id",
                           "full_table_id", "importance")


def warehouse_coverage_summary(assets: DataFrame, monitors: DataFrame, events: DataFrame) -> DataFrame:
    """Per warehouse, over live non-report assets: tables, tables flagged as
    monitored, tables a live monitor names (entities or query entities),
    muted tables, tables with an open incident, and the watched share in
    percent (half up to two decimals).  Every input is reduced to distinct
    table keys before it meets the catalog."""
    from tidewatch.operators.incidents import open_table_events
    watched = watched_table_keys(monitors).select("table_key").distinct().withColumn("watched", F.lit(True))
    incident = (open_table_events(events).select("table_key").distinct()
                .withColumn("open_incident", F.lit(True)))
    a = (live(assets).where(~is_report())
         .select("warehouse_name", "is_monitored", "is_muted", name_key("full_table_id").alias("table_key"))
         .join(watched, "table_key", "left").join(incident, "table_key", "left"))
    per = a.groupBy("warehouse_name").agg(
        F.count("*").alias("tables"),
        F.count_if("is_monitored").alias("flagged_monitored"),
        F.count_if(F.coalesce("watched", F.lit(False))).alias("watched_tables"),
        F.count_if("is_muted").alias("muted_tables"),
        F.count_if(F.coalesce("open_incident", F.lit(False))).alias("tables_with_open_incidents"))
    pct = F.round(F.col("watched_tables").cast("decimal(38,10)") * 100 / F.col("tables"), 2).cast("double")
    return per.withColumn("watched_pct", pct)
