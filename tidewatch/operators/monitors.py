"""Monitor fleet: selection, statistics, duplicates, naming and change plans.

``monitor_defs`` holds hand-made monitors (namespace 'ui') and code-managed
ones; ``kind`` tells monitors from rules.  Every planner returns a DataFrame
of intended changes and writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.operators.tags import tagged_assets
from tidewatch.plans.sequences import positions_in_group

DEDUPE_SPEC_FIELDS = ("table", "timestamp_field", "lookback_days", "aggregation_interval",
                      "connection_id", "use_important_fields", "use_partition_filter", "metric")
PROMOTION_TAG = "ready_for_promotion"
PROMOTION_DROPPED_TAGS = ("ready_for_promotion", "team")


def live(monitors: DataFrame) -> DataFrame:
    return monitors.where(~F.col("is_deleted"))


def _any_contains(arr, text: str):
    return F.exists(F.coalesce(arr, F.array().cast("array<string>")), lambda e: e.contains(text))


def select_monitors(monitors: DataFrame, types=None, warehouse_id=None, namespace=None,
                    audiences=None, tags=None, managed=None, replaces_default=None,
                    tables=None) -> DataFrame:
    """Live monitors passing every given filter.  List filters match when any
    element matches; a tag filter is 'name' (matches on name) or 'name=value';
    ``tables`` matches monitors with an entity among those names (trimmed,
    case-blind)."""
    df = live(monitors)
    if tables is not None:
        keys = F.array(*[F.lit(t.strip().lower()) for t in tables])
        df = df.where(F.exists(F.coalesce("entities", F.array().cast("array<string>")),
                               lambda e: F.array_contains(keys, F.lower(F.regexp_replace(e, r"^\s+|\s+$", "")))))
    if types is not None:
        df = df.where(F.col("monitor_type").isin(list(types)))
    if warehouse_id is not None:
        df = df.where(F.col("warehouse_id") == warehouse_id)
    if namespace is not None:
        df = df.where(F.col("namespace") == namespace)
    if audiences is not None:
        df = df.where(F.arrays_overlap("audiences", F.array(*[F.lit(a) for a in audiences])))
    if tags is not None:
        def tag_matches(t):
            conds = []
            for spec in tags:
                if "=" in spec:
                    n, v = spec.split("=", 1)
                    conds.append((t["name"] == n) & (t["value"] == v))
                else:
                    conds.append(t["name"] == spec)
            out = conds[0]
            for c in conds[1:]:
                out = out | c
            return out
        df = df.where(F.exists("tags", tag_matches))
    if managed is not None:
        df = df.where(F.col("is_managed") == F.lit(managed))
    if replaces_default is not None:
        df = df.where(F.col("replaces_default") == F.lit(replaces_default))
    return df.select("monitor_id", "name", "monitor_type", "namespace", "warehouse_id")


def monitors_touching_asset(monitors: DataFrame, text: str, warehouse_id: str) -> DataFrame:
    """Unpaused live rules (any warehouse) whose entities or query entities
    contain ``text``, and unpaused live 'ui' monitors of ``warehouse_id`` whose
    entities contain it (case-sensitive substring)."""
    base = live(monitors).where(~F.col("is_paused"))
    query_hit = F.exists(F.coalesce("queries", F.array().cast(
        "array<struct<name:string,warehouse_id:string,sql:string,entities:array<string>>>")),
        lambda q: _any_contains(q["entities"], text))
    rules = base.where((F.col("kind") == "rule") & (_any_contains(F.col("entities"), text) | query_hit))
    ui = base.where((F.col("kind") == "monitor") & (F.col("namespace") == "ui")
                    & (F.col("warehouse_id") == warehouse_id) & _any_contains(F.col("entities"), text))
    return rules.unionByName(ui).select("monitor_id", "kind", "monitor_type").distinct()


def monitor_stats(monitors: DataFrame, runs: DataFrame, events: DataFrame) -> DataFrame:
    """Per live rule and unpaused live monitor: latest run status and time
    ('UNAVAILABLE' without a run or status) and latest incident."""
    listed = live(monitors).where((F.col("kind") == "rule")
                                  | ((F.col("kind") == "monitor") & ~F.col("is_paused")))
    last_run = runs.groupBy("monitor_id").agg(F.max_by(
        F.struct("status", "run_time"), F.struct("run_time", "run_id")).alias("r"))
    last_inc = (events.where(F.col("monitor_id").isNotNull()).groupBy("monitor_id")
                .agg(F.max_by(F.struct("incident_id", "event_time"),
                              F.struct("event_time", "event_id")).alias("i")))
    return (listed.select("monitor_id", "name", "monitor_type")
            .join(last_run, "monitor_id", "left").join(last_inc, "monitor_id", "left")
            .select("monitor_id", "name", "monitor_type",
                    F.coalesce(F.upper("r.status"), F.lit("UNAVAILABLE")).alias("last_status"),
                    F.col("r.run_time").alias("last_run_time"),
                    F.col("i.incident_id").alias("last_incident_id"),
                    F.col("i.event_time").alias("last_incident_time")))


def dedupe_metric_monitors(monitors: DataFrame) -> DataFrame:
    """Live STATS monitors grouped by their eight spec keys (null equals null,
    a null spec is its own group); the largest seq of a group is kept."""
    stats = live(monitors).where(F.col("monitor_type") == "STATS")
    spec_key = F.to_json(F.struct(*[F.col("spec")[f].alias(f) for f in DEDUPE_SPEC_FIELDS]))
    gkey = F.when(F.col("spec").isNull(), F.concat(F.lit("#"), F.col("monitor_id"))).otherwise(spec_key)
    keyed = stats.select("monitor_id", "seq", gkey.alias("g"))
    groups = keyed.groupBy("g").agg(F.max_by("monitor_id", "seq").alias("kept_id"),
                                    F.count("*").alias("group_size"))
    return (keyed.join(groups, "g")
            .select("monitor_id",
                    F.when(F.col("monitor_id") == F.col("kept_id"), "keep").otherwise("delete").alias("action"),
                    "kept_id", "group_size"))


def namespace_slug(ns):
    return F.translate(ns, ": ", "-_")


def name_monitors(monitors: DataFrame) -> DataFrame:
    """Stable names for unnamed monitors: type, namespace slug and 8 hex of the
    MD5 of 'description:warehouse:type:index', index being the 0-based seq
    position within (namespace, type), numbered without gathering a
    namespace into one task (:func:`tidewatch.plans.sequences.positions_in_group`)."""
    t = F.lower("monitor_type")
    ranked = positions_in_group(monitors, ["namespace", "monitor_type"], ["seq", "monitor_id"])
    idx = F.col("position").cast("string")
    text = F.concat_ws(":", F.coalesce("description", F.lit("None")), F.col("warehouse_id"), t, idx)
    named = ranked.select("monitor_id", "name", F.concat(
        t, F.lit("_"), namespace_slug(F.col("namespace")), F.lit("_"), F.substring(F.md5(text), 1, 8)
    ).alias("new_name"))
    return named.where(F.col("name").isNull()).select("monitor_id", "new_name")


def with_names(monitors: DataFrame) -> DataFrame:
    """The monitors, unnamed ones under their generated name."""
    return (monitors.join(name_monitors(monitors), "monitor_id", "left")
            .withColumn("name", F.coalesce("name", "new_name")).drop("new_name"))


def renumber_monitors(monitors: DataFrame, key: str) -> DataFrame:
    """Unique names for named monitors before moving them between namespaces:
    within each namespace and section (lower-cased type), the named monitors
    in seq order become '<section>_<key>_<n>', n counting from 1.  Unnamed
    monitors keep no name."""
    named = positions_in_group(monitors.where(F.col("name").isNotNull()), ["namespace", "monitor_type"],
                               ["seq", "monitor_id"])
    n = (F.col("position") + 1).cast("string")
    return named.select("monitor_id", F.col("name").alias("old_name"),
                        F.concat_ws("_", F.lower("monitor_type"), F.lit(key), n).alias("new_name"))


def promote_monitors(monitors: DataFrame, target: str) -> DataFrame:
    """Hand-made monitors tagged ready_for_promotion, renamed 'promoted_' + 8 hex
    of the MD5 of their id, with the promotion and team tags removed; 'skip'
    when the target namespace already has that name for the type."""
    lv = live(monitors)
    cand = lv.where((F.col("namespace") == "ui")
                    & F.exists("tags", lambda t: t["name"] == PROMOTION_TAG))
    out = cand.select("monitor_id", "monitor_type",
                      F.concat(F.lit("promoted_"), F.substring(F.md5("monitor_id"), 1, 8)).alias("new_name"),
                      F.filter("tags", lambda t: ~t["name"].isin(*PROMOTION_DROPPED_TAGS)).alias("tags"))
    existing = (lv.where((F.col("namespace") == target) & F.col("name").isNotNull())
                .select("monitor_type", F.col("name").alias("new_name")).distinct()
                .withColumn("exists", F.lit(True)))
    return (out.join(existing, ["monitor_type", "new_name"], "left")
            .select("monitor_id", "monitor_type", "new_name", "tags",
                    F.when(F.col("exists"), "skip").otherwise("create").alias("action")))


def warehouse_names(assets: DataFrame) -> DataFrame:
    """Distinct (warehouse_id, warehouse_name) pairs of the catalog."""
    return assets.select("warehouse_id", "warehouse_name").distinct()


def mapping_frame(spark: SparkSession, mapping: dict[str, str]) -> DataFrame:
    return spark.createDataFrame(list(mapping.items()), "source_name string, destination string")


def remap_monitors(monitors: DataFrame, assets: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rewrite each monitor's warehouse through a name mapping, applied once
    (never chained); unmapped and unknown warehouses stay."""
    spark = monitors.sparkSession
    wh = warehouse_names(assets)
    by_id = wh.groupBy("warehouse_id").agg(F.min("warehouse_name").alias("old_name"))
    by_name = wh.groupBy("warehouse_name").agg(F.min("warehouse_id").alias("new_warehouse_id"))
    m = F.broadcast(mapping_frame(spark, mapping))
    out = (monitors.select("monitor_id", "warehouse_id").join(by_id, "warehouse_id", "left")
           .join(m, F.col("old_name") == m["source_name"], "left")
           .withColumn("new_name", F.coalesce("destination", "old_name"))
           .join(by_name, F.col("new_name") == by_name["warehouse_name"], "left"))
    return out.select("monitor_id", "old_name", "new_name", "new_warehouse_id",
                      (~F.col("old_name").eqNullSafe(F.col("new_name"))).alias("changed"))


def copy_monitors_by_tag(monitors: DataFrame, assets: DataFrame, tags: DataFrame,
                         key: str = "tier", source: str = "silver",
                         destination: str = "gold") -> DataFrame:
    """Repoint live 'ui' monitors' entities from source-tagged tables to their
    partner: the live destination-tagged asset with the same table_name and
    smallest seq.  Unpaired entities give no rows."""
    src = assets.join(tagged_assets(tags, key, source), "asset_id", "left_semi").select(
        "asset_id", "table_name", "seq", F.lower("full_table_id").alias("k"))
    dst = (assets.where(~F.col("is_deleted"))
           .join(tagged_assets(tags, key, destination), "asset_id", "left_semi")
           .groupBy("table_name")
           .agg(F.min_by(F.struct("full_table_id", "warehouse_id", "seq"), F.col("seq")).alias("p")))
    pairs = (src.join(dst, "table_name")
             .groupBy("k").agg(F.min_by("p", F.struct(F.col("p.seq"), F.col("seq"))).alias("p")))
    ents = (live(monitors).where((F.col("kind") == "monitor") & (F.col("namespace") == "ui"))
            .select("monitor_id", F.posexplode("entities").alias("position", "old_entity")))
    return (ents.join(pairs, F.lower(ents["old_entity"]) == pairs["k"])
            .select("monitor_id", F.col("position").cast("int"), "old_entity",
                    F.col("p.full_table_id").alias("new_entity"),
                    F.col("p.warehouse_id").alias("new_warehouse_id")))


def clone_metric_monitors(monitors: DataFrame, warehouse_id: str, prefix: str, n: int,
                          as_of: dt.datetime) -> DataFrame:
    """The first ``n`` live STATS monitors (by seq) outside ``warehouse_id``
    cloned onto ``prefix`` + table; the i-th starts at as_of + 3*i minutes
    and its original is stopped."""
    cand = (live(monitors).where((F.col("monitor_type") == "STATS")
                                 & (F.col("warehouse_id") != warehouse_id))
            .orderBy("seq").limit(n))
    w = Window.orderBy("seq")
    pos = (F.row_number().over(w) - 1).cast("int")
    return (cand.select("monitor_id", "seq", F.col("spec.table").alias("table"))
            .withColumn("position", pos)
            .select("monitor_id", "position", F.concat(F.lit(prefix), "table").alias("new_table"),
                    (F.lit(as_of) + F.make_dt_interval(mins=F.col("position") * 3)).alias("new_start")))


def plan_monitor_removal(monitors: DataFrame, mode: str = "without_tag", keep_tag: str = "team",
                         name: str | None = None, action: str = "delete",
                         ids: DataFrame | None = None) -> DataFrame:
    """Delete or pause live monitors lacking ``keep_tag`` ('ui' monitors only),
    in audience ``name``, in namespace ``name``, or listed in ``ids`` (a
    DataFrame with a monitor_id column, matched by a semi-join so the list
    may be any size).  Paused ones are included."""
    lv = live(monitors)
    if mode == "without_tag":
        sel = lv.where((F.col("kind") == "monitor") & (F.col("namespace") == "ui")
                       & ~F.exists("tags", lambda t: t["name"] == keep_tag))
    elif mode == "audience":
        sel = lv.where(F.array_contains("audiences", name))
    elif mode == "namespace":
        sel = lv.where(F.col("namespace") == name)
    elif mode == "ids":
        if ids is None:
            raise ValueError("mode 'ids' needs the ids to remove")
        sel = lv.join(ids.select("monitor_id").distinct(), "monitor_id", "left_semi")
    else:
        raise ValueError(f"unknown mode {mode!r}")
    if action not in ("delete", "pause"):
        raise ValueError(f"unknown action {action!r}")
    return sel.select("monitor_id", "name", F.lit(action).alias("action"))


def plan_namespace_move(monitors: DataFrame, source: str, target: str) -> DataFrame:
    """Move live monitors of ``source`` to ``target``; a same-type, same-name
    live monitor in the target makes the move 'fail' with 'name clash'."""
    lv = live(monitors)
    clash = (lv.where((F.col("namespace") == target) & F.col("name").isNotNull())
             .select("monitor_type", "name").distinct().withColumn("clash", F.lit(True)))
    moving = lv.where(F.col("namespace") == source).select("monitor_id", "monitor_type", "name")
    j = moving.join(clash, ["monitor_type", "name"], "left")
    return j.select("monitor_id",
                    F.when(F.col("clash"), "fail").otherwise("update").alias("action"),
                    F.when(F.col("clash"), F.lit(None).cast("string")).otherwise(F.lit(target))
                    .alias("new_namespace"),
                    F.when(F.col("clash"), F.lit("name clash")).alias("reason"))


SPEC_COLUMNS = ("monitor_type", "warehouse_id", "description", "entities", "audiences", "schedule",
                "spec", "queries", "comparisons")


def plan_monitor_sync(desired: DataFrame, existing: DataFrame, namespace: str) -> DataFrame:
    """Compare desired specs with the live monitors of one namespace by name:
    new is 'create', changed is 'update', missing is 'delete', equal 'skip'.
    Both sides carry the columns of ``monitor_defs``; tags compare too.  Unnamed
    monitors first get their generated name."""
    cols = [c for c in SPEC_COLUMNS + ("tags",) if c in desired.columns and c in existing.columns]
    d = with_names(desired).select("name", F.struct(*cols).alias("d_spec"))
    e = (live(with_names(existing.where(F.col("namespace") == namespace)))
         .select("name", "monitor_id", F.to_json(F.struct(*cols)).alias("e_json")))
    d = d.withColumn("d_json", F.to_json("d_spec")).drop("d_spec")
    j = d.join(e, "name", "full_outer")
    action = (F.when(F.col("monitor_id").isNull(), "create")
              .when(F.col("d_json").isNull(), "delete")
              .when(F.col("d_json") != F.col("e_json"), "update")
              .otherwise("skip"))
    return j.select(F.lit(namespace).alias("namespace"), "name", "monitor_id", action.alias("action"))
