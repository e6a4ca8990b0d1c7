"""Tags: current tag state, exports, import plans and coverage.

A tag entity is (asset_id, field_name, key) where field_name is null for a
table-level tag (compared null-safely) and the key is trimmed with its case
kept.  The feed ``tag_assignments`` is ordered by ``seq``; the state keeps the
latest row per entity.  Values are trimmed and blank values are null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.names import blank_to_null, field_urn, is_blank, name_key, strip_ws
from tidewatch.operators.lineage import is_report
from tidewatch.plans.apply import apply_plan
from tidewatch.plans.latest import latest_by

ENTITY = ["asset_id", "field_name", "tag_key"]


def _keyed(tags: DataFrame) -> DataFrame:
    return tags.withColumn("tag_key", strip_ws("tag_key"))


def tag_state(tags: DataFrame) -> DataFrame:
    """Current tag state: per entity the row with the largest seq (copies
    share seq), blank keys dropped, value trimmed with '' as null."""
    k = _keyed(tags).where(F.col("tag_key") != "")
    latest = latest_by(k, ENTITY, [F.col("seq")], ["tag_value", "source", "assigned_at"])
    return latest.select(*ENTITY, blank_to_null("tag_value").alias("tag_value"), "source",
                         "assigned_at")


def export_tags(tags: DataFrame, assets: DataFrame) -> DataFrame:
    """Distinct table-level tags of live assets with warehouse name and asset
    type ('view' when the table type contains VIEW); null values become ''.
    Keys and values are kept exactly as written."""
    live = assets.where(~F.col("is_deleted")).select(
        "asset_id", "warehouse_name", "full_table_id",
        F.when(F.col("table_type").contains("VIEW"), F.lit("view")).otherwise(F.lit("table"))
        .alias("asset_type"))
    t = tags.where(F.col("field_name").isNull()).select("asset_id", "tag_key",
                                                        F.coalesce("tag_value", F.lit("")).alias("tag_value"))
    return (t.join(live, "asset_id")
            .select("warehouse_name", "full_table_id", "asset_type", "tag_key", "tag_value")
            .distinct())


def tag_import_sides(tags: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(existing, desired, quarantine) of a tag import.

    existing: per entity the latest row of any source but 'import';
    desired: per entity the latest 'import' row with a non-blank key;
    quarantine: 'import' rows with a blank key, with a reason.
    """
    k = _keyed(tags)
    imports = k.where(F.col("source") == "import")
    others = k.where(F.col("source") != "import")
    existing = (latest_by(others, ENTITY, [F.col("seq")], ["tag_value"])
                .withColumn("tag_value", blank_to_null("tag_value")))
    desired = (latest_by(imports.where(F.col("tag_key") != ""), ENTITY, [F.col("seq")], ["tag_value"])
               .withColumn("tag_value", blank_to_null("tag_value")))
    quarantine = (imports.where(F.col("tag_key") == "")
                  .withColumn("reason", F.lit("blank key")))
    return existing, desired, quarantine


def plan_tag_upsert(tags: DataFrame, assets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Plan imported tags against the tags other sources set.

    Returns ``(plan, quarantine)``.  Plan rows: 'skip'/'unknown asset' when
    the asset is not in the catalog, else 'create' when no existing tag,
    'update' when the value differs ('' equals null), 'skip'/'unchanged'.
    """
    existing, desired, quarantine = tag_import_sides(tags)
    known = assets.select("asset_id").withColumn("known", F.lit(True))
    ex = existing.withColumnRenamed("tag_value", "old_value").withColumn("has_old", F.lit(True))
    cond = [desired["asset_id"] == ex["asset_id"],
            desired["field_name"].eqNullSafe(ex["field_name"]),
            desired["tag_key"] == ex["tag_key"]]
    j = (desired.join(ex, cond, "left")
         .select(desired["asset_id"], desired["field_name"], desired["tag_key"],
                 ex["old_value"], desired["tag_value"].alias("new_value"), ex["has_old"])
         .join(known, "asset_id", "left"))
    same = F.coalesce("old_value", F.lit("")) == F.coalesce("new_value", F.lit(""))
    action = (F.when(F.col("known").isNull(), F.lit("skip"))
              .when(F.col("has_old").isNull(), F.lit("create"))
              .when(~same, F.lit("update"))
              .otherwise(F.lit("skip")))
    reason = (F.when(F.col("known").isNull(), F.lit("unknown asset"))
              .when(F.col("has_old").isNotNull() & same, F.lit("unchanged")))
    plan = j.select(*ENTITY, "old_value", "new_value", action.alias("action"), reason.alias("reason"))
    return plan, quarantine


def tag_snapshot(tags: DataFrame) -> DataFrame:
    """The snapshot a tag plan is applied to: the existing (non-import) tags."""
    existing, _, _ = tag_import_sides(tags)
    return existing


def apply_tag_plan(snapshot: DataFrame, plan: DataFrame) -> DataFrame:
    """Next tag snapshot: planned creates and updates written, skips ignored."""
    return apply_plan(snapshot, plan, ENTITY, {"tag_value": "new_value"})


def replan_tags(snapshot: DataFrame, desired: DataFrame) -> DataFrame:
    """Plan ``desired`` tags against a snapshot (used to check idempotence)."""
    cond = [desired["asset_id"] == snapshot["asset_id"],
            desired["field_name"].eqNullSafe(snapshot["field_name"]),
            desired["tag_key"] == snapshot["tag_key"]]
    j = desired.join(snapshot.withColumn("_has", F.lit(True)), cond, "left").select(
        desired["asset_id"], desired["field_name"], desired["tag_key"],
        snapshot["tag_value"].alias("old_value"), desired["tag_value"].alias("new_value"), "_has")
    same = F.coalesce("old_value", F.lit("")) == F.coalesce("new_value", F.lit(""))
    return j.select(*ENTITY, "old_value", "new_value",
                    F.when(F.col("_has").isNull(), "create").when(~same, "update")
                    .otherwise("skip").alias("action"))


def tag_ownership_coverage(tags: DataFrame, assets: DataFrame, owner_key: str = "owner") -> DataFrame:
    """Per warehouse: live non-report tables, those with a table-level owner
    tag holding a value in the tag state, and the percentage (2 decimals)."""
    state = tag_state(tags)
    owned = (state.where(F.col("field_name").isNull() & (F.lower("tag_key") == owner_key)
                         & F.col("tag_value").isNotNull())
             .select("asset_id").distinct().withColumn("owned", F.lit(True)))
    considered = assets.where(~F.col("is_deleted") & ~is_report()).select("asset_id", "warehouse_name")
    per = (considered.join(owned, "asset_id", "left")
           .groupBy("warehouse_name")
           .agg(F.count("*").alias("tables"), F.count("owned").alias("owned_tables")))
    pct = F.round(F.lit(100).cast("decimal(38,10)") * F.col("owned_tables") / F.col("tables"), 2)
    return per.withColumn("owned_pct", pct.cast("double"))


def tagged_assets(tags: DataFrame, key: str, value: str) -> DataFrame:
    """asset_id of assets whose tag state holds table-level ``key`` with
    ``value`` (trimmed, case-blind)."""
    st = tag_state(tags)
    return (st.where(F.col("field_name").isNull() & (F.col("tag_key") == key)
                     & (F.lower("tag_value") == value.strip().lower()))
            .select("asset_id").distinct())


def expand_tag_strings(rows: DataFrame, asset_col: str = "asset", tags_col: str = "tags",
                       common: str | None = None) -> DataFrame:
    """'k:v,k2,...' strings to tag rows (asset, position, tag_key, tag_value).

    Items are split on ',', trimmed, empty ones dropped; each splits at its
    first ':' (key and value trimmed, a bare key has a null value).  A
    non-blank ``common`` string replaces every row's own string.
    """
    text = F.lit(common) if common and common.strip() else F.col(tags_col)
    items = rows.select(asset_col, F.posexplode(F.split(F.coalesce(text, F.lit("")), ",")).alias("position", "item"))
    items = items.withColumn("item", strip_ws("item")).where(F.col("item") != "")
    kv = F.split("item", ":", 2)
    return items.select(asset_col, F.col("position").cast("int"),
                        strip_ws(F.get(kv, 0)).alias("tag_key"),
                        F.when(F.size(kv) > 1, strip_ws(F.get(kv, 1))).alias("tag_value"))


def attach_tags(rows: DataFrame, assets: DataFrame, level: str = "table") -> DataFrame:
    """Resolve sheet rows of tags to catalog assets.

    level 'table': rows (full_table_id, tag_key, tag_value) matched to every
    asset with that name, case- and padding-blind; 'field': rows add
    field_name and yield field-level tags with the field's urn; 'dataset': rows (dataset, tag_key,
    tag_value) matched on the lower-cased bare dataset name, the last catalog
    entry (largest seq) winning.  Unmatched rows are kept with a null
    asset_id and ``matched`` false.
    """
    cat = assets.select("asset_id", "urn", "warehouse_id", "seq",
                        name_key("full_table_id").alias("k"), F.lower(strip_ws("dataset")).alias("dk"))
    if level in ("table", "field"):
        r = rows.withColumn("k", name_key("full_table_id"))
        out = r.join(cat.select("k", "asset_id", "urn"), "k", "left").drop("k")
        if level == "table":
            out = out.withColumn("field_name", F.lit(None).cast("string"))
        else:
            out = out.withColumn("urn", field_urn("urn", strip_ws("field_name")))
    elif level == "dataset":
        last = (cat.groupBy("dk").agg(F.max_by(F.struct("asset_id", "urn"), F.col("seq")).alias("w"))
                .select("dk", F.col("w.asset_id").alias("asset_id"), F.col("w.urn").alias("urn")))
        out = (rows.withColumn("dk", F.lower(strip_ws("dataset")))
               .join(last, "dk", "left").drop("dk")
               .withColumn("field_name", F.lit(None).cast("string")))
    else:
        raise ValueError(f"unknown level {level!r}")
    return (out.withColumn("tag_key", strip_ws("tag_key"))
            .withColumn("tag_value", blank_to_null("tag_value"))
            .withColumn("matched", F.col("asset_id").isNotNull())
            .withColumn("blank_key", is_blank("tag_key")))
