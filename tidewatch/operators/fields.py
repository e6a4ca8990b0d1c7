"""Table fields: what changes between schema versions and where tagged data flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.names import field_urn
from tidewatch.operators.lineage import reach
from tidewatch.operators.tags import tag_state


def schema_changes(fields: DataFrame) -> DataFrame:
    """Fields added, removed or retyped between a version and the one before.

    Names match lower-cased.  ``downstream_assets`` counts the assets that the
    field fed in the earlier version, which the change can break.
    """
    versions = fields.select("asset_id", "version").distinct()
    earlier = F.lag("version").over(Window.partitionBy("asset_id").orderBy("version"))
    steps = versions.withColumn("earlier", earlier).where("earlier is not null")
    key = ["asset_id", "version", "field_name"]
    named = fields.withColumn("field_name", F.lower("field_name"))
    types = named.groupBy(*key).agg(F.array_sort(F.collect_set("data_type")).alias("types"))
    fed = (named.select(*key, F.explode("downstream").alias("d"))
           .groupBy(*key).agg(F.count_distinct("d.dest_asset_id").alias("downstream_assets")))
    old = (types.join(fed, key, "left").withColumnsRenamed({"version": "earlier", "types": "old_types"})
           .join(steps, ["asset_id", "earlier"]).drop("earlier"))
    new = types.withColumnRenamed("types", "new_types").join(steps.drop("earlier"), ["asset_id", "version"])
    change = (F.when(F.col("old_types").isNull(), "added").when(F.col("new_types").isNull(), "removed")
              .when(F.col("old_types") != F.col("new_types"), "retyped"))
    return (old.join(new, key, "full_outer").withColumn("change", change).where("change is not null")
            .select(*key, "change", "old_types", "new_types",
                    F.coalesce("downstream_assets", F.lit(0)).alias("downstream_assets")))


def trace_field_tags(tags: DataFrame, fields: DataFrame, assets: DataFrame, tag_key: str) -> DataFrame:
    """Every field that data of the fields tagged ``tag_key`` reaches through
    column lineage, with the fewest steps; tagged fields have depth 0."""
    def field(asset: str, name: str):
        return F.struct(F.col(asset).alias("asset_id"), F.lower(name).alias("field_name"))

    tagged = tag_state(tags).where((F.lower("tag_key") == tag_key.lower()) & F.col("field_name").isNotNull())
    latest = fields.groupBy("asset_id").agg(F.max("version").alias("version"))
    edges = (fields.join(latest, ["asset_id", "version"])
             .select("asset_id", "field_name", F.explode("downstream").alias("d"))
             .where("d.dest_asset_id is not null and not coalesce(d.non_selected, false)")
             .select("asset_id", "field_name", "d.dest_asset_id", F.explode("d.dest_fields").alias("dest_field"))
             .where("dest_field is not null")
             .select(field("asset_id", "field_name").alias("src_id"), field("dest_asset_id", "dest_field").alias("dst_id")))
    reached = reach(edges, tagged.select(F.lit(0).alias("root"), field("asset_id", "field_name").alias("node")))
    return (reached.select("node.asset_id", "node.field_name", "depth")
            .join(assets.select("asset_id", "urn"), "asset_id", "left")
            .select("asset_id", "field_name", "depth", field_urn("urn", F.col("field_name")).alias("urn")))
