"""One import across every workspace entity.

Each entity comes with its current and its next snapshot, as the sheet imports
give them.  Both are written to a new folder first, so that no job plans more
than one entity.  The plan is what differs
between the two: rows that enter or leave a snapshot, along with the input rows
that were rejected, each with its reason.  Rejected rows never keep the others
out, and nothing is written in place, so a failed or repeated run can't damage
an earlier result.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.sizing import spread_left_join
from tidewatch.session import new_output_dir
from tidewatch.sources.outputs import TEXT_OPTIONS

ENTITY_ORDER = ("blocklists", "domains", "tags", "exclusion_windows", "data_products", "audiences", "monitors")
WRITERS = 2
ACTIONS = ("create", "add", "remove", "delete", "fail")


@dataclass(frozen=True)
class EntityImport:
    """What an import does to one entity: its ``current`` and next rows
    (``snapshot``) with equal columns, the columns in ``keys`` that tell its objects
    apart, and the ``rejected`` input rows with a ``reason``, if there can be any."""

    current: DataFrame
    snapshot: DataFrame
    keys: tuple[str, ...]
    rejected: DataFrame | None = None


def planned_changes(current: DataFrame, snapshot: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """``key, action, reason, rows, detail`` of each row in only one of two snapshots.

    Rows of a new object are 'create', those of one that goes 'delete'; an object
    that stays has 'add' and 'remove' for the rows it gains and loses.  ``rows``
    counts equal rows; ``detail`` holds their columns as JSON.
    """
    key = F.to_json(F.struct(*keys), TEXT_OPTIONS)
    sides = (current.withColumn("_side", F.lit(-1)).unionByName(snapshot.withColumn("_side", F.lit(1)))
             .select(key.alias("key"), F.to_json(F.struct(*current.columns), TEXT_OPTIONS).alias("detail"), "_side"))
    changed = sides.groupBy("key", "detail").agg(F.sum("_side").alias("gain")).where("gain <> 0")
    objects = sides.groupBy("key").agg(F.min("_side").alias("first"), F.max("_side").alias("last"))
    action = (F.when(F.col("first") == 1, "create").when(F.col("last") == -1, "delete")
              .when(F.col("gain") > 0, "add").otherwise("remove"))
    return spread_left_join(changed, objects, ["key"]).select(
        "key", action.alias("action"), F.lit(None).cast("string").alias("reason"), F.abs("gain").alias("rows"), "detail")


def stage_imports(imports: Mapping[str, EntityImport], root: str) -> dict[str, str]:
    """Write the snapshots and rejected rows of every entity, a few at a time;
    returns their folders in entity order."""
    unknown = set(imports) - set(ENTITY_ORDER)
    if unknown:
        raise ValueError(f"unknown entities {sorted(unknown)}")
    folders = {entity: f"{root}/{place}_{entity}" for place, entity in enumerate(ENTITY_ORDER) if entity in imports}
    tables = [(getattr(imports[entity], name), f"{folder}/{name}") for entity, folder in folders.items()
              for name in ("current", "snapshot", "rejected") if getattr(imports[entity], name) is not None]
    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        list(pool.map(lambda table: table[0].write.mode("errorifexists").parquet(table[1]), tables))
    return folders


def plan_of(spark: SparkSession, imports: Mapping[str, EntityImport], folders: Mapping[str, str]) -> DataFrame:
    """The combined plan of staged imports: the changes of every entity, and its
    rejected rows as 'fail'.  Each entity's part is written by itself, beside its snapshot."""
    for entity, folder in folders.items():
        current, snapshot = (spark.read.parquet(f"{folder}/{name}") for name in ("current", "snapshot"))
        rows = planned_changes(current, snapshot, imports[entity].keys)
        if imports[entity].rejected is not None:
            rejected = spark.read.parquet(f"{folder}/rejected")
            detail = F.to_json(F.struct(*[c for c in rejected.columns if c != "reason"]), TEXT_OPTIONS)
            rows = rows.unionByName(rejected.select(
                F.lit(None).cast("string").alias("key"), F.lit("fail").alias("action"), "reason",
                F.lit(1).cast("long").alias("rows"), detail.alias("detail")))
        rows.select(F.lit(entity).alias("entity"), F.lit(ENTITY_ORDER.index(entity)).alias("entity_order"),
                    "*").write.mode("errorifexists").parquet(f"{folder}/plan")
    return spark.read.parquet(*[f"{folder}/plan" for folder in folders.values()])


def plan_workspace(spark: SparkSession, imports: Mapping[str, EntityImport], root: str | None = None) -> DataFrame:
    """Every planned row, with the rows of its entity and action as ``planned``."""
    root = root or new_output_dir(spark, "plan_workspace")
    plan = plan_of(spark, imports, stage_imports(imports, root))
    counts = plan.groupBy("entity", "action").agg(F.sum("rows").alias("planned"))
    return plan.join(F.broadcast(counts), ["entity", "action"], "left")  # at most one count per entity and action


def workspace_import(spark: SparkSession, imports: Mapping[str, EntityImport], root: str | None = None) -> DataFrame:
    """Plan and commit every entity; returns one row each: the planned rows per
    action, the rows of the next snapshot and the folder that holds it."""
    root = root or new_output_dir(spark, "workspace_import")
    folders = stage_imports(imports, root)
    counts = plan_of(spark, imports, folders).groupBy("entity").pivot("action", list(ACTIONS)).agg(F.sum("rows"))
    committed = [(entity, ENTITY_ORDER.index(entity), spark.read.parquet(f"{folder}/snapshot").count(), f"{folder}/snapshot")
                 for entity, folder in folders.items()]
    return (spark.createDataFrame(committed, "entity string, entity_order int, committed long, path string")
            .join(counts, "entity", "left").na.fill(0, list(ACTIONS)).orderBy("entity_order"))
