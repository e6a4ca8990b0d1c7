"""Mixing sources to target weights by Pareto order sampling.

Each source gets a share of the mix by weight, at most ``most_copies`` times
its own size; what a small source cannot take is shared out again.  A source
whose target is 2.4 times its size takes every document twice for certain and
samples the remaining 0.4.  For that, documents are ranked by their random odds
divided by the odds of their inclusion probability, and the first ranks whose
words fill the remainder are taken.  A document too long for what is left is
passed over, until none that is left out would still fit.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.batches import read_rows
from tidewatch.session import checkpoint_root

WEIGHTS = (5.0, 2.0, 1.0)
MOST_COPIES = 3
#: Ranks are summed in slices of about so many documents.
SLICE_ROWS = 5_000


def word_count(text: str) -> F.Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.0,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``target`` words of each (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  Sharing
    the excess of full sources out until none is above its bound ends where
    each source takes min(bound, level * weight) for one common level; the
    level is the largest that any prefix of the sources by bound per weight
    asks for.
    """
    in_order = Window.orderBy(F.asc_nulls_last("source"))
    cycle = F.array(*map(F.lit, weights))
    s = (sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(in_order) - 1) % len(weights) + 1))
         .withColumn("bound", (most_copies * F.col("source_size")).cast("double")))
    total = sizes.agg((F.sum("source_size") * share).alias("total"))
    by_ratio = Window.orderBy(F.col("bound") / F.col("weight"), F.asc_nulls_last("source"))
    level = (s.select("weight", "bound", "source",
                      (F.sum("bound").over(by_ratio) - F.col("bound")).alias("full"),
                      (F.sum("weight").over(by_ratio) - F.col("weight")).alias("served"),
                      F.sum("weight").over(Window.partitionBy()).alias("all_weights"))
             .join(F.broadcast(total))  # one row
             .agg(F.max((F.col("total") - F.col("full")) / (F.col("all_weights") - F.col("served"))).alias("level")))
    return (s.join(F.broadcast(level))  # one row
            .select("source", "source_size", F.least("bound", F.col("level") * F.col("weight")).alias("target")))


def mix(docs: DataFrame, text: str = "text", source: str = "source", importance: str | None = None,
        weights: tuple[float, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """``doc_id, size, source, source_size, target, copies`` for every document.

    ``importance`` names a positive column that scales a document's odds within
    its source (null or absent: 1).  The random number of a document comes from
    its id, text and ``seed``, so a rerun takes the same ones; exact repeats of
    a row differ by their occurrence alone.  Documents without words never
    matter to the totals.
    """
    checkpoint_root(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.xxhash64(F.col(text)))
    rows = docs.select("doc_id", F.col(source).alias("source"), word_count(text).alias("size"), key.alias("key"),
                       (F.coalesce(F.col(importance), F.lit(1.0)) if importance else F.lit(1.0)).alias("importance")
                       ).checkpoint()
    per_source = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"),
                                            F.sum("importance").alias("importances"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.least(F.floor(ratio + 1e-12), F.lit(most_copies))
    plan = (source_targets(per_source.select("source", "source_size"), weights, most_copies=most_copies)
            .withColumnRenamed("source", "s").withColumnRenamed("source_size", "n")
            .join(per_source, F.col("s").eqNullSafe(F.col("source"))).drop("s", "n")
            .withColumn("whole", whole).withColumn("part", F.greatest(ratio - F.col("whole"), F.lit(0.0)))
            .withColumn("rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
            .withColumn("slices", F.ceil(F.col("docs") / SLICE_ROWS)).checkpoint())

    p = F.least(F.greatest(F.col("part") * F.col("importance") * F.col("docs") / F.col("importances"), F.lit(1e-9)),
                F.lit(1 - 1e-9))
    u = (F.shiftrightunsigned("key", 11) + 0.5) / float(1 << 53)
    ranked = (rows.withColumnRenamed("source", "s").join(plan, F.col("s").eqNullSafe(F.col("source"))).drop("s")
              .withColumn("odds", (u / (1 - u)) / (p / (1 - p)))
              # Slices follow the ranking; for equal importance they are even.
              .withColumn("even", F.col("odds") * F.col("part") / (1 - F.col("part") + F.col("odds") * F.col("part")))
              .withColumn("slice", F.floor(F.col("slices") * F.coalesce("even", F.lit(0.0))))
              .select("doc_id", "source", "size", "source_size", "target", "whole", "odds", "key", "slice",
                      F.when(F.col("whole") < most_copies, F.col("rest")).otherwise(0.0).alias("rest")))
    # A document too long for what is left stops a pass; the next one goes on with those that still fit.
    settled, more = [], True
    while more:
        ranked = _fill(ranked).checkpoint()
        fits = ~F.col("taken") & (F.col("size") > 0) & (F.col("size") <= F.col("rest"))
        settled.append(ranked.where(~fits))
        ranked = ranked.where(fits).drop("taken")
        more = not ranked.isEmpty()
    return (reduce(DataFrame.unionAll, settled)
            .select("doc_id", "size", "source", "source_size", "target",
                    (F.col("whole") + F.col("taken").cast("int")).cast("int").alias("copies")))


def _fill(ranked: DataFrame) -> DataFrame:
    """Mark as ``taken`` the first ranks of each source whose words fit into its ``rest``, and lower that.

    Words are summed within slices of the ranking and over the slices before
    them, so no task sorts a whole source.
    """
    open_size = F.when(F.col("size") <= F.col("rest"), F.col("size")).otherwise(0)
    rows = ranked.withColumn("open", open_size)
    before = Window.partitionBy("source").orderBy("slice")
    ahead = (rows.groupBy("source", "slice").agg(F.sum("open").alias("words"))
             .select(F.col("source").alias("s"), F.col("slice").alias("b"),
                     (F.sum("words").over(before) - F.col("words")).alias("ahead")))
    within = (Window.partitionBy("source", "slice").orderBy("odds", "key", "size", "doc_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    rows = (rows.withColumn("run", F.sum("open").over(within))
            .join(ahead, F.col("s").eqNullSafe(F.col("source")) & (F.col("b") == F.col("slice"))).drop("s", "b")
            .withColumn("taken", (F.col("open") > 0) & (F.col("ahead") + F.col("run") <= F.col("rest"))))
    used = rows.groupBy(F.col("source").alias("s")).agg(F.sum(F.when(F.col("taken"), F.col("open")).otherwise(0)).alias("used"))
    return (rows.join(used, F.col("s").eqNullSafe(F.col("source")))
            .withColumn("rest", F.col("rest") - F.col("used")).drop("s", "used", "open", "run", "ahead"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    mixed = mix(read_rows(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
