"""Ordered per-key sequences that stay parallel when one key is huge.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key in
one task; a table holding a third of all measurements would then be sorted
and scanned by a single core.  These helpers split each key's history into
(key, bucket) sub-partitions -- by default the UTC day of ``t`` -- and do the
ordered work inside each bucket.  What crosses a bucket boundary (the last
row of the previous bucket, the running totals of earlier buckets) comes from
a summary with one row per (key, bucket), reduced map-side, whose own windows
hold one row per bucket: bounded by the calendar, not by the data.

The order column must be unique within a key (callers deduplicate first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.session import checkpoint_root

BUCKET = "_bucket"


def day_bucket(t: str) -> Column:
    return F.to_date(F.col(t))


def with_previous(df: DataFrame, key: str, t: str, cols: Sequence[str],
                  bucket: Column | None = None) -> DataFrame:
    """``df`` plus ``prev_<c>`` for each of ``cols``: the values of the
    previous row of the same key in ``t`` order (null for the first row)."""
    b = df.withColumn(BUCKET, bucket if bucket is not None else day_bucket(t))
    w = Window.partitionBy(key, BUCKET).orderBy(t)
    inner = b.select("*", F.row_number().over(w).alias("_pos"),
                     *[F.lag(c).over(w).alias(f"_lag_{c}") for c in cols])
    last = b.groupBy(key, BUCKET).agg(F.max_by(F.struct(*cols), F.col(t)).alias("_last"))
    carry = last.select(key, BUCKET, F.lag("_last").over(Window.partitionBy(key).orderBy(BUCKET)).alias("_carry"))
    j = inner.join(carry, [key, BUCKET], "left")
    prev = [F.when(F.col("_pos") == 1, F.col("_carry")[c]).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}")
            for c in cols]
    return j.select(*df.columns, BUCKET, "_pos", *prev)


def running_max_before_or_at(df: DataFrame, key: str, t: str, value: Column, name: str) -> DataFrame:
    """Adds ``name``: the largest non-null ``value`` over the rows of the key
    up to and including this one in ``t`` order.  ``df`` must carry the
    bucket column made by :func:`with_previous`."""
    w = Window.partitionBy(key, BUCKET).orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    tagged = df.withColumn("_v", value)
    per_bucket = tagged.groupBy(key, BUCKET).agg(F.max("_v").alias("_bmax"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, BUCKET, F.max("_bmax").over(earlier).alias("_carry_max"))
    out = tagged.withColumn("_in", F.max("_v").over(w)).join(carry, [key, BUCKET], "left")
    return out.withColumn(name, F.greatest("_in", "_carry_max")).drop("_v", "_in", "_carry_max")


def running_moments_before(df: DataFrame, key: str, t: str, value: Column) -> DataFrame:
    """Adds ``_n``, ``_sum`` and ``_sumsq``: count, sum and sum of squares of
    the non-null ``value`` over the earlier rows of the key (this row
    excluded).  ``df`` must carry the bucket column."""
    w = Window.partitionBy(key, BUCKET).orderBy(t).rowsBetween(Window.unboundedPreceding, -1)
    tagged = df.withColumn("_x", value)
    per_bucket = tagged.groupBy(key, BUCKET).agg(F.count("_x").alias("_bn"), F.sum("_x").alias("_bs"),
                                                 F.sum(F.col("_x") * F.col("_x")).alias("_bss"))
    earlier = Window.partitionBy(key).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, BUCKET, F.sum("_bn").over(earlier).alias("_cn"),
                              F.sum("_bs").over(earlier).alias("_cs"), F.sum("_bss").over(earlier).alias("_css"))
    out = (tagged.select("*", F.count("_x").over(w).alias("_in_n"), F.sum("_x").over(w).alias("_in_s"),
                         F.sum(F.col("_x") * F.col("_x")).over(w).alias("_in_ss"))
           .join(carry, [key, BUCKET], "left"))
    return (out.withColumn("_n", F.coalesce("_in_n", F.lit(0)) + F.coalesce("_cn", F.lit(0)))
            .withColumn("_sum", F.coalesce("_in_s", F.lit(0.0)) + F.coalesce("_cs", F.lit(0.0)))
            .withColumn("_sumsq", F.coalesce("_in_ss", F.lit(0.0)) + F.coalesce("_css", F.lit(0.0)))
            .drop("_x", "_in_n", "_in_s", "_in_ss", "_cn", "_cs", "_css"))


def positions_in_group(df: DataFrame, groups: Sequence[str], order: Sequence[str],
                       partitions: int | None = None) -> DataFrame:
    """``df`` plus ``position``: the 0-based rank of each row within its group
    in ``order`` (unique within a group).

    The rows are range-partitioned on (groups, order), so a group much
    larger than the others is spread over several partitions; positions are
    numbered inside each (partition, group) and shifted by the row counts of
    the group's earlier partitions -- a summary with one row per partition
    and group, never the group itself.  The partitioned rows are checkpointed:
    range bounds are sampled anew for every run, so both must read one copy.
    """
    checkpoint_root(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *groups, *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    inner = ranged.withColumn(
        "_in", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order)) - 1)
    counts = ranged.groupBy(*groups, "_part").agg(F.count("*").alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    return (inner.join(offsets, [*groups, "_part"])
            .withColumn("position", (F.col("_in") + F.col("_off")).cast("long"))
            .drop("_part", "_in", "_off"))
