"""Comparison of a table with its copy, key by key.

Keys are dealt into buckets, and each side reduces a bucket to a digest of its
rows.  Rows of buckets with equal digests are not looked at again; only the
others are grouped by key and joined.  A digest adds up hashes, so it neither
depends on the order of rows nor loses repeated ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.sizing import broadcast_if_small

#: Rows that share a bucket, on average.
BUCKET_ROWS = 10_000


def _digest(columns: Sequence[str], seed: int = 0) -> Column:
    """Sums of the two halves of the hashes of these columns.  Spark's hash skips nulls, so they are marked."""
    marked = [x for c in columns for x in (F.col(c).isNull(), F.col(c))]
    hashed = F.xxhash64(F.lit(seed), *marked)
    return F.struct(F.sum(hashed.bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"), F.sum(F.shiftright(hashed, 32)).alias("high"))


def differing_rows(source: DataFrame, copy: DataFrame, keys: Sequence[str], buckets: int) -> tuple[DataFrame, DataFrame]:
    """The rows of both tables whose bucket of keys isn't the same in the other."""
    dealt = [t.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets))) for t in (source, copy)]
    digests = [t.groupBy("_bucket").agg(F.struct(_digest(t.columns[:-1]), _digest(t.columns[:-1], 1)).alias(side))
               for t, side in zip(dealt, ("source", "copy"))]
    differ = digests[0].join(digests[1], "_bucket", "full").where(~F.col("source").eqNullSafe(F.col("copy")))
    differ = broadcast_if_small(differ.select("_bucket").checkpoint())
    return tuple(t.join(differ, "_bucket", "left_semi").drop("_bucket") for t in dealt)


def compare_copies(source: DataFrame, copy: DataFrame, keys: Sequence[str],
                   buckets: int | None = None) -> DataFrame:
    """The keys whose rows differ between a table and its copy.

    A row for each such key: ``change`` (``missing`` or ``extra`` in the copy, else
    ``changed``), ``source_rows``, ``copy_rows`` and, of changed keys, the sorted names
    of ``changed_columns``: those whose values differ, repeats counted.  There are
    none if the same values are only combined otherwise.  Null equals null, in
    keys too; text is compared exactly.  Both tables need the same columns, none
    of them a map.
    """
    if sorted(source.columns) != sorted(copy.columns):
        raise ValueError(f"columns differ: {source.columns} and {copy.columns}")
    copy = copy.select(source.columns)
    values = sorted(c for c in source.columns if c not in keys)
    buckets = buckets or 1 + source.count() // BUCKET_ROWS

    def by_key(rows: DataFrame, side: str) -> DataFrame:
        parts = [_digest([c]).alias(f"v{i}") for i, c in enumerate(values)]
        return rows.groupBy([F.col(k).alias(f"{side}_{i}") for i, k in enumerate(keys)]).agg(
            F.struct(F.count("*").alias("n"), _digest(values or keys).alias("rows"), *parts).alias(side))

    left, right = (by_key(t, side) for t, side in zip(differing_rows(source, copy, keys, buckets), ("source", "copy")))
    same_key = [left[f"source_{i}"].eqNullSafe(right[f"copy_{i}"]) for i in range(len(keys))]
    both = left.join(right, same_key, "full").where(~F.col("source").eqNullSafe(F.col("copy")))
    change = F.when(F.col("copy").isNull(), "missing").when(F.col("source").isNull(), "extra").otherwise("changed")
    changed = F.array_compact(F.array(*[F.when(F.col(f"source.v{i}") != F.col(f"copy.v{i}"), F.lit(c))
                                        for i, c in enumerate(values)]).cast("array<string>"))
    return both.select(
        *[F.coalesce(f"source_{i}", f"copy_{i}").alias(k) for i, k in enumerate(keys)], change.alias("change"),
        *[F.coalesce(f"{side}.n", F.lit(0)).cast("long").alias(f"{side}_rows") for side in ("source", "copy")],
        F.when(change == "changed", changed).alias("changed_columns"))


def summarize_comparison(source: DataFrame, differences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: keys in the table and in its copy, and how many are equal, missing, extra and changed."""
    kinds = ("missing", "extra", "changed")
    counted = differences.agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    total = source.select(*keys).distinct().agg(F.count("*").alias("source_keys"))
    return total.crossJoin(counted).select(
        "source_keys", (F.col("source_keys") - F.col("missing") + F.col("extra")).alias("copy_keys"),
        (F.col("source_keys") - F.col("missing") - F.col("changed")).alias("equal"), *kinds)
