"""Size-checked broadcasts and joins on keys that many rows share.

A side is broadcast only after counting it: below the limit it is shipped to
every executor, above it the caller's shuffle join is used unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def spread_left_join(rows: DataFrame, lookup: DataFrame, keys: list[str], parts: int = 16) -> DataFrame:
    """``rows`` with the columns of a ``lookup``; rows that share a key are spread
    over up to ``parts`` tasks, and the key's lookup row is copied for those alone."""
    rows = rows.withColumn("_part", F.pmod(F.xxhash64(*rows.columns), F.lit(parts)).cast("int"))
    copies = rows.select(*keys, "_part").distinct().join(lookup, keys)
    return rows.join(copies, [*keys, "_part"], "left").drop("_part")


def block_join(left: DataFrame, right: DataFrame, key: str, side: int = 2048) -> DataFrame:
    """The inner join on ``key``, for keys that many rows of both sides share.

    The pairs of such a key are cut into blocks of about ``side`` by ``side``
    rows, which tasks work on apart; each row is copied once for every block
    that it takes part in.
    """
    cuts = (left.groupBy(key).agg(F.ceil(F.count("*") / side).alias("_rows"))
            .join(right.groupBy(key).agg(F.ceil(F.count("*") / side).alias("_columns")), key))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        return (df.join(cuts, key)
                .withColumn(own, F.pmod(F.xxhash64(*df.columns), own))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(other) - 1))))

    return (dealt(left, "_rows", "_columns").join(dealt(right, "_columns", "_rows"), [key, "_rows", "_columns"])
            .drop("_rows", "_columns"))


def union_sizes(groups: DataFrame, members: DataFrame) -> DataFrame:
    """(group, size): the distinct members that all parts of a group hold together.

    ``groups`` has columns ``group`` and ``part``, ``members`` ``part`` and
    ``member``.  The largest part of a group counts by its size; only members
    of its other parts are listed, and dropped where the largest holds them too.
    So a huge part that many groups share is never repeated for each of them.
    """
    members = members.select("part", "member").distinct()
    sizes = members.groupBy("part").agg(F.count("*").alias("n"))
    parts = groups.select("group", "part").distinct().join(sizes, "part")
    largest = parts.groupBy("group").agg(F.max(F.struct("n", "part")).alias("top")).select("group", "top.*")
    others = parts.select("group", "part").join(
        largest.select("group", F.col("part").alias("top")), "group").where(F.col("part") != F.col("top"))
    more = (others.join(members, "part").select("group", "top", "member").distinct()
            .join(members.withColumnRenamed("part", "top"), ["top", "member"], "left_anti")
            .groupBy("group").agg(F.count("*").alias("more")))
    return largest.join(more, "group", "left").select("group", (F.col("n") + F.coalesce("more", F.lit(0))).alias("size"))
