"""Keep-latest and current-state helpers.

"Latest row per key" is written as a ``max_by`` aggregate rather than a
``row_number`` window: the aggregate combines map-side, so a key holding a
third of all rows is reduced in every input partition before the shuffle and
never gathered whole into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
              columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the largest ``order`` tuple.

    ``order`` is compared left to right; callers end it with a unique column
    so ties are broken explicitly.  ``columns`` (default: all non-key
    columns) are carried from the winning row.
    """
    keys = list(keys)
    carry = [c for c in (columns or df.columns) if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    packed = F.struct(*[F.col(c) for c in carry])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, rank).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in carry]))


def earliest_by(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row with the smallest ``order`` tuple."""
    keys = list(keys)
    carry = [c for c in (columns or df.columns) if c not in keys]
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    packed = F.struct(*[F.col(c) for c in carry])
    return (df.groupBy(*keys)
            .agg(F.min_by(packed, rank).alias("_w"))
            .select(*keys, *[F.col("_w")[c].alias(c) for c in carry]))


def is_json_object(payload: Column) -> Column:
    """True when the text is exactly one JSON object: not an array, scalar or
    truncated document, with nothing behind it and in standard quotes."""
    listed = F.concat(F.lit("["), payload, F.lit("]"))
    return (F.json_object_keys(payload).isNotNull() & F.try_parse_json(listed).isNotNull()
            & (F.json_array_length(listed) == 1))


def current_objects(objects: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """Current configuration objects.

    Per ``object_id`` the latest revision whose payload is a valid JSON object
    (largest ``updated_at``, then the larger payload text); the object is
    current when that revision is not deleted.  Revisions with invalid JSON
    never win.  The result depends only on the set of revisions, not on their
    order or on how the feed was split.
    """
    df = objects
    if kinds is not None:
        df = df.where(F.col("kind").isin(list(kinds)))
    df = df.where(is_json_object(F.col("payload")))
    latest = latest_by(df, ["object_id"], [F.col("updated_at"), F.col("payload")],
                       ["kind", "name", "payload", "is_deleted", "updated_at"])
    return latest.where(~F.col("is_deleted")).drop("is_deleted")
