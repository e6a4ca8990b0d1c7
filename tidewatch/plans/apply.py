"""Committing a plan: the next snapshot of an entity table.

A plan holds one row per entity with an ``action``.  ``create`` and
``update`` rows replace (or add) the entity with the planned values, ``delete``
rows remove it, ``skip`` and ``fail`` rows change nothing.  Applying the same
plan to its own result changes nothing more, and re-planning against the
result yields only skips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WRITE_ACTIONS = ("create", "update")


def apply_plan(current: DataFrame, plan: DataFrame, keys: Sequence[str],
               values: dict[str, str]) -> DataFrame:
    """Next snapshot of ``current`` after ``plan``.

    ``values`` maps each snapshot value column to the plan column holding its
    new value.  Keys are compared null-safely.
    """
    keys = list(keys)
    touched = plan.where(F.col("action").isin(*WRITE_ACTIONS, "delete")).select(*keys).distinct()
    cond = [current[k].eqNullSafe(touched[k]) for k in keys]
    kept = current.join(touched, cond, "left_anti")
    written = plan.where(F.col("action").isin(*WRITE_ACTIONS)).select(
        *keys, *[F.col(src).alias(dst) for dst, src in values.items()])
    return kept.select(*keys, *values.keys()).unionByName(written)


def action_counts(plan: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per action (and per ``by`` columns)."""
    return plan.groupBy(*by, "action").agg(F.count("*").alias("rows"))
