"""Column expressions for names, ids and urns.

Table names arrive upper-cased, padded with spaces or tabs, or as urns.
``strip_ws`` removes surrounding white space of any kind (Spark's ``trim``
only removes spaces), ``name_key`` is the case- and padding-blind match key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

URN_SEP = "++"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Trim leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def name_key(c) -> Column:
    """Match key for table names: white space trimmed, lower-cased."""
    return F.lower(strip_ws(c))


def blank_to_null(c) -> Column:
    """Trimmed text, with blank text as null."""
    s = strip_ws(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def is_blank(c) -> Column:
    """True for null or white-space-only text."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def entity_parts(e: Column) -> tuple[Column, Column, Column]:
    """(project, dataset, table) of a ``project:dataset.table`` id.

    project is the text before the first ':' (null without one); dataset is
    what follows it up to the first '.'; table is everything after that '.'
    (null without one).
    """
    colon = F.instr(e, ":")
    tail = F.when(colon > 0, e.substr(colon + 1, F.length(e))).otherwise(e)
    dot = F.instr(tail, ".")
    project = F.when(colon > 0, e.substr(F.lit(1), colon - 1))
    dataset = F.when(dot > 0, tail.substr(F.lit(1), dot - 1)).otherwise(tail)
    table = F.when(dot > 0, tail.substr(dot + 1, F.length(tail)))
    return project, dataset, table


def safe_name(e: Column) -> Column:
    """Identifier-safe form of an id: every ':' and '.' becomes '__'."""
    return F.regexp_replace(e, r"[:.]", "__")


def urn_parts(urn: Column) -> dict[str, Column]:
    """Parts of ``ASSET++account++warehouse++kind++full_table_id``."""
    parts = F.split(urn, r"\+\+", 5)
    return {
        "account": F.get(parts, 1),
        "warehouse_id": F.get(parts, 2),
        "kind": F.get(parts, 3),
        "full_table_id": F.get(parts, 4),
    }


def build_urn(account: Column, warehouse_id: Column, kind: Column, full_table_id: Column) -> Column:
    return F.concat_ws(URN_SEP, F.lit("ASSET"), account, warehouse_id, kind, F.lower(full_table_id))


def field_urn(urn, field: Column) -> Column:
    """Urn of a field of the table or view with this urn."""
    return F.concat(F.regexp_replace(_col(urn), r"\+\+(table|view)\+\+", "++field++"), F.lit("+++"), field)
