"""Flattening nested records into leaf paths.

``flatten_records`` turns nested struct, array and map columns into a long
table of ``(path, value)`` leaves.  The walk over the *schema* happens once on
the driver and yields one Spark expression per column; the walk over the
*data* is that expression, evaluated per row inside whole-stage code
generation, so no Python runs per row and nothing is collected.

Paths are the column name, then struct field names, list positions (from 0)
and map keys, joined by '_'.  Null leaves and empty lists, maps or structs
give no rows.  Values are text: strings as they are, integers in decimal,
booleans 'true' / 'false', doubles in the shortest form that reads back to the
same number with '.0' on whole values (1e-05, 12.5, 3.0), timestamps as
'YYYY-MM-DD HH:MM:SS' in the session time zone (UTC for these jobs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType,
                               FloatType, MapType, StringType, StructType, TimestampNTZType,
                               TimestampType)

LEAF = "struct<path:string,value:string>"


def float_text(x: Column) -> Column:
    """A double as text in its shortest round-trip form: whole values below
    1e16 as '<int>.0', other values from 1e-4 on in plain notation, the rest in
    scientific notation with a two-digit exponent ('1e-05', '1.5e+20')."""
    whole = (x == F.floor(x)) & (F.abs(x) < F.lit(1e16))
    plain = F.regexp_replace(F.regexp_replace(x.cast("decimal(38,22)").cast("string"), "0+$", ""),
                             r"\.$", ".0")
    java = x.cast("string")
    mant = F.regexp_replace(F.regexp_extract(java, r"^(-?[0-9.]+)E", 1), r"\.0$", "")
    exp = F.regexp_extract(java, r"E(-?[0-9]+)$", 1).cast("int")
    sci = F.format_string("%se%s%02d", mant, F.when(exp < 0, "-").otherwise("+"), F.abs(exp))
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == F.lit(float("inf")), F.lit("inf"))
            .when(x == F.lit(float("-inf")), F.lit("-inf"))
            .when(x == F.lit(0.0), F.when(java.startswith("-"), F.lit("-0.0")).otherwise(F.lit("0.0")))
            .when(whole, F.concat(x.cast("bigint").cast("string"), F.lit(".0")))
            .when((F.abs(x) >= F.lit(1e-4)) & (F.abs(x) < F.lit(1e16)), plain)
            .otherwise(sci))


def leaf_text(x: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return x
    if isinstance(dtype, BooleanType):
        return F.when(x, F.lit("true")).when(~x, F.lit("false"))
    if isinstance(dtype, (DoubleType, FloatType)):
        return float_text(x.cast("double"))
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(x, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, DateType):
        return F.date_format(x, "yyyy-MM-dd")
    if isinstance(dtype, DecimalType):
        return x.cast("string")
    return x.cast("string")


def _empty() -> Column:
    return F.array().cast(f"array<{LEAF}>")


def leaves(x: Column, dtype: DataType, path: Column) -> Column:
    """array<struct<path, value>> of the non-null leaves under ``x``."""
    if isinstance(dtype, StructType):
        parts = [leaves(x.getField(f.name), f.dataType, F.concat(path, F.lit("_" + f.name)))
                 for f in dtype.fields]
        return F.concat(*parts) if parts else _empty()
    if isinstance(dtype, ArrayType):
        nested = F.transform(F.coalesce(x, F.array().cast(ArrayType(dtype.elementType))),
                             lambda e, i: leaves(e, dtype.elementType,
                                                 F.concat(path, F.lit("_"), i.cast("string"))))
        return F.flatten(nested)
    if isinstance(dtype, MapType):
        entries = F.map_entries(F.coalesce(x, F.create_map().cast(dtype)))
        nested = F.transform(entries, lambda kv: leaves(
            kv["value"], dtype.valueType, F.concat(path, F.lit("_"), kv["key"].cast("string"))))
        return F.flatten(nested)
    text = leaf_text(x, dtype)
    return F.when(text.isNotNull(), F.array(F.struct(path.alias("path"), text.alias("value")))
                  ).otherwise(_empty())


def flatten_records(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per non-null leaf of ``columns``: (key, path, value)."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    per_column = [leaves(F.col(c), fields[c], F.lit(c)) for c in columns]
    return (df.select(key, F.explode(F.concat(*per_column)).alias("leaf"))
            .select(key, F.col("leaf.path").alias("path"), F.col("leaf.value").alias("value")))


MONITOR_NESTED = ("schedule", "tags", "comparisons", "queries")


def flatten_monitor_records(monitors: DataFrame) -> DataFrame:
    """Monitors' schedule, tags, comparisons and queries as leaf paths."""
    return flatten_records(monitors, "monitor_id", MONITOR_NESTED)
