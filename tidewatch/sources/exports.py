"""Bulk exports in and out.

``load_exports`` loads the monitor, alert, event and asset exports into dated
tables; ``load_csv_export`` loads an export delivered as CSV files into a typed
table and sets malformed records aside.  ``export_workspace`` writes the seven
entity sets in exchange layout with a manifest.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewatch.session import new_output_dir
from tidewatch.sources.outputs import TEXT_OPTIONS, save_table

EXPORT_NAMES = ("monitors", "alerts", "events", "assets")
log = logging.getLogger(__name__)


#: Quoted text keeps its spaces and line breaks; only an empty value without quotes is null.
CSV_OPTIONS = {"header": "true", "multiLine": "true", "escape": '"', "nullValue": "\0", "emptyValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv_export(spark: SparkSession, path: str, types: Mapping[str, str],
                    time_format: str = TIME_FORMAT) -> tuple[DataFrame, DataFrame]:
    """The accepted records of CSV files with a header, and the rejected ones.

    Columns are named as in the header, lower-cased and with '_' for white space.
    Those in ``types`` get that type, the others stay text.  A record is
    rejected alone, with its file, text and the reason, if it has another number of
    values than the header or a value that isn't of its column's type.  All files
    must have the same header; a folder of none gives an AnalysisException.
    """
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    names = [re.sub(r"\s", "_", c.lower()) for c in header]
    unknown = set(types) - set(names)
    if unknown:
        raise ValueError(f"the files have no columns {sorted(unknown)}")
    schema = StructType([StructField(n, StringType()) for n in (*names, "_record")])
    # Every column is written, as Spark only notices a missing value in columns that it reads.
    staged = new_output_dir(spark, "csv") + "/records"
    (spark.read.options(**CSV_OPTIONS, columnNameOfCorruptRecord="_record").schema(schema).csv(path)
     .withColumn("_file", F.col("_metadata.file_path")).write.parquet(staged))
    rows = spark.read.schema(schema.add("_file", StringType())).parquet(staged)

    def typed(name: str, kind: str) -> Column:
        return F.try_to_timestamp(name, F.lit(time_format)) if kind == "timestamp" else F.col(name).try_cast(kind)

    reason = F.coalesce(F.when(F.col("_record").isNotNull(), F.lit(f"not {len(names)} values")), *[
        F.when(F.col(n).isNotNull() & typed(n, kind).isNull(), F.concat(F.lit(f"{n} is no {kind}: "), F.col(n)))
        for n, kind in types.items()], F.lit(None))
    quoted = F.concat_ws(",", *[F.coalesce(F.concat(F.lit('"'), F.replace(F.col(n), F.lit('"'), F.lit('""')), F.lit('"')),
                                           F.lit("")) for n in names])
    rows = rows.withColumn("reason", reason)
    accepted = rows.where("reason IS NULL").select(*[typed(n, types[n]).alias(n) if n in types else n for n in names])
    rejected = rows.where("reason IS NOT NULL").select(
        F.col("_file").alias("file"), F.coalesce("_record", quoted).alias("text"), "reason")
    return accepted, rejected


def load_csv_export(spark: SparkSession, path: str, table: str, types: Mapping[str, str], load_date: dt.date) -> DataFrame:
    """Replace ``table`` by the records of CSV files, with their load date, and
    ``<table>_rejected`` by those set aside.  Returns the loaded table."""
    accepted, rejected = read_csv_export(spark, path, types)
    root = new_output_dir(spark, table)
    save_table(rejected, f"{table}_rejected", f"{root}/rejected")
    return save_table(accepted.withColumn("load_date", F.lit(load_date)), table, f"{root}/accepted")


def clean_columns(df: DataFrame) -> DataFrame:
    """Column names with white space replaced by '_'."""
    return df.toDF(*[re.sub(r"\s", "_", c) for c in df.columns])


def choose_exports(which: str | Sequence[str]) -> list[str]:
    """'ALL' or a list of export names; 'ALL' mixed with names is an error."""
    names = [which] if isinstance(which, str) else list(which)
    upper = [n for n in names if n.upper() == "ALL"]
    if upper and len(names) > 1:
        raise ValueError("'ALL' cannot be combined with export names")
    if upper:
        return list(EXPORT_NAMES)
    unknown = [n for n in names if n not in EXPORT_NAMES]
    if unknown:
        raise ValueError(f"unknown exports {unknown}")
    return names


def load_exports(spark: SparkSession, sources: Mapping[str, DataFrame | None], load_date: dt.date,
                 which: str | Sequence[str] = "ALL", schema_name: str = "obs_exports",
                 root: str | None = None) -> DataFrame:
    """Write each chosen export whole (all rows, cleaned column names, an added
    ``load_date``) to a new dated folder and point the table
    ``<schema_name>_<export>`` at it, replacing the previous one.  A missing
    export is skipped with a log note.  Returns (export, row_count, load_date).
    """
    root = root or new_output_dir(spark, "load_exports")
    rows = []
    for name in choose_exports(which):
        df = sources.get(name)
        if df is None:
            log.warning("export %s is missing; skipped", name)
            continue
        path = f"{root}/{name}/load_date={load_date.isoformat()}"
        out = clean_columns(df).withColumn("load_date", F.lit(load_date))
        rows.append((name, save_table(out, f"{schema_name}_{name}", path).count(), load_date))
    return spark.createDataFrame(rows, "export string, row_count bigint, load_date date")


def export_workspace(spark: SparkSession, entities: Mapping[str, tuple[DataFrame, str]],
                     path: str, as_of: dt.datetime) -> DataFrame:
    """Write one file set per entity (``entities``: name -> (frame, format))
    and a JSON manifest of file, entity, row count and ``as_of``.  Returns
    the manifest rows (entity, row_count)."""
    manifest = []
    for name, (df, fmt) in entities.items():
        written = Observation(name)
        writer = (df.observe(written, F.count(F.lit(1)).alias("rows"))
                  .write.mode("errorifexists").options(**TEXT_OPTIONS))
        if fmt == "csv":
            writer = writer.option("header", "true")
        writer.format(fmt).save(f"{path}/{name}")
        manifest.append((name, f"{name}/", fmt, written.get.get("rows", 0), as_of))
    man = spark.createDataFrame(manifest, "entity string, file string, format string, row_count bigint, as_of timestamp")
    man.coalesce(1).write.mode("errorifexists").json(f"{path}/_manifest")
    return man.select("entity", "row_count")
