"""Writing job outputs to the shared folder.

Every run writes to a new folder (never in place), so a failed or repeated
run cannot damage an earlier result, and a task retried after an executor
loss rewrites only its own files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.session import new_output_dir

#: Text outputs keep microseconds and, in JSON, fields without a value.
TEXT_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def write_tables(spark: SparkSession, label: str, tables: dict[str, DataFrame],
                 fmt: str = "parquet", options: dict[str, str] | None = None) -> dict[str, str]:
    """Write each DataFrame under a fresh folder; returns name -> path."""
    root = new_output_dir(spark, label)
    paths = {}
    for name, df in tables.items():
        path = f"{root}/{name}"
        df.write.mode("errorifexists").format(fmt).options(**(TEXT_OPTIONS | (options or {}))).save(path)
        paths[name] = path
    return paths


def read_back(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)


def save_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Write to a new folder and make it the table ``name``, replacing the
    previous one, whose files stay."""
    df.write.mode("overwrite").option("path", path).saveAsTable(name)
    return df.sparkSession.table(name)
