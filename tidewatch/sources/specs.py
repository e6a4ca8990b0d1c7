"""Monitor definitions as YAML spec files.

Writing: YAML documents per namespace, in sections by monitor type::

    namespace: team-growth:prod
    monitors:
      freshness:
      - {"name": "...", "warehouse_id": "...", "entities": ["..."], ...}
      volume:
      - {...}

Each monitor is one line in JSON flow style (valid YAML), built JVM-side with
``to_json``; null, blank and empty fields are left out.  A large namespace is
split by a hash of the monitor id into self-contained documents (each with
its own headers) of about the same size, so a namespace holding most monitors
is still written by many tasks, and a reader can parse any document in memory;
within a document the lines are sorted by (section, seq).  No document is ever
assembled in memory: the sort spills like any other.

Reading: a folder of YAML files (any layout) is listed by the ``binaryFile``
source, and each file is parsed by itself in a Python worker with ``mapInPandas``.
Every monitor becomes one row (namespace, section, position, name, spec as
JSON text); a file that is not valid YAML, or lacks the root key, gives one
error row instead, so a bad file never stops the others.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tidewatch.functions.sizing import broadcast_if_small

ROOT_KEY = "monitors"
# A namespace with more monitors is split into documents of about this many.
MONITORS_PER_DOCUMENT = 1000
SPEC_ROW_SCHEMA = ("path string, namespace string, monitor_type string, position int, name string, "
                   "warehouse_id string, spec string, error string")

# Fields written for each monitor, in this order.
SPEC_FIELDS = ("monitor_id", "name", "description", "warehouse_id", "entities", "audiences", "tags",
               "is_paused", "schedule", "spec", "queries", "comparisons")


def _pruned(c: Column, dtype) -> Column:
    """The value with blank strings, empty arrays and structs without any
    filled field as null, at every level, so ``to_json`` (which drops nulls)
    leaves them out."""
    if isinstance(dtype, StringType):
        return F.when(F.length(F.regexp_replace(c, r"^\s+|\s+$", "")) > 0, c)
    if isinstance(dtype, StructType):
        fields = [_pruned(c.getField(f.name), f.dataType) for f in dtype.fields]
        filled = F.lit(False)
        for f in fields:
            filled = filled | f.isNotNull()
        return F.when(c.isNotNull() & filled,
                      F.struct(*[f.alias(d.name) for f, d in zip(fields, dtype.fields)]))
    if isinstance(dtype, ArrayType):
        inner = F.transform(c, lambda e: _pruned(e, dtype.elementType))
        return F.when(F.size(c) > 0, inner)
    if isinstance(dtype, MapType):
        return F.when(F.size(c) > 0, c)
    return c


def spec_lines(monitors: DataFrame, root_key: str = ROOT_KEY, per_document: int = MONITORS_PER_DOCUMENT) -> DataFrame:
    """(namespace, chunk, section, rank, seq, line) rows making up the
    documents: each namespace is split by a hash of the monitor id into
    documents of about ``per_document`` monitors, each with its own namespace,
    root and section headers, then one line per monitor."""
    types = {f.name: f.dataType for f in monitors.schema.fields}
    cols = [c for c in SPEC_FIELDS if c in types]
    body = F.to_json(F.struct(*[_pruned(F.col(c), types[c]).alias(c) for c in cols]))
    documents = monitors.groupBy(F.col("namespace").alias("_namespace")).agg(
        F.ceil(F.count("*") / per_document).alias("_documents"))
    sized = monitors.join(broadcast_if_small(documents), F.col("namespace").eqNullSafe(F.col("_namespace")))
    m = sized.select("namespace", F.pmod(F.xxhash64("monitor_id"), "_documents").cast("int").alias("chunk"),
                        F.lower("monitor_type").alias("section"), "seq",
                        F.concat(F.lit("  - "), body).alias("line"))
    sections = m.groupBy("namespace", "chunk", "section").agg(F.min("seq").alias("seq"))
    docs = m.groupBy("namespace", "chunk").agg(F.min("seq").alias("seq"))
    quoted = F.regexp_extract(F.to_json(F.array("namespace")), r"^\[(.*)\]$", 1)
    head = docs.select("namespace", "chunk", F.lit("").alias("section"), F.lit(0).alias("rank"), "seq",
                       F.concat(F.lit("namespace: "), quoted).alias("line"))
    root = docs.select("namespace", "chunk", F.lit("").alias("section"), F.lit(1).alias("rank"), "seq",
                       F.lit(f"{root_key}:").alias("line"))
    sec = sections.select("namespace", "chunk", "section", F.lit(2).alias("rank"), "seq",
                          F.concat(F.lit("  "), F.col("section"), F.lit(":")).alias("line"))
    items = m.select("namespace", "chunk", "section", F.lit(3).alias("rank"), "seq", "line")
    return head.unionByName(root).unionByName(sec).unionByName(items)


def write_monitor_specs(monitors: DataFrame, path: str, root_key: str = ROOT_KEY,
                        per_document: int = MONITORS_PER_DOCUMENT) -> DataFrame:
    """Write YAML documents under ``path/namespace=<ns>/chunk=<n>/``, a
    namespace split into documents of about ``per_document`` monitors.
    Returns (namespace, monitor_type, monitors) counts."""
    lines = spec_lines(monitors, root_key, per_document)
    (lines.repartition("namespace", "chunk")
     .sortWithinPartitions("namespace", "chunk", "section", "rank", "seq", "line")
     .select("namespace", "chunk", "line")
     .write.mode("errorifexists").partitionBy("namespace", "chunk").text(path))
    return monitors.groupBy("namespace", "monitor_type").agg(F.count("*").alias("monitors"))


def _parse_files(batches: Iterator[pd.DataFrame], root_key: str) -> Iterator[pd.DataFrame]:
    import yaml
    loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

    def text(value) -> str | None:  # YAML reads 2024 or yes as other types
        return value if value is None or isinstance(value, str) else json.dumps(value, default=str)

    def parse(path: str, content) -> list[tuple]:
        try:
            doc = yaml.load(bytes(content).decode("utf-8"), Loader=loader)
        except (yaml.YAMLError, UnicodeDecodeError) as exc:
            return [(path, None, None, None, None, None, None, f"bad yaml: {str(exc).splitlines()[0]}")]
        if not isinstance(doc, dict) or not isinstance(doc.get(root_key), dict):
            return [(path, None, None, None, None, None, None, f"missing root key {root_key!r}")]
        namespace = text(doc.get("namespace"))
        out = []
        for section, items in doc[root_key].items():
            if not isinstance(items, list):
                out.append((path, namespace, str(section), None, None, None, None, "section is not a list"))
                continue
            for pos, item in enumerate(items):
                if not isinstance(item, dict):
                    out.append((path, namespace, str(section), pos, None, None, None, "monitor is not a mapping"))
                    continue
                out.append((path, namespace, str(section), pos, text(item.get("name")), text(item.get("warehouse_id")),
                            json.dumps(item, sort_keys=True, default=str), None))
        return out

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            yield pd.DataFrame(parse(path, content), columns=["path", "namespace", "monitor_type", "position", "name",
                                                              "warehouse_id", "spec", "error"])


def read_monitor_specs(spark: SparkSession, path: str, root_key: str = ROOT_KEY,
                       glob: str = "*.txt,*.yaml,*.yml") -> DataFrame:
    """One row per monitor of every YAML file under ``path`` (recursively),
    or one error row per unreadable file.  ``monitor_type`` is the section
    name upper-cased."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "{" + glob + "}").load(path).select("path", "content"))
    rows = files.mapInPandas(lambda it: _parse_files(it, root_key), SPEC_ROW_SCHEMA)
    return rows.withColumn("monitor_type", F.upper("monitor_type"))


def spec_summary(specs: DataFrame) -> DataFrame:
    """Counts by monitor type (errors under null), the warehouses used and
    the first warehouse in file and position order."""
    return specs.groupBy("monitor_type").agg(
        F.count("*").alias("monitors"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.array_sort(F.collect_set("warehouse_id")).alias("warehouses"),
        F.min_by("warehouse_id", F.struct("path", "position")).alias("first_warehouse"))
