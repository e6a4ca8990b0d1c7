"""Running a per-document function over Arrow batches.

Texts travel as UTF-8 bytes and batches are cut by size, so a task's memory
does not depend on how long single documents are or how many share a batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewatch.session import use_utc

SLICE_BYTES = 16 << 20


def read_rows(spark: SparkSession, data_dir: str, table: str, *columns: str) -> DataFrame:
    """The named columns of one Parquet table in a data folder."""
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet").select(*columns)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as bytes; null counts as empty."""
    return [b"" if x is None else x for x in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z only) words: runs of anything but the six ASCII white-space characters."""
    return text.lower().split()


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``size`` bytes (one row at least)."""
    for batch in batches:
        step = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def add_columns(df: DataFrame, fields: str, start: Callable[[], Callable[[pa.RecordBatch], list]],
                size: int = SLICE_BYTES) -> DataFrame:
    """``df`` with computed columns appended.

    ``start`` runs once per task and returns the function that turns a batch
    into one list or array per column of ``fields`` (a DDL string); batches are
    cut to about ``size`` bytes.  An input column whose name equals a new one's,
    in any case, is replaced.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in keep] + list(new))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        compute = start()
        types = [to_arrow_type(f.dataType) for f in new]
        for part in slices(batches, size):
            made = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(compute(part), types)]
            yield pa.RecordBatch.from_arrays([part.column(i) for i in keep] + made, schema.names)

    return df.mapInArrow(run, schema)
