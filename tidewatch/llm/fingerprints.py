"""Document fingerprints: quartile bucket digests of hashed byte triplets.

Every window of five bytes yields six triplets (its first byte with two of the
other four, in order), each hashed into one of 256 buckets.  The digest keeps
two bits per bucket, saying how many of the three quartiles of all bucket
counts it exceeds, and the length on a logarithmic scale.  A small edit moves
few buckets across a quartile, so digests of alike texts differ little.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, read_rows, slices, utf8
from tidewatch.session import new_output_dir

BUCKETS = 256
#: Offsets of the second and third byte of each triplet in a window.
TRIPLETS = ((1, 2), (1, 3), (1, 4), (2, 3), (2, 4), (3, 4))
#: Mean difference of two unrelated codes; at this distance the likeness is 0.
UNRELATED = 1.25


def fingerprint(text: bytes) -> str:
    """The digest as hex: two digits of length code, then four buckets a byte.

    An empty text, or one of under five bytes, has all buckets at zero.
    """
    data = np.frombuffer(text, np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    n = len(data) - 4
    if n > 0:
        first = data[:n] * np.uint32(0x9E3779B1)
        for kind, (i, j) in enumerate(TRIPLETS):
            mixed = (first ^ data[i:n + i] * np.uint32(0x85EBCA77)) + data[j:n + j] * np.uint32(0xC2B2AE3D + 2 * kind)
            counts += np.bincount((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x27D4EB2F) >> np.uint32(24), minlength=BUCKETS)
    ordered = np.sort(counts)
    codes = sum((counts > ordered[BUCKETS * q // 4 - 1]).astype(np.uint8) for q in (1, 2, 3)).reshape(-1, 4)
    packed = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    return f"{min(255, round(8 * math.log2(len(text) + 1))):02x}{packed.tobytes().hex()}"


def likeness(a: str, b: str) -> float:
    """1 for equal digests down to 0 for unrelated ones.

    The difference is the mean step between bucket codes, plus a small part
    for each doubling of length between the texts.
    """
    x, y = (np.frombuffer(bytes.fromhex(d), np.uint8) for d in (a, b))
    steps = sum(np.abs((x[1:] >> s & 3).astype(int) - (y[1:] >> s & 3)).sum() for s in (0, 2, 4, 6)) / BUCKETS
    lengths = abs(int(x[0]) - int(y[0])) / 8
    return max(0.0, 1.0 - float(steps) / UNRELATED - 0.02 * lengths)


def fingerprint_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the ``fingerprint`` of its text (null counts as empty)."""
    at = df.columns.index(text)
    return add_columns(df, "fingerprint string",
                       lambda: lambda batch: [[fingerprint(x) for x in utf8(batch.column(at))]])


def edited_text(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of another."""
    third = len(text) // 3
    return text[:len(text) - third] + following[:third]


_ROWS = ("part int, place int, doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
         "edited_fingerprint string, near_edited double, near_next double, text string")


def _compare(doc_id, text: str, own: str, following: str, next_print: str) -> tuple:
    edited = edited_text(text, following).encode()
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, next_print))


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the next of a sorted partition.

    The partition's first text goes out as place 0 and its last one, whose
    successor lies in another partition, as place 2, both uncompared.
    """
    from pyspark import TaskContext

    part, names = TaskContext.get().partitionId(), [x.split()[0] for x in _ROWS.split(", ")]
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.string()]
    table = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    held = None
    for batch in slices(batches):
        rows = []
        for doc_id, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
            text, own = raw.decode(), fingerprint(raw)
            if held is None:
                rows.append((part, 0, doc_id, *[None] * 6, text))
            else:
                rows.append((part, 1, *_compare(*held, text, own), None))
            held = doc_id, text, own
        if rows:
            yield table(rows)
    if held:
        yield table([(part, 2, held[0], *[None] * 6, held[1])])


def edited_likeness(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """How near each document's fingerprint is to an edited copy and to its neighbour.

    Documents (doc_id, text) are sorted by descending id over range
    partitions; each is compared with the next, the last with the first.
    Rows of equal id follow the hash of their text, null ids come last and a
    null text is empty.  Only one text at each partition border travels again.
    """
    ordered = (documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
               .repartitionByRange(F.desc_nulls_last("doc_id"), "tie")
               .sortWithinPartitions(F.desc_nulls_last("doc_id"), "tie").select("doc_id", "text"))
    path = f"{new_output_dir(spark, 'fingerprints')}/neighbours"
    ordered.mapInArrow(_compare_neighbours, _ROWS).write.parquet(path)
    rows = spark.read.schema(_ROWS).parquet(path)

    heads = rows.where("place = 0").select("part", F.col("text").alias("following"))
    parts = sorted(r.part for r in heads.select("part").collect())  # one number per partition
    order = spark.createDataFrame([*zip(parts, parts[1:] + parts[:1])] or [], "last int, part int")
    tails = (rows.where("place = 2").select(F.col("part").alias("last"), "doc_id", "text")
             .join(order, "last").join(heads, "part").select("doc_id", "text", "following"))
    compared = _ROWS.split(", ", 2)[2].rsplit(", ", 1)[0]

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_compare(i, a.decode(), fingerprint(a), b.decode(), fingerprint(b))
                     for i, a, b in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), utf8(batch.column(2)))]
            if found:
                types = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)],
                                                 [x.split()[0] for x in compared.split(", ")])

    return rows.where("place = 1").drop("part", "place", "text").unionByName(tails.mapInArrow(finish, compared))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of copies edited with their neighbour's text."""
    return edited_likeness(spark, read_rows(spark, data_dir, "documents", "doc_id", "text"))
