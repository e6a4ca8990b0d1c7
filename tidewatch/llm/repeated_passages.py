"""Removal of long passages that occur more than once, by prefix-free parsing.

A rolling hash sets triggers: of all places in reach, the one with the lowest
hash.  They depend on nearby bytes alone, so equal passages are cut into equal
phrases wherever they stand.  A phrase with all that its matches can see is one
entry of the dictionary, however many copies the corpus holds.

Most phrases are settled by counting: what follows their trigger occurs once,
or always within the same entry.  Only entries that share their text from the
trigger on but differ elsewhere, the edges of repeated passages, need an order.
There the sorted text before the trigger (suffixes of the dictionary) and from
the trigger on (suffixes of the parse) combine into corpus order, and suffixes
with a long enough common prefix are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.sizing import broadcast_if_small
from tidewatch.llm.batches import add_columns, read_rows, slices, utf8
from tidewatch.llm.sieves import build_sieve, may_hold
from tidewatch.session import new_output_dir

#: Bytes of the text from a trigger on that are counted to settle a phrase, as a part of a match.
SEEN_PART = 0.4
#: Bytes that a trigger's hash covers.
TRIGGER = 12
SLICE = 4 << 20
#: Entries sorted together; triggers met more often are settled by grouping instead.
LARGEST_SORT = 20_000

_rng = np.random.default_rng(13)
_BYTES = _rng.integers(0, 1 << 64, (2, 256), np.uint64)
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


class RollingHash:
    """Hashes of any stretches of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray, which: int):
        def powers(base: int) -> np.ndarray:
            out = np.full(len(data) + 1, base, np.uint64)
            out[0] = 1
            return np.multiply.accumulate(out)

        self.down = powers(pow(_BASES[which], -1, 1 << 64))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[which][data] * powers(_BASES[which])[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.sums[stop] - self.sums[start]) * self.down[start]


def _lowest(x: np.ndarray, reach: int) -> np.ndarray:
    """The least value of every stretch of ``reach`` values."""
    width = 1
    while 2 * width <= reach:
        x = np.minimum(x[:-width], x[width:])
        width *= 2
    return np.minimum(x[:len(x) - reach + width], x[reach - width:]) if reach > width else x


def parse(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Cut the places where a match may start into phrases with one trigger each.

    Returns per phrase: its text's number, first place, last place + 1 and
    trigger (all within the joined texts), the hash of what follows the trigger,
    and the hash of everything that matches starting in the phrase cover.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    seen = max(int(length * SEEN_PART), min(TRIGGER, length))
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    first, second = RollingHash(data, 0), RollingHash(data, 1)
    place = np.arange(len(data) - min(TRIGGER, length) + 1)
    roll = first.of(place, place + min(TRIGGER, length))
    roll = (roll ^ roll >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    low = _lowest(roll & ~np.uint64(0xFFFFFFFF) | place.astype(np.uint64), length - seen + 1)
    starts = np.flatnonzero(np.arange(len(data)) + length <= np.repeat(np.cumsum(sizes), sizes))
    if not len(starts):
        return tuple(np.zeros(0, t) for t in (np.int64,) * 4 + (np.uint64,) * 2)
    trigger = (low[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fresh = np.flatnonzero(np.append(True, (np.diff(trigger) != 0) | (np.diff(starts) != 1)))
    begin, end = starts[fresh], starts[np.append(fresh[1:], len(starts)) - 1] + 1
    trigger = trigger[fresh]
    text = np.searchsorted(np.cumsum(sizes), begin, side="right")
    return text, begin, end, trigger, first.of(trigger, trigger + seen), second.of(begin, end - 1 + length)


def repeated_starts(entries: list[bytes], cuts: np.ndarray, times: np.ndarray, group: np.ndarray,
                    length: int) -> np.ndarray:
    """Which suffixes of dictionary entries share their first ``length`` bytes with another suffix.

    An entry is cut at its trigger; ``times`` counts its copies, and only
    entries of one ``group`` are compared.  The result has a row for each entry
    and a column for each number of bytes before the trigger.
    """
    n, widest = len(entries), int(cuts.max(initial=0))
    ahead = np.zeros((n, -(-length // 8) * 8), np.uint8)
    before = np.zeros((n, widest + 1), np.uint8)
    for i, (entry, cut) in enumerate(zip(entries, cuts)):
        right = np.frombuffer(entry, np.uint8)[cut:]
        ahead[i, :len(right)] = right
        before[i, 1:cut + 1] = np.frombuffer(entry, np.uint8)[:cut][::-1]
    sizes = np.fromiter(map(len, entries), np.int64, n) - cuts
    order = np.lexsort(np.vstack([ahead.view(">u8").astype(np.uint64).T[::-1], group]))
    ahead, at = ahead[order], group[order]
    differ = ahead[1:] != ahead[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
    common = np.append(-1, np.where(at[1:] == at[:-1], common, -1))
    before, cuts, sizes, times = before[order], cuts[order], sizes[order], times[order]
    found, suffix = np.zeros((n, widest + 1), bool), np.zeros(n, np.int64)
    for back in range(widest + 1):
        live = np.flatnonzero((cuts >= back) & (sizes >= length - back))
        suffix = np.unique(suffix * 256 + before[:, back], return_inverse=True)[1]
        follows = np.cumsum(common < length - back)
        same = np.unique(suffix[live] * (n + 1) + follows[live], return_inverse=True)[1]
        found[order[live], back] = np.bincount(same, times[live])[same] > 1
    return found


def _phrases(df: DataFrame, length: int, sieve=None, entries: bool = False) -> DataFrame:
    """The phrases of texts (columns ``text``, ``k1``, ``k2``) that pass the sieve.

    Either with their places, or as dictionary entries with their text, once
    for each slice of the rows and with the number of copies.
    """
    schema = ("follows long, whole long, copies long" + (", entry binary, cut int" if entries else "") if entries or not sieve
              else "k1 long, k2 long, start long, stop long, follows long, whole long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            texts = utf8(part.column(0))
            text, begin, end, trigger, follows, whole = parse(texts, length)
            follows, whole = follows.view(np.int64), whole.view(np.int64)
            if sieve:
                keep = may_hold(sieve.value, follows)
                text, begin, end, trigger, follows, whole = (
                    x[keep] for x in (text, begin, end, trigger, follows, whole))
            if sieve and not entries:
                offset = np.cumsum([0] + [len(t) for t in texts])[text]
                keys = [np.asarray(part.column(i))[text] for i in (1, 2)]
                columns = [*keys, begin - offset, end - offset, follows, whole]
            else:
                order = np.lexsort((whole, follows))
                a, b = follows[order], whole[order]
                fresh = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
                columns = [a[fresh], b[fresh], np.diff(np.append(fresh, len(a)))]
                if entries:
                    data, one = b"".join(texts), order[fresh]
                    stop = end[one] - 1 + length
                    columns += [pa.array([data[i:j] for i, j in zip(begin[one], stop)], pa.binary()),
                                (trigger - begin)[one].astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             [c.split()[0] for c in schema.split(", ")])

    return df.mapInArrow(run, schema)


def _edges(entries: DataFrame, length: int, buckets: int) -> DataFrame:
    """Of entries that are sorted together: (follows, whole, start, stop) of their repeated places."""
    def settle(table: pa.Table) -> pa.Table:
        cuts, times = np.asarray(table["cut"]).astype(np.int64), np.asarray(table["copies"])
        group = np.unique(np.asarray(table["follows"]), return_inverse=True)[1].astype(np.uint64)
        found = repeated_starts(table["entry"].to_pylist(), cuts, times, group, length)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        (row, near), (_, far) = np.nonzero(edge == 1), np.nonzero(edge == -1)
        return pa.table({"follows": table["follows"].take(row), "whole": table["whole"].take(row),
                         "first": cuts[row] - far + 1, "last": cuts[row] - near + 1})

    return (entries.groupBy(F.pmod(F.hash("follows"), F.lit(buckets)).alias("bucket"))
            .applyInArrow(settle, "follows long, whole long, first long, last long"))


def _edges_by_grouping(entries: DataFrame, length: int) -> DataFrame:
    """The same for triggers with too many entries to sort in one task: suffixes are grouped by Spark."""
    suffixes = (entries.withColumn("first", F.explode(F.sequence(F.lit(0), F.octet_length("entry") - length)))
                .withColumn("suffix", F.expr(f"substring(entry, first + 1, {length})")))
    repeated = suffixes.groupBy("suffix").agg(F.sum("copies").alias("n")).where("n > 1").select("suffix")
    return suffixes.join(repeated, "suffix").select(
        "follows", "whole", F.col("first").cast("long"), (F.col("first") + 1).cast("long").alias("last"))


def find_repeats(keyed: DataFrame, length: int, largest_sort: int = LARGEST_SORT) -> DataFrame:
    """(k1, k2, spans): the places of each text where a repeated stretch of ``length`` bytes starts."""
    spark = keyed.sparkSession
    folder = new_output_dir(spark, "repeats")
    (_phrases(keyed, length).groupBy("follows")
     .agg(F.sum("copies").alias("copies"), F.min("whole").alias("whole"), F.max("whole").alias("other"))
     .where("copies > 1").write.parquet(f"{folder}/triggers"))
    triggers = spark.read.parquet(f"{folder}/triggers")
    edge = triggers.where("whole != other")
    total, edges, copies = triggers.agg(F.count("*"), F.count_if(F.col("whole") != F.col("other")),
                                        F.sum(F.when(F.col("whole") != F.col("other"),
                                                     F.least("copies", F.lit(largest_sort))))).first()
    frequent = broadcast_if_small(edge.where(F.col("copies") > largest_sort).select("follows"))
    entries = (_phrases(keyed, length, build_sieve(edge, "follows", edges), entries=True)
               .groupBy("follows", "whole").agg(F.sum("copies").alias("copies"), F.min("entry").alias("entry"),
                                                F.min("cut").alias("cut")))
    entries.write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    sorted_ = _edges(entries.join(frequent, "follows", "left_anti"), length, 1 + (copies or 0) // largest_sort)
    grouped = _edges_by_grouping(entries.join(frequent, "follows", "left_semi"), length)
    settled = (triggers.where("whole = other").selectExpr("follows", "whole", "0L first", "null last")
               .unionByName(sorted_).unionByName(grouped))
    places = _phrases(keyed, length, build_sieve(triggers, "follows", total))
    return (places.join(settled, ["follows", "whole"])
            .selectExpr("k1", "k2", "start + first first", "coalesce(start + last, stop) last").distinct()
            .groupBy("k1", "k2").agg(F.collect_list(F.struct("first", "last")).alias("spans")))


def remove_repeats(df: DataFrame, text: str = "text", length: int = 200, largest_sort: int = LARGEST_SORT) -> DataFrame:
    """``df`` with each text's bytes that are left, and how many bytes and runs were removed.

    A byte goes if a string of ``length`` bytes around it also starts anywhere
    else, in the same text or another.  ``kept_bytes`` may cut a character in
    two.  Repeated rows are copies of each other, so they lose all that is long
    enough.  A null text counts as empty.  Columns of ``df`` stay, except those
    named like a new one.
    """
    # Equal texts have equal spans, so a text is known by its hashes.
    named = df.withColumnsRenamed({c: f"own_{i}" for i, c in enumerate(df.columns)})
    own = f"own_{df.columns.index(text)}"
    keyed = named.withColumns({"k1": F.xxhash64(own), "k2": F.xxhash64(F.lit(1), own)})
    spans = find_repeats(keyed.select(own, "k1", "k2"), length, largest_sort)
    joined = keyed.join(spans, ["k1", "k2"], "left").drop("k1", "k2")
    at, last = joined.columns.index(own), len(joined.columns) - 1

    def compute(batch: pa.RecordBatch) -> list:
        kept, removed, runs = [], [], []
        for value, found in zip(utf8(batch.column(at)), batch.column(last).to_pylist()):
            left, done, n = [], 0, 0
            for span in sorted((s["first"], s["last"]) for s in found or ()):
                if span[0] > done or not n:
                    left.append(value[done:span[0]])
                    n += 1
                done = max(done, span[1] - 1 + length)
            kept.append(b"".join(left) + value[done:])
            removed.append(len(value) - len(kept[-1]))
            runs.append(n)
        return [kept, removed, runs]

    made = add_columns(joined, "kept_bytes binary, n_removed long, n_spans long", lambda: compute).drop("spans")
    new = ["kept_bytes", "n_removed", "n_spans"]
    keep = [F.col(f"own_{i}").alias(c) for i, c in enumerate(df.columns) if c.lower() not in new]
    return made.select(*keep, *new)


def document_remainders(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    left = remove_repeats(read_rows(spark, data_dir, "documents", "doc_id", "text"))
    return left.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_removed",
                       "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
