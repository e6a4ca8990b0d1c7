"""Near-duplicate groups by MinHash with odd sketches.

Each text becomes a set of word shingles.  MinHash samples of the set are cut
into bands; texts that share a band are candidates.  The same samples are
folded into an odd sketch, a bitmap of parities: the set bits of the XOR of two
sketches tell how many samples differ, which estimates high similarities well.
A second sketch folds the whole set, which is sharper still while the sets'
difference is small beside the bitmap.  So hopeless candidates never have their
texts compared.  Every link is confirmed on the full sets.

Equal sets are one node from the start.  A band's members are compared with one
of them, not with each other, which connects most of a large group of near
copies.  What is still apart but shares a band is then compared tile by tile on
hashes of the sets, so no link is missed that the bands offer and near misses,
whose number may grow with the square of a group, never leave their tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, read_rows, slices, utf8, words
from tidewatch.operators.lineage import lineage_components
from tidewatch.session import new_output_dir

BANDS, ROWS = 32, 5
SKETCH_BITS = 1024
#: Candidates whose estimate lies this far below the threshold are dropped:
#: over four standard errors of an estimate from 160 samples.
MARGIN = 0.15
#: Comparing a tile takes time by the square of its texts, so large ones would hold up a task.
TILE = 500
#: Larger sets are thinned out to at most about so many hashes when tiles are compared.
THINNED = 1000
SLICE = 1 << 20

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_MASKS = _rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def shingle_hashes(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts one after the other, and how many each has.

    A text of fewer than ``size`` words is a single shingle; one without words has none.
    """
    import xxhash

    cut = [words(t) for t in texts]
    n = np.fromiter(map(len, cut), np.int64, len(cut))
    flat = pa.array(chain.from_iterable(cut), pa.binary()).dictionary_encode()
    by_word = np.fromiter(map(xxhash.xxh3_64_intdigest, flat.dictionary.to_pylist()), np.uint64, len(flat.dictionary))
    h = by_word[np.asarray(flat.indices)]
    doc = np.repeat(np.arange(len(cut)), n)
    left = np.repeat(np.cumsum(n), n) - np.arange(len(h))  # words from here to the end of the text
    total = np.zeros(len(h), np.uint64)
    for k in range(size):
        ahead = np.append(h[k:], np.zeros(min(k, len(h)), np.uint64))
        total = np.where(left > k, _mix(total * np.uint64(0x9E3779B97F4A7C15) + ahead + np.uint64(k + 1)), total)
    whole = (left >= size) | (np.repeat(n, n) < size) & (left == np.repeat(n, n))
    total, doc = total[whole], doc[whole]
    order = np.lexsort((total, doc))
    total, doc = total[order], doc[order]
    first = np.ones(len(total), bool)
    first[1:] = (total[1:] != total[:-1]) | (doc[1:] != doc[:-1])
    return total[first], np.bincount(doc[first], minlength=len(cut))


def min_samples(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The MinHash samples (a column each) of every non-empty set, in order."""
    sizes = sizes[sizes > 0]
    starts, short = np.cumsum(sizes) - sizes, (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(sizes), BANDS * ROWS), np.uint32)
    at = 0
    while at < len(sizes):  # runs of sets that fit into the processor's cache
        to = max(at + 1, int(np.searchsorted(starts, starts[at] + 50_000)))
        part = short[starts[at]:starts[to - 1] + sizes[to - 1]]
        for k in range(BANDS * ROWS):
            out[at:to, k] = np.minimum.reduceat((part ^ _MASKS[k]) * _FACTORS[k], starts[at:to] - starts[at])
        at = to
    return out


def odd_sketches(samples: np.ndarray, hashes: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """For each set: parity bitmaps of its samples and of all its hashes, then its size."""
    def parities(row: np.ndarray, bit: np.ndarray) -> np.ndarray:
        counts = np.bincount(row * SKETCH_BITS + bit.astype(np.int64), minlength=len(sizes) * SKETCH_BITS)
        return np.packbits((counts & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)

    number = np.arange(samples.shape[1], dtype=np.uint64) << np.uint64(32)
    row = np.repeat(np.arange(len(sizes)), samples.shape[1])
    sampled = parities(row, (_mix(samples + number) % np.uint64(SKETCH_BITS)).ravel())
    whole = parities(np.repeat(np.arange(len(sizes)), sizes), _mix(hashes) % np.uint64(SKETCH_BITS))
    size = sizes.astype(np.int64)[:, None].view(np.uint8)
    return [x.tobytes() for x in np.hstack([sampled, whole, size])]


def similarity_range(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest similarity that two sets may have by their sketches (rows of bytes).

    Bounds lie four standard errors from the estimates.  If the sets differ too
    much for the bitmap of whole sets, the samples alone give the upper one.
    """
    width = SKETCH_BITS // 8
    odd = lambda x, y: np.bitwise_count(x ^ y).sum(axis=-1, dtype=np.int64)
    apart = lambda n: -SKETCH_BITS / 2 * np.log(1 - 2 * np.minimum(n, 0.42 * SKETCH_BITS) / SKETCH_BITS)
    sampled = 1 - apart(odd(a[..., :width], b[..., :width])) / (2 * BANDS * ROWS)
    size = lambda x: np.ascontiguousarray(x[..., 2 * width:]).view(np.int64)[..., 0]
    n = odd(a[..., width:2 * width], b[..., width:2 * width])
    total, differ = size(a) + size(b), apart(n)
    error = 4 * np.sqrt(np.maximum(SKETCH_BITS / 4 * np.expm1(4 * differ / SKETCH_BITS) - differ, 1)) + 1
    similar = lambda d: (total - d) / np.maximum(total + d, 1)
    full = n >= 0.42 * SKETCH_BITS
    low = np.where(full, 0, similar(np.minimum(differ + error, total)))
    high = np.where(full, 1, similar(np.maximum(differ - error, 0)))
    return low, np.minimum(high, sampled + MARGIN)


def hash_limits(sizes: np.ndarray) -> np.ndarray:
    """Below which 32-bit hashes of sets of these sizes are kept, 2^32 where all are."""
    return 1 << 32 - np.ceil(np.log2(np.maximum(sizes / THINNED, 1))).astype(np.int64)


def thinned_sets(texts: DataFrame, size: int) -> DataFrame:
    """``node, hashes``: the sorted 32-bit hashes of each text's shingles (node, text), fewer of large sets."""
    def compute(batch):
        hashes, sizes = shingle_hashes(utf8(batch.column(1)), size)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        return [[x[x < limit].tobytes() for x, limit in zip(np.split(short, np.cumsum(sizes)[:-1]), hash_limits(sizes))]]

    return add_columns(texts.select("node", "text"), "hashes binary", lambda: compute, SLICE).drop("text")


class ThinnedSets:
    """The sets of a tile, compared one with many."""

    def __init__(self, hashes: list[bytes], sizes: np.ndarray):
        self.limits, self.n = hash_limits(sizes), np.fromiter(map(len, hashes), np.int64, len(hashes)) // 4
        self.starts, self.flat = np.cumsum(self.n) - self.n, np.frombuffer(b"".join(hashes), np.uint32)
        distinct, self.number = np.unique(self.flat, return_inverse=True)
        self.held = np.zeros(len(distinct), np.int64)

    def similarity_range(self, i: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest similarity of set ``i`` to the others.

        They differ by one hash that sets may share by chance, and by four standard errors where sets are thinned out.
        """
        own = slice(self.starts[i], self.starts[i] + self.n[i])
        self.held[self.number[own]] = 1
        limit, n = np.minimum(self.limits[others], self.limits[i]), self.n[others]
        first = np.cumsum(n) - n
        at = np.repeat(self.starts[others] - first, n) + np.arange(n.sum())
        both = np.add.reduceat(self.held[self.number[at]], first)
        total = np.add.reduceat((self.flat[at] < np.repeat(limit, n)).astype(np.int64), first) + np.searchsorted(self.flat[own], limit)
        self.held[self.number[own]] = 0
        error = np.where(limit < 1 << 32, 2 / np.sqrt(total - both), 0)
        return (both - 1) / (total - both + 1) - error, both / (total - both) + error


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` with ``n_shingles``, ``node`` (a hash of the set), ``bands`` and ``sketch``.

    Texts without words have null in the last three.
    """
    at = docs.columns.index("text")

    def compute(batch):
        hashes, sizes = shingle_hashes(utf8(batch.column(at)), size)
        full = sizes > 0
        none = pa.nulls(len(sizes))
        if not full.any():
            return [sizes, none.cast(pa.int64()), none.cast(pa.list_(pa.int64())), none.cast(pa.binary())]
        samples = min_samples(hashes, sizes)
        starts = (np.cumsum(sizes) - sizes)[full]
        node = _mix(np.add.reduceat(_mix(hashes), starts) + np.bitwise_xor.reduceat(hashes, starts))
        bands = np.zeros((len(samples), BANDS), np.uint64)
        for r in range(ROWS):
            bands = _mix(bands + samples[:, r::ROWS] + np.uint64((r + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        bands = _mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
        place = pa.array(np.where(full, np.cumsum(full) - 1, 0), mask=~full)  # empty sets take null
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(bands) + 1, dtype=np.int32) * BANDS), pa.array(bands.ravel()))
        sketch = pa.array(odd_sketches(samples, hashes, sizes[full]), pa.binary())
        return [sizes, pa.array(node.view(np.int64)).take(place), lists.take(place), sketch.take(place)]

    return add_columns(docs, "n_shingles long, node long, bands array<long>, sketch binary", lambda: compute, SLICE)


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of the pairs (a, b) of nodes, those whose full shingle sets are alike enough."""
    joined = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("x")), "a")
              .join(texts.select(F.col("node").alias("b"), F.col("text").alias("y")), "b").select("a", "b", "x", "y"))

    def shingles(text: bytes) -> set:
        w = words(text)
        return set(zip(*(w[k:] for k in range(size)))) if len(w) >= size else {tuple(w)}

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, set()
        for batch in slices(batches, SLICE):
            alike = []
            for x, y in zip(utf8(batch.column(2)), utf8(batch.column(3))):
                if y != last:
                    last, held = y, shingles(y)
                other = shingles(x)
                both = len(held & other)
                alike.append(100 * both >= percent * (len(held) + len(other) - both))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike))

    return joined.mapInArrow(check, "a long, b long")


def in_tiles(placed: DataFrame) -> DataFrame:
    """``band, node, component, tile, met``: bands of several components, cut into tiles.

    ``placed`` has the members of each band with their component and the band's size ``n``.  A node has to meet the
    tiles numbered below ``met``.  In a band of several tiles the largest component has tiles of its own, the last
    ones; they meet all others but not each other, as their texts are connected already.
    """
    sizes = placed.groupBy("band", "component").agg(F.count("*").alias("size"))
    mixed = (sizes.groupBy("band").agg(F.max(F.struct("size", "component")).alias("main"), F.count("*").alias("parts"))
             .where("parts > 1").select("band", "main"))
    cut = F.col("n") > TILE
    in_main = cut & (F.col("component") == F.col("main.component"))
    main_tiles = F.ceil(F.col("main.size") / TILE)
    other_tiles = F.ceil((F.col("n") - F.when(cut, F.col("main.size")).otherwise(0)) / TILE)
    number = F.xxhash64("node")
    tile = F.when(in_main, other_tiles + F.pmod(number, main_tiles)).otherwise(F.pmod(number, other_tiles))
    met = other_tiles + F.when(cut & ~in_main, main_tiles).otherwise(0)
    return placed.join(mixed, "band").select("band", "node", "component", tile.cast("int").alias("tile"), met.cast("int").alias("met"))


def _compare_tiles(least: float):
    """Pairs of a band's members that lie in different components and are alike by their hashes.

    If a node is surely alike to some of another component, one of those is enough.
    """
    def compare(table: pa.Table) -> pa.Table:
        node, part, side = (np.asarray(table[c]) for c in ("node", "component", "side"))
        sketch = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(node), -1)
        bands = np.array(table["bands"].to_pylist(), np.int64)
        band = table["band"][0].as_py()
        sets = ThinnedSets(table["hashes"].to_pylist(), np.ascontiguousarray(sketch[:, -8:]).view(np.int64)[:, 0])
        left, right = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        a, b = [], []
        for i in left:
            found = right[part[right] != part[i]]
            found = found[node[found] > node[i]] if side[i] == 0 else found
            found = found[bands[found, (bands[found] == bands[i]).argmax(axis=1)] == band]  # the first band they share
            found = found[similarity_range(sketch[found], sketch[i])[1] >= least]
            if not len(found):
                continue
            runs = [sets.similarity_range(i, found[k:k + 500]) for k in range(0, len(found), 500)]
            low, high = (np.concatenate(x) for x in zip(*runs))
            found, low = found[high >= least], low[high >= least]
            sure = found[low >= least]
            sure = sure[np.unique(part[sure], return_index=True)[1]]
            found = np.append(sure, found[~np.isin(part[found], part[sure])])
            a += [np.minimum(node[found], node[i])]
            b += [np.maximum(node[found], node[i])]
        return pa.table({"a": np.concatenate(a or [node[:0]]), "b": np.concatenate(b or [node[:0]])})

    return compare


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (doc_id, text) whose shingle sets are alike.

    Two documents are linked if the intersection of their sets of ``size``-word
    shingles is at least ``percent`` % of the union; groups are the connected
    components.  Returns ``doc_id, text_hash, n_shingles, group`` (null for
    texts without words, which link to nothing) and ``component_id``, the
    smallest doc_id of the group.  Repeated rows and ids are in order: a group
    is made of texts, not of ids.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "near-duplicates")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = kept(signatures(rows, size).drop("text"), "signatures")
    named = signed.where("node IS NOT NULL")
    nodes = kept(named.groupBy("node").agg(F.min(F.struct("doc_id", "text_hash", "bands", "sketch")).alias("x"),
                                             F.min("doc_id").alias("least_id"))  # the first id that is not null
                 .select("node", "x.*", "least_id"), "nodes")
    members = nodes.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = kept(members.join(shared, "band"), "members")
    candidates = members.select("node").distinct()
    texts = kept(rows.join(nodes.join(candidates, "node", "left_semi").select("node", "doc_id", "text_hash"),
                           (rows["doc_id"].eqNullSafe(nodes["doc_id"])) & (rows["text_hash"] == nodes["text_hash"]))
                 .select("node", "text").dropDuplicates(["node"]), "texts")
    sketches = nodes.join(candidates, "node", "left_semi").select("node", "sketch")

    least = percent / 100
    links = parts = None

    def connect(pairs: DataFrame, name: str) -> None:
        nonlocal links, parts
        found = kept(_confirm(pairs, texts, size, percent), name)
        links = found if links is None else links.unionByName(found)
        joined = lineage_components(spark.createDataFrame([], "asset_id long"),
                                    links.select(F.col("a").alias("src_id"), F.col("b").alias("dst_id")))
        parts = kept(candidates.join(joined.withColumnRenamed("asset_id", "node"), "node", "left")
                     .select("node", F.coalesce("component_id", "node").alias("component")), f"{name}-parts")

    def unlike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint8).reshape(batch.num_rows, -1) for k in (2, 3))
            alike = pa.array(similarity_range(x, y)[1] >= least)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(alike)

    def alike(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sketches allow a link."""
        return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
                .join(sketches.withColumnsRenamed({"node": "a", "sketch": "x"}), "a")
                .join(sketches.withColumnsRenamed({"node": "b", "sketch": "y"}), "b")
                .select("a", "b", "x", "y").mapInArrow(unlike, "a long, b long"))

    # First each text meets one partner only, which connects most of a large group with as few links as texts.
    first = F.min(F.struct(F.xxhash64("node").alias("order"), "node")).alias("p")
    pairs = members.join(members.groupBy("band").agg(first), "band").groupBy("node").agg(F.min("p").alias("p"))
    connect(alike(pairs.where(F.col("node") != F.col("p.node")).select(F.col("node").alias("a"), F.col("p.node").alias("b"))),
            "links")
    # Then those that are still apart from the first member of one of their bands.
    placed = members.join(parts, "node")
    first = F.min(F.struct(F.xxhash64("node").alias("order"), "node", "component")).alias("p")
    pairs = (placed.join(placed.groupBy("band").agg(first), "band").where(F.col("component") != F.col("p.component"))
             .select(F.col("node").alias("a"), F.col("p.node").alias("b")))
    connect(alike(pairs), "links-apart")

    apart = in_tiles(members.join(parts, "node"))
    # Each pair of tiles meets once: side 0 within a tile, 1 and 2 across two tiles.
    tile = F.col("tile")
    meets = F.transform(F.sequence(F.lit(0), F.col("met") - 1), lambda t: F.struct(
        F.least(t, tile).alias("i"), F.greatest(t, tile).alias("j"),
        F.when(t == tile, 0).when(tile < t, 1).otherwise(2).alias("side")))
    sets = thinned_sets(texts.join(apart.select("node").distinct(), "node", "left_semi"), size)
    rest = (apart.join(nodes.select("node", "bands", "sketch"), "node").join(sets, "node")
            .select("band", "node", "component", "bands", "sketch", "hashes", F.explode(meets).alias("m"))
            .select("band", "m.i", "m.j", "m.side", "node", "component", "bands", "sketch", "hashes")
            .groupBy("band", "i", "j").applyInArrow(_compare_tiles(least), "a long, b long"))
    connect(rest, "links-rest")

    groups = (nodes.select("node", "least_id").join(parts, "node", "left")
              .select("node", "least_id", F.coalesce("component", "node").alias("group")))
    first = groups.groupBy("group").agg(F.min("least_id").alias("component_id"))
    return (signed.select("doc_id", "text_hash", "n_shingles", "node")
            .join(groups.select("node", "group"), "node", "left").join(first, "group", "left")
            .select("doc_id", "text_hash", "n_shingles", "group",
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles."""
    found = near_duplicate_groups(read_rows(spark, data_dir, "documents", "doc_id", "text"), size=2)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
