"""Language-model scores by logistic context mixing.

A document first names its kind, a cluster of texts with similar letters (much
like a language).  Then the model predicts it bit by bit.  Several predictors, each with exact
bit counts for one length of context within the word, give their odds; a
mixer adds them up with weights that a gate selects by how many contexts have
been seen before.  The weights are learnt online, each prediction being made
as if its own occurrence had not been counted.  An adaptive map then corrects
the mixed probability by how often such predictions came true.

In its place in the text, a word's probability is then informed by the words
that followed the same one and the same two words in other training texts.
Within a document the estimate adapts once more: each word already read makes
its return likelier, so repeated passages cost little.

Texts are read twice, first to find the kinds.  Every block of documents is turned into numbers with a
dictionary of its own; words are counted, learnt and scored once for the whole
corpus and their scores travel back to the blocks that use them.  Contexts are
counted in as many parts as the corpus needs: each block sends the hashes it
holds to their parts and gets the sums over all blocks back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidewatch.llm.batches import read_rows, slices, utf8, words
from tidewatch.llm.toxicity import fold
from tidewatch.session import new_output_dir, shuffles_dropped

#: Bytes of context of each predictor; 99 stands for the word so far.
ORDERS = (1, 2, 3, 4, 6, 99)
KINDS = 8
#: Steps in which the use of a letter is measured to find the kinds.
USE_STEPS = 65_535
BUCKETS = 33
#: Words of a document that count as much as the model's own estimate.
PRIOR_WORDS = 150.0
#: Words after the one and the two words before that count as much as the estimate without them.
PRIOR_FOLLOWERS = (100.0, 10.0)
#: Added to each count of clear and of set bits.
DOUBT = 0.1
CHUNK_WORDS = 50_000
LETTERS_AT_ONCE = 5_000
#: Hashes that one part counts, about.
PART_KEYS = 500_000


@dataclass
class Model:
    """Mixing weights by gate and the correcting map."""

    weights: np.ndarray
    map: np.ndarray


def letter_use(text: bytes) -> np.ndarray:
    """Square roots of the shares of all byte values, in lower case."""
    return np.sqrt(np.bincount(np.frombuffer(text.lower(), np.uint8), minlength=256) / max(len(text), 1))


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit hashes of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(32)


def pack(x: np.ndarray) -> bytes:
    """Numbers as compressed bytes, after their size; the lowest byte of all comes first, as most numbers are small."""
    plain = np.ascontiguousarray(x).view(np.uint8).reshape(-1, x.itemsize).T.tobytes()
    return len(plain).to_bytes(8, "little") + pa.Codec("zstd", 1).compress(plain, asbytes=True)


def unpack(x: bytes, kind: type = np.int64) -> np.ndarray:
    plain = pa.Codec("zstd").decompress(x[8:], int.from_bytes(x[:8], "little"), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def all_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Letter use in whole steps, a document a row."""
    for batch in batches:
        for uses in batch.column(0).to_pylist():
            yield unpack(uses, np.uint16).reshape(-1, 256)


def apart(uses: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances (document by centre)."""
    x, c = uses.astype(np.float64), centres.astype(np.float64)
    return np.maximum((x * x).sum(1)[:, None] + (c * c).sum(1) - 2 * x @ c.T, 0)


def find_kinds(docs: DataFrame, folder: str) -> np.ndarray:
    """Centres of ``KINDS`` clusters of letter use, over all training documents.

    A start is drawn by its squared distance from those before it; the farthest
    texts would be single odd ones.  Whole steps add up alike in any order.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            uses = np.stack([letter_use(t) for t in utf8(batch.column(0))])
            yield pa.RecordBatch.from_arrays([pa.array([pack(np.rint(uses * USE_STEPS).astype(np.uint16))], pa.binary())], ["uses"])

    docs.where("learnt").select("text").mapInArrow(measure, "uses binary").write.parquet(f"{folder}/letter-use")
    uses = docs.sparkSession.read.schema("uses binary").parquet(f"{folder}/letter-use")
    centres = np.zeros((0, 256))

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for x in all_uses(batches):
            own = (x.view(np.uint64) * np.arange(1, 129, 2, dtype=np.uint64)).sum(1, dtype=np.uint64)
            chance = ((mixed(own + np.uint64(len(centres) + 1)) >> np.uint64(11)) + 0.5) / (1 << 53)
            far = apart(x, centres).min(1) if len(centres) else np.ones(len(x))
            turn = -np.log(chance) / np.maximum(far, 1e-9)
            first = turn.argmin()
            yield pa.RecordBatch.from_arrays([pa.array([turn[first]]), pa.array([x[first].tobytes()], pa.binary())], ["turn", "use"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = np.zeros(KINDS, np.int64), np.zeros((KINDS, 256), np.int64)
        for x in all_uses(batches):
            nearest = apart(x, centres).argmin(1)
            n += np.bincount(nearest, minlength=KINDS)
            total += np.stack([x[nearest == k].sum(0, dtype=np.int64) for k in range(KINDS)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(np.repeat(n, 256)), pa.array(total.ravel())],
                                         ["cell", "n", "total"])

    while len(centres) < KINDS:
        start = uses.mapInArrow(draw, "turn double, use binary").agg(F.min(F.struct("turn", "use")).alias("x")).first().x
        if start is None:
            return np.zeros((KINDS, 256))
        centres = np.vstack([centres, np.frombuffer(start.use, np.uint16)])
    for _ in range(20):
        last, centres = centres, centres.copy()
        sums = uses.mapInArrow(gather, "cell long, n long, total long").groupBy("cell").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
        for r in sums.where("n > 0").collect():  # one a centre and letter
            centres[divmod(r.cell, 256)] = r.total / r.n
        if (centres == last).all():
            break
    return centres / USE_STEPS


def part_bits(keys: int) -> int:
    """Leading bits of a hash that name its part."""
    return max(3, int(np.ceil(np.log2(max(keys, 1) / PART_KEYS))))


def ask(of: int, keys: np.ndarray, n: np.ndarray, bits: int) -> pa.Table:
    """One row for each part that counts some of the sorted, distinct ``keys`` seen ``n`` times here."""
    parts = (keys >> np.uint64(64 - bits)).astype(np.int64)
    starts = np.flatnonzero(np.diff(parts, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    return pa.table({
        "of": pa.array(np.full(len(starts), of)), "part": pa.array(parts[starts]),
        "keys": pa.array([pack(np.diff(keys[a:b], prepend=np.uint64(0))) for a, b in zip(starts, ends)], pa.binary()),
        "n": pa.array([pack(n[a:b].astype(np.int64)) for a, b in zip(starts, ends)], pa.binary())})


_ASKED = "of long, part long, keys binary, n binary"


def count_all(asked: DataFrame, last_bits: tuple[int, ...]) -> DataFrame:
    """``of, part, found``: for each key asked, how often keys were seen that differ in the last bits at most.

    ``found`` holds one run of counts for each number of ``last_bits``.
    """
    def count(table: pa.Table) -> pa.Table:
        asked_keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in table["keys"].to_pylist()]
        keys, at = np.unique(np.concatenate(asked_keys), return_inverse=True)
        n = np.bincount(at, np.concatenate([unpack(x) for x in table["n"].to_pylist()])).astype(np.int64)
        sums = []
        for last in last_bits:
            starts = np.flatnonzero(np.append(True, np.diff(keys >> np.uint64(last)) > 0))
            sums.append(np.repeat(np.add.reduceat(n, starts), np.diff(np.append(starts, len(keys)))))
        sums, ends = np.stack(sums), np.cumsum([len(k) for k in asked_keys])
        found = [pack(sums[:, at[b - len(k):b]]) for k, b in zip(asked_keys, ends)]
        return pa.table({"of": table["of"], "part": table["part"], "found": pa.array(found, pa.binary())})

    return asked.groupBy("part").applyInArrow(count, "of long, part long, found binary")


def all_found(parts: pa.Table, runs: int) -> np.ndarray:
    """Counts (run by key) of all keys that were asked, in their order."""
    rows = sorted(zip(parts["part"].to_pylist(), parts["found"].to_pylist()))
    return np.concatenate([unpack(x).reshape(runs, -1) for _, x in rows], axis=1)


def letter_contexts(some: list[bytes], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys (predictor by letter), letters and word numbers of words of given kinds, each ended by a space.

    A key is the hash of the context, followed by the letter in its last eight bits.
    """
    text = np.frombuffer(b" ".join(some) + b" ", np.uint8)
    letter = text.astype(np.uint64)
    sizes = np.fromiter(map(len, some), np.int64, len(some)) + 1
    first = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(some)), sizes)
    place = np.arange(len(text)) - first[word]
    kind = mixed(kinds.astype(np.uint64) + np.uint64(1))[word]
    read = np.cumsum(mixed((place.astype(np.uint64) << np.uint64(8)) + letter + np.uint64(1)), dtype=np.uint64)
    read = np.append(np.uint64(0), read[:-1])
    so_far = mixed(read - read[first][word] + kind)
    contexts, h = [], kind
    for back in range(1, max(x for x in ORDERS if x < 99) + 1):
        before = np.zeros(len(text), np.uint64)
        before[back:] = letter[:-back]
        h = mixed(h * np.uint64(0x100000001B3) + before + np.uint64(1))
        if back in ORDERS:
            contexts.append(np.where(place >= back, h, so_far))
    return np.stack([*contexts, so_far]) & ~np.uint64(255) | letter, text, word


def bit_odds(seen: np.ndarray, text: np.ndarray, own: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of a set bit (predictor by bit) and the bits.

    ``seen`` counts, by number of leading bits, predictor and letter, the
    letters that begin with the same bits; ``own`` of them are left out.
    """
    bits = np.unpackbits(text)
    same, other = np.maximum(seen[1:] - own, 0), seen[:-1] - seen[1:]
    odds = np.log((same + DOUBT) / (other + DOUBT)).astype(np.float32)
    return np.moveaxis(odds, 0, -1).reshape(len(ORDERS), -1) * np.where(bits, np.float32(1), np.float32(-1)), bits


def gate(odds: np.ndarray) -> np.ndarray:
    """How many predictors have seen their context."""
    return np.count_nonzero(odds, axis=0)


def squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def bucket(x: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(2 * x) + BUCKETS // 2, 0, BUCKETS - 1).astype(np.int64)


def chunk_odds(some: list[bytes], kinds: np.ndarray, parts: pa.Table, own: int = 0) -> Iterator[tuple]:
    """Odds, bits and word numbers of each run of a chunk's letters."""
    keys, text, word = letter_contexts(some, kinds)
    found = all_found(parts, 9)
    at = np.unique(keys, return_inverse=True)[1].reshape(keys.shape)
    for a in range(0, len(text), LETTERS_AT_ONCE):
        b = a + LETTERS_AT_ONCE
        yield *bit_odds(found[:, at[:, a:b]], text[a:b], own), np.repeat(word[a:b], 8)


def learn_mixer(chunks: DataFrame, counts: DataFrame, rate: float = 0.2) -> Model:
    """Learn weights and map online in every chunk of words, then average them by words seen."""
    gates = len(ORDERS) + 1

    def learn(vocabulary: pa.Table, parts: pa.Table) -> pa.Table:
        weights = np.full((gates, len(ORDERS)), 0.3)
        hits, seen = np.zeros((gates, BUCKETS, 2)), 0.0
        n = np.asarray(vocabulary["n"]).astype(np.float64)
        for x, bits, word in chunk_odds(vocabulary["word"].to_pylist(), np.asarray(vocabulary["kind"]), parts, own=1):
            weight = n[word]
            g = gate(x)
            mix = np.einsum("kn,kn->n", x, weights.astype(np.float32).T[:, g])
            miss = (bits - squash(mix)) * weight
            hits += np.bincount((g * BUCKETS + bucket(mix)) * 2 + bits, weight, hits.size).reshape(hits.shape)
            scale = np.bincount(g, weight, gates)[:, None] + 1e-9
            weights += rate * np.stack([np.bincount(g, miss * row, gates) for row in x], axis=1) / scale
            seen += weight.sum()
        return pa.table({"seen": [seen], "weights": [weights.tobytes()], "hits": [hits.tobytes()]})

    found = (chunks.groupBy("chunk").cogroup(counts.groupBy("of"))
             .applyInArrow(learn, "seen double, weights binary, hits binary").where("seen > 0").collect())
    expected = squash((np.arange(BUCKETS) - BUCKETS // 2) / 2)
    if not found:
        return Model(np.full((gates, len(ORDERS)), 0.3), np.tile(expected, (gates, 1)))
    total = sum(r.seen for r in found)
    weights = sum(np.frombuffer(r.weights).reshape(gates, -1) * (r.seen / total) for r in found)
    hits = sum(np.frombuffer(r.hits).reshape(gates, BUCKETS, 2) for r in found)
    return Model(weights, (hits[..., 1] + 20 * expected) / (hits.sum(-1) + 20))


def score_vocabulary(vocabulary: DataFrame, folder: str) -> DataFrame:
    """``word, kind, n, log_p`` of all words (word, total, kind, n): their count and log probability by themselves."""
    spark = vocabulary.sparkSession
    words_, letters = vocabulary.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("word") + 1), F.lit(0))).first()
    chunks = vocabulary.withColumn("chunk", F.pmod(F.xxhash64("word", "kind"), F.lit(words_ // CHUNK_WORDS + 1)))
    bits = part_bits(2 * letters)

    def ask_letters(table: pa.Table) -> pa.Table:
        keys, _, word = letter_contexts(table["word"].to_pylist(), np.asarray(table["kind"]))
        distinct, at = np.unique(keys, return_inverse=True)
        own = np.asarray(table["n"])[word]
        # Near a word's start several predictors share a context, which counts once.
        shared = np.stack([(keys[:k] == keys[k]).any(0) for k in range(len(keys))])
        n = np.bincount(at.ravel(), np.where(shared, 0, own).ravel(), len(distinct))
        return ask(table["chunk"][0].as_py(), distinct, n, bits)

    (count_all(chunks.groupBy("chunk").applyInArrow(ask_letters, _ASKED), tuple(range(8, -1, -1)))
     .write.option("compression", "zstd").parquet(f"{folder}/letters"))
    counts = spark.read.schema("of long, part long, found binary").parquet(f"{folder}/letters")
    model = learn_mixer(chunks, counts)

    def score(table: pa.Table, parts: pa.Table) -> pa.Table:
        log_p = np.zeros(len(table))
        for x, bits, word in chunk_odds(table["word"].to_pylist(), np.asarray(table["kind"]), parts):
            g = gate(x)
            mix = np.einsum("kn,kn->n", x, model.weights.astype(np.float32).T[:, g])
            p = (squash(mix) + model.map[g, bucket(mix)]) / 2
            log_p[word[0]:word[-1] + 1] += np.bincount(word - word[0], np.log(np.where(bits, p, 1 - p)))
        return pa.table({"word": table["word"], "kind": table["kind"], "n": table["total"], "log_p": log_p})

    return (chunks.groupBy("chunk").cogroup(counts.groupBy("of"))
            .applyInArrow(score, "word binary, kind int, n long, log_p double"))


def followers(ids: np.ndarray, sizes: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every word with the one and the two before it, and the number of the word before.

    A text's end also stands before its first word, which has no second word before it.
    """
    ends = np.cumsum(sizes)
    before = np.roll(ids, 1)
    before[ends - sizes] = ids[ends - 1]
    prime = np.uint64(0x100000001B3)
    two = mixed(mixed(marks[before]) * prime + marks[ids])
    three = mixed(np.roll(two, 1) * prime + marks[ids])
    three[ends - sizes] = two[ends - sizes]
    return two, three, before


def read_ids(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all documents, and how many each has."""
    ids = [unpack(x, np.int32) for x in documents["ids"].to_pylist()]
    return np.concatenate(ids), np.fromiter(map(len, ids), np.int64, len(ids))


def count_followers(blocks: DataFrame) -> DataFrame:
    """How often all training texts hold each block's runs of two and of three words."""
    bits = part_bits(2 * (blocks.agg(F.sum("size")).first()[0] or 0))

    def ask_words(table: pa.Table) -> pa.Table:
        documents, own = table.filter(pc.is_null(table["id"])), table.filter(pc.is_valid(table["id"]))
        marks = np.asarray(own["mark"])[np.argsort(np.asarray(own["id"]))].view(np.uint64)
        ids, sizes = read_ids(documents)
        two, three, _ = followers(ids, sizes, marks)
        learnt = np.repeat(np.array(documents["learnt"].to_pylist(), bool), sizes)
        later = learnt.copy()
        later[np.cumsum(sizes) - sizes] = False
        distinct, at = np.unique(np.concatenate([two, three]), return_inverse=True)
        return ask(table["block"][0].as_py(), distinct, np.bincount(at, np.concatenate([learnt, later]), len(distinct)), bits)

    rows = blocks.select("block", "learnt", "ids", "id", F.when(F.col("id").isNotNull(), F.xxhash64("word")).alias("mark"))
    return count_all(rows.groupBy("block").applyInArrow(ask_words, _ASKED), (0,))


_BLOCKS = "block long, doc_id long, learnt boolean, size long, ids binary, id int, word binary, kind int, n long"


def number_words(docs: DataFrame, centres: np.ndarray) -> DataFrame:
    """Turn documents (doc_id, learnt, text) into blocks of numbered words.

    A document row lists its words in their order; a word row gives
    a number's word, the kind of text it stands in and its count in training
    documents.  The end of a text is the empty word.
    """
    schema = to_arrow_schema(StructType.fromDDL(_BLOCKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 32

        def rows(count: int, **columns) -> pa.RecordBatch:
            columns["block"] = pa.array(np.full(count, block))
            return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(count, f.type)).cast(f.type) for f in schema],
                                              schema=schema)

        for batch in slices(batches):
            doc_id, learnt, texts = batch.columns
            texts = utf8(texts)
            kinds = np.stack([((letter_use(t) - centres) ** 2).sum(-1).argmin() for t in texts])
            cut = [[*words(t), b""] for t in texts]
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            flat = pa.array(chain.from_iterable(cut), pa.binary()).dictionary_encode()
            doc = np.repeat(np.arange(len(cut)), sizes)
            distinct, ids = np.unique(np.asarray(flat.indices) * np.int64(KINDS) + kinds[doc], return_inverse=True)
            known, found = len(distinct), flat.dictionary.take(pa.array(distinct // KINDS))
            n = np.bincount(ids[np.array(learnt.to_pylist(), bool)[doc]], minlength=known)
            yield rows(len(cut), doc_id=doc_id, learnt=learnt, size=pa.array(sizes),
                       ids=pa.array([pack(x) for x in np.split(ids.astype(np.int32), np.cumsum(sizes)[:-1])], pa.binary()))
            for k in range(0, known, 50_000):
                part = found[k:k + 50_000]
                yield rows(len(part), id=pa.array(np.arange(k, k + len(part))), word=part,
                           kind=pa.array(distinct[k:k + len(part)] % KINDS), n=pa.array(n[k:k + len(part)]))
            block += 1

    return docs.select("doc_id", "learnt", "text").mapInArrow(run, _BLOCKS)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score documents (doc_id, text, learnt), learning from those marked so.

    Tokens are the lower-cased words and one end per text; a null text has the
    end alone.  Returns ``doc_id, learnt, n_tokens``, ``n_known`` (tokens that
    occur in training texts), ``train_tokens`` (of all training texts),
    ``base_score`` and ``score``, the log10 probabilities by smoothed word
    counts and by the model, and the model's ``bits_per_byte``.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "context-mixing")

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    with shuffles_dropped(spark):  # each step's result is kept, so its shuffles are done with
        blocks = kept(number_words(docs, find_kinds(docs, folder)), "blocks")
        in_blocks = blocks.where("word IS NOT NULL")
        (in_blocks.groupBy("word", "kind").agg(F.sum("n").alias("n"))
         .groupBy("word").agg(F.sum("n").alias("total"), F.collect_list(F.struct("kind", "n")).alias("kinds"))  # one a kind
         .write.parquet(f"{folder}/words"))
        totals = spark.read.schema("word binary, total long, kinds array<struct<kind: int, n: long>>").parquet(f"{folder}/words")
        tokens, distinct = totals.agg(F.coalesce(F.sum("total"), F.lit(0)), F.count_if(F.col("total") > 0)).first()
        scored = kept(score_vocabulary(totals.select("word", "total", F.inline("kinds")), folder), "scores")
        followed = kept(count_followers(blocks), "followers")
    used = (in_blocks.select("block", "id", "word", "kind").join(scored, ["word", "kind"])
            .select(F.col("block").alias("of"), "id", "n", "log_p", F.octet_length("word").alias("bytes"),
                    F.xxhash64("word").alias("mark"))
            .unionByName(followed, allowMissingColumns=True))

    def add_up(documents: pa.Table, found: pa.Table) -> pa.Table:
        block_words, parts = found.filter(pc.is_valid(found["id"])), found.filter(pc.is_null(found["id"]))
        order = np.argsort(np.asarray(block_words["id"]))
        n, log_p, length, marks = (np.asarray(block_words[c])[order] for c in ("n", "log_p", "bytes", "mark"))
        ids, size = read_ids(documents)
        doc, first = np.repeat(np.arange(len(size)), size), np.cumsum(size) - size
        total = lambda x: np.bincount(doc, x, minlength=len(documents))
        base = np.log10((n + 0.5) / (tokens + 0.5 * (distinct + 1)))

        def within(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """How often each number stands earlier in its document, and in all of it."""
            pair = doc * (x.max() + 1) + x
            order = np.argsort(pair, kind="stable")
            starts = np.flatnonzero(np.diff(pair[order], prepend=-1))
            times = np.diff(np.append(starts, len(x)))
            earlier, all_ = np.empty(len(x), np.int64), np.empty(len(x), np.int64)
            earlier[order], all_[order] = np.arange(len(x)) - np.repeat(starts, times), np.repeat(times, times)
            return earlier, all_

        # A training text is scored by what follows in the others.
        learnt = np.repeat(np.array(documents["learnt"].to_pylist(), bool), size)
        two, three, before = followers(ids, size, marks.view(np.uint64))
        at = np.unique(np.concatenate([two, three]), return_inverse=True)[1]
        two, three = np.split(at, 2)
        counts = all_found(parts, 1)[0]
        again, _ = within(ids)
        after_one = counts[two] - learnt * within(two)[1]
        after_two = counts[three] - learnt * within(three)[1]
        ones = n[before] - learnt * within(before)[1]
        twos = np.roll(after_one, 1)
        after_two[first] = twos[first] = 0
        each = log_p[ids]
        with np.errstate(divide="ignore"):
            for prior, seen, of in zip(PRIOR_FOLLOWERS, (after_one, after_two), (ones, twos)):
                each = np.logaddexp(np.log(prior) + each, np.log(seen)) - np.log(prior + of)
            # The k-th return of a word: (prior * p + k) / (prior + words read so far).
            each = np.logaddexp(np.log(PRIOR_WORDS) + each, np.log(again)) - np.log(PRIOR_WORDS + np.arange(len(ids)) - first[doc])
        score = (total(each) - np.log(KINDS)) / np.log(10)
        return pa.table({"doc_id": documents["doc_id"], "learnt": documents["learnt"], "n_tokens": size.astype(np.int64),
                         "n_known": total(n[ids] > 0).astype(np.int64), "train_tokens": np.full(len(size), tokens),
                         "base_score": total(base[ids]), "score": score,
                         "bits_per_byte": -score / np.log10(2) / total(length[ids] + 1)})

    return (blocks.where("word IS NULL").select("block", "doc_id", "learnt", "ids").groupBy("block")
            .cogroup(used.groupBy("of"))
            .applyInArrow(add_up, "doc_id long, learnt boolean, n_tokens long, n_known long, train_tokens long, "
                                  "base_score double, score double, bits_per_byte double"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from four of five folds."""
    docs = read_rows(spark, data_dir, "documents", "doc_id", "text").withColumn("learnt", fold("doc_id", 5) != 1)
    return score_documents(docs).withColumn("held_out", ~F.col("learnt")).drop("learnt")
