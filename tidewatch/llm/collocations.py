"""Collocations: the phrases of each language whose words belong together.

A phrase of two to four words scores by how often it occurs against how often
its two halves do, at the worst place to cut it.  Longer phrases are grown from
shorter ones, best first.  What begins with a phrase occurs at most as often as
the phrase itself, so the counts of its beginnings bound the score of all that
can grow from it.  A phrase is extended only if this bound reaches the current
floor, and the floor sinks until enough phrases above it are known to survive
in every language.

Two sweeps over the texts count words and, by hash, pairs of frequent words.  A
third keeps the runs of words whose neighbours may form frequent pairs; they
hold every candidate, so all further counting looks at them alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.batches import read_rows, slices, utf8
from tidewatch.llm.repeated_passages import RollingHash
from tidewatch.llm.sieves import build_sieve, may_hold
from tidewatch.session import new_output_dir

LONGEST = 4
SLICE = 4 << 20
#: Lower-cases A-Z and turns what ends a piece of text into a line break, tabs into spaces.
_LETTERS = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\v\f\r\t", bytes(range(97, 123)) + b"\n" * 9 + b" ")


class Words:
    """The words of a batch of (lang, text, copies), piece after piece."""

    def __init__(self, part: pa.RecordBatch):
        texts = [text.translate(_LETTERS) + b"\n" for text in utf8(part.column(1))]
        letters = np.frombuffer(b"".join(texts), np.uint8)
        self._letters, self._in_word = letters, (letters != 32) & (letters != 10)
        edge = np.diff(np.append(False, self._in_word).astype(np.int8))
        self._start, self._stop = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        row = np.searchsorted(np.cumsum(list(map(len, texts))), self._start, side="right")
        langs = part.column(0).dictionary_encode()
        self.langs, self.lang = langs.dictionary, np.asarray(langs.indices).astype(np.int64)[row]
        self.copies = np.asarray(part.column(2))[row]
        #: Words from here to the end of the piece.
        piece = np.bincount(np.cumsum(letters == 10)[self._start]) if len(row) else row
        self.left = np.repeat(np.cumsum(piece), piece) - np.arange(len(row))

    @cached_property
    def _hashes(self) -> np.ndarray:
        import xxhash

        lang = np.fromiter((xxhash.xxh64_intdigest(x) for x in utf8(self.langs)), np.uint64, len(self.langs))
        return RollingHash(self._letters, 0).of(self._start, self._stop) ^ lang[self.lang]

    @cached_property
    def _coded(self) -> pa.DictionaryArray:
        ends = np.append(0, np.cumsum(self._stop - self._start)).astype(np.int32)
        letters = pa.py_buffer(self._letters[self._in_word])
        return pa.Array.from_buffers(pa.binary(), len(self._start), [None, pa.py_buffer(ends), letters]).dictionary_encode()

    def hash_of(self, at: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the phrases of ``n`` words that start at the given places, by language."""
        mixed = np.zeros(len(at), np.uint64)
        for i in range(n):
            mixed = (mixed ^ self._hashes[at + i]) * np.uint64(0xD6E8FEB86659FD93)
            mixed ^= mixed >> np.uint64(32)
        return mixed

    def counted(self, at: np.ndarray, n: int) -> pa.RecordBatch:
        """(lang, phrase, copies) of the distinct phrases that start at the given places."""
        known, codes = self._coded.dictionary, np.asarray(self._coded.indices).astype(np.int64)
        key = self.lang[at]
        for i in range(n):
            key = key * len(known) + codes[at + i]
            if i:
                key = np.unique(key, return_inverse=True)[1]
        copies = np.bincount(key, self.copies[at]).astype(np.int64)
        one = np.zeros(len(copies), np.int64)
        one[key] = at
        one, copies = one[copies > 0], copies[copies > 0]
        words = [known.take(pa.array(codes[one + i])) for i in range(n)]
        phrase = pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary())) if n > 1 else words[0]
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[one])), phrase.cast(pa.string()),
                                           pa.array(copies)], ["lang", "phrase", "copies"])

    def joined(self, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
        """(lang, text, copies) of the runs of words from ``start`` to before ``stop``, with single spaces."""
        keep = self._in_word.copy()
        keep[self._stop] = True
        text = self._letters[keep].tobytes().replace(b"\n", b" ")
        ends = np.cumsum(self._stop - self._start + 1)
        begin = (ends - (self._stop - self._start + 1))[start]
        runs = [text[i:j].decode() for i, j in zip(begin.tolist(), (ends[stop - 1] - 1).tolist())]
        return pa.RecordBatch.from_arrays([self.langs.take(pa.array(self.lang[start])), pa.array(runs, pa.string()),
                                           pa.array(self.copies[start])], ["lang", "text", "copies"])


def phrase_sieve(phrases: DataFrame, n: int) -> Broadcast:
    """The sieve of (lang, phrase), each of ``n`` words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            words = Words(part)
            yield pa.RecordBatch.from_arrays([pa.array(words.hash_of(np.arange(0, len(words.left), n), n).view(np.int64))], ["hash"])

    hashes = phrases.select("lang", "phrase", F.lit(1).cast("long")).mapInArrow(run, "hash long")
    return build_sieve(hashes, "hash", phrases.count())


def frequent_pairs(texts: DataFrame, words: Broadcast, least: int) -> Broadcast:
    """The sieve of all pairs of neighbouring words that pass the sieve and occur ``least`` times or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            found = Words(part)
            passed = np.append(may_hold(words.value, found.hash_of(np.arange(len(found.left)), 1)), False)
            at = np.flatnonzero((found.left >= 2) & passed[:-1] & passed[1:])
            pair, same = np.unique(found.hash_of(at, 2), return_inverse=True)
            copies = np.bincount(same, found.copies[at], len(pair)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pair.view(np.int64)), pa.array(copies)], ["hash", "copies"])

    found = texts.mapInArrow(run, "hash long, copies long").groupBy("hash").agg(F.sum("copies").alias("a"))
    found = found.where(F.col("a") >= least).select("hash").checkpoint()
    return build_sieve(found, "hash", found.count())


def count_phrases(texts: DataFrame, n: int, sieve: Broadcast | None = None, rule: str = "either", least: int = 1) -> DataFrame:
    """(lang, phrase, a): how often each phrase of ``n`` words occurs in (lang, text, copies).

    With a sieve, a phrase counts only if it lets pass ``either`` of the phrases
    without its last or first word, or the phrase ``itself``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            words = Words(part)
            at = np.flatnonzero(words.left >= n)
            if sieve and rule == "itself":
                at = at[may_hold(sieve.value, words.hash_of(at, n))]
            elif sieve:
                first, last = (may_hold(sieve.value, words.hash_of(at + i, n - 1)) for i in (0, 1))
                at = at[first | last]
            yield words.counted(at, n)

    return (texts.mapInArrow(run, "lang string, phrase string, copies long")
            .groupBy("lang", "phrase").agg(F.sum("copies").alias("a")).where(F.col("a") >= least))


def frequent_runs(texts: DataFrame, pairs: Broadcast) -> DataFrame:
    """(lang, text, copies): the longest runs of words whose neighbours all pass the sieve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, SLICE):
            words = Words(part)
            linked = np.zeros(len(words.left) + 1, bool)
            at = np.flatnonzero(words.left >= 2)
            linked[at] = may_hold(pairs.value, words.hash_of(at, 2))
            edge = np.diff(np.append(False, linked).astype(np.int8))
            yield words.joined(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1)

    return (texts.mapInArrow(run, "lang string, text string, copies long")
            .groupBy("lang", "text").agg(F.sum("copies").alias("copies")))


def score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, score, bound) of phrases, given the counts of all their parts.

    The score is that of the worst cut, of equal ones the first; ``bound`` is the
    most that a phrase which begins with this one can score.
    """
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"),
                    part(F.col("k") + 1, F.size(words) - F.col("k")).alias("tail")))
    known = lambda name, count: counts.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))
    ratio = "cast(2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + {}) as long)"
    return (cuts.join(known("head", "l"), ["lang", "head"]).join(known("tail", "r"), ["lang", "tail"])
            .withColumn("score", F.expr(ratio.format("r"))).withColumn("bound", F.expr(ratio.format("a")))
            .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"),
                                                F.min("bound").alias("bound"))
            .select("lang", "phrase", "a", "worst.l", "worst.r", "worst.score", "bound"))


def best_phrases(texts: DataFrame, top: int = 2000, least: int = 30, covered: int = 80) -> DataFrame:
    """The ``top`` collocations of each language in (lang, text): lang, rank, phrase, a, l, r, n, score.

    Candidates occur ``least`` times or more.  One that lies inside a longer
    candidate is dropped if that occurs at least ``covered`` percent as often.
    A null language is ``und``, a null text empty; repeated rows count each.
    """
    spark = texts.sparkSession
    folder = new_output_dir(spark, "collocations")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    texts = texts.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text", F.lit(1).cast("long").alias("copies"))
    every_word = keep(count_phrases(texts, 1), "words")
    size = every_word.groupBy("lang").agg(F.sum("a").alias("n"))
    words = every_word.where(F.col("a") >= least)
    runs = keep(frequent_runs(texts, frequent_pairs(texts, phrase_sieve(words, 1), least)), "runs")
    pairs = keep(count_phrases(runs, 2, least=least), "pairs")
    scored_pairs = keep(score_phrases(pairs, words), "scored-pairs")

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    look, step = 2 * top, 0
    while True:
        floors = (scored_pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= look)
                  .groupBy("lang").agg(F.when(F.count("*") == look, F.min("score")).otherwise(0).alias("floor")))
        open_ = lambda df: df.join(F.broadcast(floors), "lang").where("bound >= floor")
        triples = keep(count_phrases(runs, 3, phrase_sieve(open_(scored_pairs), 2), "either", least), f"triples-{step}")
        scored = keep(score_phrases(triples, words.union(pairs)), f"scored-triples-{step}")
        fours = keep(count_phrases(runs, 4, phrase_sieve(open_(scored), 3), "either", least), f"fours-{step}")
        # The last three words of a phrase of four may not have been worth growing, but its score needs their count.
        tails = fours.select("lang", F.substring_index("phrase", " ", -3).alias("phrase")).distinct()
        triples = triples.union(count_phrases(runs, 3, phrase_sieve(tails, 3), "itself", least)).distinct()
        scored = scored_pairs.union(scored).union(score_phrases(fours, words.union(pairs).union(triples)))
        longer = triples.union(fours)
        inside = (longer.select("lang", F.expr("substring_index(phrase, ' ', size(split(phrase, ' ')) - 1)").alias("phrase"), "a")
                  .union(longer.select("lang", F.expr("substring_index(phrase, ' ', 1 - size(split(phrase, ' ')))"), "a"))
                  .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
        # Of phrases around this one, that with one more word occurs most often.
        alone = F.coalesce(100 * F.col("around").cast("decimal(20)") < covered * F.col("a").cast("decimal(20)"), F.lit(True))
        survivors = keep(scored.join(F.broadcast(floors), "lang").where("score >= floor")
                         .join(inside, ["lang", "phrase"], "left").where(alone)
                         .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top), f"best-{step}")
        settled = survivors.groupBy("lang").count()
        if not floors.join(settled, "lang", "left").where(
                (F.col("floor") > 0) & (F.coalesce("count", F.lit(0)) < top)).limit(1).count():
            return survivors.join(size, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
        look, step = look * 8, step + 1


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language in the documents."""
    return best_phrases(read_rows(spark, data_dir, "documents", "lang", "text"))
