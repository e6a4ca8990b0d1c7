"""Text quality: base word rules and suffix-array repetition limits.

All suffixes (by word) of a batch of documents are sorted by prefix doubling;
suffixes of different documents never meet.  Neighbours in that order share
the longest prefixes, and these common-prefix intervals are the maximal
repeated passages.  The union of their places gives the part of a document
that is repeated, the longest one its longest repeat.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, read_rows, utf8

WHITE_SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
SLICE = 1 << 20
#: Passages of at least 2 ** 3 words count as repeats.
SHORTEST_LEVEL = 3


def repeats(codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per document: words in repeated 3-word windows, words in repeated passages, longest repeat.

    ``codes`` numbers the words of all documents one after the other, equal
    words having equal numbers; ``sizes`` are the documents' word counts.
    """
    n, docs = len(codes), len(sizes)
    doc = np.repeat(np.arange(docs), sizes)
    end = np.repeat(np.cumsum(sizes), sizes)
    place = np.arange(n)

    def refine(rank: np.ndarray, members: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split the classes of ``members`` (places) by key; a class is named by its first sorted place."""
        order = np.lexsort((key, rank[members]))
        at, key = members[order], key[order]
        old = rank[at]
        fresh = np.ones(len(at), bool)
        new_class = old[1:] != old[:-1]
        fresh[1:] = new_class | (key[1:] != key[:-1])
        first = np.flatnonzero(fresh)
        class_start = np.flatnonzero(np.append(True, new_class))
        start_of = np.repeat(class_start, np.diff(np.append(class_start, len(at))))
        size = np.diff(np.append(first, len(at)))
        refined = rank.copy()
        refined[at] = old + np.repeat(first, size) - start_of
        return refined, at[np.repeat(size > 1, size)]

    def spread(starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Per document, the words covered by [start, start + length)."""
        edge = np.zeros(n + 1, np.int64)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + lengths, -1)
        return np.bincount(doc[np.cumsum(edge[:-1]) > 0], minlength=docs)

    none = np.zeros(docs, np.int64)
    if not n:
        return none, none, none
    first_of_doc = np.repeat(np.cumsum(sizes) - sizes, sizes)
    rank, open_ = refine(first_of_doc, place, codes)
    levels, windows = [rank], none
    while len(open_):
        step = 1 << len(levels) - 1
        ahead = open_ + step
        inside = ahead < end[open_]
        key = np.where(inside, levels[-1][np.minimum(ahead, n - 1)] + 1, 0)
        rank, open_ = refine(levels[-1], open_, key)
        levels.append(rank)
        if len(levels) == 2 and len(open_):
            three = open_[open_ + 2 < end[open_]]
            windows = spread(refine(rank, three, levels[0][three + 2])[1], 3)
        if len(levels) == SHORTEST_LEVEL + 1:
            candidates = open_
    if len(levels) <= SHORTEST_LEVEL or not len(candidates):
        return windows, none, none

    suffixes = candidates[np.argsort(levels[-1][candidates])]
    a, b = suffixes[:-1], suffixes[1:]
    common = np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + common, b + common
        fits = (x < end[a]) & (y < end[b])
        x, y = np.minimum(x, n - 1), np.minimum(y, n - 1)
        common += np.where(fits & (doc[a] == doc[b]) & (levels[level][x] == levels[level][y]), 1 << level, 0)
    longest = np.maximum(np.append(common, 0), np.append(0, common))
    most = none.copy()
    np.maximum.at(most, doc[suffixes], longest)
    return windows, spread(suffixes, longest), most


def measure_texts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with word, symbol, line and repetition counts of its text.

    ``repeated_fraction`` is the part of the words inside passages of eight or
    more words that occur again in the text; ``longest_repeat`` is in words.
    A null, empty or blank text has zeros.
    """
    at = df.columns.index(text)

    def compute(batch):
        texts = utf8(batch.column(at))
        cut = [x.split() for x in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        flat = pa.array(chain.from_iterable(cut), pa.binary())
        codes = np.asarray(flat.dictionary_encode().indices).astype(np.int64)
        windows, covered, longest = repeats(codes, sizes)
        letters = [len(x.translate(None, WHITE_SPACE).decode()) for x in texts]
        symbols = [len(x) - len(x.translate(None, SYMBOLS)) for x in texts]
        lines = [[line for line in x.split(b"\n") if line and not line.isspace()] for x in texts]
        return [sizes, letters, symbols, [len(x) - len(set(x)) for x in lines], windows,
                covered / np.maximum(sizes, 1), longest]

    return add_columns(df, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                           "repeated_fraction double, longest_repeat long", lambda: compute, SLICE)


def judge_texts(df: DataFrame, text: str = "text", fewest_words: int = 50, most_repeated: float = 0.3,
                longest: int = 100) -> DataFrame:
    """``df`` with the measures, ``base_failed`` and ``kept``.

    The base rules reject texts of fewer than ``fewest_words`` words and those
    with over half of their words in repeated 3-word windows.  Of the others,
    those stay whose repeated passages cover at most ``most_repeated`` of the
    words, none of them longer than ``longest`` words.
    """
    base = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    good = (F.col("repeated_fraction") <= most_repeated) & (F.col("longest_repeat") <= longest)
    return measure_texts(df, text).withColumn("base_failed", base).withColumn("kept", ~F.col("base_failed") & good)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return judge_texts(read_rows(spark, data_dir, "documents", "doc_id", "text")).drop("text")
