"""Toxicity by compression distance.

Two zstandard dictionaries are built from labelled documents, one from toxic
and one from ordinary text.  Both hold the common words of ordinary text, as
toxic documents are mostly ordinary too; the toxic one also holds the passages
that are typical of toxic documents.  A window that becomes shorter with the
toxic dictionary than with the other is evidence, measured in bytes.

Windows are single words: an insult stands out there, and a task compresses
each distinct word once.  As zstandard leaves very short inputs as they are,
every window ends in the same passage, which both dictionaries hold.  The
evidence of a document's strongest windows is turned into a probability that
is calibrated on labelled documents the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, read_rows, utf8, words

TAIL = b" ".join(b"qzxj%dkvwy" % i for i in range(5))
LEVEL = 12
#: Length in bytes of the passages compared between toxic and ordinary text.
GRAM = 5
#: Strongest windows of a document that count, and the evidence of one at most.
STRONGEST, MOST_EVIDENCE = 4, 8
REMEMBERED_WORDS = 1_000_000


@dataclass
class Model:
    toxic: bytes
    ordinary: bytes
    weights: list[float]


class Distance:
    """Bytes saved by the toxic dictionary on each window; known windows are remembered."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        self.toxic, self.ordinary = self._compressor(toxic), self._compressor(ordinary)
        self.known: dict[bytes, int] = {}

    @staticmethod
    def _compressor(content: bytes):
        import zstandard as z

        settings = z.ZstdCompressionParameters.from_level(
            LEVEL, source_size=32, dict_size=len(content), min_match=3, format=z.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False, write_checksum=False, write_dict_id=False)
        dictionary = z.ZstdCompressionDict(content, dict_type=z.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=settings)
        return z.ZstdCompressor(dict_data=dictionary, compression_params=settings)

    def evidence(self, text: bytes) -> list[int]:
        """The largest savings among the text's windows, in falling order."""
        found = words(text)
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        for w in set(found).difference(self.known):
            window = b" %b %b" % (w, TAIL)
            saved = len(self.ordinary.compress(window)) - len(self.toxic.compress(window))
            self.known[w] = min(max(saved, 0), MOST_EVIDENCE)
        top = sorted((s for s in map(self.known.__getitem__, found) if s), reverse=True)[:STRONGEST]
        return top + [0] * (STRONGEST - len(top))


def build_dictionaries(toxic: list[bytes], ordinary: list[bytes], common_words: int = 9000) -> tuple[bytes, bytes]:
    """Contents of the toxic and of the ordinary dictionary, most frequent last."""
    def spread(texts: list[bytes]) -> tuple[Counter, Counter]:
        by_word, by_gram = Counter(), Counter()
        for text in texts:
            distinct = {b" %b " % w for w in words(text)}
            by_word.update(distinct)
            by_gram.update({w[i:i + GRAM] for w in distinct for i in range(len(w) - GRAM + 1)})
        return by_word, by_gram

    (toxic_words, toxic_grams), (ordinary_words, ordinary_grams) = spread(toxic), spread(ordinary)
    scale = math.log((len(ordinary) + 1) / (len(toxic) + 1))
    least = max(3, len(toxic) // 200)
    typical = {g for g, n in toxic_grams.items()
               if n >= least and math.log((n + 0.5) / (ordinary_grams[g] + 0.5)) + scale > 2.5}
    passages = Counter()
    for w, n in toxic_words.items():
        start = None
        for i in range(len(w) - GRAM + 2):
            if w[i:i + GRAM] in typical:
                start = i if start is None else start
            elif start is not None:
                passages[w[start:i + GRAM - 1]] += n
                start = None
    shared = b"".join(w[:-1] for w in sorted(ordinary_words, key=lambda w: (ordinary_words[w], w))[-common_words:])
    shared += b"\n" + TAIL
    ranked = sorted((p for p, n in passages.items() if n >= least), key=lambda p: (passages[p], p))
    return b"\n".join([*ranked[-3000:], shared]), shared


def fit(rows: list[tuple[bytes, int]], penalty: float = 0.05) -> Model:
    """Build the dictionaries from two thirds of the labelled texts and calibrate on the rest.

    The calibration is a logistic regression on the evidence of the strongest
    windows, weighted so that both labels count alike.  Without toxic or
    without ordinary examples no document can be told apart: all score 0.
    """
    learn, check = [r for i, r in enumerate(rows) if i % 3], [r for i, r in enumerate(rows) if i % 3 == 0]
    toxic, ordinary = ([t for t, y in learn if y == label] for label in (1, 0))
    if not toxic or not ordinary or len({y for _, y in check}) < 2:
        return Model(b"", b"", [])
    contents = build_dictionaries(toxic, ordinary)
    distance = Distance(*contents)
    x = np.array([[1.0, *distance.evidence(t)] for t, _ in check])
    y = np.array([label for _, label in check], float)
    share = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - penalty * w
        w += np.linalg.solve((x * (share * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), slope)
    return Model(*contents, w.tolist())


def labelled_sample(docs: DataFrame, labels: DataFrame, most_toxic: int = 2000, most_ordinary: int = 4000,
                    most_bytes: int = 20_000) -> list[tuple[bytes, int]]:
    """Labelled texts to learn from: a bounded random sample of each label.

    At most ``most_toxic`` and ``most_ordinary`` documents are drawn by a hash of
    their id; of these, those of over ``most_bytes`` bytes are left out.
    """
    order = F.xxhash64("doc_id")
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    pick = lambda label, most: known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(most)
    chosen = F.broadcast(pick(1, most_toxic).unionAll(pick(0, most_ordinary)))  # a few thousand ids
    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").where(F.octet_length("text") <= most_bytes)
            .select(order.alias("o"), "doc_id", "text", "toxic").collect())
    return [(r.text.encode(), int(r.toxic)) for r in sorted(rows, key=lambda r: (r.o, r.doc_id, r.text))]


def score_texts(df: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``df`` with ``score``, the probability that its text is toxic.

    Texts without evidence, empty and null ones included, share the lowest score.
    """
    at = df.columns.index(text)

    def start():
        if not model.weights:
            return lambda batch: [[0.0] * batch.num_rows]
        distance, bias, weights = Distance(model.toxic, model.ordinary), model.weights[0], model.weights[1:]

        def score(t: bytes) -> float:
            z = bias + sum(w * e for w, e in zip(weights, distance.evidence(t)))
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))

        return lambda batch: [list(map(score, utf8(batch.column(at))))]

    return add_columns(df, "score double", start)


def fold(key: str, folds: int) -> F.Column:
    """The fold of a document: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of all documents, learnt from the labels of two of three folds."""
    docs = read_rows(spark, data_dir, "documents", "doc_id", "text")
    labels = read_rows(spark, data_dir, "labels", "doc_id", "toxic").where(fold("doc_id", 3) != 1)
    scored = score_texts(docs, fit(labelled_sample(docs, labels)))
    return scored.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
