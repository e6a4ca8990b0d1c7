"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tidewatch.llm import lexical_search

TERM = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, doc is None, doc))
        ranked = sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top]
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(ranked, 1)]
    return out


@pytest.fixture(scope="module")
def tables():
    """Made-up texts with frequent and rare terms, copies, odd letters, and rows without text or id."""
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(300)] + ["É", "naïve", "a1", "日本"]
    text = lambda n: "".join(rng.choice(vocabulary[int(rng.random() ** 3 * 304):][:1] or ["x"]) + rng.choice([" ", ".", "-W1 "])
                             for _ in range(n))
    docs = [(i, text(rng.randint(0, 80))) for i in range(400)]
    docs += [(400 + i, docs[i][1]) for i in range(60)] + [(None, docs[3][1]), (None, None), (900, None), (901, ""), docs[5]]
    items = [(i, text(rng.randint(1, 15))) for i in range(25)] + [(50, None), (51, " . "), (52, "unknown"), (None, "w1 w2")]
    return docs, items


@pytest.mark.parametrize(("top", "step", "documents"), [(10, 2048, 1 << 14), (3, 2, 50)])
def test_ranks_equal_scores_of_every_document(spark, tables, monkeypatch, top, step, documents):
    monkeypatch.setattr(lexical_search, "STEP", step)
    monkeypatch.setattr(lexical_search, "SLICE_DOCUMENTS", documents)
    docs, items = tables
    found = lexical_search.search_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                            spark.createDataFrame(items + items[:2], "item_id long, text string"), top)
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r) for r in found.collect()), key=key) == sorted(brute_force(docs, items, top), key=key)


def test_queries_in_blocks_and_empty_tables(spark, tables, monkeypatch):
    docs, items = (spark.createDataFrame(t, s) for t, s in zip(tables, ("doc_id long, text string", "item_id long, text string")))
    whole = lexical_search.search_documents(docs, items).count()
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1000)
    assert lexical_search.search_documents(docs, items).count() == whole
    assert lexical_search.search_documents(docs.where("false"), items).count() == 0
    assert lexical_search.search_documents(docs, items.where("false")).count() == 0
