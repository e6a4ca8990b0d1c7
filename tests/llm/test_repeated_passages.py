"""Removal of repeated passages against a brute-force search."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tidewatch.llm.repeated_passages import remove_repeats


def brute_force(texts: list[bytes], length: int) -> list[tuple[bytes, int, int]]:
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), runs))
    return out


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random ones, shared passages at many places, edited copies, long runs and odd ones."""
    rng = random.Random(3)
    fresh = lambda n: "".join(rng.choices("abcdé \0", k=n))
    passages = [fresh(n) for n in (30, 45, 80, 300)]
    out = [None, "", "a", "a" * 500, "ab" * 300, "\0" * 90, fresh(2000)]
    for _ in range(120):
        out.append("".join(rng.choice([fresh(rng.randint(0, 60)), rng.choice(passages)]) for _ in range(rng.randint(1, 9))))
    for t in out[10:40]:
        at = rng.randrange(len(t) + 1)
        out += [t, t[:at] + "X" + t[at + 1:]]
    return out


@pytest.mark.parametrize("largest_sort", [20_000, 3])
@pytest.mark.parametrize("length", [40, 7])
def test_removed_bytes_equal_a_search_for_every_string(spark, texts, length, largest_sort):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, N_SPANS string").repartition(5)
    rows = {r.doc_id: r for r in remove_repeats(df, length=length, largest_sort=largest_sort).collect()}
    assert len(rows) == len(texts)
    for i, expected in enumerate(brute_force([(t or "").encode() for t in texts], length)):
        assert (bytes(rows[i].kept_bytes), rows[i].n_removed, rows[i].n_spans) == expected


def test_repeated_rows_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(None, "x" * 300), (None, "x" * 300), (1, "short"), (1, "short")], "doc_id long, text string")
    assert sorted((r.n_removed, r.n_spans) for r in remove_repeats(df).collect()) == [(0, 0), (0, 0), (300, 1), (300, 1)]
    assert remove_repeats(df.where("false")).count() == 0
