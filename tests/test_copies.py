"""Comparison of a table with its copy."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from tidewatch.operators.copies import compare_copies, differing_rows, summarize_comparison

SCHEMA = "k long, part string, a string, b double"


def plain_comparison(source, copy):
    sides = []
    for rows in (source, copy):
        side = defaultdict(Counter)
        for k, part, a, b in rows:
            side[k, part][a, b] += 1
        sides.append(side)
    out = set()
    for key in sides[0].keys() | sides[1].keys():
        s, c = (side.get(key, Counter()) for side in sides)
        if s != c:
            columns = None
            if s and c:
                column = lambda rows, i: Counter(r[i] for r in rows.elements())
                columns = tuple(name for i, name in enumerate("ab") if column(s, i) != column(c, i))
            out.add((*key, "changed" if s and c else "missing" if s else "extra", s.total(), c.total(), columns))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    row = lambda: (rng.choice([None, *range(300)]), rng.choice(["x", None]), rng.choice(["", " ", "a", "A", None]), rng.choice([1.5, 2.0, None]))
    return [row() for _ in range(900)]


@pytest.mark.parametrize("buckets", [None, 1, 64])
def test_differences_equal_a_plain_comparison(spark, rows, buckets):
    rng = random.Random(5)
    copy = [r if rng.random() < .9 else (*r[:2], r[2] or "", r[3]) for r in rows if rng.random() < .95]
    copy += rows[:5] + [(1000, None, "new", None)]
    # The same values, combined otherwise.
    source, copy = rows + [(2000, "x", "a", 1.0), (2000, "x", "b", 2.0)], copy + [(2000, "x", "a", 2.0), (2000, "x", "b", 1.0)]
    s, c = spark.createDataFrame(source, SCHEMA), spark.createDataFrame(copy, SCHEMA)
    found = compare_copies(s, c, ["k", "part"], buckets)
    got = {(*r[:5], None if r[5] is None else tuple(r[5])) for r in found.collect()}
    expected = plain_comparison(source, copy)
    assert got == expected and found.count() == len(expected)
    keys = lambda t: len({r[:2] for r in t})
    count = Counter(r[2] for r in expected)
    summary = summarize_comparison(s, found, ["k", "part"]).first()
    assert tuple(summary) == (keys(source), keys(copy), keys(source) - count["missing"] - count["changed"],
                              count["missing"], count["extra"], count["changed"])


def test_equal_buckets_are_not_compared(spark, rows):
    source = spark.createDataFrame(rows, SCHEMA)
    assert compare_copies(source, source.orderBy("b"), ["k", "part"]).count() == 0
    changed = spark.createDataFrame(rows + [(1, "x", "one more", None)], SCHEMA)
    left, right = differing_rows(source, changed, ["k"], 100)
    assert 0 < left.count() < 50 and right.count() == left.count() + 1


def test_empty_tables_and_other_columns(spark, rows):
    source = spark.createDataFrame(rows, SCHEMA)
    empty = source.where("false")
    assert {r.change for r in compare_copies(source, empty, ["k"]).collect()} == {"missing"}
    assert {r.change for r in compare_copies(empty, source, ["k"]).collect()} == {"extra"}
    assert compare_copies(empty, empty, ["k"]).count() == 0
    with pytest.raises(ValueError):
        compare_copies(source, source.drop("a"), ["k"])
