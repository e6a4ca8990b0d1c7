"""Collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tidewatch.llm.collocations import best_phrases


def brute_force(rows, top, least, covered):
    counts, size = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            size[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            holds = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if not any(len(q) > len(p) and 100 * b >= covered * a and holds(q) for q, b in candidates.items()):
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, size[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases among random words, in three languages and without one."""
    rng = random.Random(8)
    fixed = ["New York City", "of the", "states of the union", "the cat", "à la carte", "a b c d e f", "x y z"]
    rows = [(None, None), ("en", ""), ("en", "."), ("en", " The\tTHE the. the;the ")]
    for _ in range(500):
        words = [rng.choice(fixed) if rng.random() < .4 else rng.choice("the of a b cat union york É".split()) for _ in range(20)]
        rows.append((rng.choice(["en", "en", "en", "fr", "und", None]), "".join(w + rng.choice([" ", " ", "  ", ", ", "\n"]) for w in words)))
    return rows + rows[50:80]


@pytest.mark.parametrize("top", [3, 40, 2000])
def test_best_phrases_equal_a_count_of_every_phrase(spark, rows, top):
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = [tuple(r) for r in best_phrases(df, top=top, least=5).collect()]
    expected = brute_force(rows, top, 5, 80)
    assert len(found) == len(expected) and set(found) == expected


def test_empty_table(spark, rows):
    assert best_phrases(spark.createDataFrame(rows, "lang string, text string").where("false")).count() == 0
