"""Training-data operators against brute force, exact round trips and held-out examples."""

from __future__ import annotations

import hashlib
import os
import random
import time
import zipfile
from collections import Counter
from io import BytesIO

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import (byte_bpe, context_mixing, fingerprints, mixing, near_duplicates, page_text, repetition,
                           token_counts, toxicity, web_archives)
from tidewatch.llm.labelled_pages import labelled_pages

FOLDER = os.environ.get("TOKENIZER_DIR", "")
#: Odd texts made up for the tests.
ODD = [None, "", " ", "a", "a a a a a a a a a a a a", "  a  b\n\n c's  ", "é́ \x85 x", "日本語　です", "ab" * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: odd texts, repeated rows and ids, near copies, clashing extra columns."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=rng.randint(1, 5)))
    texts = ODD + [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(60)]
    for t in texts[20:35]:
        w = t.split()
        w[rng.randrange(len(w))] = "changed"
        texts += [t, " ".join(w)]
    rows = [(i, t, rng.choice(["x", "y", None]), "kept") for i, t in enumerate(texts)]
    rows += [rows[12], rows[12], (None, "no id here", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, SCORE string")


def empty(docs):
    return docs.where("false")


def test_encoding_equals_the_library_and_decodes_back(docs):
    import tiktoken

    path = os.path.join(FOLDER, byte_bpe.RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.load_ranks(path), special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(docs, path), path).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()
    assert byte_bpe.encode(empty(docs), path).count() == 0


def test_chunked_token_counts_equal_whole_ones(docs):
    path = os.path.join(FOLDER, token_counts.VOCABULARY)
    library = token_counts.load_tokenizer(path)
    for huge in (40, 50_000):
        for r in token_counts.count_tokens(docs, path, huge=huge, overlap=4).collect():
            assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_repeats_equal_brute_force():
    rng = random.Random(3)

    def brute(w: list[int]) -> tuple[int, int, int]:
        windows = Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
        near = {k for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for k in range(i, i + 3)}
        covered, best = set(), 0
        for i in range(len(w)):
            common = 0
            for j in range(len(w)):
                k = 0
                while i != j and max(i, j) + k < len(w) and w[i + k] == w[j + k]:
                    k += 1
                common = max(common, k)
            if common >= 8:
                covered |= set(range(i, i + common))
                best = max(best, common)
        return len(near), len(covered), best

    for _ in range(100):
        texts = [[rng.randrange(3) for _ in range(rng.randrange(40))] for _ in range(4)]
        texts = [t + t[:rng.randrange(20)] for t in texts]
        found = repetition.repeats(np.array([x for t in texts for x in t], np.int64), np.array(list(map(len, texts))))
        assert [tuple(int(x[i]) for x in found) for i in range(4)] == [brute(t) for t in texts]


def test_quality_of_odd_texts(docs):
    rows = repetition.judge_texts(docs).collect()
    assert len(rows) == docs.count() and all(not r.kept for r in rows if not r.text)


def test_encoding_takes_a_megabyte_of_text_at_a_time(spark, monkeypatch, tmp_path):
    class SizeOfSlice:
        def __init__(self, ranks):
            pass

        def __call__(self, texts):
            return pa.array([[sum(map(len, texts))]] * len(texts), pa.list_(pa.int32()))

    monkeypatch.setattr(byte_bpe, "Encoder", SizeOfSlice)
    (tmp_path / "ranks").write_bytes(b"YQ== 0\n")
    docs = spark.range(300, numPartitions=1).selectExpr("id AS doc_id", "repeat('word ', 2000) AS text")
    sizes = [r["ids"][0] for r in byte_bpe.encode(docs, str(tmp_path / "ranks")).collect()]
    assert len(sizes) == 300 and max(sizes) <= 1 << 20


@pytest.mark.parametrize("tile", [near_duplicates.TILE, 2])
def test_near_duplicates_equal_a_full_comparison(docs, monkeypatch, tile):
    monkeypatch.setattr(near_duplicates, "TILE", tile)

    def shingles(text: str | None) -> frozenset:
        w = (text or "").encode().lower().split()
        return frozenset(zip(w, w[1:])) if len(w) > 1 else frozenset((x,) for x in w)

    rows = [(r.doc_id, shingles(r.text)) for r in docs.where("doc_id IS NOT NULL").distinct().collect()]
    group = {i: i for i, _ in rows}
    for _ in rows:  # the smallest id spreads over all links
        for i, a in rows:
            for j, b in rows:
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    found = near_duplicates.near_duplicate_groups(docs, size=2).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.component_id for r in found} == group
    assert near_duplicates.near_duplicate_groups(empty(docs)).count() == 0


def test_tiles_of_a_band_compare_other_components_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 10)
    # Bands by their members' components: a large one with a main component, a small one, and one that is connected.
    bands = {1: [7] * 80 + [8] * 12 + list(range(100, 113)), 2: [5, 5, 6], 3: [4] * 30}
    rows = [(b, 1000 * b + k, c, len(parts)) for b, parts in bands.items() for k, c in enumerate(parts)]
    placed = spark.createDataFrame(rows, "band long, node long, component long, n long")
    groups = {}
    for r in near_duplicates.in_tiles(placed).collect():
        for t in range(r.met):
            groups.setdefault((r.band, min(t, r.tile), max(t, r.tile)), []).append((r.node, r.component, r.tile))
    met = Counter((min(x, y), max(x, y)) for (_, i, j), group in groups.items() for x in group for y in group
                  if x[0] < y[0] and x[1] != y[1] and {x[2], y[2]} == {i, j})
    apart = {(x[1], y[1]) for x in rows for y in rows if x[0] == y[0] and x[1] < y[1] and x[2] != y[2]}
    assert {(x[0], y[0]) for x, y in met} == apart and set(met.values()) == {1}
    assert not any(group[0][0] // 1000 == 1 and {c for _, c, _ in group} == {7} for group in groups.values())
    assert max(map(len, groups.values())) < 50


def test_near_misses_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Texts made up for the test: 16 copies with 20 other words each, so any two share 78 % of their shingles.
    base = [f"w{k}" for k in range(640)]
    copies = [" ".join(f"x{n}" if k % 32 == 2 * n else w for k, w in enumerate(base)) for n in range(16)]
    compared, confirm = [], near_duplicates._confirm

    def counting(pairs, *args):
        compared.append(pairs.count())
        return confirm(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", counting)
    docs = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, size=2).collect()
    assert all(r["doc_id"] == r["component_id"] for r in found) and len(found) == 16
    assert compared[-1] == 0


def test_copies_without_id_keep_their_group(spark):
    """Made-up texts: exact copies and a near copy, some without id."""
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(None, text), (7, text), (5, text), (9, text + " more"), (None, text + " more"), (None, "alone here")]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=2).collect()
    assert sorted((r.n_shingles, r.component_id) for r in found if r.n_shingles > 1) == [(39, 5)] * 3 + [(40, 5)] * 2
    assert [r.component_id for r in found if r.n_shingles == 1] == [None]


def test_mix_comes_near_its_targets(docs):
    rows = mixing.mix(docs.where("length(text) < 1000")).collect()
    assert all(0 <= r["copies"] <= 3 for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.where("length(text) < 1000")).collect()))
    assert mixing.mix(empty(docs)).count() == 0


def test_mix_leaves_no_gap_that_a_document_fits(spark):
    """Many long documents stop the filling again and again; one-word ones can close any gap."""
    sizes = [300, 800, 200, 600, 450, 700, 90, 350] * 8 + [1] * 2000
    rows = [(i, "w " * n, "long") for i, n in enumerate(sizes)] + [(-1, "w " * 9000, "other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(3):
        own = mixing.mix(docs, weights=(1.3, 1.0), seed=seed).where("source = 'long'").collect()
        assert 0 <= own[0].target - sum(r["size"] * r["copies"] for r in own) < 1


def test_fingerprints_of_alike_and_other_texts(spark, docs):
    rng = random.Random(1)
    a, b = (" ".join("".join(rng.choices(s, k=5)) for _ in range(300)) for s in ("abcdefgh", "ijklmnop"))
    one, near, other = map(fingerprints.fingerprint, (a.encode(), (a[:-100] + b[:100]).encode(), b.encode()))
    assert fingerprints.likeness(one, one) == 1 and fingerprints.likeness(one, near) > fingerprints.likeness(one, other)
    plain = docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = sorted(((r.doc_id, r.text or "") for r in plain.collect()), reverse=True)
    expected = {i: hashlib.sha256(fingerprints.edited_text(t, rows[(k + 1) % len(rows)][1]).encode()).hexdigest()
                for k, (i, t) in enumerate(rows)}
    assert {r.doc_id: r.edited_sha256 for r in fingerprints.edited_likeness(spark, plain).collect()} == expected
    assert fingerprints.edited_likeness(spark, empty(docs)).count() == 0


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a", "<p>x"), (2, None, "<p>x"), (3, "http://b c", None), (4, "u", "é\r\n\r\n" * 50), (5, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archives.write_packages(df, f"{tmp_path}/packages")
    found = {r.page_id: r for r in web_archives.read_records(web_archives.list_records(spark, f"{tmp_path}/packages")).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: 2, 2: None, 3: 5, 4: None, 5: None}
    assert found[4].payload == pages[3][2] and found[1].payload_bytes == 4 and found[1].payload is None


def test_large_zip_directories(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name in ("one", "two"):
            z.writestr(name, name * 20)

    class Source:
        size = len(out.getvalue())
        read = staticmethod(lambda start, length: out.getvalue()[start:start + length])

    members = web_archives.zip_members(Source)
    assert {n: Source.read(*place) for n, place in members.items()} == {"one": b"one" * 20, "two": b"two" * 20}


def test_page_text_on_held_out_pages():
    model = page_text.train(labelled_pages(200), steps=80)
    held_out = labelled_pages(100, seed=9)
    right = sum(page_text.main_text(page, model, {}) == " ".join(article) for page, article in held_out)
    assert right >= 80 and page_text.main_text("", model, {}) == ""


def test_toxicity_on_held_out_texts(docs):
    """The insult is a made-up word."""
    rng = random.Random(2)
    plain = lambda: " ".join("".join(rng.choices(["ba", "ko", "li", "tu", "re"], k=rng.randint(1, 4))) for _ in range(60))
    rows = [((plain() + (" grumpflix " if k % 4 == 0 else " ") + plain()).encode(), int(k % 4 == 0)) for k in range(400)]
    model = toxicity.fit(rows[:300])
    scores = toxicity.score_texts(docs.sparkSession.createDataFrame([(t.decode(), y) for t, y in rows[300:]], "text string, y int"), model)
    assert scores.where("(score >= 0.7) = (y = 1)").count() >= 95
    assert toxicity.score_texts(docs, model).count() == docs.count()
    assert toxicity.fit([]).weights == []


def test_model_scores(docs):
    rows = context_mixing.score_documents(docs.withColumn("learnt", F.expr("coalesce(doc_id % 2 = 0, false)"))).collect()
    assert len(rows) == docs.count()
    assert all(r.score < 0 and r.n_known <= r.n_tokens and r.bits_per_byte > 0 for r in rows)
    assert context_mixing.score_documents(empty(docs).withColumn("learnt", F.lit(True))).count() == 0


def test_context_mixing_leaves_no_shuffles_of_its_steps(spark, docs):
    def shuffles() -> set[str]:
        files = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(i).getName() for i in range(files.size()))
        return {n for n in names if n.startswith("shuffle_") and n.endswith(".data")}

    before = shuffles()
    context_mixing.score_documents(docs.withColumn("learnt", F.lit(True)))
    until = time.monotonic() + 10
    while (left := shuffles() - before) and time.monotonic() < until:  # files go in the background
        time.sleep(0.2)
    assert not left


def test_kinds_cover_all_training_documents(spark, tmp_path):
    """Made-up texts in eight alphabets; each centre is the exact mean of its own."""
    rng = random.Random(8)
    texts = ["".join(rng.choices("abcdefghijklmnopqrstuvwx"[3 * (i % 8):][:3], k=300)) for i in range(2600)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, learnt boolean")
    uses = np.stack([context_mixing.letter_use(t.encode()) for t in texts])
    expected = np.stack([uses[k::8].mean(0) for k in range(8)])
    centres = context_mixing.find_kinds(docs, str(tmp_path))
    nearest = ((expected[:, None] - centres) ** 2).sum(-1).argmin(1)
    assert sorted(nearest) == list(range(8)) and np.abs(centres[nearest] - expected).max() < 1e-4


def test_model_counts_every_context_exactly(spark):
    """Words of made-up letters; contexts of different words never share a count."""
    rng = random.Random(4)
    some = sorted({bytes(rng.choices(b"abcdxyz", k=rng.randint(0, 9))) for _ in range(400)})
    keys, text, word = context_mixing.letter_contexts(some, np.zeros(len(some), np.int64))
    place = np.arange(len(text)) - np.searchsorted(word, word)
    for order, row in zip(context_mixing.ORDERS, keys):
        ended = [some[w] + b" " for w in word]
        # A context shorter than the order is known to begin the word.
        seen = [(p < order, t[max(p - order, 0):p + 1]) for t, p in zip(ended, place)]
        assert len(set(zip(seen, row.tolist()))) == len(set(seen)) == len(set(row.tolist()))
    distinct = np.unique(keys)
    half = context_mixing.ask(1, distinct, np.ones(len(distinct)), 3), context_mixing.ask(2, distinct[::2], np.full(len(distinct[::2]), 4), 3)
    asked = spark.createDataFrame([r for t in half for r in t.to_pylist()], context_mixing._ASKED)
    found = context_mixing.count_all(asked, (8, 0)).where("of = 1").toArrow()
    both = 1 + 4 * (np.arange(len(distinct)) % 2 == 0)
    whole = Counter()
    for k, n in zip(distinct.tolist(), both.tolist()):
        whole[k >> 8] += n
    assert context_mixing.all_found(found, 2).tolist() == [[whole[k >> 8] for k in distinct.tolist()], both.tolist()]


def test_fluent_text_scores_above_its_shuffled_words(spark):
    """Made-up sentences in which each word has few successors."""
    rng = random.Random(6)
    names = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    after = {w: rng.sample(names, 3) for w in names}
    rows = []
    for i in range(300):
        text = [rng.choice(names)]
        while len(text) < 80:
            text.append(rng.choice(after[text[-1]]))
        rows.append((i, " ".join(text), i >= 40))
        if i < 40:
            rows.append((1000 + i, " ".join(rng.sample(text, len(text))), False))
    scores = {r.doc_id: r.score for r in context_mixing.score_documents(
        spark.createDataFrame(rows, "doc_id long, text string, learnt boolean")).collect()}
    assert all(scores[i] > scores[1000 + i] + 5 for i in range(40))
