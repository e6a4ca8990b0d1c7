"""The stages of the corpus pipeline on made-up documents with odd rows and clashing columns."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa
import pytest

import corpus_pipeline
from tidewatch.llm import near_duplicates, repetition

OWN = ("score", "kept", "n_words", "copy", "row_hash", "copies", "size")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, spark):
    """Labels for the toxicity stage: made-up insults against ordinary words."""
    folder = tmp_path_factory.mktemp("labels")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghij", k=rng.randint(2, 8)))
    text = lambda i: " ".join([word() for _ in range(90)] + (["filthy scumbag vermin"] * 6 if i % 3 == 0 else []))
    rows = [(i, text(i), rng.choice(["x", "y", None])) for i in range(200)]
    rows += [(300, rows[1][1] + " more", "x"), (None, text(1), "x"), (None, None, None), (301, "", "y"), (2, text(1), "y"), rows[4], rows[4]]
    own = [(f"own {i}",) * len(OWN) for i in range(len(rows))]
    schema = "doc_id long, text string, source string, " + ", ".join(f"{c} string" for c in OWN)
    return spark.createDataFrame([r + o for r, o in zip(rows, own)], schema)


def test_stages_keep_the_columns_of_the_table(spark, docs, data_dir, tmp_path):
    given = {tuple(r) for r in docs.collect()}
    rows, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, rows, data_dir)
        result.write.parquet(f"{tmp_path}/{name}")
        rows = spark.read.parquet(f"{tmp_path}/{name}")
        kept[name] = rows.collect()
        if name != "tokens":
            assert rows.columns == docs.columns
            assert {tuple(r) for r in kept[name]} <= given
    clean = {i for i in range(200) if i % 3}
    ids = lambda name: {r.doc_id for r in kept[name]}
    assert clean <= ids("toxicity") and len(ids("toxicity") & {i for i in range(200) if i % 3 == 0}) < 7
    assert clean <= ids("repetition") and 301 not in ids("repetition")
    texts = [r.text for r in kept["near duplicates"]]
    assert len(texts) == len(set(texts)) and len({1, 300} & ids("near duplicates")) == 1
    assert all(r.n_tokens == len(r.ids) > 0 for r in kept["tokens"])
    assert len(kept["tokens"]) == len(kept["source mix"])


def test_stages_take_an_empty_table(spark, docs, data_dir):
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.where("false"), data_dir).count() == 0, name


@pytest.mark.parametrize("step", [repetition.measure_texts, lambda docs: near_duplicates.signatures(docs, 5)])
def test_steps_need_little_memory_for_large_batches(spark, docs, monkeypatch, step):
    """A batch of 4 MB of made-up words, as Spark hands it to a Python worker."""
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, run, schema: run)
    run, rng = step(docs.select("doc_id", "text")), random.Random(3)
    known = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(5000)]
    batch = pa.record_batch({"doc_id": range(1400), "text": [" ".join(rng.choices(known, k=500)) for _ in range(1400)]})
    tracemalloc.start()
    try:
        assert sum(b.num_rows for b in run(iter([batch]))) == 1400
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
