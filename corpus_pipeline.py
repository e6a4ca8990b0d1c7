"""Corpus preparation: from raw documents to token ids, in five stages.

Toxic documents go, then texts that repeat themselves or are too short, then
all but one document of each group of near copies.  The rest is mixed by source
to target weights, documents being repeated or left out, and encoded.

Each stage is a function of (spark, docs, data_dir) on a table with the columns
of ``documents``; every stage's result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import byte_bpe, mixing, near_duplicates, repetition, toxicity
from tidewatch.llm.batches import read_rows
from tidewatch.session import new_output_dir

TOXIC_FROM = 0.7


def set_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with neutral names for all columns that no stage reads, and what selects the original ones.

    So columns that a stage adds for itself never replace those of the table.
    """
    names = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text", "source")}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learnt from all labels.

    A null text counts as empty; rows without an id are scored but never learnt from.
    """
    labels = read_rows(spark, data_dir, "labels", "doc_id", "toxic")
    model = toxicity.fit(toxicity.labelled_sample(docs, labels))
    rows, own = set_apart(docs)
    return toxicity.score_texts(rows, model).where(F.col("score") < TOXIC_FROM).select(own)


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the limits on repeated passages; null and empty texts don't."""
    rows, own = set_apart(docs)
    return repetition.judge_texts(rows).where("kept").select(own)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of texts that share 80 % of their five-word shingles.

    Of rows with the same id and text one stays, also if the id is null.
    """
    rows, own = set_apart(docs)
    chosen = (near_duplicates.near_duplicate_groups(docs).groupBy(F.coalesce("group", "text_hash").alias("g"))
              .agg(F.min(F.struct("doc_id", "text_hash")).alias("first")).select("first.*"))
    chosen = chosen.withColumnsRenamed({"doc_id": "chosen_id", "text_hash": "chosen_hash"})
    rows = rows.withColumn("row_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("chosen_id")) & (F.col("row_hash") == F.col("chosen_hash"))
    return rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "row_hash"]).select(own)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them; texts that share an id are mixed each by itself."""
    rows, own = set_apart(docs)
    rows = rows.withColumn("row_id", F.struct("doc_id", F.xxhash64("text").alias("row_hash")))
    mixed = mixing.mix(rows.select(F.col("row_id").alias("doc_id"), "text", "source")).where("copies > 0")
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies"))
    return (rows.join(copies, F.col("row_id").eqNullSafe(F.col("mixed_id")))
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(own))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their token ids and count, ``ids`` and ``n_tokens``; a null text has none."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repetition", drop_poor),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    folder = new_output_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        result = stage(spark, docs, data_dir)
        result.write.parquet(f"{folder}/{number}")
        docs = spark.read.schema(result.schema).parquet(f"{folder}/{number}")
    return docs
