"""Ranked search for the documents that match a text's terms best, with K2-treaps.

Terms are the rows and documents the columns of a grid that holds how much a
term adds to a document's score.  A K2-treap halves this grid again and again
into four cells, keeps only cells that aren't empty, and stores the largest
value in each.  A search follows the rows of all its terms down together.  The
sum of their cells bounds the score of every document in that range, so the
most promising ranges are opened first, and those that cannot reach the best
scores found so far never are.

The grid is cut into slices of documents, each with its own treap, which are
searched in parallel.  Only the best documents of each slice are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.batches import add_columns, read_rows, utf8
from tidewatch.session import new_output_dir

#: Terms are runs of ASCII letters and digits and of anything beyond ASCII; A-Z count as lower case.
_TERM = [c for c in range(256) if c > 127 or chr(c).isalnum()]
_LETTERS = bytes(ord(chr(c).lower()) if c < 128 else c for c in range(256)).translate(
    bytes(c if c in _TERM else 32 for c in range(256)))
#: Bytes of query text searched in one sweep over the documents.
BLOCK_BYTES = 4 << 20
SLICE_DOCUMENTS, SLICE_VALUES = 1 << 14, 1 << 20
#: Document ranges opened at once.
STEP = 2048


def terms(text: bytes) -> list[bytes]:
    return text.translate(_LETTERS).split()


class Treap:
    """A K2-treap over a grid of positive values."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = max(int(max(rows.max(), columns.max())), 1).bit_length()
        order = np.lexsort((columns, rows))
        rows, columns, values = rows[order], columns[order], values[order]
        #: Per level from the leaves up: each cell's largest value, and where its quarters are one level below.
        #: The last entry of a level stands for all of its empty cells.
        self.best, self.quarters = [np.append(values, 0)], [None]
        for _ in range(self.height):
            cell, parent = np.unique((rows >> 1) << 32 | columns >> 1, return_inverse=True)
            quarters = np.full((len(cell) + 1, 4), len(rows), np.int32)
            quarters[parent, (rows & 1) * 2 + (columns & 1)] = np.arange(len(rows))
            self.quarters.append(quarters)
            self.best.append(self.best[-1][quarters].max(axis=1))
            rows, columns = cell >> 32, cell & 0xFFFFFFFF

    def search(self, rows: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """The columns with the largest sums over the given rows, and these sums; equal ones by column."""
        start = np.zeros((1, len(rows)), np.int32)
        frontier = {self.height: (np.zeros(1, np.int64), start, self.best[-1][start].sum(axis=1))}
        columns, sums, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while frontier:
            level = max(frontier, key=lambda at: frontier[at][2].max())
            ranges = frontier.pop(level)
            worth = ranges[2] >= floor
            if not worth.all():
                ranges = tuple(x[worth] for x in ranges)
            if len(ranges[2]) > STEP:
                order = np.argpartition(-ranges[2], STEP)
                frontier[level] = tuple(x[order[STEP:]] for x in ranges)
                ranges = tuple(x[order[:STEP]] for x in ranges)
            column, cells, bound = ranges
            if not len(bound):
                continue
            if not level:
                columns, sums = np.append(columns, column), np.append(sums, bound)
                order = np.lexsort((columns, -sums))[:top]
                columns, sums = columns[order], sums[order]
                floor = int(sums[-1]) if len(sums) == top else 1
                continue
            half = (rows >> level - 1 & 1) * 2
            below = np.concatenate([self.quarters[level][cells, half + right] for right in (0, 1)])
            bound = self.best[level - 1][below].sum(axis=1)
            worth = bound >= floor
            if worth.any():
                made = np.concatenate([2 * column, 2 * column + 1])[worth], below[worth], bound[worth]
                held = frontier.get(level - 1)
                frontier[level - 1] = tuple(map(np.concatenate, zip(held, made))) if held else made
        return columns, sums


def postings(docs: DataFrame, text: str, asked: pa.Array) -> DataFrame:
    """``docs`` with the number of terms, and which of the asked terms occur how often."""
    at = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list:
        found = [terms(t) for t in utf8(batch.column(at))]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        code = pc.fill_null(pc.index_in(pa.array([t for d in found for t in d], pa.binary()), asked), -1)
        code = np.asarray(code).astype(np.int64)
        key, times = np.unique((np.repeat(np.arange(len(found)), sizes) * len(asked) + code)[code >= 0], return_counts=True)
        ends = pa.array(np.searchsorted(key, np.arange(len(found) + 1) * len(asked)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (key % max(len(asked), 1), times)]
        return [sizes, *lists]

    return add_columns(docs, "n_terms long, terms array<int>, times array<int>", lambda: compute)


def _search_block(docs: DataFrame, block: list[tuple], folder: str, top: int) -> DataFrame:
    """(query, doc_id, score) of the best documents of each slice, for (number, text) queries."""
    spark = docs.sparkSession
    asked = sorted({t for _, text in block for t in terms(text)})
    if not asked:
        return spark.createDataFrame([], "query long, doc_id long, score long")
    postings(docs, "text", pa.array(asked, pa.binary())).drop("text").write.parquet(folder)
    grid = spark.read.parquet(folder)
    holding, total = grid.agg(F.count_if(F.col("n_terms") > 0), F.sum("n_terms")).first()
    documents = dict(grid.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * holding + 2) / (2 * documents.get(i, 0) + 1)))
                       for i in range(len(asked))], np.int64)
    # Rows of similar weight lie together, which keeps the cells' largest values close to all of their values.
    row = np.empty(len(asked), np.int64)
    row[np.argsort(weight, kind="stable")] = np.arange(len(asked))
    number = {t: i for i, t in enumerate(asked)}
    queries = [(q, row[sorted({number[t] for t in terms(text)})]) for q, text in block if terms(text)]

    def search(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches).sort_by([("doc_id", "ascending")]).combine_chunks()
        n, ids = np.asarray(table["n_terms"]), table["doc_id"]
        lists = table["terms"].combine_chunks()
        column = np.repeat(np.arange(len(n)), np.asarray(pc.list_value_length(lists)))
        term = np.asarray(lists.flatten()).astype(np.int64)
        times = np.asarray(table["times"].combine_chunks().flatten()).astype(np.int64)
        size = (10 + 90 * n * holding // (total or 1))[column]
        value = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * size))
        worth = value > 0
        out = [(np.zeros(0, np.int64),) * 3]
        if worth.any():
            treap = Treap(row[term[worth]], column[worth], value[worth])
            for query, rows in queries:
                found, score = treap.search(rows, top)
                out.append((np.full(len(found), query), found, score))
        query, found, score = map(np.concatenate, zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(found)).combine_chunks(), pa.array(score)],
                                          ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if (sum(b.num_rows for b in held) >= SLICE_DOCUMENTS
                    or sum(len(b.column("terms").flatten()) for b in held) >= SLICE_VALUES):
                yield search(held)
                held = []
        if held:
            yield search(held)

    return grid.select("doc_id", "n_terms", "terms", "times").mapInArrow(run, "query long, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents for each of the queries (item_id, text).

    Every document is ranked, by the terms it shares with the query; those that
    share none are left out.  Equal scores go by doc_id, null last.  A query
    row that is repeated counts once; one without terms finds nothing.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "search")
    docs, found, block, ids, size = docs.select("doc_id", "text"), [], [], [], 0

    def finish() -> None:
        names = spark.createDataFrame(ids, f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = (_search_block(docs, block, f"{folder}/{len(found)}", top)
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))
        found.append(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))

    for number, item in enumerate(queries.select("item_id", "text").distinct().toLocalIterator()):
        text = (item.text or "").encode()
        block.append((number, text))
        ids.append((number, item.item_id))
        size += len(text) + 100
        if size > BLOCK_BYTES:
            finish()
            block, ids, size = [], [], 0
    if block or not found:
        finish()
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search_documents(read_rows(spark, data_dir, "documents", "doc_id", "text"),
                            read_rows(spark, data_dir, "benchmark", "item_id", "text"))
