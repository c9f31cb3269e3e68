"""Ranked search turned round: documents stream past an index of the search items.

The items are few and the documents many, so the inverted index is built over the terms of the
items and sent to every task. A task reads documents once, looks up their term counts in the index
and keeps a heap of the best documents for each item; the heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .components import stored

#: Bytes of item text whose index is sent to the tasks at a time; more items take more passes.
INDEX_BYTES = 4 << 20
#: Scores that a task holds at a time, documents times items.
SCORES = 2_000_000
#: Letters A-Z become lower case, ASCII signs that are neither letters nor digits become spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of ASCII letters, digits and any other non-ASCII characters."""
    return text.translate(_FOLD).split() if text else []


def _item_blocks(items: DataFrame, limit: int) -> tuple[int, Column]:
    """How many blocks the items need so that each has at most ``limit`` bytes or one item, and the
    expression that numbers them."""
    blocks = 1
    while True:
        number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
        sizes = items.groupBy(number.alias("block")).agg(F.sum(F.octet_length("text")).alias("bytes"), F.count("*").alias("n"))
        if not sizes.filter((F.col("n") > 1) & (F.col("bytes") > limit)).count():
            return blocks, number
        blocks *= 2


class ItemIndex:
    """Postings of item terms: for each term the items that hold it, and how often."""

    def __init__(self, texts: list[str | None]):
        held = [Counter(terms_of((t or "").encode())) for t in texts]
        self.terms = {t: i for i, t in enumerate(sorted(set().union(*held)))}
        postings = sorted((self.terms[t], item, n) for item, counts in enumerate(held) for t, n in counts.items())
        self.items, self.repeats = (np.array([p[i] for p in postings], np.int64) for i in (1, 2))
        self.begins = np.searchsorted([p[0] for p in postings], np.arange(len(self.terms) + 1))
        self.n_items = len(texts)

    def score(self, rows: np.ndarray, terms: np.ndarray, worth: np.ndarray, n_rows: int) -> np.ndarray:
        """Scores, documents by items, from what each term of each document is worth."""
        sizes = self.begins[terms + 1] - self.begins[terms]
        place = np.arange(sizes.sum()) + np.repeat(self.begins[terms] - np.cumsum(sizes) + sizes, sizes)
        scores = np.zeros(n_rows * self.n_items, np.int64)
        np.add.at(scores, np.repeat(rows, sizes) * self.n_items + self.items[place], np.repeat(worth, sizes) * self.repeats[place])
        return scores.reshape(n_rows, self.n_items)


def _term_counts(docs: DataFrame, terms) -> DataFrame:
    """``doc_id, n_terms`` of every document, and how often it holds which of the shared terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = terms.value
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            sizes, found = [], []
            for text in batch.column("text").cast(pa.binary()):
                words = terms_of(text.as_py())
                sizes.append(len(words))
                found.append({index[w]: n for w, n in Counter(words).items() if w in index})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array([list(f) for f in found], pa.list_(pa.int32())),
                 pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, terms array<int>, counts array<long>")


def _best_of_tasks(counts: DataFrame, shared, k: int) -> DataFrame:
    """``item, part, doc_id, score``: for every task and item the documents left in its heap."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, weights, n_docs, n_all = shared.value
        heaps: list[list] = [[] for _ in range(index.n_items)]
        least = np.ones(index.n_items, np.int64)  # what a document has to reach to enter the heap
        step = max(1, SCORES // max(1, index.n_items))
        for batch in (b.slice(i, step) for b in batches for i in range(0, b.num_rows, step)):
            terms, tf = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
            rows = np.repeat(np.arange(batch.num_rows), batch.column("terms").value_lengths().to_numpy(zero_copy_only=False))
            size = batch.column("n_terms").to_numpy()
            norm = 100 - 25 + 25 * size * n_docs // n_all
            scores = index.score(rows, terms, weights[terms] * (1_000_000_000 * tf // (1000 * tf + 12 * norm[rows])), batch.num_rows)
            ids = batch.column("doc_id").to_pylist()
            for row, item in zip(*np.nonzero(scores >= least)):
                # of equal scores the smaller id stays, a null id first of all
                entry = (int(scores[row, item]), -ids[row] if ids[row] is not None else 2 ** 63 + 1)
                heap = heaps[item]
                if len(heap) < k:
                    heapq.heappush(heap, entry)
                else:
                    heapq.heappushpop(heap, entry)
                if len(heap) == k:
                    least[item] = max(1, heap[0][0])
        best = [(item, score, -order if order <= 2 ** 63 else None) for item, heap in enumerate(heaps) for score, order in heap]
        items, scores, ids = zip(*best) if best else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int32()), pa.array([TaskContext.get().partitionId()] * len(items), pa.int32()),
             pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["item", "part", "doc_id", "score"])

    return counts.filter("size(terms) > 0").mapInArrow(search, "item int, part int, doc_id long, score long")


def search_items(docs: DataFrame, items: DataFrame, k: int = 20, index_bytes: int = INDEX_BYTES) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best.

    ``docs`` has ``doc_id, text``, ``items`` has ``item_id, text``. A rare term counts more than a common
    one, repeats count less and less, and long documents are held back. Equal scores rank by doc_id, null
    first. Every row of ``docs`` is a document of its own; repeated rows of ``items`` count once, and rows that
    share an item_id but not a text are ranked apart. Null and empty texts match nothing; items without a
    match and empty tables give no rows; other columns are not read.
    """
    spark = docs.sparkSession
    items = items.select("item_id", "text").distinct()
    blocks, number = _item_blocks(items, index_bytes)
    found = []
    for block in range(blocks):
        rows = items.filter(number == block).collect()
        if not rows:
            continue
        index = ItemIndex([r.text for r in rows])
        counts = stored(_term_counts(docs, spark.sparkContext.broadcast(index.terms)))
        n_docs, n_all = counts.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(index.terms), np.int64)
        for term, df in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
        index.terms = None
        shared = spark.sparkContext.broadcast((index, weights, n_docs, max(1, n_all)))
        names = F.array(*(F.lit(r.item_id).cast("long") for r in rows))
        # Two steps, so that no task merges the heaps of all others.
        best = _best_of_tasks(counts, shared, k).withColumn("slice", F.pmod("part", F.lit(64)))
        for group in (("item", "slice"), ("item",)):
            order = Window.partitionBy(*group).orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        found.append(best.select(F.get(names, F.col("item")).alias("item_id"), "rank", "doc_id", "score"))
    empty = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found) if found else empty


def benchmark_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best, as likely sources of leaked answers."""
    return search_items(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
