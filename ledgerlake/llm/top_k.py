"""Exact top-k search by inner product over sorted lists that are only read in order.

Each block of vectors keeps one list per dimension, sorted by that component. For
a query the best contributions of a dimension stand at one end of its list. The
lists are read from there to a growing depth; what has been read and what may
still follow give every vector a lower and an upper bound of its score. Reading
stops when no vector outside the best k can still qualify, and only the vectors
left then get their final score. All queries of a block are read together, as
matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlake.sources.tables import store

SCALE = 1024
VECTORS_PER_BLOCK, QUERIES_PER_STEP = 4096, 256


def _usable(vector: str) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) \
        & (F.size(vector) > 0)


def _matrices(ids: pa.Array, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and whole-number components, one matrix per dimension count."""
    sizes = pa.compute.list_value_length(vectors).to_numpy()
    for size in np.unique(sizes):
        rows = pa.array(np.flatnonzero(sizes == size))
        flat = pa.compute.list_flatten(vectors.take(rows)).to_numpy().astype(np.float64)
        yield ids.take(rows).to_numpy(), np.floor(SCALE * flat).reshape(-1, size)


class SortedLists:
    """One block of vectors with a sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        order = np.argsort(vectors, axis=0)
        self.lists = np.take_along_axis(vectors, order, axis=0)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(vectors))[:, None], axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores (vectors by queries) after reading ``depth`` entries of each list."""
        low = high = 0
        # A positive weight reads its list from the greatest component down, a negative one from the least up.
        for weights, read, following, worst in (
                (np.maximum(queries, 0), self.place >= len(self.vectors) - depth, self.lists[-depth], self.lists[0]),
                (np.minimum(queries, 0), self.place < depth, self.lists[depth - 1], self.lists[-1])):
            seen = np.where(read, self.vectors, 0) @ weights.T
            unread = (~read).astype(np.float64)
            low = low + seen + unread @ (weights * worst).T
            high = high + seen + unread @ (weights * following).T
        return low, high

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Which vectors may be among a query's best ``k``, reading no deeper than it takes."""
        n, depth = len(self.vectors), max(1, len(self.vectors) // 4)
        open_ = np.ones((n, len(queries)), bool)
        while n > k and depth < n:
            low, high = self.bounds(queries, depth)
            open_ = high >= np.partition(low, n - k, axis=0)[n - k]
            if open_.sum() <= 4 * k * len(queries):
                break
            depth *= 2
        return open_


def _best_of_block(lists: SortedLists, ids: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """Per query its best ``k`` vectors of a block other than itself, ties to the smaller id."""
    open_ = lists.candidates(queries, k + 1)  # one more: a query may meet itself
    open_ &= ids[:, None] != query_ids[None, :]
    for column, query in enumerate(query_ids):
        found = np.flatnonzero(open_[:, column])
        scores = lists.vectors[found] @ queries[column]
        best = np.lexsort((ids[found], -scores))[:k]
        yield np.full(len(best), query), ids[found[best]], scores[best].astype(np.int64)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, queries_per_pass: int = 16384) -> DataFrame:
    """Each query's ``k`` best other vectors: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``. A component x counts as
    floor(1024 x), and the score is the inner product of these whole numbers,
    exact below 2^53; ties go to the smaller ``vec_id``. Vectors that are null or
    empty, or hold a null or non-finite component, take no part, and only vectors
    of equal length are compared. The queries are dealt into passes of about
    ``queries_per_pass``; each pass sends its queries to all tasks and reads all
    vectors once. An empty table gives an empty result; other columns are not read.
    """
    context = vectors.sparkSession.sparkContext
    usable = _usable("embedding") & F.col("vec_id").isNotNull()
    vectors, queries = (table.where(usable).select(F.col("vec_id").cast("long"), "embedding") for table in (vectors, queries))
    passes = max(1, -(-queries.count() // queries_per_pass))
    results = []
    for number in range(passes):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow().combine_chunks()
        blocks = list(_matrices(asked["vec_id"].chunk(0), asked["embedding"].chunk(0))) if asked.num_rows else []
        shared = context.broadcast(blocks)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first in range(0, batch.num_rows, VECTORS_PER_BLOCK):
                    rows = batch.slice(first, VECTORS_PER_BLOCK)
                    for ids, block in _matrices(rows.column(0), rows.column(1)):
                        lists = SortedLists(block)
                        found = [x for query_ids, asked in shared.value if asked.shape[1] == block.shape[1]
                                 for at in range(0, len(asked), QUERIES_PER_STEP)
                                 for x in _best_of_block(lists, ids, query_ids[at:at + QUERIES_PER_STEP],
                                                         asked[at:at + QUERIES_PER_STEP], k)]
                        if found:
                            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)],
                                                             ["query_id", "vec_id", "score"])

        found = vectors.mapInArrow(search, "query_id long, vec_id long, score long")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        results.append(store(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                             .select("query_id", "rank", "vec_id", "score"), "top-k"))
        shared.destroy()
    return reduce(DataFrame.union, results)
