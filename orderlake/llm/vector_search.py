"""Exact search for the vectors with the highest inner products, by Fagin's threshold algorithm.

Vectors are packed into blocks.  A block holds one list per dimension, its
vectors sorted by their component there.  A query reads the lists in step, each
from the end that its own component favours, and scores every vector it meets.
No unread vector can score more than the components last read would give
together, so reading stops once that bound is below the kth best score.

Blocks of queries meet blocks of vectors; the best results of all blocks are
merged.  Components are whole numbers, and scores are exact.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.ranking import best_ranked, first_best
from orderlake.session import stored

#: Vectors in a block of the index, and queries that are sent to a block together.
BLOCK, QUERIES = 4096, 512
#: Places of every list that are read before the bound is looked at for the first time; doubled from step to step.
FIRST_READ = 16
#: Whole numbers up to here are exact as doubles, and so are their sums.
EXACT = 2.0 ** 53


class SortedLists:
    """The vectors of one block with their per-dimension lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, lists: np.ndarray):
        self.ids, self.vectors, self.lists = ids, vectors, lists  # lists: places by descending component, a row per dimension
        self.largest = float(np.abs(vectors).max(initial=0))

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> SortedLists:
        return cls(ids, vectors, np.argsort(-vectors.T, axis=1, kind="stable").astype(np.uint16))

    def best(self, query: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` vectors that score highest, without those whose id is ``own``."""
        width = self.vectors.shape[1]
        query = np.pad(query[:width], (0, max(0, width - len(query))))
        vectors = self.vectors
        if float(np.abs(query).sum()) * self.largest >= EXACT:
            query, vectors = (np.vectorize(int, otypes=[object])(x) for x in (query, vectors))
        used = np.flatnonzero(query)
        lists = np.where((query[used] > 0)[:, None], self.lists[used], self.lists[used, ::-1])
        n, depth, step = len(self.ids), 0, FIRST_READ if len(used) else len(self.ids)
        seen = self.ids == own
        places, scores = np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
        while depth < n:
            read = np.zeros(n, bool)
            read[lists[:, depth:depth + step] if len(used) else slice(None)] = True
            new = np.flatnonzero(read & ~seen)
            seen |= read
            places, scores = np.concatenate([places, new]), np.concatenate([scores, vectors[new] @ query])
            depth, step = min(n, depth + step), 2 * step
            if len(places) > k:
                held = first_best(scores, self.ids[places], k)
                places, scores = places[held], scores[held]
            if seen.all() or len(places) == k and vectors[lists[:, depth - 1], used] @ query[used] < scores.min():
                break
        held = first_best(scores, self.ids[places], k)
        return self.ids[places[held]], scores[held]


def _packed(ids: list[int], vectors: list[np.ndarray]) -> bytes:
    table = np.zeros((len(vectors), max(map(len, vectors))))
    for row, vector in zip(table, vectors):
        row[:len(vector)] = vector
    file = io.BytesIO()
    np.savez(file, ids=np.array(ids, np.int64), vectors=table)
    return file.getvalue()


def _unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray]:
    parts = np.load(io.BytesIO(block))
    return parts["ids"], parts["vectors"]


def packed_vectors(rows: DataFrame, scale: int, block: int) -> DataFrame:
    """Blocks of at most ``block`` vectors of the columns ``id`` and ``vector``, with components floor(``scale`` * x)."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, vectors = [], []
        for batch in batches:
            for row, vector in zip(batch["id"], batch["vector"]):
                ids.append(row)
                vectors.append(np.floor(scale * np.asarray(vector, np.float64)))
                if len(ids) == block:
                    yield pd.DataFrame({"block": [_packed(ids, vectors)]})
                    ids, vectors = [], []
        if ids:
            yield pd.DataFrame({"block": [_packed(ids, vectors)]})

    # Joining input partitions fills the blocks and shuffles nothing.
    return rows.coalesce(rows.count() // block + 1).mapInPandas(pack, "block binary")


def highest_inner_products(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                           vector_col: str = "embedding", scale: int = 1024) -> DataFrame:
    """For every query its ``k`` rows of highest inner product: ``query_id``, ``rank``, ``id_col`` and ``score``.

    The rows for which ``is_query`` holds are searched for among all rows, those
    with the query's own id left out.  Every component counts as
    floor(``scale`` * x).  Equal scores are ranked by ascending id; a query with
    fewer than ``k`` other rows gets all of them.  Rows without an id, and
    vectors that are null or hold a null, infinite or undefined component, take
    no part.  Components that only one of two vectors has count as 0.  Rows that
    repeat an id are results of their own; of queries that do, the one with the
    smallest vector asks.  A score beyond 64 bits raises an error.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x * scale) < float("inf")))  # undefined sorts above infinite
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          is_query.alias("asks")).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite)
    blocks = stored(packed_vectors(kept.select("id", "vector"), scale, BLOCK), "vectors")
    asked = kept.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    queries = stored(packed_vectors(asked, scale, QUERIES), "vectors")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for block, asked in zip(pairs["block"], pairs["queries"]):
                lists = SortedLists.build(*_unpacked(block))
                own, vectors = _unpacked(asked)
                found = [lists.best(query, row, k) for row, query in zip(own, vectors)]
                yield pd.DataFrame({"query_id": np.repeat(own, [len(ids) for ids, _ in found]),
                                    "id": np.concatenate([ids for ids, _ in found]),
                                    "score": [int(s) for _, scores in found for s in scores]})

    # The stated queries against all rows, a block of each at a time.
    hits = blocks.crossJoin(queries.withColumnRenamed("block", "queries")).mapInPandas(
        search, "query_id long, id long, score long")
    return best_ranked(hits, "query_id", "id", k).withColumnRenamed("id", id_col)
