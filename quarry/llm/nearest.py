"""Exact nearest vectors by inner product: branch and bound over columns of dimensions.

Queries go to every task in blocks of bounded size; the vectors that they search stay where they are. A task lays a
batch of vectors out by dimension, those with most of the queries' mass first, and adds up the products of one block
of dimensions after another. What the other dimensions can still add is at most the product of the two remaining
lengths. Pairs that can't reach their query's k-th best score so far are dropped, and only survivors are carried on.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.vectors import Best, drawn, exact, in_blocks, scaled, usable
from quarry.sources.tables import Tables

#: Queries that are sent to all tasks at once. More queries take more passes over the vectors.
QUERIES_PER_PASS = 32_768
#: Vectors, picked by hash, whose scores give each task its first bounds.
PILOT_ROWS = 4_096
#: Dimensions added at a time, and queries and vectors that a task compares at a time.
BLOCK, TILE_QUERIES, TILE_ROWS = 8, 512, 4_096
#: Pairs are listed one by one as soon as no more than this share of them survives.
SPARSE = 1 / 16


def _lengths_left(x: np.ndarray) -> np.ndarray:
    """For each block of columns, the length of each row from that block on."""
    starts = np.arange(0, x.shape[1], BLOCK)
    mass = np.add.reduceat(np.square(x, dtype=np.float64), starts, axis=1)
    left = np.sqrt(np.cumsum(mass[:, ::-1], axis=1)[:, ::-1]) * (1 + 1e-12)
    return np.column_stack([left, np.zeros(len(x))]).T


class Search:
    """The best scores of queries of one length among the vectors seen so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.order = np.argsort(-np.square(queries).sum(0), kind="stable")
        self.ids, self.queries = ids, queries[:, self.order]
        self.left = _lengths_left(self.queries)
        self.best = Best(len(ids), k)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        vectors = vectors[:, self.order]
        for row in range(0, len(ids), TILE_ROWS):
            tile = slice(row, row + TILE_ROWS)
            left, columns = _lengths_left(vectors[tile]), np.ascontiguousarray(vectors[tile].T)
            found = [self._tile(slice(q, q + TILE_QUERIES), ids[tile], columns, left) for q in range(0, len(self.ids), TILE_QUERIES)]
            self.best.add(*(np.concatenate(part) for part in zip(*found)))

    def _tile(self, part: slice, ids: np.ndarray, columns: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, score, id) of the pairs that reach the floor of their query."""
        queries, columns = exact(self.queries[part], columns)
        # A little lower than the k-th best score, as bounds beyond 2^53 are rounded.
        floor, mine = self.best.floor[part] - np.abs(self.best.floor[part]) * 1e-15, self.left[:, part]
        score = np.zeros((len(queries), len(ids)), queries.dtype)
        pairs = None
        for block, start in enumerate(range(0, len(columns), BLOCK), 1):
            dims = slice(start, start + BLOCK)
            if pairs is None:
                score += queries[:, dims] @ columns[dims]
                alive = score + mine[block][:, None] * left[block] >= floor[:, None]
                if start + BLOCK >= len(columns) and len(ids) > self.best.keep:
                    # Where most pairs are alive to the end, only the best of this tile count.
                    score[ids == self.ids[part][:, None]] = -(2**62)
                    alive &= score >= np.partition(score, -self.best.keep, axis=1)[:, [-self.best.keep]]
                if start + BLOCK >= len(columns) or np.count_nonzero(alive) <= SPARSE * alive.size:
                    pairs = np.nonzero(alive)
                    score = score[pairs]
            else:
                query, row = pairs
                score = score + np.einsum("pd,dp->p", queries[query, dims], columns[dims][:, row])
                alive = score + mine[block][query] * left[block][row] >= floor[query]
                pairs, score = (query[alive], row[alive]), score[alive]
        query, row = pairs
        other = ids[row] != self.ids[part][query]
        return query[other] + part.start, score[other], ids[row[other]]


def _search(queries: pa.Table, pilot: pa.Table, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches: dict[int, Search] = {}
        places: dict[int, np.ndarray] = {}
        for batch in queries.combine_chunks().to_batches():
            for rows, x in scaled(batch, "vector", scale):
                places[x.shape[1]] = batch.column("place").to_numpy()[rows]
                searches[x.shape[1]] = Search(batch.column("id").to_numpy()[rows], x, k)

        def see(batch: pa.RecordBatch) -> None:
            for rows, x in scaled(batch, "vector", scale):
                if x.shape[1] in searches:
                    searches[x.shape[1]].add(batch.column("id").to_numpy()[rows], x)

        for batch in pilot.to_batches():
            see(batch)
        for search in searches.values():
            search.best.forget()
        for batch in batches:
            see(batch)
        for size, search in searches.items():
            best = search.best
            columns = [places[size][best.slot], search.ids[best.slot], best.id, best.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "query_id", "id", "score"])

    return run


def nearest_vectors(
    queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the highest inner products with each query: query_id, rank from 1, the id and score.

    Components become whole numbers, floor(``scale`` * component), so scores are exact; ties go to the smaller id.
    Rows with the id of the query are not among its results. A query has fewer results if there are fewer vectors.

    Ids are whole numbers. Rows without an id, and vectors that are null or empty, hold null or non-finite numbers, or
    reach 2^28 once scaled take no part. Vectors meet those of their own length only. A repeated row is a result
    each time, and a repeated query is answered each time.
    """
    chosen = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & usable("vector", scale)
    )
    numbered = staged(chosen(queries).withColumn("place", F.monotonically_increasing_id()), "queries")
    vectors = chosen(vectors)
    pilot = drawn(vectors, PILOT_ROWS)
    schema = "place long, query_id long, id long, score long"
    passes = [staged(vectors.mapInArrow(_search(block, pilot, k, scale), schema), "nearest") for block in in_blocks(numbered, QUERIES_PER_PASS)]
    found = reduce(DataFrame.unionByName, passes, queries.sparkSession.createDataFrame([], schema))
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest others of every embedding whose id is divisible by 100."""
    vectors = Tables(spark, tables_dir).embeddings
    return nearest_vectors(vectors.where("vec_id % 100 = 0"), vectors)
