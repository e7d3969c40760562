"""Hard negatives: for each anchor and positive, the best rows of other labels whose scores lie in a window.

Anchors go to every task in blocks of bounded size, as a spanning tree that starts at the zero vector and joins each
anchor by a shortest edge. A vector's score at an anchor differs from that at the anchor's parent by at most the
length of the edge times the length of the vector. So bounds pass down the tree, and a task computes the score only
of vectors whose bounds overlap what the anchor looks for.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.vectors import Best, drawn, exact, in_blocks, scaled, usable

#: Anchors that are sent to all tasks at once. More anchors take more passes over the vectors.
ANCHORS_PER_PASS = 4_096
#: Vectors, picked by hash, whose scores give each task its first bounds.
PILOT_ROWS = 4_096
#: Bounds that a task holds at a time: anchors times vectors.
MOST_BOUNDS = 2**22


def spanning_tree(anchors: np.ndarray) -> list[tuple[int, int, float]]:
    """(anchor, parent, length of the edge) of a shortest tree over the rows and the zero vector (-1), parents first."""
    norms = np.square(anchors).sum(1)
    nearest, parent = norms.copy(), np.full(len(anchors), -1)
    tree = []
    for _ in anchors:
        new = int(np.argmin(nearest))
        tree.append((new, int(parent[new]), float(np.sqrt(nearest[new])) * (1 + 1e-9)))
        apart = np.square(anchors - anchors[new]).sum(1)
        closer = (apart < nearest) & np.isfinite(nearest)
        nearest[closer], parent[closer] = apart[closer], new
        nearest[new] = np.inf
    return tree


class Miner:
    """Looks for the best scores between the limits of each anchor's windows, among vectors of its label or of others."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, keep: int):
        self.ids, self.labels, self.anchors, self.low, self.high, self.same = ids, labels, anchors, low, high, same
        self.tree = spanning_tree(anchors)
        self.children = Counter(parent for _, parent, _ in self.tree)
        self.best = Best(low.size, keep)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        rows = max(256, MOST_BOUNDS // len(self.ids))
        for row in range(0, len(ids), rows):
            tile = slice(row, row + rows)
            self._tile(ids[tile], labels[tile], vectors[tile])

    def _tile(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        anchors, vectors = exact(self.anchors, vectors)
        lengths = np.sqrt(np.square(vectors, dtype=np.float64).sum(1)) * (1 + 1e-9)
        reach = np.maximum(self.low, self.best.floor.reshape(self.low.shape)).min(1)
        top = self.high.max(1)
        waiting = Counter(self.children)
        bounds = {-1: (np.zeros(len(ids)), np.zeros(len(ids)))}
        found = []
        for anchor, parent, edge in self.tree:
            least, most = bounds[parent]
            least, most = least - edge * lengths, most + edge * lengths
            waiting[parent] -= 1
            if not waiting[parent]:
                del bounds[parent]
            wanted = (most >= reach[anchor]) & (least <= top[anchor]) & ((labels == self.labels[anchor]) == self.same)
            rows = np.flatnonzero(wanted & (ids != self.ids[anchor]))
            # Copying rows costs more than a few scores that nobody needs.
            score = (vectors @ anchors[anchor])[rows] if 4 * len(rows) > len(ids) else vectors[rows] @ anchors[anchor]
            if waiting[anchor]:
                least[rows] = most[rows] = score
                bounds[anchor] = least, most
            hit = (score >= reach[anchor]) & (score <= top[anchor])
            found.append((np.full(np.count_nonzero(hit), anchor), score[hit], ids[rows[hit]]))
        anchor, score, ids = (np.concatenate(part) for part in zip(*found))
        inside = (self.low[anchor] <= score[:, None]) & (score[:, None] <= self.high[anchor])
        hit, window = np.nonzero(inside)
        self.best.add(anchor[hit] * self.low.shape[1] + window, score[hit], ids[hit])


def _mine(anchors: pa.Table, low: np.ndarray, high: np.ndarray, pilot: pa.Table, same: bool, keep: int, scale: int):
    """Runs over vectors; ``low`` and ``high`` hold the limits of the windows of each anchor, in the order of the table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pc.unique(anchors["label"])
        coded = lambda batch: pc.fill_null(pc.index_in(batch.column("label"), value_set=known), -1).to_numpy(zero_copy_only=False)
        miners: dict[int, tuple[np.ndarray, Miner]] = {}
        (block,) = anchors.combine_chunks().to_batches()
        for rows, x in scaled(block, "vector", scale):
            miners[x.shape[1]] = rows, Miner(block.column("id").to_numpy()[rows], coded(block)[rows], x, low[rows], high[rows], same, keep)

        def see(batch: pa.RecordBatch) -> None:
            for rows, x in scaled(batch, "vector", scale):
                if x.shape[1] in miners:
                    miners[x.shape[1]][1].add(batch.column("id").to_numpy()[rows], coded(batch)[rows], x)

        for batch in pilot.to_batches():
            see(batch)
        for _, miner in miners.values():
            miner.best.forget()
        for batch in batches:
            see(batch)
        for rows, miner in miners.values():
            best = miner.best
            row, window = np.divmod(best.slot, low.shape[1])
            columns = [rows[row], window, best.id, best.score]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "id", "score"])

    return run


def hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its positives, the best negatives whose score is not too near to the positive's.

    Scores are inner products of whole numbers, floor(``scale`` * component), higher ones first, ties to the smaller
    id. An anchor's positives are the ``positives`` best other rows of its label. Negatives are the ``negatives``
    best rows of other labels with a score within ``window`` percent of the positive's; there are none for a
    negative positive score. Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score.

    Ids are whole numbers. Rows without an id or a label, and vectors that are null or empty, hold null or non-finite
    numbers, or reach 2^28 once scaled take no part. Vectors meet those of their own length only. Repeated rows
    count each.
    """
    spark = anchors.sparkSession
    chosen = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label")).where(
        F.col("id").isNotNull() & F.col("label").isNotNull() & usable("vector", scale)
    )
    anchors, vectors = staged(chosen(anchors), "anchors"), chosen(vectors)
    pilot = drawn(vectors, PILOT_ROWS)
    schema = "anchor long, window long, id long, score long"

    def best(mined: DataFrame, keep: int) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
        return mined.withColumn("rank", rank).where(F.col("rank") <= keep)

    passes = []
    for block in in_blocks(anchors, ANCHORS_PER_PASS):
        everything = np.full((len(block), 1), np.inf)
        close = best(vectors.mapInArrow(_mine(block, -everything, everything, pilot, True, positives, scale), schema), positives).toPandas()
        low, high = np.full((len(block), positives), np.inf), np.full((len(block), positives), -np.inf)
        at = close.anchor, close["rank"] - 1
        low[at], high[at] = -(-window[0] * close.score // 100), window[1] * close.score // 100
        mined = best(vectors.mapInArrow(_mine(block, low, high, pilot, False, negatives, scale), schema), negatives)
        close["anchor_id"] = block["id"].to_numpy()[close.anchor]
        # A few rows for each anchor of the block.
        pairs = spark.createDataFrame(close.assign(window=close["rank"] - 1)[["anchor", "window", "anchor_id", "id", "score"]], "anchor long, window long, anchor_id long, positive_id long, positive_score long")
        passes.append(staged(mined.join(F.broadcast(pairs), ["anchor", "window"]), "negatives"))
    none = spark.createDataFrame([], f"{schema}, rank int, anchor_id long, positive_id long, positive_score long")
    found = reduce(lambda a, b: a.unionByName(b), passes, none)
    return found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
