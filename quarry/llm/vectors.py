"""Vectors as whole-number matrices inside tasks, and the best of many scores by slot."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components from here on could take sums of products beyond a long.
LARGEST = 2**28


def usable(vector: str | Column, scale: int) -> Column:
    """Whether an array holds finite numbers only, each below ``LARGEST`` once scaled; false for null and empty arrays."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x * scale) < LARGEST, F.lit(False))), F.lit(False))


def scaled(batch: pa.RecordBatch, column: str, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, matrix of floor(scale * component)) for each length that the vectors of a batch have."""
    lists = batch.column(column)
    lengths = np.asarray(lists.value_lengths())
    starts = np.cumsum(lengths) - lengths
    flat = np.floor(np.asarray(lists.flatten()).astype(np.float64) * scale)
    for size in np.unique(lengths):
        rows = np.flatnonzero(lengths == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def exact(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both whole-number matrices in a type whose products over all dimensions are exact: doubles while they suffice, else longs."""
    largest = np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * left.shape[1]
    return (left, right) if largest < 2**53 else (left.astype(np.int64), right.astype(np.int64))


class Best:
    """The ``keep`` highest scores of each slot so far, ties to the smaller id; ``floor`` is what a new score must reach."""

    def __init__(self, slots: int, keep: int):
        self.keep = keep
        self.floor = np.full(slots, -np.inf)
        self.slot, self.score, self.id = (np.empty(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, ids = np.concatenate([self.slot, slot]), np.concatenate([self.id, ids])
        score = np.concatenate([self.score, score.astype(np.int64)])
        order = np.lexsort((ids, -score, slot))
        place = np.arange(len(order)) - np.searchsorted(slot[order], slot[order])
        kept = order[place < self.keep]
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]
        last = order[place == self.keep - 1]
        self.floor[slot[last]] = np.maximum(self.floor[slot[last]], score[last])

    def forget(self) -> None:
        """Drop the scores but keep what they say about the floors."""
        self.slot, self.score, self.id = self.slot[:0], self.score[:0], self.id[:0]


def drawn(vectors: DataFrame, rows: int) -> pa.Table:
    """At most ``rows`` rows of (id, ...), picked by the hash of their id."""
    return vectors.orderBy(F.xxhash64("id"), "id").limit(rows).toArrow()


def in_blocks(vectors: DataFrame, rows: int) -> Iterator[pa.Table]:
    """All rows of (id, ...) in blocks of about ``rows`` rows, dealt by the hash of their id."""
    count = -(-vectors.count() // rows)
    for block in range(count):
        yield vectors.where(F.pmod(F.xxhash64("id"), F.lit(count)) == block).toArrow()
