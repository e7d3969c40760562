"""Packed token sequences for training: an id matrix with segment lengths and position resets.

Pieces of documents are packed longest first, each into the open sequence that it fills best. A tree
over remaining capacities finds that sequence in as many steps as the capacity has bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tokens import read_ranks, token_ids
from quarry.sources.tables import Tables

#: Tokens that a task gathers before it packs them; what does not fill its sequence then is padded.
GATHERED = 1 << 22


class Capacities:
    """Open sequences by remaining capacity, with the least capacity that suffices found by a tree of counts."""

    def __init__(self, most: int):
        self.size = 1 << most.bit_length()
        self.counts = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, capacity: int, n: int) -> None:
        at = capacity + self.size
        while at:
            self.counts[at] += n
            at >>= 1

    def put(self, capacity: int, sequence: int) -> None:
        self.open[capacity].append(sequence)
        self._add(capacity, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The fullest sequence with room for ``needed`` tokens, and its capacity; None if there is none."""
        at = needed + self.size
        if not self.counts[at]:
            while at > 1 and (at & 1 or not self.counts[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at + (not self.counts[2 * at])
        capacity = at - self.size
        self._add(capacity, -1)
        return self.open[capacity].pop(), capacity


def pack(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indices of pieces by sequence, best fit in order of decreasing length."""
    room, packed = Capacities(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        found = room.take(length)
        if found is None:
            found = len(packed), capacity
            packed.append([])
        packed[found[0]].append(piece)
        room.put(found[1] - length, found[0])
    return packed


def _sequences(ranks: bytes, end: int, capacity: int, id_type: pa.DataType):
    def packed(pieces: list[tuple], first: int) -> pa.RecordBatch:
        rows = pack(np.array([len(ids) for _, _, ids in pieces]), capacity)
        matrix, positions = np.zeros((2, len(rows), capacity), "<u4")
        lengths, docs, starts = [], [], []
        for k, row in enumerate(rows):
            at = [0]
            for piece in row:
                ids = pieces[piece][2]
                matrix[k, at[-1] : at[-1] + len(ids)] = ids
                positions[k, at[-1] : at[-1] + len(ids)] = np.arange(len(ids))
                at.append(at[-1] + len(ids))
            lengths.append(at)
            docs.append([pieces[piece][0] for piece in row])
            starts.append([pieces[piece][1] for piece in row])
        return pa.RecordBatch.from_pydict(
            {
                "sequence_id": pa.array(np.arange(first, first + len(rows))),
                "doc_ids": pa.array(docs, pa.list_(id_type)),
                "starts": pa.array(starts, pa.list_(pa.int64())),
                "cu_seqlens": pa.array(lengths, pa.list_(pa.int32())),
                "ids": pa.array([r.tobytes() for r in matrix], pa.binary()),
                "positions": pa.array([r.astype("<u2" if capacity <= 1 << 16 else "<u4").tobytes() for r in positions], pa.binary()),
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, pieces, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py(), ranks, end)
                for start in range(0, len(ids), capacity):
                    pieces.append((doc, start, ids[start : start + capacity]))
                    held += len(pieces[-1][2])
                    if held >= GATHERED:
                        out = packed(pieces, first)
                        first, pieces, held = first + out.num_rows, [], 0
                        yield from (out.slice(a, 500) for a in range(0, out.num_rows, 500))
        if pieces:
            out = packed(pieces, first)
            yield from (out.slice(a, 500) for a in range(0, out.num_rows, 500))

    return run


def training_sequences(docs: DataFrame, capacity: int = 2_048, end: int = 50_256, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents, each followed by the id ``end``, and pack them into rows of ``capacity`` tokens.

    A longer document is cut into pieces without loss. Columns: sequence_id, doc_ids and starts (the
    document of each segment and how many of its ids come before it), cu_seqlens (cumulative segment
    lengths from 0), ids (one matrix row of little-endian 32-bit numbers, zeros after the last segment)
    and positions (16-bit numbers, or 32-bit beyond 65,536 tokens, from 0 again at each segment). A null or
    empty text is its end id alone. Repeated rows count each, and null ids stay null.

    Every task packs what it reads, so no text is shuffled; about one sequence of each task is not full.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType
    id_type = pa.string() if kind.simpleString() == "string" else pa.int64()
    docs = docs.withColumn("id", F.col("id").cast("string" if id_type == pa.string() else "long"))
    schema = f"sequence_id long, doc_ids array<{docs.schema['id'].dataType.simpleString()}>, starts array<long>, cu_seqlens array<int>, ids binary, positions binary"
    return docs.mapInArrow(_sequences(read_ranks(ranks_path), end, capacity, id_type), schema)


def token_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed training sequences of 2,048 token ids."""
    return training_sequences(Tables(spark, tables_dir).documents)
