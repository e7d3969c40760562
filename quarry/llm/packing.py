"""Packing documents into as few token sequences as possible, by the smallest slack of each sequence.

How pieces combine depends only on how many there are of each length, and lengths are bounded by the
sequence. So the combinations are found on that short table, whatever the number of documents, and
each piece then finds its place by its number among the pieces of its length. Where documents have an
order, each task packs the stretches of it that it reads, so that sequences follow it and no token moves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.llm.tokens import read_ranks, token_ids
from quarry.sources.tables import Tables

#: Parts in which the pieces of one length are numbered.
PARTS = 1_024
#: Full sequences that a stretch of documents is packed into where they have an order.
STRETCH = 512


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The largest available piece and those that fill the rest of its sequence best, as {length: number}.

    Bit s of ``reached`` tells whether some pieces add up to s. Longer pieces are tried first, and no
    more lengths than a full sequence needs.
    """
    largest = max(counts)
    taken, room, reached, steps = {largest: 1}, capacity - largest, 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reached))
        left, step = min(counts[length] - (length == largest), room // length), 1
        while left > 0:
            reached |= reached << length * min(step, left) & mask
            left, step = left - step, 2 * step
        if reached >> room:
            break
    total = reached.bit_length() - 1
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            taken[length] = taken.get(length, 0) + 1
    return taken


def sequence_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all pieces: (length, first number, end number, pieces per sequence, first sequence, offset).

    A combination is repeated as often as the counts allow before the next one is sought.
    """
    counts, used, plan, sequence = {k: v for k, v in counts.items() if v}, {}, [], 0
    while counts:
        pieces = fullest(counts, capacity)
        times = min(counts[length] // n for length, n in pieces.items())
        offset = 0
        for length, n in pieces.items():
            first = used.get(length, 0)
            used[length] = first + n * times
            plan.append((length, first, used[length], n, sequence, offset))
            offset += n * length
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


def _pieces(ranks: bytes, end: int, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part, rows = batch.slice(low, 500), []
                for k, text in enumerate(part.column("text")):
                    ids = token_ids(text.as_py(), ranks, end)
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        raw = ids[a:b].tobytes()
                        rows.append((k, piece, a, b - a, zlib.crc32(raw), raw if with_ids else None))
                row, *columns = zip(*rows)
                kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                arrays = [*(part.column(name).take(pa.array(row)) for name in ("id", "at")), *(pa.array(c, t) for c, t in zip(columns, kinds))]
                yield pa.RecordBatch.from_arrays(arrays, ["id", "at", "piece", "start", "length", "ids_crc32", "ids"])

    return run


PLAN = ["slot", "first", "last", "each", "sequence", "base"]


def _planned(capacity: int):
    def run(counts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(sequence_plan(dict(zip(counts["length"].tolist(), counts["n"].tolist())), capacity), columns=PLAN)

    return run


def packed_documents(docs: DataFrame, capacity: int = 1_024, end: int = 2, ranks_path: str | None = None, with_ids: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is its ids and the id ``end``. One that is longer than a sequence is cut into full
    pieces after a first one that may be shorter; no other is cut. Returns per piece: id, piece (from
    0), start (ids before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers), ids (those
    bytes, if ``with_ids``), sequence_id and offset, without gaps from 0. A null or empty text is its
    end id alone; rows may repeat and ids may be null. Further columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(0).cast("long").alias("at"))
    pieces = staged(docs.mapInArrow(_pieces(read_ranks(ranks_path), end, capacity, with_ids), _piece_schema(docs)), "pieces")

    order = ["id", "piece", "ids_crc32", "start"]
    part = F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int")
    parts = staged(pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n")), "lengths")
    # One row for each length.
    counts = parts.groupBy("length").agg(F.sum("n").alias("n"))
    plan = staged(counts.groupBy().applyInPandas(_planned(capacity), ", ".join(f"{n} long" for n in PLAN)), "plan")

    before = parts.select("length", "part", (F.sum("n").over(W.partitionBy("length").orderBy("part")) - F.col("n")).alias("before"))
    number = F.col("before") + F.row_number().over(W.partitionBy("length", "part").orderBy(*order)) - 1
    numbered = pieces.withColumn("part", part).join(before, ["length", "part"]).withColumn("number", number)
    # The plan's size depends on the capacity, not on the documents.
    placed = numbered.join(F.broadcast(plan), F.expr("length = slot AND number >= first AND number < last"))
    at = F.col("number") - F.col("first")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else []),
        (F.col("sequence") + F.floor(at / F.col("each"))).alias("sequence_id"),
        (F.col("base") + at % F.col("each") * F.col("length")).alias("offset"),
    )


def _placed(pieces: list[pa.RecordBatch], capacity: int) -> pa.RecordBatch:
    """The pieces of one stretch with their sequences and offsets."""
    (batch,) = pa.Table.from_batches(pieces).combine_chunks().to_batches()
    length = batch.column("length").to_numpy()
    by_length = np.argsort(length, kind="stable")
    sizes, starts, counts = np.unique(length[by_length], return_index=True, return_counts=True)
    start = dict(zip(sizes.tolist(), starts.tolist()))
    sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
    for size, first, last, each, number, base in sequence_plan(dict(zip(sizes.tolist(), counts.tolist())), capacity):
        rows, at = by_length[start[size] + first : start[size] + last], np.arange(last - first)
        sequence[rows], offset[rows] = number + at // each, base + at % each * size
    sequence += batch.column("at")[0].as_py() << 20
    return batch.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))


def _in_order(ranks: bytes, end: int, capacity: int, stretch: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, last = [], 0, None
        for batch in _pieces(ranks, end, capacity, True)(batches):
            at = batch.column("at").to_numpy()
            # A task may go on with rows from another place in the order.
            cuts = [0, *(np.flatnonzero((at[1:] < at[:-1]) | (at[1:] > at[:-1] + 1)) + 1).tolist(), len(at)]
            for low, high in zip(cuts, cuts[1:]):
                if held and (tokens >= stretch * capacity or at[low] != last + 1):
                    yield _placed(held, capacity)
                    held, tokens = [], 0
                held.append(batch.slice(low, high - low))
                tokens, last = tokens + int(held[-1].column("length").to_numpy().sum()), at[high - 1]
        if held:
            yield _placed(held, capacity)

    return run


def packed_in_order(docs: DataFrame, order_col: str, capacity: int = 1_024, end: int = 2, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text", stretch: int = STRETCH) -> DataFrame:
    """Pack documents as ``packed_documents`` does, with their ids, into sequences that follow the order of training.

    ``order_col`` numbers the documents in that order, and the table must lie in it, as one does that was written
    sorted. Each task packs what it reads, about ``stretch`` sequences at a time; the last sequences of a stretch may stay
    partly empty. Sequence numbers rise from stretch to stretch, with gaps.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(order_col).cast("long").alias("at"))
    schema = f"{_piece_schema(docs)}, sequence_id long, offset long"
    return docs.mapInArrow(_in_order(read_ranks(ranks_path), end, capacity, stretch), schema).drop("at").withColumnRenamed("id", id_col)


def _piece_schema(docs: DataFrame) -> str:
    return f"id {docs.schema['id'].dataType.simpleString()}, at long, piece int, start long, length long, ids_crc32 long, ids binary"


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1,024 tokens."""
    return packed_documents(Tables(spark, tables_dir).documents)
