"""Near-duplicate documents by similarity sketches, banding and exact comparison of shingle sets.

The sketch has a fixed number of coordinates. In rounds, every shingle falls into one hashed
coordinate with a hashed value, and the smallest value of the earliest round stays; after as many
rounds as coordinates, each further round fills one coordinate from all shingles, so none stays
empty. A large set is done after one or two rounds, and equal coordinates estimate the Jaccard
similarity with the concentration of independent samples.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.components import connected_components, group_components
from quarry.llm.staging import staged
from quarry.sources.tables import Tables

#: Coordinates of a sketch, and rows of a band. Sets of similarity 0.8 share no band with a chance of 5e-8.
COORDINATES, BAND_ROWS = 128, 4
#: A group is compared in one task up to so many sketches or shingles; a larger one is cut into chunks that meet in pairs.
GROUP_SKETCHES, GROUP_SHINGLES = 20_000, 8_000_000


def sketches(sets: list[np.ndarray], size: int = COORDINATES) -> np.ndarray:
    """One row of ``size`` 32-bit values per set of 64-bit hashes; all ones for an empty set."""
    counts = np.array([len(s) for s in sets], np.int64)
    shingle = np.concatenate([*sets, np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), counts)
    out = np.full(len(sets) * size, np.iinfo(np.uint64).max, np.uint64)
    empty = np.iinfo(np.uint64).max
    for turn in range(2 * size):
        if not len(shingle):
            break
        hashed = bytetext.mix(shingle + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        place = (hashed % np.uint64(size)).astype(np.int64) if turn < size else np.full(len(shingle), turn - size)
        np.minimum.at(out, owner * size + place, np.uint64(turn << 32) | (hashed >> np.uint64(32)))
        going = (out.reshape(-1, size) == empty).any(1)[owner]
        if not going.all():
            shingle, owner = shingle[going], owner[going]
    return (out & np.uint64(0xFFFFFFFF)).astype(np.uint32).reshape(-1, size)


def set_keys(sets: list[np.ndarray]) -> np.ndarray:
    """One number per set, equal for equal sets."""
    return bytetext.mix(np.array([bytetext.mix(s).sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each band of sketches (rows); bands have ``BAND_ROWS`` coordinates."""
    pairs = bytetext.mix(np.ascontiguousarray(rows).view(np.uint64)).reshape(len(rows), -1, BAND_ROWS // 2)
    return bytetext.mix(pairs.sum(2, dtype=np.uint64) + np.arange(pairs.shape[1], dtype=np.uint64)).view(np.int64)


def fewest_equal(similarity: float, coordinates: int = COORDINATES) -> int:
    """Equal coordinates that a pair of this similarity falls short of no more often than it shares no band."""
    missed, below, equal = (1 - similarity**BAND_ROWS) ** (coordinates // BAND_ROWS), 0.0, 0
    while equal < coordinates:
        below += math.comb(coordinates, equal) * similarity**equal * (1 - similarity) ** (coordinates - equal)
        if below > missed:
            break
        equal += 1
    return equal


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bytetext.slices(batches, "text"):
            sets = list(bytetext.shingles(batch.column("text"), width))
            rows = sketches(sets)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(set_keys(sets)),
                    pa.array([row.tobytes() for row in rows], pa.binary()),
                    pa.array([row.tobytes() for row in rows.astype(np.uint8)], pa.binary()),
                ],
                ["id", "text_key", "n_shingles", "set_key", "sketch", "marks"],
            )

    return run


def _stars(keys: np.ndarray, root: np.ndarray) -> pa.Table:
    """An edge from each member to the lowest one of its component."""
    moved = root != np.arange(len(root))
    return pa.table({"a": keys[moved], "b": keys[root[moved]]})


def _alike(least: float):
    """Links the sketches of one bucket that agree in a share ``least`` of their coordinates."""

    def run(group: pa.Table) -> pa.Table:
        marks = np.frombuffer(b"".join(group["marks"].to_pylist()), np.uint8).reshape(len(group), -1)
        centre = 0
        if len(marks) > 2:
            common = np.array([np.bincount(column).argmax() for column in marks.T], np.uint8)
            centre = int((marks == common).sum(1).argmax())
        return _stars(group["set_key"].to_numpy(), group_components(len(marks), centre, lambda i: (marks == marks[i]).mean(1) >= least))

    return run


def _linked(width: int, percent: int):
    """Links texts whose shingle sets share at least ``percent`` of their union."""

    def run(group: pa.Table) -> pa.Table:
        sets = list(bytetext.shingles(group["text"].combine_chunks(), width))
        sizes = np.array([len(s) for s in sets])
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        codes, _ = pd.factorize(np.concatenate(sets))
        mark = np.bincount(codes) * 2 > len(sets)

        def shared() -> np.ndarray:
            return np.add.reduceat(mark[codes], offsets[:-1], dtype=np.int64)

        centre = int((shared() / (sizes + mark.sum())).argmax())

        def linked(i: int) -> np.ndarray:
            mark[:] = False
            mark[codes[offsets[i] : offsets[i + 1]]] = True
            both = shared()
            return 100 * both >= percent * (sizes + sizes[i] - both)

        return _stars(set_keys(sets), group_components(len(sets), centre, linked))

    return run


def _chunked(rows: DataFrame, chunks: Column) -> DataFrame:
    """Deal the rows of a large group into chunks; (i, j) names the task in which two chunks meet."""
    rows = rows.withColumn("chunks", chunks.cast("int")).withColumn("chunk", F.pmod(F.xxhash64("set_key"), "chunks").cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).where("chunks = 1 OR chunk <> other")
    return rows.withColumns({"i": F.least("chunk", "other"), "j": F.greatest("chunk", "other")}).drop("chunks", "chunk", "other")


def sketch_clusters(nodes: DataFrame, banded: DataFrame, least: float) -> DataFrame:
    """(node, component) of the sets whose sketches agree in a share ``least`` of their coordinates, directly or through others.

    ``nodes`` has set_key and marks, ``banded`` a row (set_key, bucket) for each band of a set. Sets that share no band
    are not compared.
    """
    buckets = banded.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set_key")).alias("members")).where("n > 1")
    # Near copies meet in many bands: of the buckets with the same members, one is enough.
    buckets = buckets.groupBy("n", "members").agg(F.min("bucket").alias("bucket"))
    met = _chunked(banded.join(buckets, "bucket"), F.ceil(F.col("n") / GROUP_SKETCHES))
    met = met.join(nodes.select("set_key", "marks"), "set_key").select("bucket", "i", "j", "set_key", "marks")
    return connected_components(met.groupBy("bucket", "i", "j").applyInArrow(_alike(least), "a long, b long"))


def linked_sets(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """(node, component) of the sets that whole shingle sets link, compared inside each component of ``members``.

    ``docs`` has id, text and text_key; ``members`` has component, n_shingles, and id and text_key of one text of each set.
    """
    totals = members.groupBy("component").agg(F.sum("n_shingles").alias("n"))
    members = _chunked(members.join(totals, "component"), F.ceil(F.col("n") / GROUP_SHINGLES))
    members = members.select("component", "i", "j", F.col("id").alias("member"), F.col("text_key").alias("member_key"))
    texts = docs.join(members, F.col("id").eqNullSafe(F.col("member")) & (F.col("text_key") == F.col("member_key")))
    links = texts.select("component", "i", "j", "text").groupBy("component", "i", "j").applyInArrow(_linked(width, percent), "a long, b long")
    return connected_components(links)


def distinct_sets(signed: DataFrame, *columns: str) -> DataFrame:
    """One row per non-empty set of shingles: set_key, id and text_key of one of its texts, n_shingles and ``columns``."""
    return signed.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"),
        F.coalesce(F.min_by("text_key", "id"), F.min("text_key")).alias("text_key"),
        *[F.first(c).alias(c) for c in ("n_shingles", *columns)],
    )


def _linked_texts(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Signatures of all rows of (id, text, text_key), one node per set of shingles, and (set_key, component) of the linked ones.

    Equal sets are one node from the start. Bands propose buckets of sketches, sketches that agree
    closely form clusters, and inside a cluster the whole sets are compared.
    """
    kind = docs.schema["id"].dataType.simpleString()
    signed = staged(
        docs.mapInArrow(_signatures(width), f"id {kind}, text_key long, n_shingles long, set_key long, sketch binary, marks binary"),
        "signatures",
    )
    nodes = staged(distinct_sets(signed, "sketch", "marks"), "sets")
    size = 4 * BAND_ROWS
    band = lambda k: F.xxhash64(k, F.substring("sketch", k * size + 1, F.lit(size)))
    banded = nodes.select("set_key", F.explode(F.transform(F.sequence(F.lit(0), F.lit(COORDINATES // BAND_ROWS - 1)), band)).alias("bucket"))
    clusters = sketch_clusters(nodes, banded, fewest_equal(percent / 100) / COORDINATES)
    members = clusters.withColumnRenamed("node", "set_key").join(nodes.drop("sketch", "marks"), "set_key")
    return signed, nodes, linked_sets(docs, members, width, percent).withColumnRenamed("node", "set_key")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents linked by a Jaccard similarity of ``percent`` or more of their word shingles.

    Returns a row per input row: the id, n_shingles (size of its set), component_id (the smallest id
    reachable by links, its own included) and kept (whether that is its own id). Words are runs
    without white space, ASCII letters lower-cased. A text of fewer words than ``width`` is one
    shingle; a null text, or one without words, is linked with nothing and kept. Repeated rows are
    copies and all marked alike. A null id counts only where a group has no other. Further columns
    are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    signed, nodes, linked = _linked_texts(docs, width, percent)
    found = linked.join(nodes.select("set_key", "id"), "set_key")
    lowest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(lowest, "component").select("set_key", "component_id")
    found = nodes.select("set_key", "id").join(found, "set_key", "left").select("set_key", F.coalesce("component_id", "id").alias("component_id"))
    return (
        signed.select("id", "n_shingles", "set_key")
        .join(found, "set_key", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def unique_documents(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, one for repeated rows; all columns stay."""
    kept = near_duplicates(docs, width, percent, id_col, text_col).where("kept").select(F.col(id_col).alias("_id")).distinct()
    rows = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_id")), "left_semi").withColumn("_key", F.xxhash64(text_col))
    return rows.dropDuplicates([id_col, "_key"]).select(docs.columns)


def document_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near copies among all documents: texts that share 80% of their four-word shingles or more."""
    return near_duplicates(Tables(spark, tables_dir).documents, width=4)
