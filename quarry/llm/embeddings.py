"""Near-duplicate embeddings by an exact range join in a metric space.

On unit vectors a cosine of at least c is a distance of at most r = sqrt(2 - 2c). Every vector
belongs to the cell of its nearest pivot. By the triangle inequality, a vector with a partner in
another cell is at most 2r farther from that cell's pivot than from its own, and at most r from the
plane between the two; it is copied there. So each cell finds all partners of its own vectors alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.components import connected_components, group_components
from quarry.llm.staging import staged
from quarry.sources.tables import Tables

#: One pivot for so many vectors, and at most so many pivots: they are sent to every task.
VECTORS_PER_PIVOT, MOST_PIVOTS = 2_000, 512
#: Vectors of a cell that one task compares; a larger cell is cut into chunks that meet in pairs.
CELL_ROWS = 4_096


def _units(column: pa.Array) -> np.ndarray:
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(pivots: dict[int, np.ndarray], radius: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("embedding")
            lengths = np.asarray(lists.value_lengths())
            ends = np.cumsum(lengths)
            flat = np.asarray(lists.flatten()).astype(np.float64)
            for size in np.unique(lengths):
                rows = np.flatnonzero(lengths == size)
                vectors = flat[(ends[rows] - size)[:, None] + np.arange(size)]
                # Scaling by the largest component first keeps very large and very small vectors exact.
                vectors /= np.abs(vectors).max(1, keepdims=True)
                units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                centres = pivots.get(int(size), np.eye(1, size))
                near = units @ centres.T
                home = near.argmax(1)
                own = near[np.arange(len(near)), home][:, None]
                apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-30))[home]
                far = lambda x: np.sqrt(np.maximum(2 - 2 * x, 0))
                into = ((own - near) / apart <= radius + 1e-9) & (far(near) - far(own) <= 2 * radius + 1e-9)
                into[np.arange(len(near)), home] = True
                row, cell = np.nonzero(into)
                taken = pa.array(rows[row])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("node").take(taken),
                        batch.column("copies").take(taken),
                        batch.column("label").take(taken),
                        pa.array(np.full(len(row), size, np.int32)),
                        pa.array(cell.astype(np.int32)),
                        pa.array(cell == home[row]),
                        pa.array([v.tobytes() for v in vectors], pa.binary()).take(pa.array(row)),
                    ],
                    ["node", "copies", "label", "size", "cell", "home", "vector"],
                )

    return run


def _partners(cosine: float):
    """Counts the partners of the vectors on the left, and links each component to its first member."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, copies, left, right = (group[c].to_numpy() for c in ("node", "copies", "left", "right"))
        units = _units(group["vector"])
        links = np.zeros(len(ids), np.int64)
        partner = np.zeros(len(ids), bool)
        on_right = np.flatnonzero(right)
        for part in np.array_split(np.flatnonzero(left), left.sum() // 512 + 1):
            near = units[part] @ units[on_right].T >= cosine
            near &= ids[part][:, None] != ids[on_right]
            links[part] = near @ copies[on_right]
            partner[part] |= near.any(1)
            partner[on_right] |= near.any(0)
        some = np.flatnonzero(partner)
        root = group_components(len(some), 0, lambda i: units[some] @ units[some[i]] >= cosine) if len(some) else some
        return pa.table({"a": ids[some], "b": ids[some][root], "links": links[some]})

    return run


def similar_vectors(vectors: DataFrame, cosine: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``; returns a row per input row.

    Columns: the id, n_links (other vectors linked directly), component_id (smallest id reachable,
    its own included) and kept (whether that is its own). Null labels or ids, and vectors that are
    null, empty, zero or hold null or non-finite numbers, are linked with nothing and kept. Vectors
    of different lengths are never linked. Repeated rows and equal vectors are copies of each other.

    Equal vectors are compared as one. Pivots are drawn from them by the hash of their id.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"), F.col(label_col).alias("label"))
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & ~broken & F.exists("embedding", lambda x: x != 0)
    nodes = staged(rows.where(usable).groupBy("label", "embedding").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")

    count = min(MOST_PIVOTS, nodes.count() // VECTORS_PER_PIVOT + 1)
    drawn: dict[int, list] = {}
    for row in nodes.select("embedding").orderBy(F.xxhash64("node"), "node", "label").limit(count).collect():
        drawn.setdefault(len(row.embedding), []).append(np.array(row.embedding) / np.abs(row.embedding).max())
    pivots = {size: np.unique([v / np.linalg.norm(v) for v in found], axis=0) for size, found in drawn.items()}

    kind = {f.name: f.dataType.simpleString() for f in nodes.schema}
    radius = float(np.sqrt(2 - 2 * cosine))
    cells = staged(nodes.mapInArrow(_cells(pivots, radius), f"node {kind['node']}, copies long, label {kind['label']}, size int, cell int, home boolean, vector binary"), "cells")
    cell = ["label", "size", "cell"]
    chunks = cells.groupBy(cell).agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("chunks"))
    dealt = cells.join(chunks, cell).withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other")
    left = dealt.where("home").select("*", other).withColumns({"i": F.col("chunk"), "j": F.col("other"), "left": F.lit(True), "right": F.col("chunk") == F.col("other")})
    right = dealt.select("*", other).where("chunk <> other OR NOT home").withColumns({"i": F.col("other"), "j": F.col("chunk"), "left": F.lit(False), "right": F.lit(True)})
    found = left.unionByName(right).groupBy(*cell, "i", "j").applyInArrow(_partners(cosine), "a long, b long, links long")
    found = staged(found, "links")

    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b"))
    nodes = nodes.join(links, "node", "left").join(groups, "node", "left")
    n_links = F.when(F.col("node").isNotNull(), F.col("copies") - 1 + F.coalesce("links", F.lit(0))).otherwise(F.lit(0)).cast("long")
    return (
        rows.withColumn("key", F.when(usable, F.col("embedding")))
        .join(nodes.withColumnRenamed("embedding", "key"), ["label", "key"], "left")
        .select(F.col("id").alias(id_col), n_links.alias("n_links"), F.coalesce("component", "node", "id").alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate embeddings among all that carry the same label."""
    return similar_vectors(Tables(spark, tables_dir).embeddings)
