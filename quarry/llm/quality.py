"""Quality rules for documents: counts over each text, and lines that too many documents share.

A line is boilerplate where many documents of one host carry it. Copies of one document must not
make its lines look like that, so each class of near copies counts as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm import bytetext, minhash
from quarry.llm.staging import staged
from quarry.sources.tables import Tables

#: A line in more documents of one host than this is removed.
MOST_DOCUMENTS = 20
#: A document that keeps a smaller share of its words than this is depleted.
LEAST_LEFT = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
#: Lines are compared in lower case, with every digit as 0 and any white space between words.
_PLAIN = bytetext.LOWER.copy()
_PLAIN[48:58] = 48

#: Near copies share this percentage of their word windows of this width; sketches of so many coordinates find them.
PERCENT, WIDTH, COORDINATES = 80, 5, 64

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _owned(hashed: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hashes that also tell the texts apart."""
    return bytetext.mix(hashed + np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets)) * np.uint64(0x9E3779B97F4A7C15))


def line_keys(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of each line with a word: a hash of its plain words, how many they are, and each text's first line."""
    begin, end, firsts = bytetext.spans(data != 10, offsets)
    low, high = np.searchsorted(starts, begin), np.searchsorted(starts, end)
    full = high > low
    hashed = bytetext.hashes(_PLAIN[data], starts, stops)
    firsts = np.concatenate(([0], np.cumsum(full)))[firsts]
    return bytetext.hashes(hashed, low[full], high[full]), (high - low)[full], firsts, begin[full], end[full]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bytetext.slices(batches, "text"):
        data, offsets = bytetext.joined(batch.column("text"))
        starts, stops, firsts = bytetext.words(data, offsets)
        letters = ~bytetext.SPACE[data] & ((data & 0xC0) != 0x80)
        keys, sizes, lines, begin, end = line_keys(data, offsets, starts, stops)
        repeated = pd.Series(_owned(bytetext.hashes(data, begin, end), lines)).duplicated().to_numpy()

        found, at = bytetext.windows(bytetext.hashes(data, starts, stops), firsts, 3)
        twice = np.flatnonzero(pd.Series(_owned(found, at)).duplicated(keep=False))
        twice += np.repeat(firsts[:-1] - at[:-1], np.diff(at))[twice]
        covered = np.zeros(len(starts) + 2, bool)
        for k in range(3):
            covered[twice + k] = True

        line, _ = pd.factorize(_owned(keys, lines))
        first = np.flatnonzero(~pd.Series(line).duplicated())
        words = np.bincount(line, sizes).astype(np.int64)
        each = pa.array(np.searchsorted(first, lines).astype(np.int32))
        columns = {
            "n_words": np.diff(firsts),
            "word_chars": bytetext.per_text(letters, offsets),
            "n_symbols": bytetext.per_text(_SYMBOL[data], offsets),
            "n_dup_lines": bytetext.per_text(repeated, lines),
            "n_repeat_words": bytetext.per_text(covered, firsts),
            "lines": pa.ListArray.from_arrays(each, pa.array(keys[first].view(np.int64))),
            "line_words": pa.ListArray.from_arrays(each, pa.array(words)),
        }
        sets = list(bytetext.shingles(batch.column("text"), WIDTH))
        sketch = minhash.sketches(sets, COORDINATES)
        bands = minhash.band_keys(sketch)
        columns |= {
            "n_shingles": np.array([len(s) for s in sets], np.int64),
            "set_key": minhash.set_keys(sets),
            "marks": pa.array([row.tobytes() for row in sketch.astype(np.uint8)], pa.binary()),
            "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.ravel()), bands.shape[1]).cast(pa.list_(pa.int64())),
        }
        kept = {name: batch.column(name) for name in ("id", "host", "text_key")}
        yield pa.RecordBatch.from_pydict(kept | {k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})


def _common_lines(docs: DataFrame, measured: DataFrame, carried: DataFrame, most_documents: int) -> DataFrame:
    """(host, line) of the lines that more than ``most_documents`` documents of a host carry, near copies counting once.

    ``carried`` has a row (host, line, set_key) for each different text. Texts whose sketches are alike form clusters,
    of which no line has more than it has classes of near copies. So a line with enough clusters is common, and one
    with few texts is not. Whole texts are compared only for lines in between.
    """
    line, enough = ["host", "line"], F.col("n") > most_documents
    shared = carried.groupBy(line).agg(F.count("*").alias("n")).where(enough).drop("n")
    carried = staged(carried.join(shared, line), "carried")
    nodes = minhash.distinct_sets(measured, "marks", "bands").join(carried.select("set_key").distinct(), "set_key", "left_semi")
    nodes = staged(nodes, "carriers")
    least = minhash.fewest_equal(PERCENT / 100, COORDINATES) / COORDINATES
    clusters = minhash.sketch_clusters(nodes, nodes.select("set_key", F.explode("bands").alias("bucket")), least)

    def counted(rows: DataFrame, groups: DataFrame) -> DataFrame:
        """How many groups each line has; texts in no group are one of their own."""
        group = F.coalesce("component", "set_key").alias("group")
        rows = rows.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select(*line, group).distinct()
        return rows.groupBy(line).agg(F.count("*").alias("n"))

    found = staged(counted(carried, clusters), "clusters")
    open_rows = carried.join(found.where(~enough), line).drop("n")
    asked = clusters.withColumnRenamed("node", "set_key").join(open_rows.select("set_key").distinct(), "set_key", "left_semi")
    # Written on its own, so that its size is known when the join with the texts is planned.
    members = staged(asked.join(nodes.drop("marks", "bands"), "set_key"), "members")
    classes = minhash.linked_sets(docs, members, WIDTH, PERCENT)
    return found.unionByName(counted(open_rows, classes)).where(enough).select(line)


def judged_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", most_documents: int = MOST_DOCUMENTS, least_left: float = LEAST_LEFT) -> DataFrame:
    """Count each document's words and faults, find its shared lines and decide whether it stays.

    Returns per row: id, text_key (hash of the text), n_words, word_chars (characters in words),
    n_symbols (of #*$%&|<>), n_dup_lines (lines with a word that equal an earlier one),
    n_repeat_words (words in three-word windows that occur twice or more), base_failed (under 50
    words, or over half of them repeated), removed (hashes of its lines that more than
    ``most_documents`` documents of its host have, near copies counting once), words_left (outside those lines) and kept. A
    document is kept if it did not fail and keeps a share of ``least_left`` of its words.

    A null text has no words and fails; null hosts count as one host. Repeated rows are copies.
    Further columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text")).withColumn("text_key", F.xxhash64("text"))
    schema = ", ".join([f"id {docs.schema['id'].dataType.simpleString()}", "host string", "text_key long", *(f"{c} long" for c in COUNTS), "lines array<long>, line_words array<long>, n_shingles long, set_key long, marks binary, bands array<long>"])
    measured = staged(docs.mapInArrow(_measured, schema).withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select("row", "set_key", F.coalesce("host", F.lit("")).alias("host"), F.explode(F.arrays_zip("lines", "line_words")).alias("line"))
    lines = lines.select("row", "set_key", "host", F.col("line.lines").alias("line"), F.col("line.line_words").alias("words"))
    common = _common_lines(docs, measured, lines.select("host", "line", "set_key").distinct(), most_documents)
    removed = lines.join(common, ["host", "line"]).groupBy("row").agg(F.collect_list("line").alias("removed"), F.sum("words").alias("gone"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.join(removed, "row", "left")
        .withColumns({"base_failed": failed, "words_left": F.col("n_words") - F.coalesce("gone", F.lit(0))})
        .withColumn("kept", ~F.col("base_failed") & (F.col("words_left") >= least_left * F.col("n_words")))
        .select(F.col("id").alias(id_col), "text_key", *COUNTS, "base_failed", "removed", "words_left", "kept")
    )


@F.pandas_udf(T.StringType())
def _without_lines(text: pd.Series, removed: pd.Series) -> pd.Series:
    """Each text without the lines whose hashes are listed."""

    def cut(one: str, gone: np.ndarray) -> str:
        data, offsets = bytetext.joined(pa.array([one]))
        starts, stops, _ = bytetext.words(data, offsets)
        keys, _, _, begin, end = line_keys(data, offsets, starts, stops)
        out, raw, at, parts = np.isin(keys.view(np.int64), gone), data.tobytes(), 0, []
        for a, b in zip(begin[out], end[out]):
            parts.append(raw[at:a])
            at = b + 1
        return b"".join([*parts, raw[at:]]).decode()

    return pd.Series([one if gone is None else cut(one, gone) for one, gone in zip(text, removed)], dtype=object)


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", **limits: float) -> DataFrame:
    """The rows of documents that ``judged_documents`` keeps, without their removed lines; all columns stay."""
    judged = judged_documents(docs, id_col, text_col, host_col, **limits).where("kept")
    kept = judged.select(F.col(id_col).alias("_id"), F.col("text_key").alias("_key"), F.col("removed").alias("_removed")).dropDuplicates(["_id", "_key"])
    joined = docs.join(kept, F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_key")))
    return joined.withColumn(text_col, _without_lines(text_col, "_removed")).select(docs.columns)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and verdict for every document; its source is its host."""
    judged = judged_documents(Tables(spark, tables_dir).documents)
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "words_left")
