"""Language identification by cross-parsing: how few phrases of a language's sample make up a text.

A suffix automaton holds all substrings of each language's sample. A text is read through it, each
phrase being the longest match from where the last one ended. A phrase costs the logarithm of the
sample's length in bits, as a pointer into it; the language with the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.sources.tables import Tables

#: The sample of each language: at most so many labelled documents, and no further one from so many characters on.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 64, 40_000
#: Longer texts are taken only where a language has no others.
SAMPLE_TEXT = 10_000
#: Texts are parsed side by side in stretches of so many bytes; a phrase ends with its stretch.
STRETCH = 256
UNKNOWN = "und"


def letters(text_col: str) -> F.Column:
    """Lower-case letters of a text and the marks on them, all else between them as one space; nothing if it has no letter."""
    found = F.trim(F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{M}]+", " "))
    return F.when(F.regexp_like(text_col, F.lit(r"\p{L}")), found).otherwise("")


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start and every path from it spells a substring."""
    moves, link, length, last = [{}], [-1], [0], 0
    for symbol in text:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
                target = copy
            link[state] = target
        last = state
    return moves


class Parser:
    """Counts phrases of many texts in all languages at once.

    One table holds every automaton: for a state and a symbol, twice the next state, plus one where the
    match ends there and a phrase begins with the symbol. Symbol 0 stands for bytes that no sample has,
    1 for what follows a text's end.
    """

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        seen = np.unique(np.frombuffer(b"".join(samples.values()), np.uint8))
        self.symbols = np.zeros(256, np.int64)
        self.symbols[seen] = np.arange(2, len(seen) + 2)
        self.width, parts, self.roots, first = len(seen) + 2, [np.zeros((0, len(seen) + 2), np.int32)], [], 0
        for language in self.languages:
            moves = suffix_automaton(samples[language])
            table = np.zeros((len(moves), self.width), np.int64)
            table[0] = 2 * first + 1
            for symbol, state in moves[0].items():
                table[0, self.symbols[symbol]] = 2 * (first + state) + 1
            table[1:] = table[0]
            for k, known in enumerate(moves):
                for symbol, state in known.items():
                    table[k, self.symbols[symbol]] = 2 * (first + state)
            table[:, 1] = 2 * (first + np.arange(len(moves)))
            parts.append(table.astype(np.int32))
            self.roots.append(first)
            first += len(moves)
        self.table = np.concatenate(parts).ravel()
        self.bits = np.log2([max(2, len(samples[language])) for language in self.languages])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases of each text (rows) in each language (columns)."""
        sizes = np.diff(offsets)
        stretches = -(-sizes // STRETCH)
        text = np.repeat(np.arange(len(sizes)), stretches)
        firsts = np.cumsum(stretches) - stretches
        begin = offsets[:-1][text] + (np.arange(len(text)) - firsts[text]) * STRETCH
        at = begin + np.arange(STRETCH)[:, None]
        symbols = np.where(at < offsets[1:][text], self.symbols[data[np.minimum(at, len(data) - 1)]], 1)
        state = np.repeat(np.array(self.roots, np.int64)[:, None], len(text), 1)
        counts = np.ones(state.shape, np.int64)
        for row in symbols:
            move = self.table[state * self.width + row]
            counts += move & 1
            state = move >> 1
        return np.stack([np.bincount(text, line, len(sizes)) for line in counts], 1)


def labelled_sample(docs: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, bytes]:
    """Whole texts of each language from rows of (id, text, lang); rows without a language or letters give none.

    Texts are drawn by the hash of their id until they have ``characters`` characters, at least one for each
    language. Repeated rows are drawn once.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.regexp_like("text", F.lit(r"\p{L}")))
    keyed = lambda df: df.withColumn("key", F.xxhash64("id", "text"))
    length = F.length("text").alias("length")
    order = W.partitionBy("lang").orderBy(F.greatest("length", F.lit(SAMPLE_TEXT)), "key")
    first = keyed(usable).select("lang", "key", length).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= documents)
    before = F.sum("length").over(order.rowsBetween(W.unboundedPreceding, -1))
    drawn = first.dropDuplicates(["lang", "key"]).withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < characters)
    texts = keyed(usable).join(F.broadcast(drawn.select("lang", "key")), ["lang", "key"]).dropDuplicates(["lang", "key"])
    samples: dict[str, list[str]] = {}
    for row in texts.select("lang", letters("text").alias("text")).orderBy("lang", "key").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {language: " ".join(found).encode() for language, found in samples.items()}


def _parsed(parser):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = parser.value
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in bytetext.slices(batches, "letters"):
            data, offsets = bytetext.joined(batch.column("letters"))
            sizes = np.diff(offsets)
            best, score, length = np.full(len(sizes), -1), np.zeros(len(sizes)), np.zeros(len(sizes))
            if len(data) and len(names) > 1:
                phrases = model.phrases(data, offsets)
                bits = phrases * model.bits
                full = sizes > 0
                best[full] = bits[full].argmin(1)
                score[full] = 1 / np.exp2(bits[full].min(1, keepdims=True) - bits[full]).sum(1)
                length[full] = sizes[full] / phrases[full, best[full]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names[best], pa.string()), pa.array(score), pa.array(length)],
                ["row", "lang_pred", "score", "phrase_bytes"],
            )

    return run


def predict_languages(docs: DataFrame, samples: dict[str, bytes], text_col: str = "text", carried: list[str] | None = None) -> DataFrame:
    """Predict each row's language from its whole text alone.

    Returns row (a struct of the ``carried`` columns, all by default), lang_pred, score, phrase_bytes.

    lang_pred is a language of ``samples``, the first by name of equals, or ``und`` where the text is null
    or has no letters. The score is the winner's share when languages weigh 2**-bits: near 1 where one is
    clearly best. phrase_bytes is the mean length of its phrases; text in no language has short ones.
    """
    model = docs.sparkSession.sparkContext.broadcast(Parser(samples))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried or docs.columns]).alias("row"), letters(text_col).alias("letters"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, phrase_bytes double"
    return rows.mapInArrow(_parsed(model), schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them by their id."""
    docs = Tables(spark, tables_dir).documents.select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = labelled_sample(docs.where(~held_out).withColumnRenamed("doc_id", "id"))
    found = predict_languages(docs, samples, carried=["doc_id"])
    return found.select("row.doc_id", "lang_pred", "score", "phrase_bytes").withColumn("held_out", F.coalesce(held_out, F.lit(False)))
