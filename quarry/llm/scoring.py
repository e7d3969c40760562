"""Language-model scores of documents: prediction by partial matching over bytes, and word frequencies.

The context trie has four levels. A symbol is predicted by the longest known context in which it was
seen; each context that lacks it costs an escape, and symbols that a longer context would have
predicted are left out of the shorter one's counts. So the cost of a symbol depends on the last five
bytes alone and is worked out once for each five bytes that occur.

Both models need values for very many keys (words, groups of five bytes), learned from the whole
corpus. Documents are dealt into blocks; each block asks for the keys that it holds and gets their
values, so no table of the corpus has to fit anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import bytetext
from quarry.llm.staging import staged
from quarry.sources.tables import Tables

#: Bytes of context; and bytes of text in a block.
ORDER, BLOCK_BYTES = 4, 32 << 20
#: Bytes that UTF-8 never has stand for what is before a text and for its end.
BEFORE, END = b"\xfe" * ORDER, b"\xff"
#: Words have negative keys, and the end of a text counts as the word -1; groups of bytes have positive keys.
_WORD, _END_WORD = np.uint64(1 << 63), -1


def keys_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words and of all symbols with their contexts, each with the offsets of the texts."""
    data, offsets = bytetext.joined(texts)
    data = bytetext.LOWER[data]
    starts, stops, firsts = bytetext.words(data, offsets)
    words = (bytetext.hashes(data, starts, stops) | _WORD).view(np.int64)
    raw = data.tobytes()
    padded = np.frombuffer(b"".join([BEFORE + raw[a:b] + END for a, b in zip(offsets, offsets[1:])]), np.uint8)
    symbols = np.zeros(max(len(padded) - ORDER, 0), np.int64)
    for k in range(ORDER + 1):
        symbols = symbols << 8 | padded[k : len(symbols) + k]
    return words, firsts, symbols[padded[ORDER:] != BEFORE[0]], offsets + np.arange(len(offsets))


def _counted(group: pa.Table) -> pa.Table:
    """The distinct keys of a block and how often its training texts have them."""
    found, counts = [], []

    def merge(keys: np.ndarray, weights: np.ndarray) -> None:
        codes, distinct = pd.factorize(keys)
        found.append(distinct)
        counts.append(np.bincount(codes, weights, len(distinct)))

    for part in bytetext.slices(group.combine_chunks().to_batches(), "text"):
        learned = part.column("learned").to_numpy(zero_copy_only=False).astype(float)
        words, firsts, symbols, offsets = keys_of(part.column("text"))
        merge(words, np.repeat(learned, np.diff(firsts)))
        merge(symbols, np.repeat(learned, np.diff(offsets)))
        merge(np.full(len(learned), _END_WORD), learned)
    keys, weights = np.concatenate(found), np.concatenate(counts)
    found.clear(), counts.clear()
    merge(keys, weights)
    return pa.table({"block": pa.array(np.full(len(found[0]), group["block"][0].as_py(), np.int32)), "key": found[0], "n": counts[0].astype(np.int64)})


class Context:
    """Counts of symbols after contexts of one length, from (context and symbol, count) pairs."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        codes, self.keys = pd.factorize(keys, sort=True)
        self.counts = np.bincount(codes, counts, len(self.keys))
        owner, self.contexts = pd.factorize(self.keys >> 8, sort=True)
        self.owner, self.total, self.kinds = owner, np.bincount(owner, self.counts), np.bincount(owner)

    @staticmethod
    def _at(table: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(table):
            return np.zeros(len(wanted))
        place = np.minimum(np.searchsorted(table, wanted), len(table) - 1)
        return np.where(table[place] == wanted, values[place], 0)

    def count(self, keys: np.ndarray) -> np.ndarray:
        return self._at(self.keys, self.counts, keys)

    def seen(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All symbols and distinct symbols after each context."""
        return self._at(self.contexts, self.total, contexts), self._at(self.contexts, self.kinds, contexts)

    def shared(self, shorter: Context, mask: int, contexts: np.ndarray) -> np.ndarray:
        """How often the shorter contexts saw the symbols that these contexts know."""
        both = np.bincount(self.owner, shorter.count(self.keys & mask), len(self.contexts))
        return self._at(self.contexts, both, contexts)


def symbol_costs(keys: np.ndarray, counts: np.ndarray, short: dict[int, tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """log10 of the probability of each key's last byte after its first ones.

    ``keys`` hold all that share their two last bytes of context; ``short`` has the pairs of the
    contexts of no and one byte, which others share.
    """
    masks = [(1 << 8 * (k + 1)) - 1 for k in range(ORDER + 1)]
    known = counts > 0
    levels = [Context(*short[k]) if k in short else Context(keys[known] & masks[k], counts[known]) for k in range(ORDER + 1)]
    cost, open_, shared, kinds = np.zeros(len(keys)), np.ones(len(keys), bool), 0, 0
    for k in range(ORDER, -1, -1):
        key = keys & masks[k]
        total, distinct = levels[k].seen(key >> 8)
        left, new = total - shared, distinct - kinds
        count = levels[k].count(key)
        hit, miss = open_ & (count > 0), open_ & (count == 0) & (new > 0)
        cost[hit] += np.log10(count[hit] / (left + new)[hit])
        cost[miss] += np.log10(new[miss] / (left + new)[miss])
        open_ &= ~hit
        if k:
            shared, kinds = levels[k].shared(levels[k - 1], masks[k - 1], key >> 8), distinct
        else:
            cost[open_] -= np.log10(256 - distinct[open_])
    return cost


def _priced(short: dict[int, tuple[np.ndarray, np.ndarray]]):
    def run(group: pa.Table) -> pa.Table:
        cost = symbol_costs(group["key"].to_numpy(), group["n"].to_numpy(), short)
        return pa.table({"key": group["key"], "blocks": group["blocks"], "value": cost})

    return run


def _scored(unseen: float):
    def run(docs: pa.Table, values: pa.Table) -> pa.Table:
        keys, value = values["key"].to_numpy(), values["value"].to_numpy()
        word = keys < 0
        tables = [(pd.Index(keys[at]), value[at]) for at in (word, ~word)]
        look = lambda table, wanted: table[1][table[0].get_indexer(wanted)]
        out = []
        for part in bytetext.slices(docs.combine_chunks().to_batches(), "text"):
            words, firsts, symbols, offsets = keys_of(part.column("text"))
            weight, end = look(tables[0], words), look(tables[0], np.array([_END_WORD]))[0]
            summed = lambda x, at: np.diff(np.concatenate(([0.0], np.cumsum(x)))[at])
            tokens = np.diff(firsts) + 1
            columns = {
                "n_tokens": tokens,
                "n_known": bytetext.per_text(weight > 0, firsts) + (end > 0),
                "base_score": summed(weight, firsts) + end + tokens * unseen,
                "score": summed(look(tables[1], symbols), offsets),
            }
            out.append(pa.table({"id": part.column("id"), "learned": part.column("learned")} | columns))
        return pa.concat_tables(out)

    return run


def scored_documents(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts by models of the rows for which ``learned`` is true.

    Returns per row: id, learned, n_tokens (words and one end), n_known (tokens that training texts have),
    train_tokens (all of theirs), base_score (log10 of add-one word probabilities) and score (log10 of
    the text's probability, byte by byte to its end). ASCII letters count as lower case. A null text is
    empty: its end is all it has. A null ``learned`` is false. Repeated rows count each. Without training
    rows every symbol is equally likely.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)).cast("int"))
    found = rows.groupBy("block").applyInArrow(_counted, "block int, key long, n long")
    found = staged(found.groupBy("key").agg(F.sum("n").alias("n"), F.collect_list("block").alias("blocks")), "counts")

    words, symbols = found.where("key < 0"), found.where("key >= 0")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    short = {}
    for k in (0, 1):  # at most 256 and 65,536 rows
        pairs = symbols.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * (k + 1)) - 1).alias("key")).agg(F.sum("n").alias("n")).toPandas()
        short[k] = pairs.key.to_numpy(np.int64), pairs.n.to_numpy(np.int64)
    ending = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    costs = symbols.groupBy(ending.alias("ending")).applyInArrow(_priced(short), "key long, blocks array<int>, value double")
    values = words.select("key", "blocks", F.log10(F.col("n") + 1.0).alias("value")).unionByName(costs)
    values = values.select(F.explode("blocks").alias("block"), "key", "value")
    kind = rows.schema["id"].dataType.simpleString()
    scored = rows.groupBy("block").cogroup(values.groupBy("block")).applyInArrow(
        _scored(-float(np.log10(total + kinds + 1))), f"id {kind}, learned boolean, n_tokens long, n_known long, base_score double, score double"
    )
    return scored.withColumn("train_tokens", F.lit(total).cast("long")).withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under models of six sevenths of them, chosen by their id."""
    docs = Tables(spark, tables_dir).documents
    scored = scored_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
