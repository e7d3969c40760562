"""Finding the known word that a mistyped one stands for.

Two words that differ by up to k insertions, deletions and replacements have a common form that is left when up to k
letters are deleted from each. So words meet by joining on these forms, and only words that meet are compared. This
holds for the beginnings of words as well, which bounds the forms of long ones.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The forms are made in Python workers; ship them with the job.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

#: Letters are deleted from this many at the beginning of a word: a word of more letters has some 300 forms for two edits.
BEGINNING = 24
#: Base of the hash of a form.
BASE = 0x9E3779B97F4A7C15


def _weights(length: int, distance: int) -> np.ndarray:
    """What each letter of a word adds to the hash of each form, by its place in the form; nothing where it is deleted."""
    powers = np.array([pow(BASE, i + 1, 1 << 64) for i in range(length)], np.uint64)
    forms = [gone for n in range(min(distance, length) + 1) for gone in combinations(range(length), n)]
    weights = np.zeros((length, len(forms)), np.uint64)
    for at, gone in enumerate(forms):
        weights[np.delete(np.arange(length), gone), at] = powers[: length - len(gone)]
    return weights


def reduced_forms(word: Column, distance: int) -> Column:
    """Hashes of the beginning of a word with up to ``distance`` letters deleted."""

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def hashed(beginnings: pd.Series) -> pd.Series:
        found, weights = [], {}
        for text in beginnings:
            letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
            if len(letters) not in weights:
                weights[len(letters)] = _weights(len(letters), distance)
            found.append(np.unique(letters @ weights[len(letters)]).view(np.int64))
        return pd.Series(found, dtype=object)

    return hashed(F.substring(word, 1, BEGINNING))


def nearest_words(words: DataFrame, vocabulary: DataFrame, distance: int = 2) -> DataFrame:
    """(word, suggestion, distance) for each different word that has a known one within ``distance`` edits.

    ``words`` has word; ``vocabulary`` has word and rank: of equally near words the one with the lowest rank is taken,
    then the first in binary order. Nulls match nothing. Words without a suggestion have no row.
    """
    n = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def formed(df: DataFrame) -> DataFrame:
        # A word has hundreds of forms: even a small table of words is spread over tasks first, and its forms are never broadcast.
        spread = df.where("word IS NOT NULL").repartition(n, "word").distinct()
        return spread.withColumn("form", F.explode(reduced_forms(F.col("word"), distance)))

    known = formed(vocabulary.select("word", "rank")).withColumnRenamed("word", "known")
    edits = F.levenshtein("word", "known", distance)
    met = formed(words.select("word")).hint("merge").join(known, "form").select("word", "known", "rank", edits.alias("distance"))
    best = F.min(F.struct("distance", "rank", "known")).alias("best")
    return met.where("distance >= 0").groupBy("word").agg(best).select(
        "word", F.col("best.known").alias("suggestion"), F.col("best.distance").alias("distance")
    )
