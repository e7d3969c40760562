"""Documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, row int, kept string"


@pytest.fixture(scope="session")
def texts():
    """(doc_id, text, lang, source): prose of few words, near copies, repeated rows, nulls and extremes."""
    draw = random.Random(5)
    sound = {"en": "th er on an re he in ed nd ha", "de": "sch ung ein ber keit lich ä ö zu tz"}
    rows = []
    for k in range(60):
        lang = ("en", "de")[k % 2]
        parts = sound[lang].split()
        words = ["".join(draw.choices(parts, k=draw.randint(1, 3))) for _ in range(draw.choice((3, 60, 90, 200)))]
        rows.append((k, " ".join(words) + ".", lang, f"s{k % 3}"))
    for k in range(60, 75):
        words = rows[k % 4 * 3][1].split()
        words[draw.randrange(len(words))] = "changed"
        rows.append((k, "\t".join(words), "en", "s0"))
    same = rows[5][1]
    rows += [(75, same, None, None), (76, same.upper(), "de", "s1"), (77, None, "en", "s0"), (78, "", None, None), (79, " \n\t ", "de", "s2")]
    rows += [(80, "one two", "en", "s0"), (81, "one two", "en", "s0"), (82, "12 ### 😀", "en", None), (83, "long " * 30_000, "en", "s1"), (84, "x" * 70_000, None, "s1")]
    return rows


@pytest.fixture(scope="session")
def frame(spark):
    """A table of documents with further columns that are named like those the jobs use themselves."""

    def build(rows):
        rows = [(i, t, lang, s, None if t is None else len(t), "x", 1, 2, None) for i, t, lang, s in rows]
        return spark.createDataFrame(rows, SCHEMA)

    return build
