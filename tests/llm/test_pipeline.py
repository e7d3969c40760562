"""The pipeline from raw documents to packed sequences, stage by stage."""

from __future__ import annotations

import pytest

import corpus_pipeline
from quarry.llm import packing
from quarry.llm.staging import in_written_order, staged
from quarry.llm.tokens import read_ranks, token_ids


@pytest.fixture(scope="module")
def stages(spark, texts, frame):
    """What each stage returns, after the documents that go in."""
    docs = [frame([*texts, texts[5]])]
    for _, stage in corpus_pipeline.STAGES:
        docs.append(staged(stage(spark, docs[-1], ""), "stage"))
    return docs


def _ids(docs):
    return {row.doc_id for row in docs.select("doc_id").collect()}


def test_stages_keep_the_columns_of_documents(stages):
    assert all(docs.columns == stages[0].columns for docs in stages[:-1])
    for docs in stages[2:-1]:
        assert docs.where("n_chars <> length(text)").count() == 0


def test_stages_drop_what_they_reject(stages, texts):
    raw, spoken, clean, unique, mixed, packed = map(_ids, stages)
    assert raw - spoken == {77, 78, 79, 82}  # without letters
    assert stages[1].where("lang IS NULL").count() == 0
    short = {i for i, text, *_ in texts if i in spoken and len(text.split()) < 50}
    assert clean == spoken - short - {83}  # 83 repeats one word
    assert {5, 75, 76} <= clean and 5 in unique and 75 not in unique  # 75 is a copy of 5
    assert 76 in unique  # in capitals, of which only the ASCII ones count as lower case
    assert unique < clean and stages[3].count() == len(unique)
    assert mixed <= unique and packed == mixed


def test_documents_stay_where_no_language_is_known(spark, texts, frame):
    docs = frame([(i, text, None, source) for i, text, _, source in texts])
    spoken = corpus_pipeline.identify_language(spark, docs, "")
    assert _ids(docs) - _ids(spoken) == {77, 78, 79, 82}  # without letters
    assert spoken.columns == docs.columns and spoken.where("lang IS NOT NULL").count() == 0


def test_sequences_have_no_gaps(stages):
    placed = sorted((row.sequence_id, row.offset, row.length) for row in stages[-1].collect())
    ends = {}
    for sequence, offset, length in placed:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values()) <= 1_024


def test_sequences_hold_the_tokens_of_the_mix_in_its_order(stages, spark):
    ranks = read_ranks(None)
    mixed = in_written_order(stages[-2], "at").orderBy("at").collect()
    assert [row.at for row in mixed] == list(range(len(mixed)))
    pieces = stages[-1].collect()
    assert sum(row.length for row in pieces) == sum(len(token_ids(row.text, ranks, 2)) for row in mixed)
    assert all(len(row.ids) == 4 * row.length for row in pieces)

    many = 1_600
    numbered = spark.createDataFrame([(at, f"document number {at}") for at in range(many)], "doc_id long, text string").coalesce(1)
    found = {}
    for row in packing.packed_in_order(numbered, "doc_id", stretch=1).collect():
        found.setdefault(row.sequence_id >> 20, []).append(row.doc_id)
    # Stretches are named by their first document and hold the documents up to the next.
    firsts = sorted(found)
    assert len(firsts) > 2 and all(min(found[a]) == a and max(found[a]) == b - 1 for a, b in zip(firsts, [*firsts[1:], many]))


def test_no_documents_give_no_sequences(spark, frame):
    docs = frame([])
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
