"""Jobs on documents against plain readings of their rules."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from quarry.llm import language, minhash, mixing, packing, quality, ratings, scoring, sequences

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _groups(rows, width, percent):
    sets = {}
    for i, text, *_ in rows:
        words = WORD.findall((text or "").translate(LOWER))
        n = min(width, len(words))
        sets[i] = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if words else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_near_duplicates_equal_all_pairs(texts, frame):
    for width in (4, 5):
        got = minhash.near_duplicates(frame(texts), width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _groups(texts, width, 80)


def test_large_groups_are_compared_in_chunks(texts, frame, monkeypatch):
    monkeypatch.setattr(minhash, "GROUP_SKETCHES", 3)
    monkeypatch.setattr(minhash, "GROUP_SHINGLES", 150)
    got = minhash.near_duplicates(frame(texts), 4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _groups(texts, 4, 80)


def test_one_document_of_each_group_stays(texts, frame):
    docs = frame([*texts, texts[0], texts[0], (None, "only here", None, None), (None, "only here", None, None)])
    kept = minhash.unique_documents(docs)
    want = [i for i, (_, _, k) in _groups(texts, 5, 80).items() if k] + [None]
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=repr) == sorted(want, key=repr)


def test_every_coordinate_of_a_sketch_is_filled_and_estimates_similarity():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 1 << 63, 3_000, dtype=np.uint64)
    one, a, b = minhash.sketches([pool[:1], pool[:2_000], pool[500:2_500]], 1_024)
    assert (one < 0xFFFFFFFF).all()
    assert abs((a == b).mean() - 1_500 / 2_500) < 0.06


def test_pairs_at_the_limit_are_compared_if_few_coordinates_agree():
    """Of pairs with similarity 0.8, 2 in 100,000 agree in fewer than 83 of 128 coordinates, 3 in 100 million in fewer than 76."""
    assert minhash.fewest_equal(0.8) == 76 and minhash.fewest_equal(1.0) == 128
    marks = np.zeros((2, 128), np.uint8)
    marks[1, 78:] = 1
    group = pa.table({"set_key": [1, 2], "marks": [row.tobytes() for row in marks]})
    assert minhash._alike(minhash.fewest_equal(0.8) / 128)(group).num_rows == 1


def test_quality_counts(texts, frame):
    rows = [*texts, (90, "a b\na b\n\na b \n a b c a b c", "en", "s0"), (91, "x x x x $$ <b>|", "en", "s0")]
    got = {r.doc_id: r for r in quality.judged_documents(frame(rows)).collect()}
    for i, text, *_ in rows:
        words, seen, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in seen
                seen.add(line)
        count = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if count[w] > 1 for j in range(3)}
        want = [len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), again, len(covered)]
        assert [got[i][c] for c in quality.COUNTS] == want
        assert got[i].base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))


def test_shared_lines_go_and_copies_do_not_count(frame):
    own = lambda k, n: " ".join(f"w{chr(97 + k)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(n))
    footer = " ".join(f"{word}{chr(97 + j)}" for word in ("footer", "notice") for j in range(20))
    rows = [(k, f"{own(k, 60)}\n{footer} {k}", "en", "host") for k in range(9)]
    rows += [(20, f"{own(20, 15)}\n{footer} 7", "en", "host")]
    rows += [(30 + k, own(22, 80), "en", "host") for k in range(9)]
    judged = {r.doc_id: r for r in quality.judged_documents(frame(rows), most_documents=5).collect()}
    assert {i for i, r in judged.items() if not r.kept} == {20}
    cleaned = {r.doc_id: r.text for r in quality.clean_documents(frame(rows), most_documents=5).collect()}
    assert cleaned[3] == own(3, 60) + "\n" and cleaned[33] == own(22, 80) and 20 not in cleaned


def test_boilerplate_is_found_among_copies_and_on_template_pages(frame):
    """Made-up pages: one copied many times beside others with its footer, and pages that are mostly template."""
    own = lambda k, n: " ".join(f"w{chr(97 + k)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(n))
    footer = " ".join(f"footer{chr(97 + j)}" for j in range(20))
    rows = [(k, f"{own(k, 60)}\n{footer}", "en", "copied") for k in range(12)]
    rows += [(100 + k, f"{own(0, 60)}\n{footer}", "en", "copied") for k in range(60)]
    template = " ".join(f"menu{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(160))
    rows += [(200 + k, f"{template}\n{own(k, 40)}", "en", "template") for k in range(12)]
    near = own(25, 100).split()
    rows += [(300 + k, " ".join([*near[:50], f"changed{chr(97 + k)}", *near[51:]]) + f"\n{own(24, 30)}", "en", "near") for k in range(12)]
    judged = {r.doc_id: r for r in quality.judged_documents(frame(rows), most_documents=10).collect()}
    assert all(judged[i].words_left == 60 for i in judged if i < 200)
    assert all(judged[i].words_left == 40 and not judged[i].kept for i in judged if 200 <= i < 300)
    assert all(judged[i].words_left == 130 for i in judged if i >= 300)


def test_languages_of_unseen_texts(texts, frame):
    docs = frame(texts)
    samples = language.labelled_sample(docs.where("doc_id < 30").select(F.col("doc_id").alias("id"), "text", "lang"))
    got = {r.row.doc_id: r for r in language.predict_languages(docs, samples).collect()}
    assert all(got[i].lang_pred == lang for i, text, lang, _ in texts[30:60] if len(text) > 40)
    assert {got[i].lang_pred for i in (77, 78, 79, 82)} == {"und"}
    assert all(0 <= r.score <= 1 for r in got.values())
    # Marks without a letter, as in many emoji, are in no language.
    assert language.predict_languages(frame([(1, "❤️ 12", None, None)]), samples).first().lang_pred == "und"
    assert {r.lang_pred for r in language.predict_languages(docs, {}).collect()} == {"und"}


def test_languages_are_learned_behind_a_shared_header(texts, frame):
    header = "this licence applies to all of the documents below " * 20
    rows = [(i, header + text, lang, source) for i, text, lang, source in texts[:30]]
    samples = language.labelled_sample(frame(rows).select(F.col("doc_id").alias("id"), "text", "lang"))
    got = {r.row.doc_id: r.lang_pred for r in language.predict_languages(frame(texts[30:60]), samples).collect()}
    assert all(got[i] == lang for i, text, lang, _ in texts[30:60] if len(text) > 40)


def test_samples_are_whole_texts_of_rows_with_letters(spark):
    """Made-up rows: most of one language are empty, one is repeated, and another language has only long texts."""
    rows = [(k, "" if k else "abc def", "xx") for k in range(200)] + [(0, "abc def", "xx")] * 3 + [(300, "z" * 30_000, "yy"), (301, "y" * 50_000, "yy")]
    samples = language.labelled_sample(spark.createDataFrame(rows, "id long, text string, lang string"), characters=20_000)
    assert samples == {"xx": b"abc def", "yy": b"z" * 30_000}


def test_phrases_are_longest_matches():
    sample = "the cat sat on the mat and the dog"
    parser = language.Parser({"en": sample.encode()})
    for text in ("the cat and the mat", "dog dog", "zzz the", "t"):
        phrases, at = 0, 0
        while at < len(text):
            n = 1
            while at + n < len(text) + 0 and text[at : at + n + 1] in sample:
                n += 1
            phrases, at = phrases + 1, at + n
        data = np.frombuffer(text.encode(), np.uint8)
        assert parser.phrases(data, np.array([0, len(data)]))[0, 0] == phrases


def test_mix_reaches_its_targets(texts, frame):
    docs = frame([*texts, texts[1], texts[2], texts[2]])
    plan = mixing.mixing_plan(docs).collect()
    source = {i: s for i, _, _, s in texts}
    size, taken, target = Counter(), Counter(), {}
    for r in plan:
        size[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = r.target
        assert 0 <= r.taken <= 2 * r["size"] and all(0 <= c.position <= 1 for c in r.positions)
    assert abs(sum(target.values()) - 1.5 * sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 2 * size[s] for s in target)
    level = {s: target[s] / w for s, w in zip(["s0", "s1", "s2", None], (3, 1, 2, 3)) if target[s] < 2 * size[s] - 1e-6}
    assert max(level.values()) - min(level.values()) < 1e-6 * max(level.values())
    mixed = mixing.mixed_documents(docs)
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(WORD.findall(r.text))
    first = Counter()
    for r in plan:
        first[source[r.doc_id]] += r.taken
    assert words == +first and mixed.columns == docs.columns


def test_whole_documents_end_nearest_to_the_target(texts, frame):
    docs = frame(texts)
    taken, target, largest = Counter(), {}, Counter()
    source = {i: s for i, _, _, s in texts}
    for r in mixing.mixing_plan(docs, whole=True).collect():
        of = source[r.doc_id]
        assert all(c.words == r["size"] for c in r.positions)
        taken[of] += r.taken
        target[of] = r.target
        largest[of] = max(largest[of], r["size"])
    assert all(2 * abs(taken[s] - target[s]) <= largest[s] for s in target)
    assert {r.text for r in mixing.mixed_documents(docs, whole=True).collect()} <= {text for _, text, *_ in texts}


def test_demand_time_inverts_the_schedule(spark):
    rows = spark.createDataFrame([(u / 10, t) for u in range(11) for t in (-1.0, -0.5, 0.0, 0.5, 1.0)], "reached double, trend double")
    for r in rows.withColumn("t", mixing.demand_time(F.col("reached"), F.col("trend"))).collect():
        assert math.isclose(r.t + r.trend * (r.t * r.t - r.t), r.reached, abs_tol=1e-9)


def _ids(text, end):
    from tokenizers import Tokenizer

    _ids.model = getattr(_ids, "model", None) or Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [*_ids.model.encode(text or "", add_special_tokens=False).ids, end]


def test_packed_pieces_restore_every_document(texts, frame):
    pieces, sequences_ = defaultdict(list), defaultdict(list)
    for r in packing.packed_documents(frame(texts), with_ids=True).collect():
        pieces[r.doc_id].append(r)
        sequences_[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(r.ids) and (r.piece == 0 or r.length == 1_024)
    for i, text, *_ in texts:
        raw = b"".join(r.ids for r in sorted(pieces[i], key=lambda r: r.piece))
        assert np.frombuffer(raw, "<u4").tolist() == _ids(text, 2)
    for places in sequences_.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)]).tolist()]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 1_024


def test_fullest_combination_equals_search():
    from itertools import product

    for counts in ({7: 2, 5: 3, 3: 1}, {10: 1, 4: 2, 3: 3}, {6: 1}, {9: 1, 8: 1, 2: 1}):
        got = packing.fullest(counts, 16)
        assert all(n <= counts[k] for k, n in got.items()) and got[max(counts)] >= 1
        sums = [sum(k * n for k, n in zip(counts, take)) for take in product(*(range(n + 1) for n in counts.values())) if take[list(counts).index(max(counts))]]
        assert sum(k * n for k, n in got.items()) == max(s for s in sums if s <= 16)


def test_training_sequences_restore_every_document(texts, frame):
    found = defaultdict(dict)
    for r in sequences.training_sequences(frame(texts), 512).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u2")
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            found[doc][start] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert all(sum((found[i][k] for k in sorted(found[i])), []) == _ids(text, 50_256) for i, text, *_ in texts)


def test_pack_takes_the_fullest_sequence():
    assert sequences.pack(np.array([5, 9, 4, 1, 6]), 10) == [[1, 3], [4, 2], [0]]


def _chance(tries, before, symbol):
    left_out, cost = set(), 0.0
    for k in range(4, -1, -1):
        seen = {s: n for s, n in tries[k].get(before[4 - k :], {}).items() if s not in left_out}
        if seen:
            total = sum(seen.values()) + len(seen)
            if symbol in seen:
                return cost + math.log10(seen[symbol] / total)
            cost += math.log10(len(seen) / total)
            left_out |= set(seen)
    return cost - math.log10(256 - len(left_out))


def test_scores_equal_a_trie(texts, frame):
    rows = [r for r in texts if r[0] < 83]
    got = {r.doc_id: r for r in scoring.scored_documents(frame(rows), F.col("doc_id") % 3 != 0).collect()}
    tries, counts = [defaultdict(Counter) for _ in range(5)], Counter()
    plain = {i: (text or "").translate(LOWER) for i, text, *_ in rows}
    for i, text in plain.items():
        if i % 3:
            counts.update([*WORD.findall(text), None])
            raw = b"\xfe" * 4 + text.encode() + b"\xff"
            for at in range(4, len(raw)):
                for k in range(5):
                    tries[k][raw[at - k : at]][raw[at]] += 1
    total = sum(counts.values())
    for i, text in plain.items():
        tokens = [*WORD.findall(text), None]
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        raw = b"\xfe" * 4 + text.encode() + b"\xff"
        score = sum(_chance(tries, raw[at - 4 : at], raw[at]) for at in range(4, len(raw)))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9) and math.isclose(got[i].score, score, rel_tol=1e-9)


def test_grades_of_unseen_texts(spark):
    """Made-up texts: one word makes them bad, another good."""
    rows = [(k, f"{' '.join('abcdefgh'[(k * j) % 8] * 3 for j in range(1, 30))} {('awful', 'plain', 'lovely')[k % 3]}.", k % 3) for k in range(300)]
    rated = spark.createDataFrame(rows, "id long, text string, grade int")
    model = ratings.fit_grades(rated.where("id < 200"), top=2)
    assert list(model.thresholds) == sorted(model.thresholds)
    got = ratings.graded_documents(rated.where("id >= 200").union(spark.createDataFrame([(900, None, None)], rated.schema)), model, "id").collect()
    assert len(got) == 101
    assert all(round(r.expected_grade) == r.id % 3 and r.selected == (r.id % 3 == 2) for r in got if r.id < 900)


def test_empty_tables(frame):
    empty = frame([])
    assert minhash.near_duplicates(empty).count() == 0
    assert quality.judged_documents(empty).count() == 0
    assert mixing.mixed_documents(empty).count() == 0
    assert packing.packed_documents(empty).count() == 0
    assert sequences.training_sequences(empty).count() == 0
    assert scoring.scored_documents(empty, F.lit(True)).count() == 0
    samples = language.labelled_sample(empty.select(F.col("doc_id").alias("id"), "text", "lang"))
    assert language.predict_languages(empty, samples).count() == 0
