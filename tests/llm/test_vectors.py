"""Whitening, nearest vectors and hard negatives against plain readings of their rules."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import nearest, negatives, whitening

SCHEMA = "vec_id long, embedding array<double>, label string, id int, vector string, place int, score int"


def table(spark, rows):
    """Rows with further columns that are named like those the jobs use themselves."""
    return spark.createDataFrame([(i, v, label, 1, "x", 2, 3) for i, v, label in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors in clusters, with copies, ties, other lengths, very large numbers and broken ones."""
    draw = np.random.default_rng(11)
    centres = draw.normal(size=(12, 20))
    made = [(k, (centres[k % 12] + draw.normal(size=20) * 0.2).tolist(), "abc"[k % 3]) for k in range(300)]
    made += [(300 + k, made[k][1], "abc"[(k + 1) % 3]) for k in range(20)]
    made += [made[7], made[20]]  # repeated rows
    made += [(400, [0.0] * 20, "a"), (401, [1000.5] * 20, "b"), (402, [1.0, 2.0], "a"), (403, [2.0, 1.0], "b"), (404, [1.0, 1.0], "a")]
    broken = [(500, None, "a"), (501, [], "a"), (502, [1.0, None], "b"), (503, [float("nan")] * 20, "b"), (504, [float("inf")] * 20, "c"), (505, [1e300] * 20, "c")]
    return made + broken + [(None, made[0][1], "a"), (510, made[0][1], None)]


def usable(rows):
    return [(i, np.array(v), label) for i, v, label in rows if v and None not in v and np.isfinite(v).all() and max(v) < 1e6]


def test_cross_products_are_exact():
    draw = np.random.default_rng(1)
    for high in (1, 3, 2**28):
        x = draw.integers(-high + 1, high, (130, 5)).astype(float)
        full = np.column_stack([x, np.ones(len(x))]).astype(int).astype(object)
        assert (whitening.cross_products(x) == full.T @ full).all()


def test_whitened_vectors(spark, rows):
    some = [r for r in rows if r[0] != 401]
    got = whitening.whitened_vectors(table(spark, some), components=6).collect()
    known = usable(some)
    assert sorted((r.vec_id is None, r.vec_id) for r in got) == sorted((i is None, i) for i, _, _ in known)
    x = np.array([np.floor(64 * v) for _, v, _ in known if len(v) == 20]).astype(int)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    apart = {}
    for r in (r for r in got if r.n == len(x)):
        apart.setdefault(r.vec_id, r)
        assert np.allclose(r.explained, values[:6] / values.sum()) and r.identity_error < 1e-9
    signs = None
    for i, v, _ in known:
        if len(v) == 20:
            want = (np.floor(64 * v) - x.mean(0)) @ axes[:, :6] / np.sqrt(values[:6])
            signs = np.sign(want * apart[i].whitened) if signs is None else signs
            assert np.allclose(want * signs, apart[i].whitened)
            assert int(apart[i].deviation) == int(((len(x) * np.floor(64 * v).astype(int) - x.sum(0)) ** 2).sum())
    # Three vectors of two dimensions have two components of their own.
    assert {len(r.whitened) for r in got if r.vec_id in (402, 403, 404)} == {2}


def test_whitening_without_variance(spark, rows):
    same = table(spark, [(1, [1.0, 2.0], "a"), (2, [1.0, 2.0], "a")])
    assert [(r.n, int(r.deviation), r.whitened) for r in whitening.whitened_vectors(same).collect()] == [(2, 0, [])] * 2
    assert whitening.whitened_vectors(same.limit(0)).count() == 0


@pytest.mark.parametrize("sparse", [0.0, 1 / 16, 1.0])
def test_search_equals_all_pairs(monkeypatch, sparse):
    """Whether pairs are listed late or from the first block on, in doubles and where only longs are exact."""
    monkeypatch.setattr(nearest, "SPARSE", sparse)
    monkeypatch.setattr(nearest, "TILE_ROWS", 70)
    monkeypatch.setattr(nearest, "TILE_QUERIES", 9)
    draw = np.random.default_rng(8)
    for size in (100, 2**27):
        vectors = np.round(draw.normal(size=(12, 21))[draw.integers(0, 12, 400)] * size / 4 + draw.normal(size=(400, 21)) * size / 40)
        vectors[:5] = vectors[5]
        ids = draw.permutation(400)
        search = nearest.Search(ids[:30], vectors[:30], 6)
        for part in np.array_split(np.arange(400), 3):
            search.add(ids[part], vectors[part])
        got = sorted(zip(search.best.slot.tolist(), search.best.score.tolist(), search.best.id.tolist()))
        scores = vectors[:30].astype(int) @ vectors.T.astype(int)
        want = [(q, -s, i) for q in range(30) for s, i in sorted((-s, int(i)) for s, i in zip(scores[q], ids) if i != ids[q])[:6]]
        assert got == sorted((q, int(s), i) for q, s, i in want)


@pytest.mark.parametrize("block", [1_000, 40])
def test_nearest_equal_all_pairs(spark, rows, monkeypatch, block):
    """In one pass and in several."""
    monkeypatch.setattr(nearest, "PILOT_ROWS", 50)
    monkeypatch.setattr(nearest, "QUERIES_PER_PASS", block)
    known = [(i, np.floor(1024 * v).astype(int)) for i, v, _ in usable(rows) if i is not None]
    want = []
    for i, q in known:
        if i % 3 == 0:
            found = sorted((-int(v @ q), j) for j, v in known if j != i and len(v) == len(q))[:7]
            want += [(i, rank, j, -score) for rank, (score, j) in enumerate(found, 1)]
    vectors = table(spark, rows)
    got = nearest.nearest_vectors(vectors.where("vec_id % 3 = 0"), vectors, k=7)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_nearest_of_few(spark, rows):
    vectors = table(spark, rows[:3])
    assert nearest.nearest_vectors(vectors, vectors).count() == 6
    assert nearest.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest.nearest_vectors(vectors, vectors.limit(0)).count() == 0


def mined(rows, anchors, positives, most, low, high):
    """Every anchor against every row."""
    known = [(i, np.floor(256 * v).astype(int), label) for i, v, label in usable(rows) if i is not None and label is not None]
    for i, q, label in known:
        if anchors(i):
            scores = sorted((-int(v @ q), j, other) for j, v, other in known if j != i and len(v) == len(q))
            for score, j, _ in [s for s in scores if s[2] == label][:positives]:
                window = [s for s in scores if s[2] != label and low * -score <= 100 * -s[0] <= high * -score][:most]
                yield from ((i, j, rank, n, -score, -s) for rank, (s, n, _) in enumerate(window, 1))


@pytest.mark.parametrize("block", [1_000, 30])
def test_hard_negatives_equal_all_pairs(spark, rows, monkeypatch, block):
    monkeypatch.setattr(negatives, "ANCHORS_PER_PASS", block)
    monkeypatch.setattr(negatives, "PILOT_ROWS", 50)
    vectors = table(spark, rows)
    got = negatives.hard_negatives(vectors.where("vec_id % 4 = 0"), vectors, positives=3, negatives=4, window=(20, 80)).collect()
    want = sorted(mined(rows, lambda i: i % 4 == 0, 3, 4, 20, 80))
    assert want and sorted(map(tuple, got)) == want


def test_negatives_where_none_can_be(spark, rows):
    vectors = table(spark, rows)
    assert negatives.hard_negatives(vectors.limit(0), vectors).count() == 0
    assert negatives.hard_negatives(vectors.where("label = 'a'"), vectors.where("label = 'a'")).count() == 0


def test_miner_finds_the_windows_tile_by_tile(monkeypatch):
    """Made-up clusters: anchors near each other, a window each, vectors in tiles of 256."""
    monkeypatch.setattr(negatives, "MOST_BOUNDS", 1)
    draw = np.random.default_rng(6)
    vectors = np.round(draw.normal(size=(9, 12))[np.arange(900) % 9] * 50 + draw.normal(size=(900, 12)))
    labels, ids = draw.integers(0, 3, 900), np.arange(900)
    low, high = np.full((60, 2), 2_000.0), np.full((60, 2), 9_000.0)
    low[:, 1], high[::2, 1] = 20_000, 40_000
    miner = negatives.Miner(ids[:60], labels[:60], vectors[:60], low, high, False, 5)
    miner.add(ids, labels, vectors)
    scores, want = vectors[:60] @ vectors.T, []
    for slot in range(120):
        a, w = divmod(slot, 2)
        inside = (scores[a] >= low[a, w]) & (scores[a] <= high[a, w]) & (labels != labels[a])
        want += [(slot, int(-s), i) for s, i in sorted(zip((-scores[a][inside]).tolist(), ids[inside].tolist()))[:5]]
    assert len(want) > 200 and sorted(zip(miner.best.slot.tolist(), miner.best.score.tolist(), miner.best.id.tolist())) == sorted(want)


def test_bounds_spare_scores():
    """Anchors close to each other hang from one another, and their bounds hold."""
    draw = np.random.default_rng(2)
    anchors = np.repeat(draw.normal(size=(3, 8)) * 100, 5, 0) + draw.normal(size=(15, 8))
    tree = negatives.spanning_tree(anchors)
    assert sorted(a for a, _, _ in tree) == list(range(15)) and sum(p == -1 for _, p, _ in tree) <= 3
    vector, score = draw.normal(size=8), {-1: 0.0}
    for anchor, parent, edge in tree:
        score[anchor] = anchors[anchor] @ vector
        assert abs(score[anchor] - score[parent]) <= edge * np.linalg.norm(vector)
