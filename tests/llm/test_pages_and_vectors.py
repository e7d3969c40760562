"""Web archives and similar vectors against plain readings of their rules."""

from __future__ import annotations

import hashlib

import numpy as np

from quarry.llm import archives, embeddings
from quarry.session import job_dir


def test_archives_hold_every_page(spark):
    """Made-up pages: equal ones, one of many chunks, a URL with line breaks, nulls."""
    same = "<p>é</p>" * 200
    rows = [(1, "http://a/1", same), (2, "http://a/2\r\nX: y", same), (7, None, same), (3, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (8, "u", "ü" * 5_000)]
    folder = job_dir(spark, "pages")
    written = archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, chunk=1_000)
    chunks = archives.read_archives(written, folder, chunk=1_000).collect()
    found = {}
    for r in sorted(chunks, key=lambda r: (r.record, r.chunk)):
        found.setdefault(int(r.record.rpartition(":")[2]), []).append(r)
    assert set(found) == {r[0] for r in rows} and len(found[8]) == 10
    for page, _, html in rows:
        payload, last = (html or "").encode(), found[page][-1]
        revisit = html == same and page != 7
        assert (last.size, last.digest, last.kind, last.last) == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", True)
        assert last.refers_to == ("urn:page:7" if revisit else None)
        assert b"".join(r.data for r in found[page]) == (b"" if revisit else payload)


def _vectors():
    draw = np.random.default_rng(3)
    rows = []
    for k in range(400):
        centre = np.random.default_rng(k % 40).normal(size=8)
        rows.append((k, (centre + draw.normal(size=8) * 0.08).tolist(), k % 3))
    rows += [(500, rows[0][1], 0), (501, (np.array(rows[0][1]) * 1e30).tolist(), 0), (502, rows[0][1], None), (503, None, 0), (504, [0.0] * 8, 0)]
    rows += [(505, [], 0), (506, [1.0, None], 0), (507, [float("nan")] * 8, 0), (508, [1.0, 1.0], 0), (509, [2.0, 2.0], 0)]
    return rows


def _linked(rows):
    usable = [r for r in rows if r[1] and r[2] is not None and None not in r[1] and np.isfinite(r[1]).all() and np.any(r[1])]
    links, root = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    for a in usable:
        for b in usable:
            if a[0] != b[0] and a[2] == b[2] and len(a[1]) == len(b[1]):
                x, y = np.array(a[1]), np.array(b[1])
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98:
                    links[a[0]].add(b[0])
    for _ in rows:
        root = {i: min([root[i], *(root[j] for j in links[i])]) for i in root}
    return {i: (len(links[i]), root[i], root[i] == i) for i in root}


def test_vectors_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "VECTORS_PER_PIVOT", 60)
    rows = _vectors()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    for most in (4_096, 25):
        monkeypatch.setattr(embeddings, "CELL_ROWS", most)
        got = embeddings.similar_vectors(vectors).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == _linked(rows)
    assert embeddings.similar_vectors(vectors.limit(0)).count() == 0
