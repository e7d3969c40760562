"""Dataset jobs: SQL agreement, a brute-force balance and split, and hand-made geometry cases."""

from __future__ import annotations

import hashlib
import math

import pytest
from helpers import assert_same
from pyspark.sql import functions as F
from quarry.operators import datasets as D
from quarry.operators import evaluation as E
from quarry.operators import models
from quarry.plans import dataset_jobs as J

SQL_JOBS = [
    ("scan_image_files", J.SCAN_IMAGE_FILES_SQL),
    ("derive_groups", J.DERIVE_GROUPS_SQL),
    ("directory_stats", J.DIRECTORY_STATS_SQL),
    ("source_retention", J.SOURCE_RETENTION_SQL),
    ("classify_scores", J.CLASSIFY_SCORES_SQL),
    ("mine_hard_negatives", J.MINE_HARD_NEGATIVES_SQL),
    ("sample_frames", J.SAMPLE_FRAMES_SQL),
    ("spaced_sample", J.SPACED_SAMPLE_SQL),
    ("tile_frames", J.TILE_FRAMES_SQL),
    ("crop_boxes", J.CROP_BOXES_SQL),
    ("confusion_matrix", J.CONFUSION_MATRIX_SQL),
    ("binary_metrics", J.BINARY_METRICS_SQL),
    ("pr_curve", J.PR_CURVE_SQL),
    ("roc_auc", J.ROC_AUC_SQL),
    ("best_f1_threshold", J.BEST_F1_THRESHOLD_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[n for n, _ in SQL_JOBS])
def test_job_matches_sql(spark, sf01, duck_tables, name, sql):
    assert_same(getattr(J, name)(spark, sf01), duck_tables(sf01), sql)


def _hkey(key: str) -> tuple:
    return (hashlib.md5(f"42:{key}".encode()).hexdigest(), key)


def _spaced(n: int, k: int) -> list[int]:
    if k >= n:
        return list(range(n))
    if k == 1:
        return [0]
    step = (n - 1) / (k - 1)
    return sorted({math.floor(i * step) for i in range(k)})


def _balance(rows: list[tuple[str, int, str]]) -> set[str]:
    """Straightforward single-machine balance, written from the rule."""
    by_label: dict[int, list] = {}
    for fp, lbl, grp in rows:
        by_label.setdefault(lbl, []).append((fp, grp))
    m = min(len(v) for v in by_label.values())
    kept: set[str] = set()
    for lbl, items in by_label.items():
        if len(items) == m:
            kept.update(fp for fp, _ in items)
            continue
        prot = sorted(fp for fp, g in items if g == "FALSE_POSITIVES")
        if len(prot) >= m:
            kept.update(prot[i] for i in _spaced(len(prot), m))
            continue
        kept.update(prot)
        regular = [(fp, g) for fp, g in items if g != "FALSE_POSITIVES"]
        f = (m - len(prot)) / len(regular)
        groups: dict[str, list] = {}
        for fp, g in regular:
            groups.setdefault(g, []).append(fp)
        chosen = set()
        for g, fps in groups.items():
            fps.sort()
            q = min(len(fps), max(1, round(len(fps) * f)))
            chosen.update(fps[i] for i in _spaced(len(fps), q))
        target = m - len(prot)
        if len(chosen) > target:
            chosen = set(sorted(chosen, key=_hkey)[:target])
        elif len(chosen) < target:
            rest = sorted((fp for fp, _ in regular if fp not in chosen), key=_hkey)
            chosen.update(rest[: target - len(chosen)])
        kept.update(chosen)
    return kept


def test_spaced_positions_match_the_rule(spark):
    rows = [(n, k) for n in range(1, 40) for k in range(1, 12)]
    df = spark.createDataFrame(rows, "n long, k long").select("n", "k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("pos"))
    got = df.where(D.spaced_pick(F.col("pos"), F.col("n"), F.col("k"))).groupBy("n", "k").agg(F.sort_array(F.collect_list("pos")).alias("p"))
    for r in got.collect():
        assert list(r.p) == _spaced(r.n, r.k), (r.n, r.k)


def test_balance_matches_brute_force(spark, sf01):
    images = J.processed_images(spark, sf01).select("filepath", "label", "group")
    rows = [tuple(r) for r in images.collect()]
    got = {r.filepath for r in D.balance_classes(images).collect()}
    assert got == _balance(rows)


def test_balance_with_many_protected_rows(spark):
    # made-up listing: label 0 has more mined negatives than label 1 has rows
    rows = [(f"n/FALSE_POSITIVES/{i:03d}.jpg", 0, "FALSE_POSITIVES") for i in range(30)]
    rows += [(f"n/v{i % 3}/{i:03d}.jpg", 0, f"v{i % 3}") for i in range(20)]
    rows += [(f"p/v{i % 4}/{i:03d}.jpg", 1, f"v{i % 4}") for i in range(12)]
    df = spark.createDataFrame(rows, "filepath string, label int, group string")
    got = {r.filepath for r in D.balance_classes(df).collect()}
    assert got == _balance(rows)


def test_manifest_laws(spark, sf01):
    manifest = J.manifest_rows(spark, sf01).cache()
    counts = {r.label: r["count"] for r in manifest.groupBy("label").count().collect()}
    assert counts[0] == counts[1]
    crossing = manifest.groupBy("label", "video_name").agg(F.countDistinct("split").alias("s")).where("s > 1")
    assert crossing.count() == 0
    assert manifest.select("filepath").distinct().count() == manifest.count()


def test_group_split_counts(spark):
    for n, want in [(1, (0, 0, 1)), (4, (3, 0, 1)), (6, (4, 1, 1)), (10, (8, 1, 1)), (20, (16, 2, 2))]:
        rows = spark.createDataFrame([(f"f{i}", 1, f"g{i}") for i in range(n)], "filepath string, label int, group string")
        split = {r.split: r["count"] for r in D.group_split(rows).groupBy("split").count().collect()}
        assert (split.get("train", 0), split.get("val", 0), split.get("test", 0)) == want


def test_training_batches_and_cap(spark, sf01):
    manifest = J.manifest_rows(spark, sf01)
    rows = [tuple(r) for r in manifest.collect()]
    batches = {r.filepath: (r.position, r.batch_id) for r in D.training_batches(manifest).collect()}
    for split in {r[3] for r in rows}:
        ordered = sorted((r[0] for r in rows if r[3] == split), key=_hkey)
        for i, fp in enumerate(ordered):
            assert batches[fp] == (i + 1, i // 32)
    capped = {r.filepath for r in D.cap_per_class(manifest, {1: 5, 0: -1}).collect()}
    want = set(sorted((r[0] for r in rows if r[1] == 1), key=_hkey)[:5]) | {r[0] for r in rows if r[1] == 0}
    assert capped == want


def test_auc_and_best_f1_example(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)], "label int, score double")
    assert E.roc_auc(df).first().auc == pytest.approx(0.75)
    best = E.best_f1_threshold(df).first()
    assert best.threshold == pytest.approx(0.35) and best.f1 == pytest.approx(0.8, abs=1e-6)
    empty = spark.createDataFrame([(0, 0.2)], "label int, score double")
    assert tuple(E.best_f1_threshold(empty).first()) == (0.5, 0.0)


def test_select_new_items_skips_held_and_taken(spark):
    # made-up search results: two queries sharing item 'b'; 'a' is already held
    cands = spark.createDataFrame(
        [(0, "q0", 1, "a"), (0, "q0", 2, "b"), (0, "q0", 3, "c"), (0, "q0", 4, "d"),
         (1, "q1", 1, "b"), (1, "q1", 2, "e"), (1, "q1", 3, "e"), (1, "q1", 4, "f"), (1, "q1", 5, "g")],
        "query_no int, query string, position int, item_id string",
    )
    held = spark.createDataFrame([("a",)], "item_id string")
    got = sorted((r.query, r.item_id, r.rank) for r in D.select_new_items(cands, held, total=4).collect())
    assert got == [("q0", "b", 1), ("q0", "c", 2), ("q1", "e", 1), ("q1", "f", 2)]


def test_threshold_comes_from_the_first_place_that_has_one(spark, tmp_path):
    vectors = spark.createDataFrame([(0, [0.0]), (1, [1.0]), (0, [0.2]), (1, [0.9])], "label int, embedding array<double>")
    model, _ = models.fit_classifier(models.with_features(vectors), models.with_features(vectors))
    models.save(model, 0.7, str(tmp_path), spark)
    assert models.chosen_threshold(spark) == 0.5 and models.chosen_threshold(spark, model_path=str(tmp_path)) == 0.7
    spark.conf.set("quarry.threshold", "0.6")
    try:
        assert models.chosen_threshold(spark, model_path=str(tmp_path)) == 0.6 and models.chosen_threshold(spark, 0.1) == 0.1
    finally:
        spark.conf.unset("quarry.threshold")
