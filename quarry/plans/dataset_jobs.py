"""Dataset curation and evaluation jobs: each function takes (spark, tables_dir) and returns a DataFrame.

The manifest jobs share one pipeline: list processed images, derive their groups, balance the
classes and split the groups. Evaluation jobs read scored frames. The SQL constants state, for
DuckDB over the same tables, what the matching job returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions import geometry as G
from quarry.operators import datasets as D
from quarry.operators import evaluation as E
from quarry.operators import models as M
from quarry.session import ensure_checkpoint_dir, job_dir
from quarry.sources.tables import Tables

THRESHOLD = 0.5
MANIFEST_SCHEMA = T.StructType([
    T.StructField("filepath", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("video_name", T.StringType()),
    T.StructField("split", T.StringType()),
])


# ---------------------------------------------------------------- listing


def scan_image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.scan_image_files(Tables(spark, tables_dir).image_files)


_SCAN_SQL = """
WITH p AS (
  SELECT replace(path, '\\', '/') AS filepath, length, string_split(replace(path, '\\', '/'), '/') AS seg FROM image_files)
SELECT filepath, seg[2] AS root, seg[3] AS stage, (CASE seg[4] WHEN 'positive' THEN 1 ELSE 0 END)::INTEGER AS label,
       array_to_string(seg[5:], '/') AS relpath, length
FROM p
WHERE len(seg) >= 5 AND seg[1] = 'datasets' AND seg[3] IN ('raw', 'processed') AND seg[4] IN ('positive', 'negative')
  AND regexp_matches(lower(seg[len(seg)]), '\\.(jpg|jpeg|png)$')
"""
SCAN_IMAGE_FILES_SQL = _SCAN_SQL


def derive_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.derive_groups(scan_image_files(spark, tables_dir)).select("filepath", "label", "stage", "group")


_GROUP_EXPR = """CASE WHEN len(string_split(relpath, '/')) < 2 THEN 'unknown'
  WHEN string_split(relpath, '/')[1] = 'scraped'
    THEN 'scraped_' || regexp_replace(string_split(relpath, '/')[-1], '\\.[^.]*$', '')
  ELSE string_split(relpath, '/')[1] END"""
DERIVE_GROUPS_SQL = f"SELECT filepath, label, stage, {_GROUP_EXPR} AS \"group\" FROM ({_SCAN_SQL})"


def directory_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.directory_stats(Tables(spark, tables_dir).image_files)


DIRECTORY_STATS_SQL = """
WITH p AS (SELECT length, string_split(replace(path, '\\', '/'), '/') AS seg FROM image_files),
f AS (SELECT (CASE seg[4] WHEN 'positive' THEN 1 ELSE 0 END)::INTEGER AS label, seg[3] AS stage, length FROM p
      WHERE len(seg) >= 5 AND seg[1] = 'datasets' AND seg[3] IN ('raw', 'processed') AND seg[4] IN ('positive', 'negative')
        AND contains(seg[len(seg)], '.')),
s AS (SELECT label, count_if(stage = 'raw')::BIGINT AS raw_files,
        coalesce(sum(CASE WHEN stage = 'raw' THEN length END), 0) / 1048576.0 AS raw_mib,
        count_if(stage = 'processed')::BIGINT AS processed_files,
        coalesce(sum(CASE WHEN stage = 'processed' THEN length END), 0) / 1048576.0 AS processed_mib
      FROM f GROUP BY label)
SELECT label, raw_files, raw_mib::DOUBLE, processed_files, processed_mib::DOUBLE,
       CASE WHEN raw_files > 0 THEN 100.0 * (processed_files - raw_files) / raw_files END::DOUBLE AS change_pct
FROM s
"""


def source_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.source_retention(scan_image_files(spark, tables_dir))


SOURCE_RETENTION_SQL = f"""
SELECT label, CASE WHEN len(string_split(relpath, '/')) >= 2 THEN string_split(relpath, '/')[1] ELSE 'root' END AS source,
       count_if(stage = 'raw')::BIGINT AS raw, count_if(stage = 'processed')::BIGINT AS processed
FROM ({_SCAN_SQL}) GROUP BY ALL
"""


# ---------------------------------------------------------------- manifest


def processed_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    images = D.scan_image_files(Tables(spark, tables_dir).image_files).where(F.col("stage") == "processed")
    return D.derive_groups(images)


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.balance_classes(processed_images(spark, tables_dir).select("filepath", "label", "group"))


def group_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.group_split(balance_classes(spark, tables_dir))


def select_new_items(spark: SparkSession, tables_dir: str, total: int = 1200) -> DataFrame:
    """New photos to fetch for each search; a result without a picture can't be fetched and uses no quota."""
    t = Tables(spark, tables_dir)
    return D.select_new_items(t.photo_results.where("url IS NOT NULL"), t.held_items, total)


def manifest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest as computed (not written): filepath, label, video_name, split.

    The reports read it several times, so it is checkpointed (one small row per kept image).
    """
    ensure_checkpoint_dir(spark)
    return D.to_manifest(group_split(spark, tables_dir)).checkpoint()


def build_manifest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the manifest, write it as CSV with a header, and return it read back with declared types.

    Per-label kept and dropped counts are written beside it.
    """
    out = out_dir or job_dir(spark, "manifest")
    manifest = manifest_rows(spark, tables_dir)
    manifest.write.mode("errorifexists").option("header", True).csv(f"{out}/manifest")
    stored = spark.read.schema(MANIFEST_SCHEMA).option("header", True).csv(f"{out}/manifest")
    counts = (
        processed_images(spark, tables_dir).groupBy("label").agg(F.count(F.lit(1)).alias("images"))
        .join(stored.groupBy("label").agg(F.count(F.lit(1)).alias("kept")), "label", "left")
        .select("label", F.coalesce("kept", F.lit(0)).alias("kept"), (F.col("images") - F.coalesce("kept", F.lit(0))).alias("dropped"))
    )
    counts.write.mode("errorifexists").json(f"{out}/label_counts")
    return stored


def manifest_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.manifest_distribution(manifest_rows(spark, tables_dir))


def label_split_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.label_split_crosstab(manifest_rows(spark, tables_dir))


def group_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.group_breakdown(manifest_rows(spark, tables_dir))


def cap_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.cap_per_class(manifest_rows(spark, tables_dir), {1: 300, 0: -1})


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.class_weights(manifest_rows(spark, tables_dir).where(F.col("split") == "train"))


def training_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.training_batches(manifest_rows(spark, tables_dir))


# ---------------------------------------------------------------- frames


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).frames


def classify_scores(spark: SparkSession, tables_dir: str, threshold: float | None = None, model_path: str | None = None) -> DataFrame:
    """Predicted classes of all frames, at the threshold that ``chosen_threshold`` finds."""
    chosen = M.chosen_threshold(spark, threshold, model_path)
    return frames(spark, tables_dir).select("frame_id", "score", D.classify(F.col("score"), chosen).alias("predicted"))


CLASSIFY_SCORES_SQL = """
SELECT frame_id, score, (CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 1 ELSE 0 END)::INTEGER AS predicted
FROM frames
"""


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.mine_hard_negatives(frames(spark, tables_dir), THRESHOLD, 10)


MINE_HARD_NEGATIVES_SQL = """
SELECT frame_id, video, frame_no, score, 0::INTEGER AS label, 'FALSE_POSITIVES' AS "group"
FROM frames
WHERE video NOT IN (SELECT video FROM frames WHERE label = 1) AND score >= 0.5 AND frame_no % 10 = 0
"""


def sample_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return D.sample_frames(frames(spark, tables_dir), target=300)


SAMPLE_FRAMES_SQL = """
WITH v AS (SELECT video, count(*) AS n, min(frame_no) AS first FROM frames GROUP BY video),
f AS (SELECT f.frame_id, f.video, f.frame_no, greatest(1, ceil(v.n / 300.0))::INTEGER AS stride, v.first
      FROM frames f JOIN v USING (video))
SELECT frame_id, video, frame_no, stride FROM f WHERE (frame_no - first) % stride = 0
"""


def spaced_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = frames(spark, tables_dir).select("video", "frame_no", "frame_id")
    return D.spaced_sample(keys, ["video"], ["frame_no", "frame_id"], 10)


SPACED_SAMPLE_SQL = """
WITH r AS (SELECT video, frame_no, frame_id,
             row_number() OVER (PARTITION BY video ORDER BY frame_no, frame_id) - 1 AS pos,
             count(*) OVER (PARTITION BY video) AS n FROM frames),
picks AS (SELECT DISTINCT video, floor(i * ((n - 1)::DOUBLE / 9.0))::BIGINT AS pos
          FROM (SELECT DISTINCT video, n FROM r WHERE n > 10), range(0, 10) t(i))
SELECT video, frame_no, frame_id FROM r WHERE n <= 10
UNION ALL
SELECT r.video, r.frame_no, r.frame_id FROM r JOIN picks p ON p.video = r.video AND p.pos = r.pos WHERE r.n > 10
"""


def tile_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = frames(spark, tables_dir)
    return f.select("frame_id", F.inline(G.tiles(F.col("width"), F.col("height")))).select(
        "frame_id", F.col("tile").cast("int"), "x", "y", "w", "h", "scale"
    )


TILE_FRAMES_SQL = """
WITH s AS (SELECT frame_id,
             CASE WHEN width > 1280 THEN 1280.0 / width ELSE 1.0 END AS scale,
             CASE WHEN width > 1280 THEN 1280 ELSE width END AS dw,
             CASE WHEN width > 1280 THEN trunc(height * (1280.0 / width))::INTEGER ELSE height END AS dh
           FROM frames),
m AS (SELECT *, dw // 2 AS mx, dh // 2 AS my FROM s)
SELECT frame_id, 0 AS tile, 0 AS x, 0 AS y, dw AS w, dh AS h, scale FROM m
UNION ALL SELECT frame_id, 1, 0, 0, mx, my, scale FROM m
UNION ALL SELECT frame_id, 2, mx, 0, dw - mx, my, scale FROM m
UNION ALL SELECT frame_id, 3, 0, my, mx, dh - my, scale FROM m
UNION ALL SELECT frame_id, 4, mx, my, dw - mx, dh - my, scale FROM m
UNION ALL SELECT frame_id, 5, dw // 4, dh // 4, mx, my, scale FROM m
"""


def suppress_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = frames(spark, tables_dir)
    return f.select("frame_id", F.inline(G.suppress(F.col("boxes")))).select(
        "frame_id", "index", "x", "y", "w", "h", "score"
    )


def crop_boxes(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = frames(spark, tables_dir)
    return f.select(
        "frame_id", F.inline(G.crops(G.indexed_boxes(F.col("boxes")), F.col("width"), F.col("height")))
    ).select("frame_id", "index", "x_min", "y_min", "x_max", "y_max")


CROP_BOXES_SQL = """
WITH b AS (SELECT frame_id, width, height, unnest(boxes) AS b, generate_subscripts(boxes, 1) - 1 AS idx FROM frames),
c AS (SELECT frame_id, idx::INTEGER AS "index",
        greatest(0, b.x - trunc(0.05 * b.w)::INTEGER) AS x_min,
        greatest(0, b.y - trunc(0.05 * b.h)::INTEGER) AS y_min,
        least(width, b.x + b.w + trunc(0.05 * b.w)::INTEGER) AS x_max,
        least(height, b.y + b.h + trunc(0.05 * b.h)::INTEGER) AS y_max FROM b)
SELECT * FROM c WHERE x_max > x_min AND y_max > y_min
"""


def face_crops(spark: SparkSession, tables_dir: str) -> DataFrame:
    f = frames(spark, tables_dir)
    cropped = f.select(
        "frame_id", G.crops(G.suppress(F.col("boxes")), F.col("width"), F.col("height")).alias("__c")
    ).where(F.size("__c") > 0)
    return cropped.select("frame_id", F.size("__c").cast("int").alias("faces"), F.inline("__c")).select(
        "frame_id", "index", "x_min", "y_min", "x_max", "y_max", "score", "faces"
    )


# ---------------------------------------------------------------- evaluation


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.labelled(frames(spark, tables_dir).select("frame_id", "label", "score"))


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.confusion_matrix(_scored(spark, tables_dir), THRESHOLD)


CONFUSION_MATRIX_SQL = """
WITH s AS (SELECT label AS actual, (score >= 0.5)::INTEGER AS predicted FROM frames WHERE label IS NOT NULL AND score IS NOT NULL),
c AS (SELECT a.actual, p.predicted FROM (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted))
SELECT c.actual::INTEGER AS actual, c.predicted::INTEGER AS predicted,
       (SELECT count(*) FROM s WHERE s.actual = c.actual AND s.predicted = c.predicted)::BIGINT AS count
FROM c
"""


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.binary_metrics(_scored(spark, tables_dir), THRESHOLD)


_COUNTS_SQL = """
SELECT count_if(label = 1 AND score >= {t}) AS tp, count_if(label <> 1 AND score >= {t}) AS fp,
       count_if(label <> 1 AND score < {t}) AS tn, count_if(label = 1 AND score < {t}) AS fn, count(*) AS n,
       avg(-(label * ln(least(greatest(score, 1e-7), 1 - 1e-7)) + (1 - label) * ln(1 - least(greatest(score, 1e-7), 1 - 1e-7)))) AS bce
FROM {src} WHERE label IS NOT NULL AND score IS NOT NULL
"""
BINARY_METRICS_SQL = """
WITH c AS ({counts}),
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS p,
             CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS r FROM c)
SELECT n::BIGINT AS rows, CASE WHEN n = 0 THEN 0.0 ELSE (tp + tn) / n END AS accuracy, p AS precision, r AS recall,
       CASE WHEN p + r = 0 THEN 0.0 ELSE 2 * p * r / (p + r) END AS f1, coalesce(bce, 0.0) AS bce
FROM m
""".replace("{counts}", _COUNTS_SQL.format(t=THRESHOLD, src="frames"))


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.classification_report(_scored(spark, tables_dir), THRESHOLD)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.pr_curve(_scored(spark, tables_dir))


PR_CURVE_SQL = """
WITH s AS (SELECT score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
           FROM frames WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY score),
r AS (SELECT score, sum(pos) OVER (ORDER BY score DESC) AS tp, sum(neg) OVER (ORDER BY score DESC) AS fp,
             sum(pos) OVER () AS P FROM s)
SELECT score AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN P = 0 THEN 0.0 ELSE tp / P END AS recall
FROM r
"""


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.roc_auc(_scored(spark, tables_dir))


ROC_AUC_SQL = """
WITH s AS (SELECT score, count_if(label = 1) AS pos, count_if(label <> 1) AS neg
           FROM frames WHERE label IS NOT NULL AND score IS NOT NULL GROUP BY score),
r AS (SELECT *, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM s)
SELECT CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL ELSE sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) END::DOUBLE AS auc,
       coalesce(sum(pos), 0)::BIGINT AS positives, coalesce(sum(neg), 0)::BIGINT AS negatives
FROM r
"""


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return E.best_f1_threshold(_scored(spark, tables_dir))


BEST_F1_THRESHOLD_SQL = """
WITH c AS ({curve}),
f AS (SELECT threshold, 2 * precision * recall / (precision + recall + 1e-8) AS f1 FROM c WHERE tp > 0)
SELECT coalesce((SELECT threshold FROM f ORDER BY f1 DESC, threshold LIMIT 1), 0.5) AS threshold,
       coalesce((SELECT f1 FROM f ORDER BY f1 DESC, threshold LIMIT 1), 0.0) AS f1
""".replace("{curve}", PR_CURVE_SQL)


def model_evaluation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tune the threshold on validation frames (frame_id % 10 = 8), report on test frames (% 10 = 9).

    The test rows' confusion matrix and classification report are written beside the result.
    """
    scored = _scored(spark, tables_dir)
    val = scored.where(F.col("frame_id") % 10 == 8)
    test = scored.where(F.col("frame_id") % 10 == 9)
    threshold = float(E.best_f1_threshold(val).first()["threshold"])
    metrics = E.binary_metrics(test, threshold).drop("rows")
    auc = E.roc_auc(test).select("auc")
    out = out_dir or job_dir(spark, "evaluation")
    E.confusion_matrix(test, threshold).write.mode("errorifexists").json(f"{out}/confusion_matrix")
    E.classification_report(test, threshold).write.mode("errorifexists").json(f"{out}/classification_report")
    return metrics.crossJoin(auc).select(
        F.lit(threshold).alias("threshold"), "accuracy", "precision", "recall", "f1", "bce", "auc"
    )


def fit_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on frames with frame_id % 10 < 8, tune on % 10 = 8, save the model, score every frame."""
    feats = M.with_features(frames(spark, tables_dir))
    labelled = feats.where(F.col("label").isNotNull())
    train = labelled.where(F.col("frame_id") % 10 < 8)
    val = labelled.where(F.col("frame_id") % 10 == 8)
    model, threshold = M.fit_classifier(train, val)
    out = out_dir or job_dir(spark, "classifier")
    M.save(model, threshold, out, spark)
    return M.score(model, feats).select("frame_id", "probability", F.lit(threshold).alias("threshold"))
