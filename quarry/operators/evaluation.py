"""Evaluating binary scores: confusion counts, metrics, precision-recall curve, exact ROC AUC.

Everything reduces the scored rows with partial aggregation first: counts per distinct score,
then running sums over the distinct scores (range-partitioned, never in one task), so the cost
after the first aggregation depends on the number of distinct scores, not on the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import with_running_totals

EPS = 1e-7
F1_EPS = 1e-8
DEFAULT_THRESHOLD = 0.5


def labelled(scores: DataFrame) -> DataFrame:
    """Rows with both a label and a score."""
    return scores.where(F.col("label").isNotNull() & F.col("score").isNotNull())


def _div(a, b):
    return F.when(b == 0, F.lit(0.0)).otherwise(a.cast("double") / b.cast("double"))


def counts_at(scores: DataFrame, threshold: float) -> DataFrame:
    """One row: tp, fp, tn, fn and n at a threshold (positive when score ≥ threshold)."""
    pos, pred = F.col("label") == 1, F.col("score") >= threshold
    return labelled(scores).agg(
        F.count_if(pos & pred).alias("tp"),
        F.count_if(~pos & pred).alias("fp"),
        F.count_if(~pos & ~pred).alias("tn"),
        F.count_if(pos & ~pred).alias("fn"),
        F.count(F.lit(1)).alias("n"),
        F.avg(_bce()).alias("bce"),
    )


def _bce():
    p = F.least(F.greatest(F.col("score"), F.lit(EPS)), F.lit(1 - EPS))
    y = F.col("label").cast("double")
    return -(y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p))


def _cell(actual: int, predicted: int, count: str):
    return F.struct(F.lit(actual).alias("actual"), F.lit(predicted).alias("predicted"), F.col(count).alias("count"))


def confusion_matrix(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Exactly four rows (actual, predicted, count), zero cells included."""
    c = counts_at(scores, threshold)
    return c.select(
        F.inline(
            F.array(
                _cell(0, 0, "tn"),
                _cell(0, 1, "fp"),
                _cell(1, 0, "fn"),
                _cell(1, 1, "tp"),
            )
        )
    ).select(F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint"))


def _metric_cols(tp, fp, tn, fn, n):
    precision = _div(tp, tp + fp)
    recall = _div(tp, tp + fn)
    f1 = F.when(precision + recall == 0, F.lit(0.0)).otherwise(2 * precision * recall / (precision + recall))
    return _div(tp + tn, n), precision, recall, f1


def binary_metrics(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """One row: rows, accuracy, precision, recall, f1 and binary cross-entropy (0 for a zero denominator)."""
    c = counts_at(scores, threshold)
    acc, prec, rec, f1 = _metric_cols(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"), F.col("n"))
    return c.select(
        F.col("n").cast("bigint").alias("rows"),
        acc.alias("accuracy"),
        prec.alias("precision"),
        rec.alias("recall"),
        f1.alias("f1"),
        F.coalesce(F.col("bce"), F.lit(0.0)).cast("double").alias("bce"),
    )


def classification_report(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Per-class precision, recall, F1 and support, then macro and weighted averages."""
    c = counts_at(scores, threshold)
    tp, fp, tn, fn = F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn")
    _, p1, r1, f1_1 = _metric_cols(tp, fp, tn, fn, F.col("n"))
    _, p0, r0, f1_0 = _metric_cols(tn, fn, tp, fp, F.col("n"))
    s0, s1 = (tn + fp), (tp + fn)
    total = s0 + s1

    def wavg(a, b):
        return F.when(total == 0, F.lit(0.0)).otherwise((a * s0 + b * s1) / total)

    def row(name, p, r, f, s):
        return F.struct(
            F.lit(name).alias("class_label"), p.alias("precision"), r.alias("recall"), f.alias("f1"), s.alias("support")
        )

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", wavg(p0, p1), wavg(r0, r1), wavg(f1_0, f1_1), total),
    )
    return c.select(F.inline(rows)).select(
        "class_label",
        F.col("precision").cast("double"),
        F.col("recall").cast("double"),
        F.col("f1").cast("double"),
        F.col("support").cast("bigint"),
    )


def score_counts(scores: DataFrame) -> DataFrame:
    """Positives and negatives per distinct score (one row per score)."""
    return labelled(scores).groupBy("score").agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")
    )


def pr_curve(scores: DataFrame) -> DataFrame:
    """Precision and recall with each distinct score t as the threshold (score ≥ t is positive)."""
    per_score = score_counts(scores)
    totals = per_score.agg(F.coalesce(F.sum("pos"), F.lit(0)).alias("__P"))
    running = with_running_totals(per_score, [F.desc("score")], ["pos", "neg"], suffix="_ge")
    joined = running.crossJoin(F.broadcast(totals))
    return joined.select(
        F.col("score").alias("threshold"),
        F.col("pos_ge").cast("bigint").alias("tp"),
        F.col("neg_ge").cast("bigint").alias("fp"),
        _div(F.col("pos_ge"), F.col("pos_ge") + F.col("neg_ge")).alias("precision"),
        _div(F.col("pos_ge"), F.col("__P")).alias("recall"),
    )


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ordered correctly, ties counting one half."""
    per_score = score_counts(scores)
    running = with_running_totals(per_score, ["score"], ["neg"], suffix="_below", inclusive=False)
    wins = running.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("__wins"),
        F.coalesce(F.sum("pos"), F.lit(0)).alias("positives"),
        F.coalesce(F.sum("neg"), F.lit(0)).alias("negatives"),
    )
    return wins.select(
        F.when((F.col("positives") == 0) | (F.col("negatives") == 0), F.lit(None))
        .otherwise(F.col("__wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
        .cast("double")
        .alias("auc"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
    )


def best_f1_threshold(scores: DataFrame) -> DataFrame:
    """The threshold with the highest F1 = 2PR / (P + R + 1e-8), lowest threshold on exact ties.

    Without rows or positives the answer is 0.5 with F1 0.
    """
    curve = pr_curve(scores)
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(F1_EPS))
    best = curve.where(F.col("tp") > 0).select("threshold", f1.alias("f1")).orderBy(F.desc("f1"), "threshold").limit(1)
    fallback = scores.sparkSession.range(1).select(
        F.lit(DEFAULT_THRESHOLD).alias("threshold"), F.lit(0.0).alias("f1"), F.lit(1).alias("__o")
    )
    both = best.withColumn("__o", F.lit(0)).unionByName(fallback)
    return both.orderBy("__o").limit(1).select(F.col("threshold").cast("double"), F.col("f1").cast("double"))
