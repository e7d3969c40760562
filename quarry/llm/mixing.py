"""A curriculum that mixes sources to target weights which change during training.

Each source gets a target number of words. Its share of the mix rises or falls over training time by
a linear schedule; the integral of the schedule is the source's cumulative demand, and its inverse
gives every document copy the time at which the demand reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.sources.tables import Tables

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code-point order, and how far each one's share rises over training:
#: -1 falls from double to nothing, 0 stays level, 1 rises from nothing to double. Both repeat.
WEIGHTS, TRENDS = (3, 1, 2), (-0.5, 0.0, 0.5)
#: Words of the mix for each word of the input, and how often one document may be taken.
SHARE, MOST = 1.5, 2
#: Parts into which the hash order of each source is cut, to sum it up in parallel.
PARTS = 4_096


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, trends: tuple = TRENDS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """(source, source_no, source_size, target, trend) from rows of (source, size).

    Targets follow the weights up to ``most`` times a source's size; what is above is shared out again.
    So they are the smaller of that limit and a common level times the weight. With sources ordered
    by limit per weight, the level is the one that the first source reaching it implies.
    """
    cycle = lambda values: F.element_at(F.array(*[F.lit(float(v)) for v in values]), (F.col("source_no") % len(values) + 1).cast("int"))
    rows = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rows = rows.withColumn("source_no", F.row_number().over(W.orderBy(F.asc_nulls_last("source"))) - 1)
    rows = rows.withColumns({"weight": cycle(weights), "trend": cycle(trends), "limit": F.col("source_size") * float(most)})
    by_limit = W.orderBy(F.col("limit") / F.col("weight"), "source_no")
    below = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    above = F.sum("weight").over(by_limit.rowsBetween(0, W.unboundedFollowing))
    total = F.sum("source_size").over(W.partitionBy()) * share
    rows = rows.withColumn("level", (total - below) / above)
    level = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(W.partitionBy())
    target = F.least("limit", F.coalesce(level * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_no", "source_size", target.alias("target"), "trend")


def demand_time(reached: Column, trend: Column) -> Column:
    """When a source has given the share ``reached`` of its words: t with t + trend * (t*t - t) = reached."""
    level = 1 - trend
    return F.coalesce(2 * reached / F.nullif(level + F.sqrt(level * level + 4 * trend * reached), F.lit(0.0)), F.lit(0.0))


def _row_keys(id_col: str, text_col: str, source_col: str) -> list[Column]:
    return [F.xxhash64(id_col, source_col).alias("row_key"), F.xxhash64(text_col).alias("text_key")]


def mixing_plan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", whole: bool = False, **mix) -> DataFrame:
    """How many words of each document the mix takes, and when.

    Returns per row: id, row_key and text_key (hashes of id and source and of the text), size (words), source_size, target (words of its
    source in the mix), taken (words of it, repeats counted) and positions (training time from 0 to 1
    of each copy). Passes over a source follow the hash of the ids and stop at the target, so at most
    one copy per source is a part of its document. With ``whole`` none is: each source ends with the
    copy whose end is nearest to the target, and gives one copy at least. A null text has no words and no position; null
    sources are one source, ordered last. Repeated rows count each. ``mix`` goes to source_targets.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), *_row_keys(id_col, text_col, source_col), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    rows = staged(rows.withColumn("order", F.xxhash64("id", "text_key")), "sizes")
    targets = staged(source_targets(rows, **mix), "targets").withColumnRenamed("source", "of")
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("part", F.pmod("order", F.lit(PARTS)))
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(W.partitionBy("source_no").orderBy("part")) - F.col("words")
    rows = rows.join(parts.select("source_no", "part", before.alias("before")), ["source_no", "part"])
    inside = F.sum("size").over(W.partitionBy("source_no", "part").orderBy("order", "id").rowsBetween(W.unboundedPreceding, 0))
    rows = rows.withColumn("begin", F.col("before") + inside - F.col("size"))

    # Pass p over the source takes what the target leaves after p whole passes.
    left = lambda p: F.round("target").cast("long") - p * F.col("source_size") - F.col("begin")
    words = lambda p: F.greatest(F.lit(0).cast("long"), F.least(F.col("size"), left(p)))
    if whole:
        begin = lambda p: p * F.col("source_size") + F.col("begin")
        words = lambda p: F.when((begin(p) == 0) | (2 * begin(p) + F.col("size") <= 2 * F.col("target")), F.col("size")).otherwise(0)
    passes = F.sequence(F.lit(0), F.ceil(F.col("target") / F.greatest("source_size", F.lit(1))).cast("int"))
    copies = F.filter(F.transform(passes, lambda p: F.struct(words(p).alias("words"), p.alias("turn"))), lambda c: c["words"] > 0)
    reached = lambda c: (c["turn"] * F.col("source_size") + F.col("begin") + c["words"] / 2) / F.greatest("target", F.lit(1.0))
    return rows.withColumn("copies", copies).select(
        F.col("id").alias(id_col),
        "row_key",
        "text_key",
        "size",
        "source_size",
        "target",
        F.aggregate("copies", F.lit(0).cast("long"), lambda total, c: total + c["words"]).alias("taken"),
        F.transform("copies", lambda c: F.struct(demand_time(F.least(reached(c), F.lit(1.0)), F.col("trend")).alias("position"), c["words"].alias("words"))).alias("positions"),
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", whole: bool = False, **mix) -> DataFrame:
    """The documents of the mix in training order, a row for each copy, with the columns of ``docs``.

    A copy that the target cuts short holds the first words of its text; with ``whole`` there is none.
    """
    plan = mixing_plan(docs, id_col, text_col, source_col, whole, **mix).where("taken > 0").groupBy("row_key", "text_key")
    plan = plan.agg(F.max("size").alias("size"), F.min(id_col).alias("id"), F.flatten(F.collect_list("positions")).alias("copies"))
    plan = plan.select("row_key", "text_key", "size", "id", F.explode("copies").alias("copy"))
    # Repeated rows are one row that has the copies of all.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *_row_keys(id_col, text_col, source_col))
    rows = rows.dropDuplicates(["row_key", "text_key"]).join(plan, ["row_key", "text_key"]).select("row.*", F.struct("size", "id", "copy").alias("_mix"))
    words = F.regexp_extract_all(text_col, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    part = F.array_join(F.slice(words, 1, F.col("_mix.copy.words").cast("int")), "")
    rows = rows.withColumn(text_col, F.when(F.col("_mix.copy.words") < F.col("_mix.size"), part).otherwise(F.col(text_col)))
    return rows.orderBy("_mix.copy.position", "_mix.id").select(docs.columns)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of every document in a mix of all sources, in the order in which training first needs it."""
    plan = mixing_plan(Tables(spark, tables_dir).documents).withColumn("position", F.get("positions", F.lit(0))["position"])
    return plan.select("doc_id", "size", "source_size", "target", "taken", "position").orderBy(F.asc_nulls_last("position"), "doc_id")
