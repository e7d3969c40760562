"""Image-dataset curation: listing, grouping, balancing, leak-free splits, manifests and sampling.

Paths encode everything: ``datasets/<root>/<stage>/<class>/<rest>``. All path work is built-in
string expressions. Orders that must be reproducible (balancing, splitting, capping, batching)
use hash order: the MD5 of '<seed>:<key>', then the key. Ranks inside a group never gather the
group in one task: hash ranks are bucketed by the hash prefix and file-order positions use range
partitions (see ``quarry.operators.ordering``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.ordering import hash_rank_within, positions_within, with_global_index
from quarry.session import ensure_checkpoint_dir

SEED = 42
STAGES = ("raw", "processed")
CLASSES = {"positive": 1, "negative": 0}
IMAGE_RE = r"(?i)\.(jpg|jpeg|png)$"
PROTECTED_GROUP = "FALSE_POSITIVES"
SPLIT_CUTS = (0.8, 0.9)
MIB = 1048576.0


# ---------------------------------------------------------------- paths


def normalise(path: Column) -> Column:
    """Backslashes become '/'."""
    return F.translate(path, "\\", "/")


def path_parts(files: DataFrame) -> DataFrame:
    """Add filepath, root, stage, class_dir, relpath, name (last segment) from ``path``."""
    seg = F.split(normalise(F.col("path")), "/")
    return (
        files.withColumn("filepath", normalise(F.col("path")))
        .withColumn("__seg", seg)
        .withColumn("__top", F.get(F.col("__seg"), 0))
        .withColumn("root", F.get(F.col("__seg"), 1))
        .withColumn("stage", F.get(F.col("__seg"), 2))
        .withColumn("class_dir", F.get(F.col("__seg"), 3))
        .withColumn(
            "relpath",
            F.when(F.size("__seg") >= 5, F.array_join(F.slice(F.col("__seg"), 5, F.size("__seg")), "/")),
        )
        .withColumn("name", F.element_at(F.col("__seg"), -1))
    )


def _label(class_dir: Column) -> Column:
    expr = None
    for name, value in CLASSES.items():
        expr = (F.when(class_dir == name, F.lit(value)) if expr is None else expr.when(class_dir == name, F.lit(value)))
    return expr.cast("int")


def scan_image_files(files: DataFrame) -> DataFrame:
    """Image files of a dataset tree with stage, label and path below the class folder.

    Keeps files under 'datasets/<root>/<raw|processed>/<positive|negative>/' named .jpg, .jpeg or
    .png in any case; empty files are kept.
    """
    parts = path_parts(files)
    keep = (
        (F.col("__top") == "datasets")
        & F.col("stage").isin(*STAGES)
        & F.col("class_dir").isin(*CLASSES)
        & F.col("relpath").isNotNull()
        & F.col("name").rlike(IMAGE_RE)
    )
    return parts.where(keep).select(
        "filepath", "root", "stage", _label(F.col("class_dir")).alias("label"), "relpath", "length"
    )


def group_of(relpath: Column) -> Column:
    """The image's group: its video folder, 'scraped_<stem>' under 'scraped', 'unknown' when flat."""
    seg = F.split(relpath, "/")
    name = F.element_at(seg, -1)
    stem = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    first = F.get(seg, 0)
    return (
        F.when(F.size(seg) < 2, F.lit("unknown"))
        .when(first == "scraped", F.concat(F.lit("scraped_"), stem))
        .otherwise(first)
    )


def derive_groups(images: DataFrame) -> DataFrame:
    return images.withColumn("group", group_of(F.col("relpath")))


def directory_stats(files: DataFrame) -> DataFrame:
    """Per class: raw and processed file counts and MiB, and the change from raw to processed."""
    parts = path_parts(files)
    counted = parts.where(
        (F.col("__top") == "datasets")
        & F.col("stage").isin(*STAGES)
        & F.col("class_dir").isin(*CLASSES)
        & F.col("relpath").isNotNull()
        & (F.instr("name", ".") > 0)
    ).withColumn("label", _label(F.col("class_dir")))
    raw, proc = F.col("stage") == "raw", F.col("stage") == "processed"
    stats = counted.groupBy("label").agg(
        F.count_if(raw).alias("raw_files"),
        (F.coalesce(F.sum(F.when(raw, F.col("length"))), F.lit(0)) / MIB).alias("raw_mib"),
        F.count_if(proc).alias("processed_files"),
        (F.coalesce(F.sum(F.when(proc, F.col("length"))), F.lit(0)) / MIB).alias("processed_mib"),
    )
    change = F.when(
        F.col("raw_files") > 0,
        F.lit(100.0) * (F.col("processed_files") - F.col("raw_files")) / F.col("raw_files"),
    )
    return stats.select(
        "label",
        F.col("raw_files").cast("bigint"),
        F.col("raw_mib").cast("double"),
        F.col("processed_files").cast("bigint"),
        F.col("processed_mib").cast("double"),
        change.cast("double").alias("change_pct"),
    )


def source_retention(images: DataFrame) -> DataFrame:
    """Raw and processed image counts per (label, source folder); 'root' for flat files."""
    seg = F.split(F.col("relpath"), "/")
    source = F.when(F.size(seg) >= 2, F.get(seg, 0)).otherwise(F.lit("root"))
    return images.withColumn("source", source).groupBy("label", "source").agg(
        F.count_if(F.col("stage") == "raw").alias("raw"),
        F.count_if(F.col("stage") == "processed").alias("processed"),
    )


# ---------------------------------------------------------------- spaced samples


def spaced_pick(pos: Column, n: Column, k: Column) -> Column:
    """Whether 0-based position ``pos`` of ``n`` is among k evenly spaced picks.

    The picks are floor(i × step) for i = 0 … k−1 with step = (n − 1) / (k − 1) in double
    precision (k = 1 picks position 0; k ≥ n picks all). Instead of listing the picks, the only
    i that can land on ``pos`` are the neighbours of ceil(pos / step); each is tested exactly.
    """
    step = (n - 1).cast("double") / (k - 1).cast("double")
    c = F.ceil(pos / step)

    def hit(i: Column) -> Column:
        return (i >= 0) & (i < k) & (F.floor(i * step) == pos)

    return (
        F.when(k <= 0, F.lit(False))
        .when(k >= n, F.lit(True))
        .when(k == 1, pos == 0)
        .otherwise(hit(c - 1) | hit(c) | hit(c + 1))
    )


def spaced_sample(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], k: int | Column
) -> DataFrame:
    """Keep k evenly spaced rows of each group in ``order_cols`` order (all rows if the group is smaller)."""
    placed = positions_within(rows, list(group_cols), list(order_cols), pos_col="__q_pos", size_col="__q_n")
    quota = F.lit(k) if isinstance(k, int) else k
    return placed.where(spaced_pick(F.col("__q_pos"), F.col("__q_n"), quota)).drop("__q_pos", "__q_n")


# ---------------------------------------------------------------- balance and split


def balance_classes(images: DataFrame, protected: Sequence[str] = (PROTECTED_GROUP,), seed: int = SEED) -> DataFrame:
    """Cut each class to the smallest class size m, keeping protected rows and spreading cuts over groups.

    ``images`` has filepath, label and group. A class of size m keeps everything. For a larger
    class with p protected rows: if p ≥ m, m protected rows are kept by spaced sample in filepath
    order; otherwise all p are kept, each regular group of size s keeps
    min(s, max(1, round_half_even(s × (m − p) / regular))) rows by spaced sample, and the regular
    total is then trimmed (latest in hash order first) or topped up (earliest unkept first) to
    exactly m − p.
    """
    prot = F.col("group").isin(*protected)
    df = images.withColumn("__prot", prot)
    sizes = df.groupBy("label").agg(
        F.count(F.lit(1)).alias("__size"), F.count_if("__prot").alias("__p")
    )
    m = sizes.agg(F.min("__size").alias("__m"))
    cls = sizes.crossJoin(F.broadcast(m)).withColumn("__reg", F.col("__size") - F.col("__p"))
    df = df.join(F.broadcast(cls), "label")
    whole = df.where(F.col("__size") == F.col("__m"))
    cut = df.where(F.col("__size") > F.col("__m"))

    # One pass of file-order positions serves both kinds of row: protected rows form their own
    # group, and keep m of them by spaced sample when there are at least m; regular groups keep
    # their quota. Protected rows of a class with fewer than m are all kept without positions.
    few = cut.where(F.col("__prot") & (F.col("__p") < F.col("__m")))
    sampled = cut.where(~F.col("__prot") | (F.col("__p") >= F.col("__m")))
    sampled = sampled.where(F.col("__prot") | (F.col("__p") < F.col("__m")))
    # Protected rows of a class are sampled together, whatever their groups.
    sampled = sampled.withColumn("__grp", F.when(~F.col("__prot"), F.col("group")).otherwise(""))
    gsize = sampled.groupBy("label", "__grp").agg(F.count(F.lit(1)).alias("__s"))
    sampled = sampled.join(gsize, ["label", "__grp"])
    share = (F.col("__m") - F.col("__p")).cast("double") / F.col("__reg").cast("double")
    quota = F.when(F.col("__prot"), F.col("__m")).otherwise(
        F.least(F.col("__s"), F.greatest(F.lit(1), F.bround(F.col("__s") * share, 0).cast("long")))
    )
    placed = positions_within(sampled.withColumn("__quota", quota), ["label", "__grp"], ["filepath"], pos_col="__pos", size_col=None)
    placed = placed.withColumn("__kept", spaced_pick(F.col("__pos"), F.col("__s"), F.col("__quota")))
    kept_protected = placed.where(F.col("__prot") & F.col("__kept"))

    # Regular rows: an exact correction of the quota total in hash order.
    regular = placed.where(~F.col("__prot"))
    ranked = hash_rank_within(regular, ["label", "__kept"], "filepath", seed, rank_col="__hr")
    kept_count = regular.where("__kept").groupBy("label").agg(F.count(F.lit(1)).alias("__k"))
    ranked = ranked.join(kept_count, "label", "left").withColumn("__k", F.coalesce("__k", F.lit(0)))
    target = F.col("__m") - F.col("__p")
    chosen = ranked.where(
        (F.col("__kept") & (F.col("__hr") < target))
        | (~F.col("__kept") & (F.col("__hr") < target - F.col("__k")))
    )
    kept_protected = kept_protected.unionByName(few, allowMissingColumns=True)
    cols = ["filepath", "label", "group"]
    return whole.select(*cols).unionByName(kept_protected.select(*cols)).unionByName(chosen.select(*cols))


def split_name(pos: Column, n: Column, cuts: tuple[float, float] = SPLIT_CUTS) -> Column:
    train_end = F.floor(n * F.lit(cuts[0]))
    val_end = F.floor(n * F.lit(cuts[1]))
    return F.when(pos < train_end, F.lit("train")).when(pos < val_end, F.lit("val")).otherwise(F.lit("test"))


def group_split(rows: DataFrame, cuts: tuple[float, float] = SPLIT_CUTS, seed: int = SEED) -> DataFrame:
    """Per label, shuffle the distinct groups in hash order and give each group one split."""
    groups = rows.select("label", "group").distinct()
    ranked = hash_rank_within(groups, ["label"], "group", seed, rank_col="__pos", size_col="__n")
    splits = ranked.select("label", "group", split_name(F.col("__pos"), F.col("__n"), cuts).alias("split"))
    return rows.join(splits, ["label", "group"]).select(*rows.columns, "split")


def to_manifest(split_rows: DataFrame) -> DataFrame:
    return split_rows.select("filepath", "label", F.col("group").alias("video_name"), "split")


# ---------------------------------------------------------------- manifest reports


def manifest_distribution(manifest: DataFrame) -> DataFrame:
    """Count and share of rows per label and per split."""
    total = manifest.agg(F.count(F.lit(1)).alias("__all"))
    by_label = manifest.groupBy(F.col("label").cast("string").alias("value")).count().withColumn("by", F.lit("label"))
    by_split = manifest.groupBy(F.col("split").alias("value")).count().withColumn("by", F.lit("split"))
    both = by_label.unionByName(by_split).crossJoin(F.broadcast(total))
    return both.select(
        "by", "value", F.col("count").cast("bigint"), (F.lit(100.0) * F.col("count") / F.col("__all")).alias("pct")
    )


def label_split_crosstab(manifest: DataFrame, splits: Sequence[str] = ("train", "val", "test")) -> DataFrame:
    """Label × split counts with row totals and a total row (label null); empty cells are 0."""
    cells = manifest.cube("label", "split").agg(
        F.count(F.lit(1)).alias("n"), F.grouping("label").alias("gl"), F.grouping("split").alias("gs")
    )
    wide = cells.groupBy("label", "gl").agg(
        *[F.sum(F.when((F.col("gs") == 0) & (F.col("split") == s), F.col("n"))).alias(s) for s in splits],
        F.sum(F.when(F.col("gs") == 1, F.col("n"))).alias("total"),
    )
    return wide.select(
        F.when(F.col("gl") == 0, F.col("label")).cast("int").alias("label"),
        *[F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias(s) for s in splits],
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def group_breakdown(manifest: DataFrame) -> DataFrame:
    """Rows per (label, group, split) with scraped groups merged, numbered in report order."""
    grp = F.when(F.col("video_name").startswith("scraped_"), F.lit("scraped")).otherwise(F.col("video_name"))
    counts = manifest.groupBy("label", grp.alias("group"), "split").agg(F.count(F.lit(1)).alias("count"))
    numbered = with_global_index(counts, [F.desc("label"), "split", F.desc("count"), "group"], col="ordinal")
    return numbered.select(
        F.col("ordinal").cast("int").alias("ordinal"), "label", "group", "split", F.col("count").cast("bigint")
    )


def cap_per_class(manifest: DataFrame, caps: dict[int, int], seed: int = SEED) -> DataFrame:
    """Keep the first min(cap, count) rows of each capped label in hash order; −1 keeps all."""
    capped = [lbl for lbl, cap in caps.items() if cap is not None and cap >= 0]
    if not capped:
        return manifest
    cap_col = None
    for lbl in capped:
        cap_col = (F.when(F.col("label") == lbl, F.lit(caps[lbl])) if cap_col is None
                   else cap_col.when(F.col("label") == lbl, F.lit(caps[lbl])))
    limited = manifest.where(F.col("label").isin(*capped))
    free = manifest.where(~F.col("label").isin(*capped) | F.col("label").isNull())
    ranked = hash_rank_within(limited, ["label"], "filepath", seed, rank_col="__r")
    return free.unionByName(ranked.where(F.col("__r") < cap_col).select(*manifest.columns))


def class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (classes × count) per label present."""
    counts = train.groupBy("label").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.agg(F.sum("count").alias("__n"), F.count(F.lit(1)).alias("__c"))
    return counts.crossJoin(F.broadcast(totals)).select(
        "label", F.col("count").cast("bigint"), (F.col("__n") / (F.col("__c") * F.col("count"))).cast("double").alias("weight")
    )


def training_batches(manifest: DataFrame, batch_size: int = 32, seed: int = SEED) -> DataFrame:
    """Shuffle each split in hash order and cut it into numbered batches."""
    ranked = hash_rank_within(manifest, ["split"], "filepath", seed, rank_col="__r")
    return ranked.select(
        "filepath",
        "split",
        "label",
        (F.col("__r") + 1).alias("position"),
        F.floor(F.col("__r") / F.lit(batch_size)).cast("bigint").alias("batch_id"),
    )


def resolve_paths(manifest: DataFrame, files: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each manifest path onto an existing file, trying candidate roots in priority order.

    ``roots`` has (priority, root); ``files`` has ``path``. Rows whose file exists under no root
    are dropped. The root list is small and bounded by the number of dataset roots.
    """
    rel = manifest.withColumn("__rel", normalise(F.col("filepath")))
    cand = rel.crossJoin(F.broadcast(roots)).withColumn(
        "__cand", F.concat(normalise(F.col("root")), F.lit("/"), F.col("__rel"))
    )
    existing = files.select(normalise(F.col("path")).alias("__cand")).distinct()
    hits = cand.join(existing, "__cand", "left_semi")
    best = hits.groupBy(*manifest.columns).agg(F.min_by("__cand", "priority").alias("resolved"))
    return best


# ---------------------------------------------------------------- frames


def classify(score: Column, threshold: float) -> Column:
    """1 when score ≥ threshold, 0 below, null without a score."""
    return F.when(score.isNull(), F.lit(None)).when(score >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def mine_hard_negatives(frames: DataFrame, threshold: float = 0.5, every: int = 10) -> DataFrame:
    """Predicted positives on every Nth frame of footage without any positive label."""
    positive_videos = frames.where(F.col("label") == 1).select("video").distinct()
    negative = frames.join(positive_videos, "video", "left_anti")
    return negative.where((F.col("score") >= threshold) & (F.col("frame_no") % every == 0)).select(
        "frame_id", "video", "frame_no", "score", F.lit(0).cast("int").alias("label"),
        F.lit(PROTECTED_GROUP).alias("group"),
    )


def sample_frames(frames: DataFrame, target: int = 300, stride: int | None = None) -> DataFrame:
    """One frame in N per video, counted from the video's first frame; N = max(1, ceil(n / target)) by default."""
    per_video = frames.groupBy("video").agg(F.count(F.lit(1)).alias("__n"), F.min("frame_no").alias("__first"))
    chosen = F.lit(stride) if stride else F.greatest(F.lit(1), F.ceil(F.col("__n") / F.lit(target)))
    joined = frames.join(per_video, "video").withColumn("stride", chosen.cast("int"))
    return joined.where((F.col("frame_no") - F.col("__first")) % F.col("stride") == 0).select(
        "frame_id", "video", "frame_no", "stride"
    )


def select_new_items(candidates: DataFrame, existing: DataFrame, total: int = 1200) -> DataFrame:
    """Pick search results per query, in the order of the queries' text, up to an equal quota of ``total // queries``.

    ``candidates`` has query, position and item_id; ``existing`` has item_id. Items already held, or
    taken by an earlier query, are skipped and use no quota. Queries are few (one per search
    phrase), so they are taken in turn; each cut is a top-k by position, never a sort of all
    candidates in one task. The picks of a query are checkpointed before the next one skips them.
    """
    from pyspark.sql import Window

    ensure_checkpoint_dir(candidates.sparkSession)
    queries = [r["query"] for r in candidates.select("query").distinct().orderBy("query").collect()]
    taken = existing.select("item_id").distinct()
    picked = candidates.select("query", "item_id", "position", F.lit(None).cast("int").alias("rank")).limit(0)
    for query in queries:
        first = candidates.where(F.col("query") == query).groupBy("query", "item_id").agg(F.min("position").alias("position"))
        skipped = taken.unionByName(picked.select("item_id"))
        fresh = first.join(skipped, "item_id", "left_anti").orderBy("position", "item_id").limit(total // len(queries))
        # Only the quota's rows reach this window.
        ranked = fresh.withColumn("rank", F.row_number().over(Window.orderBy("position", "item_id")).cast("int"))
        picked = picked.unionByName(ranked.select(*picked.columns)).coalesce(1).checkpoint()
    return picked


def extract_segments(frames: DataFrame, jobs: DataFrame, target: int = 300) -> DataFrame:
    """Take every Nth frame inside given time segments of each video and route it to its class folder.

    ``jobs`` has a row per video: frame_rate (N; null for the automatic one of ``sample_frames``), segments
    (array of structs start and end, as seconds or HH:MM:SS, an end that is null being open; null or empty
    for the whole video) and is_positive. Frames are counted from the segment's first one. Where segments
    overlap, a frame belongs to the first that keeps it.
    """
    seconds = lambda text: F.aggregate(F.split(text, ":"), F.lit(0.0), lambda total, part: total * 60 + part.cast("double"))
    bounds = F.transform("segments", lambda s: F.struct(seconds(s["start"]).alias("start"), seconds(s["end"]).alias("end")))
    whole = F.expr("array(struct(double(null) AS start, double(null) AS end))")
    jobs = jobs.select("video", "frame_rate", "is_positive", F.when(F.size("segments") > 0, bounds).otherwise(whole).alias("bounds"))
    at = F.when(F.col("fps") > 0, F.col("frame_no") / F.col("fps"))
    inside = lambda s: F.coalesce(s["start"] <= at, s["start"].isNull()) & F.coalesce(at < s["end"], s["end"].isNull())
    numbers = F.filter(F.transform("bounds", lambda s, i: F.when(inside(s), i + 1)), lambda n: n.isNotNull())
    rows = frames.select("frame_id", "video", "frame_no", "fps").join(jobs, "video").withColumn("within", numbers)

    firsts = rows.select("video", "frame_no", F.explode("within").alias("segment")).groupBy("video", "segment").agg(F.min("frame_no").alias("first"))
    firsts = firsts.groupBy("video").agg(F.map_from_entries(F.collect_list(F.struct("segment", "first"))).alias("firsts"))
    sizes = frames.groupBy("video").agg(F.greatest(F.lit(1), F.ceil(F.count("*") / target)).alias("automatic"))
    rows = rows.join(firsts, "video").join(sizes, "video").withColumn("stride", F.coalesce("frame_rate", "automatic"))
    kept = F.filter("within", lambda n: (F.col("frame_no") - F.col("firsts")[n]) % F.col("stride") == 0)
    name = F.regexp_replace(F.regexp_replace("video", r"^.*[/\\]", ""), r"(?<=.)\.[^.]*$", "")
    return rows.withColumn("segment", F.get(kept, F.lit(0))).where("segment IS NOT NULL").select(
        "frame_id", "video", "frame_no", F.col("segment").cast("int").alias("segment"), F.col("is_positive").cast("int").alias("label"),
        F.concat(F.lit("data/raw/"), F.when(F.col("is_positive"), "positive/").otherwise("negative/"), name).alias("folder"),
    )
