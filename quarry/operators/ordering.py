"""Global numbering, positions inside groups and running totals without a single-task window.

An unpartitioned window (``Window.orderBy``) moves every row to one task. These helpers instead
range-partition the rows on the sort key, number or sum them inside each partition, and add the
totals of the earlier partitions. The per-partition table has one row per partition, so the
broadcast of offsets is bounded by the partition count, not by the data.

Positions inside groups are derived from the global numbering, so a group holding a third of all
rows is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

_PID = "__q_pid"
_MID = "__q_mid"


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_cols: Sequence[Column | str], partitions: int | None) -> DataFrame:
    """Range-partition and sort, tag each row with its partition and position, and checkpoint.

    The reliable checkpoint (in the shared ``spark.checkpoint.dir``) fixes the partition
    boundaries: the per-partition counts and the rows are read from the same files, also when an
    executor is lost and work is retried.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = _cols(order_cols)
    tagged = (
        df.repartitionByRange(_partitions(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
    )
    return tagged.checkpoint(eager=True)


def with_global_index(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    col: str = "row_id",
    start: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``col`` = start, start+1, ... in the total order ``order_cols`` (which must be unique).

    The numbering is consecutive and does not depend on how the input is split.
    """
    ranged = _ranged(df, order_cols, partitions)
    counts = ranged.groupBy(_PID).agg(F.count(F.lit(1)).alias("__q_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__q_n").over(before), F.lit(0)).alias("__q_off"))
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (
        ranged.join(F.broadcast(offsets), _PID)
        .withColumn(col, F.lit(start).cast("long") + F.col("__q_off") + local)
        .drop(_PID, _MID, "__q_off")
    )


def positions_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    pos_col: str = "pos",
    size_col: str | None = "group_size",
    partitions: int | None = None,
) -> DataFrame:
    """Add the 0-based position of each row inside its group (in ``order_cols`` order) and the group size.

    Works for groups of any size: the numbering is global and each group's first number is
    subtracted, so no group is gathered into one task.
    """
    idx_col = "__q_idx"
    indexed = with_global_index(df, [*group_cols, *order_cols], col=idx_col, start=0, partitions=partitions)
    stats = indexed.groupBy(*group_cols).agg(
        F.min(idx_col).alias("__q_first"), F.count(F.lit(1)).alias("__q_size")
    )
    stats = stats.select(*[F.col(g).alias(f"__q_g_{g}") for g in group_cols], "__q_first", "__q_size")
    cond = [indexed[g].eqNullSafe(stats[f"__q_g_{g}"]) for g in group_cols]
    out = indexed.join(stats, cond).withColumn(pos_col, F.col(idx_col) - F.col("__q_first"))
    if size_col:
        out = out.withColumn(size_col, F.col("__q_size"))
    return out.drop(idx_col, "__q_first", "__q_size", *[f"__q_g_{g}" for g in group_cols])


def with_running_totals(
    df: DataFrame,
    order_cols: Sequence[Column | str],
    value_cols: Sequence[str],
    suffix: str = "_running",
    inclusive: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Add a running sum of each value column in the total order ``order_cols`` (which must be unique).

    ``inclusive`` includes the current row; otherwise the sum covers strictly earlier rows.
    Sums inside a partition run as a window per partition; earlier partitions add their totals.
    """
    ranged = _ranged(df, order_cols, partitions)
    order = _cols(order_cols)
    frame_end = Window.currentRow if inclusive else -1
    local_w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, frame_end)
    totals = ranged.groupBy(_PID).agg(*[F.sum(v).alias(f"__q_t_{v}") for v in value_cols])
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID, *[F.sum(f"__q_t_{v}").over(before).alias(f"__q_o_{v}") for v in value_cols]
    )
    out = ranged
    for v in value_cols:
        out = out.withColumn(f"__q_l_{v}", F.sum(v).over(local_w))
    out = out.join(F.broadcast(offsets), _PID)
    for v in value_cols:
        zero = F.lit(0).cast(df.schema[v].dataType)
        out = out.withColumn(
            f"{v}{suffix}",
            F.coalesce(F.col(f"__q_o_{v}"), zero) + F.coalesce(F.col(f"__q_l_{v}"), zero),
        )
    return out.drop(_PID, _MID, *[f"__q_l_{v}" for v in value_cols], *[f"__q_o_{v}" for v in value_cols])


def hash_rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    seed: int = 42,
    rank_col: str = "hash_rank",
    size_col: str | None = None,
    bucket_digits: int = 4,
) -> DataFrame:
    """Add the 0-based rank of each row inside its group in hash order of ``key``.

    Hash order sorts by the lower-case hex MD5 of '<seed>:' + key, then by the key. Because the
    hash is uniform, its first ``bucket_digits`` hex digits cut every group into up to 16**digits
    buckets of near-equal size, whatever the group's size. Rows are ranked inside their bucket
    (a small window), and the counts of the earlier buckets of the group are added. The table of
    bucket counts has at most one row per (group, bucket), and the result is a pure function of
    the data, so a retried task computes the same ranks.
    """
    from quarry.functions.hashing import hash_key

    h, b = "__q_h", "__q_b"
    groups = list(group_cols)
    hashed = df.withColumn(h, hash_key(key, seed)).withColumn(
        b, F.conv(F.substring(h, 1, bucket_digits), 16, 10).cast("int")
    )
    counts = hashed.groupBy(*groups, b).agg(F.count(F.lit(1)).alias("__q_n"))
    before = Window.partitionBy(*groups).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *groups, b, F.coalesce(F.sum("__q_n").over(before), F.lit(0)).alias("__q_off"),
        F.sum("__q_n").over(Window.partitionBy(*groups)).alias("__q_size"),
    )
    local = F.row_number().over(Window.partitionBy(*groups, b).orderBy(h, key)) - 1
    ranked = hashed.withColumn("__q_local", local)
    ranked = ranked.join(offsets.withColumnsRenamed({g: f"__q_o_{g}" for g in groups}).withColumnRenamed(b, "__q_ob"),
                         [ranked[g].eqNullSafe(F.col(f"__q_o_{g}")) for g in groups] + [ranked[b] == F.col("__q_ob")])
    ranked = ranked.withColumn(rank_col, (F.col("__q_off") + F.col("__q_local")).cast("long"))
    if size_col:
        ranked = ranked.withColumn(size_col, F.col("__q_size").cast("long"))
    return ranked.drop(h, b, "__q_local", "__q_off", "__q_size", "__q_ob", *[f"__q_o_{g}" for g in groups])


def with_block_index(
    df: DataFrame,
    group_col: str,
    num_col: str,
    tie_cols: Sequence[str] = (),
    col: str = "row_id",
    start: int = 1,
    block_bits: int = 20,
    only: DataFrame | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Number rows start, start+1, ... in the order (group_col, num_col, *tie_cols), which must be unique.

    For data ordered by a group and an integer position inside it (a file and its line numbers),
    rows are cut into blocks of (group, num_col >> block_bits). Each block is numbered by a small
    window, and the row counts of all earlier blocks are added. The offset table has one row per
    block, so it stays small at any scale, and a group holding a third of all rows is spread over
    many blocks. No checkpoint is needed: the numbering is a pure function of the data.

    ``only`` names a few wanted rows by the order's columns. They get the numbers that they have among
    all rows, and only the blocks that they lie in are shuffled and sorted.
    ``counted`` holds the same rows where they are cheaper to count, as before a join.
    """
    blk = "__q_blk"
    block = F.shiftright(F.col(num_col).cast("long"), block_bits)
    keyed = df.withColumn(blk, block)
    counts = (keyed if counted is None else counted.withColumn(blk, block)).groupBy(group_col, blk).agg(F.count(F.lit(1)).alias("__q_n"))
    # One row per block: the window runs over the block table, not over the data.
    before = Window.orderBy(group_col, blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(group_col).alias("__q_g"), F.col(blk).alias("__q_b"),
        F.coalesce(F.sum("__q_n").over(before), F.lit(0)).alias("__q_off"),
    )
    if only is not None:
        blocks = only.select(group_col, block.alias(blk)).distinct()
        keyed = keyed.join(blocks, [group_col, blk], "left_semi")
    local = F.row_number().over(Window.partitionBy(group_col, blk).orderBy(num_col, *tie_cols))
    numbered = keyed.withColumn("__q_local", local)
    if only is not None:
        numbered = numbered.join(only, [group_col, num_col, *tie_cols], "left_semi")
    joined = numbered.join(
        offsets, (numbered[group_col].eqNullSafe(offsets["__q_g"])) & (numbered[blk] == offsets["__q_b"])
    )
    return joined.withColumn(col, F.lit(start).cast("long") + F.col("__q_off") + F.col("__q_local") - 1).drop(
        blk, "__q_local", "__q_g", "__q_b", "__q_off"
    )
