"""Intermediate tables in the shared folder that the session names in spark.checkpoint.dir."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quarry.session import job_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from these files: a lost executor costs only its running tasks, and what was
    computed once is not computed again for each use.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_written_order(df: DataFrame, name: str) -> DataFrame:
    """Add the column ``name``: the number of each row, from 0, in the order in which the table ``df`` was written.

    Spark names files by the partition they hold, but may read them in any order. Rows that come from no
    file are numbered in the order of their partitions, with gaps.
    """
    try:
        placed = df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    except AnalysisException:
        return df.withColumn(name, F.monotonically_increasing_id())
    files = placed.groupBy("_file").agg((F.max("_row") + 1).alias("_rows"))
    before = files.select("_file", (F.sum("_rows").over(W.orderBy("_file")) - F.col("_rows")).alias("_before"))
    # One row for each file.
    return placed.join(F.broadcast(before), "_file").withColumn(name, F.col("_before") + F.col("_row")).select(*df.columns, name)
