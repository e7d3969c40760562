"""Reading folders of log text files as numbered lines."""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_log_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(files, lines) of all text files below ``folder``: source, and source, line_no from 1 and line.

    source is the path below the folder. Lines end at LF, CRLF or CR; bytes that are no UTF-8 become U+FFFD.
    Large files are read in blocks by many tasks: a line's number is its place in its block plus the lines of
    the blocks before. Files without bytes have no lines but are listed.
    """
    root = unquote(urlsplit(folder).path).rstrip("/") + "/"
    text = spark.read.option("recursiveFileLookup", True).text(folder)
    names = [(unquote(name).partition(root)[2],) for name in text.inputFiles()]
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = text.select(
        F.substring(path, F.instr(path, root) + len(root), F.length(path)).alias("source"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.make_valid_utf8("value").alias("line"),
    )
    blocks = lines.groupBy("source", "block").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source").orderBy("block")) - F.col("n")
    place = F.row_number().over(Window.partitionBy("source", "block").orderBy("place"))
    numbered = lines.withColumn("place", place).join(blocks.select("source", "block", before.alias("before")), ["source", "block"])
    return spark.createDataFrame(names, "source string"), numbered.select("source", (F.col("before") + F.col("place")).alias("line_no"), "line")
