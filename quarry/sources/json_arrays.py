"""Readers for files and documents that each hold one JSON array.

Guest import files bind field names without regard to case and ignore extra fields; a file that is
empty, holds an empty array or is not valid JSON is rejected whole. Event batches arrive as one
JSON array per document, with values as numbers or strings and message values as JSON inside a
string. Arrays are exploded on the executors; only the small table of file names is ranked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GUEST_FIELDS = {
    "first_name": "firstname",
    "last_name": "lastname",
    "email": "email",
    "phone": "phone",
}


def holds_one_array(text: Column) -> Column:
    """Whether a text is one JSON array and nothing else; readers of JSON stop at its end and miss what follows.

    Text behind the array breaks a list or an object around it. A closing bracket of one kind fits only one of them.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    named = F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))).isNotNull()
    return F.coalesce(F.regexp_like(text, F.lit(r"^\s*\[")) & listed & named, F.lit(False))


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Every file with its text; readers leave out files of no bytes, only the list of files has them."""
    texts = spark.read.option("wholetext", True).option("recursiveFileLookup", True).text(path)
    listed = spark.createDataFrame([(name,) for name in texts.inputFiles()], "file string")
    texts = texts.select(F.col("_metadata.file_path").alias("file"), F.col("value"))
    # The list may write file:///a where the reader writes file:/a.
    same = lambda file: F.regexp_replace(file, "^([^:/]+):/+", "$1:/")
    joined = listed.join(texts.withColumnRenamed("file", "read"), same(F.col("file")) == same(F.col("read")), "left")
    return joined.select("file", F.coalesce("value", F.lit("")).alias("value"))


def read_json_records(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Guest rows from the JSON-array files under ``path``, and the rejected files with a reason.

    Files are numbered from 0 in path order (a window over one row per file). Rows carry the file
    number, their 0-based index in the array, the guest fields ('' when absent) and the birth date.
    """
    raw = _files(spark, path).withColumn(
        "arr", F.when(holds_one_array(F.col("value")), F.from_json("value", "array<map<string,string>>"))
    )
    reason = (
        F.when(F.btrim(F.col("value")) == "", F.lit("empty_file"))
        .when(F.col("arr").isNull(), F.lit("broken_json"))
        .when(F.size("arr") == 0, F.lit("empty_array"))
    )
    checked = raw.withColumn("reason", reason)
    numbering = checked.select("file").distinct().withColumn(
        "file_no", (F.row_number().over(Window.orderBy("file")) - 1).cast("int")
    )
    good = checked.where(F.col("reason").isNull()).join(numbering, "file")
    rows = good.select("file_no", F.posexplode("arr").alias("index", "obj")).withColumn(
        "obj", F.transform_keys("obj", lambda k, v: F.lower(k))
    )
    out = rows.select(
        "file_no",
        F.col("index").cast("int"),
        *[F.coalesce(F.col("obj")[key], F.lit("")).alias(name) for name, key in GUEST_FIELDS.items()],
        F.col("obj")["dateofbirth"].try_cast("date").alias("date_of_birth"),
    )
    rejected = checked.where(F.col("reason").isNotNull()).join(numbering, "file").select("file_no", "file", "reason")
    return out, rejected


EVENT_DOC = "array<struct<time:string,event:string,msg_id:int,msg_values:string,value:string>>"


def event_documents(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed events, each with its ``document`` (a hash of its text), from documents that each hold one JSON array of events.

    Documents are the column ``value``. Returns (events, rejected documents). A value given as a number or a string becomes
    decimal(18,2), null when absent, empty or not a number; message values are decoded from the
    JSON text they are stored in, keeping leading zeros.
    """
    # The hash is made here, once for each document; beside its events it would be made for each of them.
    array = F.when(holds_one_array(F.col("value")), F.from_json("value", EVENT_DOC))
    parsed = docs.withColumns({"document": F.sha2("value", 256), "__arr": array})
    rejected = parsed.where(F.col("__arr").isNull()).select("value")
    # An inner explode would first ask each document whether it has events, and so read its text several times.
    events = parsed.select("document", F.posexplode_outer("__arr").alias("__pos", "__event")).where("__pos IS NOT NULL").select("document", "__event.*")
    return (
        events.select(
            "document",
            F.col("time").try_cast("timestamp_ntz").alias("time"),
            "event",
            F.col("msg_id").cast("int").alias("msg_id"),
            F.from_json("msg_values", "array<string>").alias("msg_values"),
            F.when(F.btrim("value") != "", F.col("value").try_cast("decimal(18,2)")).alias("value"),
        ),
        rejected,
    )


def load_event_json(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events of ``event_documents`` alone, and the rejected documents."""
    events, rejected = event_documents(docs)
    return events.drop("document"), rejected
