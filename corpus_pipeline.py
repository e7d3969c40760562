"""From raw documents to packed training sequences, in five stages that each read the last one's table.

``run(spark, tables_dir)`` applies them to the table of documents; ``STAGES`` names them in order. A stage
takes (spark, docs, tables_dir). All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import language, minhash, mixing, packing, quality
from quarry.llm.staging import in_written_order, staged
from quarry.sources.tables import Tables


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: those without letters. Others without a language get one.

    Where no document has a language to learn from, it stays null.
    """
    samples = language.labelled_sample(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not samples:
        return docs.where(language.letters("text") != "")
    found = language.predict_languages(docs, samples).where(F.col("lang_pred") != language.UNKNOWN)
    return found.select(F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred")).alias("row")).select("row.*")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and from the others the lines that too many share."""
    return quality.clean_documents(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.unique_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take whole documents of each source as often as its weight says, in the order of the curriculum."""
    return mixing.mixed_documents(docs, whole=True).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the documents' tokens in few sequences that follow the order in which the documents were written."""
    return packing.packed_in_order(in_written_order(docs, "_at"), "_at")


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents of a folder of tables."""
    docs = Tables(spark, tables_dir).documents
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
