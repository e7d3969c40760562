"""Account files: newline-delimited JSON with AccountNumber, Balance and BankCode.

Writing always goes to a new folder; reading skips blank and malformed lines and counts the
malformed ones; restoring validates a backup before it is published as the live table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from quarry.sources import snapshots as S

MONEY = T.DecimalType(38, 2)
FILE_SCHEMA = T.StructType([
    T.StructField("AccountNumber", T.StringType()),
    T.StructField("Balance", MONEY),
    T.StructField("BankCode", T.StringType()),
    T.StructField("_corrupt_record", T.StringType()),
])
ACCOUNT_SCHEMA = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("balance", MONEY),
    T.StructField("bank", T.StringType()),
])


def to_file_rows(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        F.col("account").alias("AccountNumber"),
        F.col("balance").cast(MONEY).alias("Balance"),
        F.col("bank").alias("BankCode"),
    )


def write_accounts(accounts: DataFrame, path: str) -> None:
    """One JSON object per account; BankCode is left out when null. Fails if ``path`` exists."""
    to_file_rows(accounts).write.mode("errorifexists").option("ignoreNullFields", True).json(path)


def _raw(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return (
            spark.read.schema(FILE_SCHEMA)
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Well-formed account rows of the files at ``path``; a missing path gives no rows."""
    raw = _raw(spark, path)
    if raw is None:
        return spark.createDataFrame([], ACCOUNT_SCHEMA)
    good = raw.where(F.col("_corrupt_record").isNull() & F.col("AccountNumber").isNotNull())
    return good.select(
        F.col("AccountNumber").alias("account"), F.col("Balance").alias("balance"), F.col("BankCode").alias("bank")
    )


def malformed_count(spark: SparkSession, path: str) -> int:
    """Non-blank lines that are not a well-formed account object."""
    raw = _raw(spark, path)
    if raw is None:
        return 0
    return raw.where(F.col("_corrupt_record").isNotNull() | F.col("AccountNumber").isNull()).count()


def restore(spark: SparkSession, backup: DataFrame, root: str, current: str) -> DataFrame:
    """Replace the live account table with ``backup`` unless a key occurs twice.

    A key is (bank, account); rows without a bank are compared by account among themselves. The
    new live table is written under ``root`` only after validation; ``current`` is left as it is.
    Returns one row: restored, rows, duplicate_keys.
    """
    stats = backup.groupBy("bank", "account").agg(F.count(F.lit(1)).alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count_if(F.col("n") > 1).alias("duplicate_keys")
    ).first()
    rows, dups = int(stats["rows"]), int(stats["duplicate_keys"])
    restored = dups == 0
    if restored:
        S.publish(spark, root, {"live-1": to_file_rows(backup)}, fmt="json")
    return S.one_row(spark, restored=restored, rows=rows, duplicate_keys=dups).select(
        F.col("restored").cast("boolean"), F.col("rows").cast("bigint"), F.col("duplicate_keys").cast("bigint")
    )
