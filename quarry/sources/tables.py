"""Declared schemas of the input tables and a reader that applies them (types are never inferred)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BOX = T.StructType([
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "log_lines": T.StructType([
        T.StructField("source", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]),
    "guests": T.StructType([
        T.StructField("guest_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("is_active", T.BooleanType()),
    ]),
    "room_types": T.StructType([
        T.StructField("room_type_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("base_price", T.DecimalType(18, 2)),
    ]),
    "rooms": T.StructType([
        T.StructField("room_id", T.LongType()),
        T.StructField("room_number", T.StringType()),
        T.StructField("room_type_id", T.LongType()),
    ]),
    "services": T.StructType([
        T.StructField("service_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("price", T.DecimalType(18, 2)),
    ]),
    "bookings": T.StructType([
        T.StructField("booking_id", T.LongType()),
        T.StructField("guest_id", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("check_in", T.DateType()),
        T.StructField("check_out", T.DateType()),
        T.StructField("total_price", T.DecimalType(18, 2)),
    ]),
    "booking_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("service_id", T.LongType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("sub_total", T.DecimalType(18, 2)),
    ]),
    "booking_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("booking_id", T.LongType()),
        T.StructField("guest_id", T.LongType()),
        T.StructField("room_id", T.LongType()),
        T.StructField("check_in", T.TimestampNTZType()),
        T.StructField("check_out", T.TimestampNTZType()),
        T.StructField("service_ids", T.ArrayType(T.LongType())),
        T.StructField("submitted_at", T.TimestampNTZType()),
    ]),
    "bank_accounts": T.StructType([
        T.StructField("account", T.StringType()),
        T.StructField("balance", T.DecimalType(38, 2)),
        T.StructField("bank", T.StringType()),
    ]),
    "command_log": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("client", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("line", T.StringType()),
    ]),
    "image_files": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampNTZType()),
    ]),
    "image_contents": T.StructType([
        T.StructField("path", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "photo_results": T.StructType([
        T.StructField("query", T.StringType()),
        T.StructField("position", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("url", T.StringType()),
    ]),
    "held_items": T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("saved_at", T.TimestampNTZType()),
    ]),
    "frames": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("video", T.StringType()),
        T.StructField("frame_no", T.LongType()),
        T.StructField("fps", T.DoubleType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("boxes", T.ArrayType(BOX)),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
    ]),
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` with its declared schema."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, folder).guests``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
