"""Web archives (WARC) written from pages and read back in chunks.

A record is written and read as rows of its id and a chunk number. Lengths and digests grow chunk by
chunk, so no task holds a whole record, however large its payload is.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.staging import staged
from quarry.session import job_dir
from quarry.sources.tables import Tables

#: Bytes of a chunk, of an archive before the next one is begun, and of a payload that may be a revisit.
CHUNK_BYTES, ARCHIVE_BYTES, REVISIT_BYTES = 1 << 18, 1 << 28, 1_000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _heads(row: dict, date: str) -> bytes:
    """The record's header and that of the HTTP response in it, which states the payload's length."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{row['record']}>",
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(row["url"] or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + (0 if revisit else row["size"]),
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['refers_to']}>", "WARC-Profile": PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + http


def _written(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(root, recursive=True)
        out, path, records = None, "", 0
        closed = lambda: pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k].as_py() for name in batch.schema.names}
                if row["chunk"] == 0:
                    if out and out.tell() > ARCHIVE_BYTES:
                        out.close()
                        yield closed()
                        out = None
                    if not out:
                        # A repeated attempt of a task writes new files; only those it reports are read.
                        path, records = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = files.open_output_stream(f"{root}/{path}", compression=None)
                    member = zlib.compressobj(3, wbits=31)
                    out.write(member.compress(_heads(row, date)))
                    records += 1
                out.write(member.compress(row["data"]))
                if row["last"]:
                    out.write(member.compress(b"\r\n\r\n") + member.flush())
        if out:
            out.close()
            yield closed()

    return run


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", chunk: int = CHUNK_BYTES) -> DataFrame:
    """Write a record for each page to gzipped archives in ``folder``; returns their paths and numbers of records.

    The payload is the page in UTF-8, empty for null. Of equal payloads of 1,000 bytes or more, the page
    with the largest id holds it and the others are revisits that refer to that page. Pages without an id
    get a random record id. The folder must be one that all executors share and that Arrow can write to.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("rank"), F.col(url_col).cast("string").alias("url"), text.alias("text"), F.sha1(text.cast("binary")).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    first = rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest", "size").agg(F.max("rank").cast("string").alias("first"), F.count("*").alias("n")).where("n > 1")
    rows = rows.join(first, ["digest", "size"], "left")
    refers_to = F.when(F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first")), F.col("first"))
    rows = rows.withColumns({"refers_to": refers_to, "record": F.coalesce("id", F.expr("uuid()"))})
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("size") / chunk).cast("int"), F.lit(1)) - 1).otherwise(0)
    data = F.when(F.col("refers_to").isNull(), F.col("text")).otherwise("").cast("binary")
    part = lambda k: F.struct((k == F.col("last")).alias("last"), F.substring("data", k * chunk + 1, F.lit(chunk)).alias("data"))
    rows = rows.withColumns({"last": last, "data": data}).select("record", "url", "digest", "size", "refers_to", F.posexplode(F.transform(F.sequence(F.lit(0), "last"), part)).alias("chunk", "part"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = rows.select("record", "url", "digest", "size", "refers_to", "chunk", "part.last", "part.data").mapInArrow(_written(folder, date), "path string, records long")
    return staged(written, "archives")


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    found = {}
    while (line := stream.readline()) not in (b"\r\n", b"\n", b""):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def _digest(value: str) -> str:
    """Lower-case hex of a digest that is written in base 32 or in hex."""
    value = value.rpartition(":")[2]
    return base64.b32decode(value.upper()).hex() if len(value) == 32 else value.lower()


def record_chunks(stream: gzip.GzipFile, chunk: int = CHUNK_BYTES) -> Iterator[dict]:
    """Rows for each response and revisit of an archive, one per chunk of payload and at least one."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = _fields(stream)
        left = int(fields["content-length"])
        kind = fields.get("warc-type")
        if kind not in ("response", "revisit"):
            while left and (data := stream.read(min(left, chunk))):
                left -= len(data)
            continue
        start = stream.tell()
        stream.readline()
        http = _fields(stream)
        left -= stream.tell() - start
        row = {"record": fields["warc-record-id"].strip("<>"), "kind": kind, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "chunk": 0}
        if kind == "revisit":
            yield row | {"data": b"", "size": int(http["content-length"]), "digest": _digest(fields["warc-payload-digest"]), "last": True}
            continue
        total, size = hashlib.sha1(), 0
        while True:
            data = stream.read(min(left, chunk))
            if left and not data:
                raise EOFError(f"{row['record']} ends {left} bytes early")
            left, size = left - len(data), size + len(data)
            total.update(data)
            yield row | {"data": data, "size": size, "digest": total.hexdigest(), "last": not left}
            row["chunk"] += 1
            if not left:
                break


def _read(folder: str, with_data: bool, chunk: int):
    names = ["record", "kind", "refers_to", "chunk", "data", "size", "digest", "last"]
    types = [pa.string(), pa.string(), pa.string(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in record_chunks(stream, chunk):
                        rows.append(row if with_data else row | {"data": None})
                        held += len(row["data"]) * with_data + 500
                        if held > 1 << 23:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    return run


def read_archives(archives: DataFrame, folder: str, with_data: bool = True, chunk: int = CHUNK_BYTES) -> DataFrame:
    """The chunk table of archives listed by ``path`` in ``folder``.

    Columns: record (its id), kind (response or revisit), refers_to, chunk (from 0), data, size and
    digest (length and SHA-1 of the payload up to this chunk's end; for revisits those of the payload that
    they refer to) and last. An empty payload has one empty chunk.
    """
    schema = "record string, kind string, refers_to string, chunk int, data binary, size long, digest string, last boolean"
    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(_read(folder, with_data, chunk), schema)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    pages, folder = Tables(spark, tables_dir).pages, job_dir(spark, "warc")
    kind = pages.schema["page_id"].dataType
    chunks = read_archives(write_archives(pages, folder), folder, with_data=False).where("last")
    page = lambda name: F.substring_index(name, ":", -1).try_cast(kind)
    return chunks.select(page("record").alias("page_id"), F.col("size").alias("payload_bytes"), F.col("digest").alias("payload_digest"), F.col("kind").alias("record_type"), page("refers_to").alias("refers_to"))
